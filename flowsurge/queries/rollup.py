"""Queries that roll up flow records into stored traffic rates."""

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from flowsurge.operators import rollup
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.plans import daily, late_flows
from flowsurge.session import collect_distinct_values, new_scratch_path
from flowsurge.sources import catalog, csv_files
from flowsurge.sources.tables import scan_flows
from flowsurge.sources.warehouse import Warehouse


def daily_ip_traffic(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Run the daily rollup and return the stored five-minute rates for high-volume sources."""
    path = new_scratch_path(spark, "ip-traffic")
    return daily.run_rollup(Warehouse(spark, data_dir), path, days).read()


def source_day_totals(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Sum daily volume by source IP and ASN, including sources below the high-volume threshold."""
    tables = Warehouse(spark, data_dir)
    return rollup.aggregate_daily_totals(
        rollup.source_rates(tables.flows, tables, days)
    )


def merge_late_flows(
    spark: SparkSession, data_dir: str, days_per_load: int = 7
) -> DataFrame:
    """Build the rate table incrementally and report how late-arriving flows changed each row.

    The last batch is merged again at the end to simulate reprocessing a day that was only
    partially ingested.
    """
    tables = Warehouse(spark, data_dir)
    table = late_flows.rate_table(spark, new_scratch_path(spark, "merged-rates"))
    days = collect_distinct_values(tables.flows, "partition_date")
    batches = [
        days[start : start + days_per_load]
        for start in range(0, len(days), days_per_load)
    ]
    for batch in batches + batches[-1:]:
        late_flows.merge_ingestion_days(table, tables.flows, tables, batch)
    return table.read().drop("late_gbps")


def sorted_traffic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rollup as sorted CSV files and read the rows back with their positions."""
    tables = Warehouse(spark, data_dir)
    out_dir = new_scratch_path(spark, "traffic-export")
    csv_files.write_traffic_export(
        rollup.daily_ip_traffic(tables.flows, tables), out_dir
    )
    return csv_files.read_traffic_export(spark, out_dir)


def scan_flow_partitions(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2021, 4, 12),
    last_day: date = date(2021, 4, 13),
) -> DataFrame:
    """Load all flows into a table partitioned by ingestion day and read an inclusive date range."""
    table = daily.load_flows(
        Warehouse(spark, data_dir).flows, new_scratch_path(spark, "flows")
    )
    return scan_flows(spark, table.path, DayRange(first_day, last_day))


def query_flows_by_parameters(
    spark: SparkSession,
    data_dir: str,
    analysis_start: datetime = datetime(2021, 4, 12, 16, 30, tzinfo=UTC),
    analysis_end: datetime = datetime(2021, 4, 12, 19, 50, tzinfo=UTC),
) -> DataFrame:
    """Aggregate flows by source IP over a time range using parameterised SQL on a temp view."""
    view_name = f"flows_{uuid.uuid4().hex}"
    Warehouse(spark, data_dir).flows.createTempView(view_name)
    try:
        return catalog.sources_in_period(spark, view_name, analysis_start, analysis_end)
    finally:
        spark.catalog.dropTempView(view_name)
