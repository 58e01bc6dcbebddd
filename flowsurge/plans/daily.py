"""Jobs that build date-partitioned tables from ingested flows."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import utc_date
from flowsurge.operators.rollup import daily_ip_traffic
from flowsurge.operators.sketches import daily_source_sketches
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.schemas import BINARY, DATE, STRING, schema
from flowsurge.settings import LATE_DAYS
from flowsurge.sources.tables import PartitionedTable, flow_table, traffic_table
from flowsurge.sources.warehouse import Warehouse

SOURCE_SKETCHES = schema(exporter=STRING, bf_date=DATE, sketch=BINARY)


def ingestion_days(flows: DataFrame) -> DayRange | None:
    """Return the range of ingestion dates, or ``None`` if there are no flows."""
    first, last = flows.agg(F.min("partition_date"), F.max("partition_date")).first()
    return DayRange(first, last) if first else None


def resolve_day_range(
    days: DayRange, flows: DataFrame, processed_days: Collection[date]
) -> DayRange | None:
    """Fill in missing bounds of ``days`` from the flows, returning ``None`` for an empty range.

    This stops an unbounded run from clearing partitions whose source flows have expired. The day
    before the first ingestion date has only late-arriving flows left, so it is also skipped if it
    is in ``processed_days``.
    """
    if days.first and days.last:
        return days
    ingested = ingestion_days(flows)
    if ingested is None:
        return None
    partial = DayRange(
        ingested.first - timedelta(LATE_DAYS), ingested.first - timedelta(1)
    )
    first = days.first or (
        ingested.first
        if any(day in partial for day in processed_days)
        else partial.first
    )
    last = days.last or ingested.last
    return DayRange(first, last) if first <= last else None


def load_flows(flows: DataFrame, path: str) -> PartitionedTable:
    """Write flows partitioned by ingestion date. Reloading a date overwrites its partition."""
    table = flow_table(flows.sparkSession, path)
    table.overwrite(flows)
    return table


def run_rollup(
    warehouse: Warehouse, path: str, days: DayRange = ALL_DAYS
) -> PartitionedTable:
    """Write the five-minute rates of high-volume sources, overwriting only the given days."""
    table = traffic_table(warehouse.spark, path)
    if not table.keys_on(days):
        table.overwrite(daily_ip_traffic(warehouse.flows, warehouse, days))
    elif resolved_days := resolve_day_range(days, warehouse.flows, table.keys()):
        table.replace(
            daily_ip_traffic(warehouse.flows, warehouse, resolved_days),
            table.keys_on(resolved_days),
        )
    return table


def store_source_sketches(
    flows: DataFrame, path: str, days: DayRange = ALL_DAYS
) -> PartitionedTable:
    """Write a source sketch per exporter and day, so weekly counts avoid rescanning the flows."""
    table = PartitionedTable(flows.sparkSession, path, SOURCE_SKETCHES, "bf_date")
    table.overwrite(
        daily_source_sketches(flows.filter(days.covers(utc_date("first_switched"))))
    )
    return table
