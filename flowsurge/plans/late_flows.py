"""Incrementally update a daily rate table without waiting for flows that arrive a day late.

Each row stores its same-day and late-arriving contributions separately. A load replaces the
contributions of its ingestion days, so loads are idempotent and can run in any order.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions.clock import bucket_date_time
from flowsurge.functions.volumes import sampled_gbps, summed_bytes
from flowsurge.operators.flows import Lookups, ingestion_lag, join_scale
from flowsurge.operators.rollup import filter_eligible_flows
from flowsurge.schemas import DATE, DOUBLE, LONG, STRING, schema
from flowsurge.sources.tables import PartitionedTable

RATE_KEY = schema(bf_date=DATE, bf_time=STRING, asn=LONG, ip=STRING)
MERGED_RATES = schema(
    RATE_KEY, gbps=DOUBLE, first_gbps=DOUBLE, late_gbps=DOUBLE, change=STRING
)
# Change types: whether late-arriving flows created a row, added to it, or left it unchanged.
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def rate_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the rate table maintained by :func:`merge_ingestion_days`."""
    return PartitionedTable(spark, path, MERGED_RATES, "bf_date")


def merge_ingestion_days(
    table: PartitionedTable, flows: DataFrame, lookups: Lookups, days: Collection[date]
) -> None:
    """Merge the flows ingested on ``days`` into the rate table.

    Only the partitions for those dates and the day before each are rewritten.
    """
    days = sorted(days)
    affected_dates = {*days, *(day - timedelta(1) for day in days)}
    existing_df = _stored_contributions(table.read(affected_dates))
    retained_df = existing_df.filter(~F.date_add("bf_date", "lag").isin(days))
    incoming_df = _compute_contributions(
        flows.filter(F.col("partition_date").isin(days)), lookups
    )
    is_late = F.col("lag") > 0
    change_type = (
        F.when(F.bool_and(is_late), INSERTED)
        .when(F.bool_or(is_late), UPDATED)
        .otherwise(UNCHANGED)
    )
    merged_df = (
        retained_df.unionByName(incoming_df)
        .groupBy(*RATE_KEY.names)
        .agg(
            F.sum("gbps").alias("gbps"),
            F.sum(F.when(~is_late, F.col("gbps"))).alias("first_gbps"),
            F.sum(F.when(is_late, F.col("gbps"))).alias("late_gbps"),
            change_type.alias("change"),
        )
    )
    table.replace(merged_df, affected_dates)


def _compute_contributions(flows: DataFrame, lookups: Lookups) -> DataFrame:
    gbps = sampled_gbps(F.col("in_bytes"), F.col("scale"))
    return (
        filter_eligible_flows(flows, lookups)
        .groupBy("bucket_start", "asn", "ip", ingestion_lag().alias("lag"))
        .agg(summed_bytes())
        .transform(join_scale, lookups.bucket_scale)
        .select(
            *bucket_date_time("bucket_start"), "asn", "ip", "lag", gbps.alias("gbps")
        )
    )


def _stored_contributions(rates_df: DataFrame) -> DataFrame:
    excluded_change_type = F.when(F.col("lag") == 0, INSERTED).otherwise(UNCHANGED)
    contributions = F.posexplode(F.array("first_gbps", "late_gbps")).alias(
        "lag", "gbps"
    )
    return (
        rates_df.select(*RATE_KEY.names, "change", contributions)
        .filter(F.col("change") != excluded_change_type)
        .drop("change")
    )
