"""Filter flow records and scale their sampled byte counts.

Raw flows are joined only to the small router and ASN lookup tables. All other joins run after
aggregation, so a high-traffic IP or time bucket does not cause data skew.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.addresses import ANALYSED, is_dotted, source_ip
from flowsurge.functions.clock import floor_to_bucket, utc_date
from flowsurge.functions.volumes import null_to_zero, sampled_gigabits, summed_bytes
from flowsurge.operators.joins import semi_join
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.settings import LATE_DAYS


class Lookups(Protocol):
    """Lookup tables used to filter and enrich flows. Implemented by ``Warehouse``."""

    bucket_scale: DataFrame
    suspect_asn: DataFrame
    routers: DataFrame
    vpn_ips: DataFrame


def ingestion_lag() -> Column:
    """Return the days from a flow's UTC event date to its ingestion date; negative if early."""
    return F.datediff("partition_date", utc_date("first_switched"))


def analysed_networks(suspect_asn: DataFrame) -> DataFrame:
    """Return the ``asn`` of each network marked for analysis."""
    return suspect_asn.filter(F.col("analyse") == ANALYSED).select("asn")


def flagged_routers(routers: DataFrame) -> DataFrame:
    """Return the ``ip`` of each router flagged for inclusion by ``is_pt``."""
    return routers.filter("is_pt").select("ip")


def filter_flows_by_day(
    flows: DataFrame, days: DayRange = ALL_DAYS, max_lag_days: int = LATE_DAYS
) -> DataFrame:
    """Keep flows that started on ``days`` and were ingested at most ``max_lag_days`` later."""
    return flows.filter(
        days.extended(max_lag_days).covers(F.col("partition_date"))
        & days.covers(utc_date("first_switched"))
        & ingestion_lag().between(0, max_lag_days)
    )


def with_source_ip(flows: DataFrame) -> DataFrame:
    """Add the source address as ``ip`` and drop flows without one."""
    return flows.withColumn("ip", source_ip()).filter(F.col("ip").isNotNull())


def filter_ipv4_sources(flows: DataFrame) -> DataFrame:
    """Keep flows from IPv4 or IPv4-mapped sources and add the source address as ``ip``."""
    return with_source_ip(flows).filter(is_dotted(F.col("ip")))


def filter_suspect_asns(flows: DataFrame, suspect_asn: DataFrame) -> DataFrame:
    """Keep flows whose source ASN is marked for analysis."""
    return semi_join(flows, F.col("src_asn"), analysed_networks(suspect_asn))


def filter_flagged_routers(flows: DataFrame, routers: DataFrame) -> DataFrame:
    """Keep flows exported by routers flagged for inclusion."""
    return semi_join(flows, F.col("exporter_ipv4_address"), flagged_routers(routers))


def scale_factors(bucket_scale: DataFrame) -> DataFrame:
    """Return the row count (``scale_rows``) and summed ``scale`` per ``bucket_start``."""
    return bucket_scale.groupBy(F.col("time").alias("bucket_start")).agg(
        F.count("*").alias("scale_rows"), F.sum("scale").alias("scale")
    )


def join_scale(
    buckets: DataFrame, bucket_scale: DataFrame, bucket: str = "bucket_start"
) -> DataFrame:
    """Add each bucket's ``scale`` and drop the buckets that have no scale row.

    Traffic is counted once per scale row, so duplicate rows for a bucket have their factors summed.
    """
    factors = scale_factors(bucket_scale).select(
        F.col("bucket_start").alias(bucket), "scale"
    )
    return buckets.join(factors, bucket)


def bucket_volumes(flows: DataFrame, lookups: Lookups, source: Column) -> DataFrame:
    """Sum ``gigabits`` from flagged routers per ``source`` and bucket ``timestamp``.

    Late-arriving flows are included regardless of ingestion lag.
    """
    gigabits = sampled_gigabits(F.col("in_bytes"), F.col("scale"))
    return (
        filter_flagged_routers(flows, lookups.routers)
        .groupBy(source, floor_to_bucket("first_switched").alias("timestamp"))
        .agg(summed_bytes())
        .transform(join_scale, lookups.bucket_scale, "timestamp")
        .withColumn("gigabits", null_to_zero(gigabits))
        .drop("in_bytes", "scale")
    )
