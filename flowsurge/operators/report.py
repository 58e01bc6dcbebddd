"""Build the excess traffic report: each IP's in-match traffic above its pre-match baseline.

The baseline level is called *noise*. An IP has at most 41 buckets per kick-off, which bounds every
window partition in this module. All steps use the same key order so that they share one sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.functions.kickoffs import BASELINE, MATCH, phase_of
from flowsurge.functions.volumes import (
    excess_over_noise,
    gigabits_to_gbps,
    null_to_zero,
)
from flowsurge.operators.fixtures import game_weeks
from flowsurge.operators.match_traffic import LISTING_KEY
from flowsurge.settings import DEFAULT_WINDOW, MatchWindow


def merge_split_buckets(match_traffic: DataFrame) -> DataFrame:
    """Aggregate to one row per listing and bucket, with total ``gigabits`` and max ``attributes``.

    A bucket has multiple rows when only some of an IP's flows have its ASN, or lookups conflict.
    """
    return (
        match_traffic.groupBy("ip", "ko_timestamp", "timestamp")
        .agg(
            null_to_zero(F.sum("gigabits")).alias("gigabits"),
            F.max(F.struct(*schemas.IP_ATTRIBUTES.names)).alias("attributes"),
        )
        .select(*LISTING_KEY, "timestamp", "gigabits", "attributes")
    )


def resolve_ip_attributes(buckets: DataFrame) -> DataFrame:
    """Apply the attributes of each listing's highest-ASN row to all of its buckets.

    Nulls rank lowest, and the other attributes break ties in column order.
    """
    max_attributes = F.max("attributes").over(Window.partitionBy("ip", "ko_timestamp"))
    return (
        buckets.withColumn("attributes", max_attributes)
        .select("*", "attributes.*")
        .drop("attributes")
    )


def with_phase(buckets: DataFrame, window: MatchWindow = DEFAULT_WINDOW) -> DataFrame:
    """Add each bucket's ``phase``: baseline, match or neither."""
    return buckets.withColumn("phase", phase_of("timestamp", "ko_timestamp", window))


def measure_excess(
    buckets: DataFrame, source: str = "ip", window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Add each bucket's ``phase``, its source's noise, and the excess as ``piracy_gigabits``.

    Noise is the mean over all baseline buckets, with empty buckets counted as 0.
    """
    baseline_total = _baseline_gigabits().over(
        Window.partitionBy(source, "ko_timestamp")
    )
    excess = excess_over_noise(F.col("gigabits"), F.col("noise_gigabits"))
    return (
        with_phase(buckets, window)
        .withColumn(
            "noise_gigabits", null_to_zero(baseline_total) / window.baseline_buckets
        )
        .withColumn("piracy_gigabits", excess)
    )


def filter_match_phase(measures: DataFrame) -> DataFrame:
    """Return the buckets that start during the match."""
    return measures.filter(F.col("phase") == MATCH).drop("phase")


def attach_noise(
    buckets: DataFrame, source: str = "ip", window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return in-match buckets with their source's noise and the excess as ``piracy_gigabits``."""
    return filter_match_phase(measure_excess(buckets, source, window))


def listing_measures(
    match_traffic: DataFrame, window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each listing's observed buckets with its resolved attributes, noise and excess."""
    return measure_excess(
        resolve_ip_attributes(merge_split_buckets(match_traffic)), window=window
    )


def assemble_report(measures: DataFrame, weeks: DataFrame) -> DataFrame:
    """Add rates, season and game week, dropping kick-offs that are not in ``weeks``."""
    return (
        measures.join(weeks, "ko_timestamp")
        .withColumn("gbps", gigabits_to_gbps(F.col("gigabits")))
        .withColumn("piracy_gbps", gigabits_to_gbps(F.col("piracy_gigabits")))
        .select(*schemas.REPORT.names)
    )


def excess_traffic_report(
    match_traffic: DataFrame, calendar: DataFrame, window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per listing and observed in-match bucket, for kick-offs with one game week."""
    measures = listing_measures(match_traffic, window)
    return assemble_report(filter_match_phase(measures), game_weeks(calendar))


def excess_per_match(
    buckets: DataFrame, source: str = "ip", window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate volume, noise and excess per kick-off and source observed during the match."""
    return (
        attach_noise(buckets, source, window)
        .groupBy("ko_timestamp", source)
        .agg(
            F.count("*").alias("buckets"),
            F.sum("gigabits").alias("gigabits"),
            F.max("noise_gigabits").alias("noise_gigabits"),
            F.sum("piracy_gigabits").alias("piracy_gigabits"),
        )
    )


def noise_baseline(
    match_traffic: DataFrame, window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each listing's noise and ASN, with counts of the underlying buckets and ASNs."""
    bucket_window = Window.partitionBy("ip", "ko_timestamp", "timestamp").orderBy("asn")
    is_first_row = F.col("nth") == 1
    is_second_row = F.col("nth") == 2
    return (
        with_phase(match_traffic, window)
        .withColumn("nth", F.row_number().over(bucket_window))
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("asn").alias("asn"),
            F.count_distinct("asn").alias("networks"),
            F.count_if(is_first_row & (F.col("phase") == BASELINE)).alias(
                "baseline_buckets"
            ),
            F.count_if(is_first_row & (F.col("phase") == MATCH)).alias("match_buckets"),
            (null_to_zero(_baseline_gigabits()) / window.baseline_buckets).alias(
                "noise_gigabits"
            ),
            F.count_if(is_second_row).alias("split_buckets"),
        )
    )


def _baseline_gigabits() -> Column:
    return F.sum(F.when(F.col("phase") == BASELINE, F.col("gigabits")))
