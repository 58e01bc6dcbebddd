"""Variants of the report's excess traffic metric: per network, and against non-match days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import buckets_between, slot_of, utc_date
from flowsurge.functions.kickoffs import analysis_bounds, match_buckets
from flowsurge.functions.volumes import excess_over_noise, null_to_zero
from flowsurge.operators.flows import Lookups, analysed_networks, bucket_volumes
from flowsurge.operators.joins import anti_join
from flowsurge.operators.match_traffic import (
    LISTING_KEY,
    flows_near_kickoffs,
    prefilter_listed_flows,
)
from flowsurge.operators.report import excess_per_match
from flowsurge.session import collect_distinct_values, materialise
from flowsurge.settings import DEFAULT_WINDOW, MatchWindow


def unanalysed_network_uplift(
    flows: DataFrame,
    kickoffs: DataFrame,
    lookups: Lookups,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute match volume, noise and excess per kick-off for each network not under analysis."""
    buckets = buckets_between(*analysis_bounds("ko_timestamp", window))
    return (
        flows_near_kickoffs(flows, kickoffs, window, late=True)
        .dropna(subset="src_asn")
        .transform(anti_join, F.col("src_asn"), analysed_networks(lookups.suspect_asn))
        .transform(bucket_volumes, lookups, F.col("src_asn").alias("asn"))
        .join(kickoffs.withColumn("timestamp", F.explode(buckets)), "timestamp")
        .transform(excess_per_match, "asn", window)
        .select(
            "ko_timestamp",
            "asn",
            F.col("gigabits").alias("match_gigabits"),
            "noise_gigabits",
            F.col("piracy_gigabits").alias("excess_gigabits"),
        )
    )


def same_time_baseline(
    flows: DataFrame,
    listings: DataFrame,
    fixtures: DataFrame,
    lookups: Lookups,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compare each listing's match volume with its mean at the same time of day on idle dates.

    A date is idle if it has flows but no fixture in any season.
    """
    flow_days = flows.select(utc_date("first_switched").alias("day"))
    days_without_fixture = anti_join(flow_days, F.col("day"), fixtures.select("date"))
    idle_days = collect_distinct_values(days_without_fixture, "day")
    volumes = materialise(
        bucket_volumes(prefilter_listed_flows(flows, listings), lookups, F.col("ip"))
    )
    baseline = (
        volumes.filter(utc_date("timestamp").isin(idle_days))
        .groupBy("ip", slot_of("timestamp").alias("slot"))
        .agg(
            F.try_divide(F.sum("gigabits"), F.lit(len(idle_days))).alias(
                "idle_gigabits"
            )
        )
    )
    excess = excess_over_noise(F.col("match_gigabits"), F.col("idle_gigabits"))
    return (
        listings.withColumn(
            "timestamp", F.explode(match_buckets(F.col("ko_timestamp"), window))
        )
        .withColumn("slot", slot_of("timestamp"))
        .join(volumes, ["ip", "timestamp"], "left")
        .join(baseline, ["ip", "slot"], "left")
        .groupBy(*LISTING_KEY)
        .agg(
            null_to_zero(F.sum("gigabits")).alias("match_gigabits"),
            null_to_zero(F.sum("idle_gigabits")).alias("idle_gigabits"),
        )
        .withColumn("excess_gigabits", excess)
    )
