"""Find detections that may have been caused by a router recovering from an outage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import minute_of_day, slot_start, utc_date
from flowsurge.functions.kickoffs import kickoff_slot_bounds
from flowsurge.functions.volumes import null_to_zero, sampled_gbps, summed_bytes
from flowsurge.operators.detection import (
    evaluate_top_talkers,
    is_flagged,
    window_scores,
)
from flowsurge.operators.fixtures import filter_match_days
from flowsurge.operators.flows import Lookups, join_scale
from flowsurge.operators.joins import prefilter
from flowsurge.operators.quality import exporter_silences
from flowsurge.operators.rollup import (
    SOURCE_DAY_KEY,
    filter_eligible_flows,
    daily_ip_traffic,
)
from flowsurge.session import materialise
from flowsurge.settings import BUCKET_SECONDS, DEFAULT_RULE, SurgeRule

DETECTION_COLUMNS = ["ko_timestamp", "ip", "rising_slots", "first_rise"]
SILENCE_COLUMNS = ["exporter", "silent_from", "resumed_at"]


def detections_after_silence(
    flows: DataFrame,
    kickoffs: DataFrame,
    lookups: Lookups,
    rule: SurgeRule = DEFAULT_RULE,
) -> DataFrame:
    """Return one row per detection and router outage that may have caused it.

    The recovery must be able to affect the first rise, and the router must carry the IP's traffic.
    ``exporter_share`` is the router's share of the IP's summed rates from recovery to the end of
    the detection window, or null if that sum is 0. A value near 1 suggests a false positive.
    """
    match_day_flows = filter_match_days(flows, utc_date("first_switched"), kickoffs)
    traffic = materialise(
        daily_ip_traffic(match_day_flows, lookups, min_gbps_day=rule.min_gbps_day)
    )
    scores = window_scores(evaluate_top_talkers(traffic, kickoffs, rule), rule)
    outages = exporter_silences(flows, lookups.routers, kickoffs)
    candidates = materialise(_join_detections_to_silences(scores, outages, rule))

    exporter_traffic = (
        prefilter(
            filter_eligible_flows(match_day_flows, lookups),
            F.col("ip"),
            candidates.select("ip"),
        )
        .groupBy("ip", "asn", "bucket_start", "exporter_ipv4_address")
        .agg(summed_bytes())
        .transform(join_scale, lookups.bucket_scale)
        .withColumn("bf_date", utc_date("bucket_start"))
        .join(traffic.select(*SOURCE_DAY_KEY).distinct(), SOURCE_DAY_KEY, "left_semi")
    )
    _, end_slot = kickoff_slot_bounds(minute_of_day("ko_timestamp"), rule)
    bucket = F.col("bucket_start")
    gbps = null_to_zero(sampled_gbps(F.col("in_bytes"), F.col("scale")))
    exporter_gbps = F.sum(
        F.when(F.col("exporter_ipv4_address") == F.col("exporter"), gbps)
    )
    return (
        candidates.withColumn("bf_date", utc_date("ko_timestamp"))
        .join(exporter_traffic, ["bf_date", "ip"])
        .filter(
            (bucket >= F.col("resumed_at")) & (bucket < slot_start("bf_date", end_slot))
        )
        .groupBy(*DETECTION_COLUMNS, *SILENCE_COLUMNS)
        .agg(exporter_gbps.alias("returned"), F.sum(gbps).alias("total"))
        .dropna(subset="returned")
        .select(
            *DETECTION_COLUMNS,
            *SILENCE_COLUMNS,
            F.try_divide("returned", "total").alias("exporter_share")
        )
    )


def _join_detections_to_silences(
    scores: DataFrame, outages: DataFrame, rule: SurgeRule
) -> DataFrame:
    """Join detections to outages that end in a slot where a rate change affects the first rise."""
    slot_offsets = F.explode(F.lit(list(range(-rule.look_ahead, rule.look_back))))
    affected_bucket = F.timestamp_seconds(
        F.unix_seconds("resumed_at") + F.col("later") * BUCKET_SECONDS
    )
    onsets = outages.withColumn("later", slot_offsets).select(
        *SILENCE_COLUMNS, affected_bucket.alias("first_rise")
    )
    detections = scores.filter(is_flagged(F.col("rising_slots"), rule))
    return detections.join(onsets, "first_rise").select(
        *DETECTION_COLUMNS, *SILENCE_COLUMNS
    )
