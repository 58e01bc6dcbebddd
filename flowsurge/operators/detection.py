"""Surge detection: flag IPs with a sustained traffic increase around a kick-off.

Each IP's daily series is min-max normalised, smoothed with a centred moving average and
differenced. A slot is *rising* if the difference exceeds a threshold, and an IP is flagged if it
has enough rising slots near a kick-off.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.clock import minute_of_day, slot_start
from flowsurge.functions.kickoffs import kickoff_slot_bounds
from flowsurge.functions.vectors import (
    count_above,
    lag_diff,
    minmax_normalise,
    evaluate_once,
    rolling_mean,
    slice_vector,
    shift_series,
)
from flowsurge.operators.fixtures import with_kickoff_date, filter_match_days
from flowsurge.operators.series import (
    IP_DAY_KEY,
    RATE_DECIMALS,
    day_vectors,
    high_volume_vectors,
)
from flowsurge.session import materialise
from flowsurge.settings import DEFAULT_RULE, SurgeRule

# "dense" evaluates all 288 slots of a day. "observed" uses only the slots in which any
# high-volume source has a row, so a gap in collection shifts every later window.
Grid = Literal["dense", "observed"]
NEAR_MISS_SLOTS = 2


def smooth(normalised: Column, rule: SurgeRule = DEFAULT_RULE) -> Column:
    """Return the centred moving average of a vector, with nulls where the window is incomplete."""
    return shift_series(
        rolling_mean(normalised, rule.smoothing_slots), -rule.look_ahead
    )


def rise(normalised: Column, rule: SurgeRule = DEFAULT_RULE) -> Column:
    """Return the lagged difference of the smoothed vector, with nulls near either end."""
    return lag_diff(smooth(normalised, rule), rule.lag_slots)


def is_flagged(rising_slots: Column, rule: SurgeRule = DEFAULT_RULE) -> Column:
    """Return whether the rising slot count exceeds the surge threshold."""
    return rising_slots > rule.min_rising_slots


def rise_series(traffic: DataFrame, rule: SurgeRule = DEFAULT_RULE) -> DataFrame:
    """Return the detector's intermediate values, one row per top talker and slot."""
    return (
        day_vectors(traffic, rule)
        .withColumn("smoothed", smooth(F.col("normalised"), rule))
        .withColumn("rise", lag_diff(F.col("smoothed"), rule.lag_slots))
        .select("*", F.posexplode_outer("gbps").alias("slot", "rate"))
        .select(
            *IP_DAY_KEY,
            "slot",
            F.col("rate").alias("gbps"),
            F.get("normalised", "slot").alias("normalised"),
            F.round(F.get("smoothed", "slot"), RATE_DECIMALS).alias("smoothed"),
            F.round(F.get("rise", "slot"), RATE_DECIMALS).alias("rise"),
        )
    )


def slots_in_match_window(
    pairs: DataFrame, rule: SurgeRule = DEFAULT_RULE, grid: Grid = "dense"
) -> DataFrame:
    """Add the match window's ``rises`` to rows with a ``ko_timestamp`` and a ``gbps`` day vector.

    The array starts at index ``first_slot`` of the day. Only the window and the padding it needs
    are smoothed. The padding evaluates to null, so the non-null values are exactly the window.
    """
    gbps = F.col("gbps")
    start, end = kickoff_slot_bounds(minute_of_day("ko_timestamp"), rule)
    if grid == "observed":
        start = F.when(start < 0, F.size(gbps) + start).otherwise(start)
    first_slot = F.greatest(start - rule.look_back, F.lit(0))
    padded_window = slice_vector(gbps, first_slot, end + rule.look_ahead)
    return pairs.withColumns(
        {
            "first_slot": first_slot,
            "rises": rise(minmax_normalise(padded_window, whole=gbps), rule),
        }
    )


def count_rising_slots(windows: DataFrame, rule: SurgeRule = DEFAULT_RULE) -> DataFrame:
    """Add ``rising_slots``, the number of rising slots in each window, consecutive or not."""
    return windows.withColumn(
        "rising_slots", count_above(F.col("rises"), rule.min_rise)
    )


def evaluate_top_talkers(
    traffic: DataFrame,
    kickoffs: DataFrame,
    rule: SurgeRule = DEFAULT_RULE,
    grid: Grid = "dense",
) -> DataFrame:
    """Compute ``rises`` and ``rising_slots`` for each kick-off and each top talker on its date.

    Dates without a kick-off are filtered out before any shuffle.
    """
    vectors = high_volume_vectors(
        filter_match_days(traffic, F.col("bf_date"), kickoffs), rule
    )
    return score_day_vectors(vectors, kickoffs, rule, grid)


def score_day_vectors(
    vectors: DataFrame,
    kickoffs: DataFrame,
    rule: SurgeRule = DEFAULT_RULE,
    grid: Grid = "dense",
) -> DataFrame:
    """Score precomputed day vectors, with the same output as :func:`evaluate_top_talkers`."""
    if grid not in ("dense", "observed"):
        raise ValueError(f"Unknown grid {grid!r}; use 'dense' or 'observed'")
    if grid == "observed":
        vectors = _align_to_observed_slots(vectors)
    top_talkers = vectors.filter(F.col("peak_gbps") > rule.min_peak_gbps)
    pairs = top_talkers.join(with_kickoff_date(kickoffs), "bf_date")
    return count_rising_slots(slots_in_match_window(pairs, rule, grid), rule)


def filter_flagged(scored: DataFrame, rule: SurgeRule = DEFAULT_RULE) -> DataFrame:
    """Return ``ko_timestamp``, ``ip`` and ``rising_slots`` for rows above the surge threshold."""
    flagged = scored.filter(is_flagged(F.col("rising_slots"), rule))
    return flagged.select("ko_timestamp", "ip", "rising_slots")


def rank_detections(flagged: DataFrame) -> DataFrame:
    """Add ``rank`` within each kick-off, ordered by ``rising_slots`` descending, then by IP.

    To avoid sorting a whole kick-off in one task, IPs are ranked within partitions that share a
    rising slot count and the first two octets, then offset by the sizes of the preceding
    partitions. ``flagged`` is read twice, so materialise it first if it is expensive to compute.
    """
    keys = ["ko_timestamp", "rising_slots", "octets"]
    with_prefix = flagged.withColumn(
        "octets", F.regexp_extract("ip", r"\A(?:[^.]*\.?){2}", 0)
    )
    offset_window = Window.partitionBy("ko_timestamp").orderBy(
        F.desc("rising_slots"), "octets"
    )
    offset = (F.sum("count").over(offset_window) - F.col("count")).alias("ahead")
    offsets = with_prefix.groupBy(*keys).count().select(*keys, offset)
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy(*keys).orderBy("ip"))
    return with_prefix.join(offsets, keys).select(*flagged.columns, rank.alias("rank"))


def detect_ips(
    traffic: DataFrame,
    kickoffs: DataFrame,
    rule: SurgeRule = DEFAULT_RULE,
    grid: Grid = "dense",
) -> DataFrame:
    """Return the flagged IPs for each kick-off, with their ``rising_slots`` and ``rank``."""
    return rank_detections(
        materialise(
            filter_flagged(evaluate_top_talkers(traffic, kickoffs, rule, grid), rule)
        )
    )


def window_scores(scored: DataFrame, rule: SurgeRule = DEFAULT_RULE) -> DataFrame:
    """Return the onset time, maximum rise and outcome for each :func:`evaluate_top_talkers` row."""
    rising_slots = F.col("rising_slots")
    onset = (
        F.array_position(
            F.transform("rises", lambda value: value > rule.min_rise), True
        )
        - 1
    )
    outcome = (
        F.when(is_flagged(rising_slots, rule), "flagged")
        .when(is_flagged(rising_slots + NEAR_MISS_SLOTS, rule), "near_miss")
        .otherwise("clear")
    )
    first_rise = F.when(
        rising_slots > 0, slot_start("bf_date", F.col("first_slot") + onset)
    )
    return scored.select(
        "ko_timestamp",
        "ip",
        rising_slots,
        first_rise.alias("first_rise"),
        F.round(F.array_max("rises"), RATE_DECIMALS).alias("max_rise"),
        outcome.alias("outcome"),
    )


def _align_to_observed_slots(vectors: DataFrame) -> DataFrame:
    observed_slots = (
        vectors.select("bf_date", F.explode("slots").alias("slot"))
        .groupBy("bf_date")
        .agg(F.sort_array(F.collect_set("slot")).alias("axis"))
    )
    aligned = evaluate_once(
        F.col("gbps"), lambda gbps: F.transform("axis", lambda slot: F.get(gbps, slot))
    )
    return (
        vectors.join(observed_slots, "bf_date").withColumn("gbps", aligned).drop("axis")
    )
