"""Feature engineering for the classifiers, per kick-off and address."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import slot_of
from flowsurge.functions.vectors import count_above, slice_vector, vector_sum, zeros
from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.detection import count_rising_slots, slots_in_match_window
from flowsurge.operators.fixtures import with_kickoff_date
from flowsurge.operators.joins import prefilter
from flowsurge.operators.series import IP_DAY_KEY, RATE_DECIMALS, densify, ip_series
from flowsurge.session import materialise
from flowsurge.settings import (
    BUCKET_MINUTES,
    DEFAULT_RULE,
    DEFAULT_WINDOW,
    SLOTS_PER_DAY,
)

MATCH_SLOTS = DEFAULT_WINDOW.match_buckets
BASELINE_START = DEFAULT_WINDOW.baseline_start // BUCKET_MINUTES
BASELINE_END = DEFAULT_WINDOW.baseline_end // BUCKET_MINUTES

# Period bounds as slot offsets from the kick-off slot; ends are exclusive.
PERIODS = {
    "baseline": (BASELINE_START, BASELINE_END),
    "lead_in": (BASELINE_END, 0),
    "match": (0, MATCH_SLOTS),
    "first_half": (0, MATCH_SLOTS // 2),
    "second_half": (MATCH_SLOTS // 2, MATCH_SLOTS),
    "aftermath": (MATCH_SLOTS + 3, MATCH_SLOTS + 15),
}


def surge_features(candidates: DataFrame) -> DataFrame:
    """Return the detector's four metrics, each in [0, 1], as ``features`` per kick-off and address.

    The metrics are the fraction of rising slots in the window, and the mean of the normalised
    series over the match, the baseline and the whole day.
    """
    features = F.array(*_surge_measures()).alias("features")
    return _with_period_means(candidates).select("ko_timestamp", "ip", features)


def shape_features(examples: DataFrame, traffic: DataFrame) -> DataFrame:
    """Build an extended ``features`` array for each distinct kick-off and address in ``examples``.

    Uses only the address's traffic on the kick-off date, with no volume threshold. An address
    without traffic gets an all-zero day vector.
    """
    pairs = with_kickoff_date(examples.select("ko_timestamp", "ip").distinct())
    day_key = F.xxhash64(*IP_DAY_KEY)
    vectors = densify(ip_series(prefilter(traffic, day_key, pairs.select(day_key))))
    match_mean = F.col("match")
    measures = [
        *_surge_measures(),
        *[
            F.col(period)
            for period in ("lead_in", "first_half", "second_half", "aftermath")
        ],
        match_mean - F.col("baseline"),
        match_mean - F.col("aftermath"),
        F.try_divide(vector_sum(_slice_period("match")), "day_sum"),
        count_above(_slice_period("match"), 0.0),
        count_above(F.col("gbps"), 0.0),
        F.array_max("rises"),
        F.col("day_high"),
    ]
    # Round so that the features do not depend on floating-point summation order.
    features = F.transform(
        F.array(*measures), lambda value: F.round(null_to_zero(value), RATE_DECIMALS)
    )
    return (
        pairs.join(vectors, IP_DAY_KEY, "left")
        .withColumn("gbps", F.coalesce("gbps", zeros(F.lit(SLOTS_PER_DAY))))
        .transform(slots_in_match_window)
        .transform(count_rising_slots)
        .transform(_with_period_means)
        .select("ko_timestamp", "ip", features.alias("features"))
    )


def build_labelled_examples(features: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Join verdicts to features on kick-off and address, giving one example per matched verdict."""
    return verdicts.join(features, ["ko_timestamp", "ip"])


def training_set(examples: DataFrame) -> DataFrame | None:
    """Return the labelled examples with a numeric ``label``, or ``None`` if a class is missing.

    Partitioning and row order depend only on the data, which makes training reproducible.
    """
    labelled = examples.dropna(subset="is_restream")
    total_count, positive_count = labelled.agg(
        F.count("*"), F.count_if("is_restream")
    ).first()
    if positive_count in (0, total_count):
        return None
    # Training runs many short iterations, so scale partition size as well as partition count.
    return materialise(
        labelled.repartition(math.isqrt(total_count) // 20 + 1, "verdict_id")
        .sortWithinPartitions("verdict_id")
        .select(
            "verdict_id", "features", F.col("is_restream").cast("double").alias("label")
        )
    )


def _surge_measures() -> list[Column]:
    rising_fraction = F.col("rising_slots") / DEFAULT_RULE.window_slots
    return [rising_fraction, F.col("match"), F.col("baseline"), F.col("whole_day")]


def _with_period_means(vectors: DataFrame) -> DataFrame:
    """Add the mean of the normalised series over each of the ``PERIODS`` and the ``whole_day``.

    Slots outside the day count as 0. Min-max normalisation is applied to sums, not to each rate.
    """
    gbps = F.col("gbps")
    day_min = F.col("day_low")
    day_max = F.col("day_high")

    def normalised_mean(
        total: Column, slots_in_day: Column, period_slots: int
    ) -> Column:
        return (
            null_to_zero(
                F.try_divide(total - slots_in_day * day_min, day_max - day_min)
            )
            / period_slots
        )

    day_stats = {
        "day_low": F.array_min(gbps),
        "day_high": F.array_max(gbps),
        "day_sum": vector_sum(gbps),
    }
    means = {
        "whole_day": normalised_mean(F.col("day_sum"), F.size(gbps), SLOTS_PER_DAY)
    }
    for period, (start, end) in PERIODS.items():
        rates = _slice_period(period)
        means[period] = normalised_mean(vector_sum(rates), F.size(rates), end - start)
    return vectors.withColumns(day_stats).withColumns(means)


def _slice_period(period: str) -> Column:
    kickoff_slot, (start, end) = slot_of("ko_timestamp"), PERIODS[period]
    return slice_vector(F.col("gbps"), kickoff_slot + start, kickoff_slot + end)
