"""Detector evaluation: threshold sweeps, false alarms on non-match days and unexplained surges."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import minute_to_time_string, minute_of_day
from flowsurge.functions.kickoffs import kickoff_slot_bounds
from flowsurge.functions.vectors import count_above, evaluate_once, slice_vector
from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.detection import is_flagged, rise
from flowsurge.operators.fixtures import with_kickoff_date, match_days
from flowsurge.operators.joins import anti_join
from flowsurge.operators.series import IP_DAY_KEY, day_vectors
from flowsurge.schemas import INTEGER, schema
from flowsurge.session import create_control_df, collect_distinct_values
from flowsurge.settings import DEFAULT_RULE, SurgeRule

THRESHOLD_GRID = schema(min_rise_pct=INTEGER, min_slots=INTEGER)


def threshold_sweep(
    examined: DataFrame,
    verdicts: DataFrame,
    rise_percents: Sequence[int] = (6, 8, 10, 12, 14),
    slot_counts: Sequence[int] = (8, 9, 10, 11, 12),
) -> DataFrame:
    """Compute flag counts, precision and recall against the verdicts for each threshold pair.

    Each non-null verdict is one labelled case; if its IP was not examined, it counts as unflagged.
    The windows are scanned once into a small histogram of rising slots, reused for the whole grid.
    """
    rise_percents, slot_counts = sorted(set(rise_percents)), sorted(set(slot_counts))
    label_counts = verdicts.groupBy("ko_timestamp", "ip").agg(
        F.count_if("is_restream").alias("true_cases"),
        F.count_if(~F.col("is_restream")).alias("false_cases"),
    )
    counts = F.array(
        *[count_above(F.col("rises"), percent / 100) for percent in rise_percents]
    )
    histogram = (
        examined.select("ko_timestamp", "ip", counts.alias("counts"))
        .join(label_counts, ["ko_timestamp", "ip"], "full")
        .select("*", F.posexplode(F.lit(rise_percents)).alias("index", "min_rise_pct"))
        .groupBy("min_rise_pct", F.get("counts", "index").alias("rising_slots"))
        .agg(
            F.count("*").alias("pairs"),
            F.sum("true_cases").alias("true_cases"),
            F.sum("false_cases").alias("false_cases"),
        )
    )
    flagged = F.coalesce(F.col("rising_slots") > F.col("min_slots"), F.lit(False))

    def sum_if(column: str, condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col(column))))

    true_pos = F.col("true_pos")
    return (
        create_control_df(
            examined.sparkSession, product(rise_percents, slot_counts), THRESHOLD_GRID
        )
        .join(histogram, "min_rise_pct", "left")
        .groupBy(*THRESHOLD_GRID.names)
        .agg(
            sum_if("pairs", flagged).alias("flagged"),
            sum_if("true_cases", flagged).alias("true_pos"),
            sum_if("false_cases", flagged).alias("false_pos"),
            sum_if("true_cases", ~flagged).alias("false_neg"),
        )
        .withColumn("precision", F.try_divide(true_pos, true_pos + F.col("false_pos")))
        .withColumn("recall", F.try_divide(true_pos, true_pos + F.col("false_neg")))
    )


def idle_day_false_alarms(
    traffic: DataFrame, kickoffs: DataFrame, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the fraction of IPs flagged on non-match days at each distinct kick-off time."""
    kickoff_minutes = F.lit(
        collect_distinct_values(kickoffs, minute_of_day("ko_timestamp"))
    )
    non_match_traffic = anti_join(traffic, F.col("bf_date"), match_days(kickoffs))
    window_rises = slice_vector(
        F.col("rises"), *kickoff_slot_bounds(F.col("minute"), rule)
    )
    return (
        day_vectors(non_match_traffic, rule)
        .select("bf_date", rise(F.col("normalised"), rule).alias("rises"))
        .withColumn("minute", F.explode(kickoff_minutes.cast("array<int>")))
        .groupBy("bf_date", "minute")
        .agg(
            F.count("*").alias("examined"),
            F.count_if(
                is_flagged(count_above(window_rises, rule.min_rise), rule)
            ).alias("flagged"),
        )
        .select(
            "bf_date",
            minute_to_time_string(F.col("minute")).alias("ko_time"),
            "examined",
            "flagged",
            (F.col("flagged") / F.col("examined")).alias("alarm_rate"),
        )
    )


def surge_episodes(
    traffic: DataFrame, kickoffs: DataFrame, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Find runs of consecutive rising slots that are long enough to flag, at any time of day.

    Each run is attributed to the kick-off whose window overlaps it most, if any. Ties are broken by
    the earliest kick-off.
    """
    run_start = F.col("start_slot")
    run_end = F.col("end_slot")
    runs = _runs_above(rise(F.col("normalised"), rule), rule.min_rise)
    episodes = (
        day_vectors(traffic, rule)
        .select(*IP_DAY_KEY, "gbps", F.inline(runs))
        .filter(is_flagged(run_end - run_start + 1, rule))
        .withColumn(
            "peak_gbps",
            F.array_max(slice_vector(F.col("gbps"), run_start, run_end + 1)),
        )
    )
    window_start, window_end = kickoff_slot_bounds(minute_of_day("ko_timestamp"), rule)
    shared_slots = F.least(run_end + 1, window_end) - F.greatest(
        run_start, window_start
    )
    overlap = F.when(
        F.col("ko_timestamp").isNotNull() & (shared_slots > 0), shared_slots
    )
    sort_key = F.when(overlap.isNotNull(), F.struct(-overlap, "ko_timestamp"))
    return (
        episodes.join(with_kickoff_date(kickoffs), "bf_date", "left")
        .groupBy(*IP_DAY_KEY, run_start, run_end)
        .agg(
            F.max("peak_gbps").alias("peak_gbps"),
            F.min_by("ko_timestamp", sort_key).alias("ko_timestamp"),
            null_to_zero(F.max(overlap)).alias("shared_slots"),
        )
    )


def reconcile_lists_with_detections(
    listed: DataFrame, examined: DataFrame, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Return every listed or flagged (kick-off, IP) pair, with ``rising_slots`` where available."""
    on_list = F.col("on_list").isNotNull()
    flagged = is_flagged(F.col("rising_slots"), rule)
    found_in = (
        F.when(~on_list, "detector_only").when(flagged, "both").otherwise("list_only")
    )
    return (
        listed.select("ko_timestamp", "ip", F.lit(True).alias("on_list"))
        .join(
            examined.select("ko_timestamp", "ip", "rising_slots"),
            ["ko_timestamp", "ip"],
            "full",
        )
        .filter(on_list | flagged)
        .select("ko_timestamp", "ip", found_in.alias("found_in"), "rising_slots")
    )


def _runs_above(vector: Column, threshold: float) -> Column:
    """Return the ``(start_slot, end_slot)`` of each maximal run of elements above the threshold."""

    def find_runs(slots: Column) -> Column:
        starts = F.filter(
            slots, lambda slot, i: ~F.get(slots, i - 1).eqNullSafe(slot - 1)
        )
        ends = F.filter(
            slots, lambda slot, i: ~F.get(slots, i + 1).eqNullSafe(slot + 1)
        )
        return F.zip_with(
            starts,
            ends,
            lambda a, b: F.struct(a.alias("start_slot"), b.alias("end_slot")),
        )

    slots_above = F.transform(
        vector, lambda value, slot: F.when(value > threshold, slot)
    )
    return evaluate_once(
        F.filter(slots_above, lambda slot: slot.isNotNull()), find_runs
    )
