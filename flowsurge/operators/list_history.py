"""Recurrence, churn and activity metrics for listed IPs across kick-offs.

``listed`` holds distinct ``ko_timestamp`` and ``ip`` pairs. ``kickoffs`` holds every kick-off that
has a list, because an empty list still ends a streak. Windows partitioned by IP contain at most one
row per kick-off.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.clock import period_number, utc_date
from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.match_traffic import LISTING_KEY, prefilter_listed_flows
from flowsurge.schemas import LONG, TIMESTAMP, schema
from flowsurge.session import create_control_df, collect_distinct_values
from flowsurge.settings import DEFAULT_WINDOW, MatchWindow

KICKOFF_SEQUENCE = schema(place=LONG, ko_timestamp=TIMESTAMP, previous_ko=TIMESTAMP)


def kickoff_sequence(kickoffs: DataFrame) -> DataFrame:
    """Return each kick-off with its chronological index (``place``) and ``previous_ko``."""
    timestamps = collect_distinct_values(kickoffs, F.unix_micros("ko_timestamp"))
    rows = zip(range(len(timestamps)), timestamps, [None, *timestamps], strict=False)
    return create_control_df(kickoffs.sparkSession, rows, KICKOFF_SEQUENCE)


def repeat_offenders(listed: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Return each IP's listing counts, first and last kick-off, and longest listing streak."""
    # Gaps and islands: index minus row number is constant until a kick-off is skipped.
    streak_id = F.col("place") - F.row_number().over(
        Window.partitionBy("ip").orderBy("place")
    )
    return (
        listed.select(*LISTING_KEY)
        .join(kickoff_sequence(kickoffs), "ko_timestamp")
        .withColumn("streak", streak_id)
        .withColumn(
            "streak_length", F.count("*").over(Window.partitionBy("ip", "streak"))
        )
        .groupBy("ip")
        .agg(
            F.count("*").alias("kickoffs"),
            F.count_distinct(utc_date("ko_timestamp")).alias("match_days"),
            F.min("ko_timestamp").alias("first_ko"),
            F.max("ko_timestamp").alias("last_ko"),
            F.max("streak_length").alias("longest_streak"),
        )
        .withColumn("is_repeat", F.col("match_days") > 1)
    )


def list_churn(listed: DataFrame, kickoffs: DataFrame) -> DataFrame:
    """Count the retained, new, returning and dropped IPs for each kick-off."""
    sequence = kickoff_sequence(kickoffs)
    gap = F.col("place") - F.lag("place").over(
        Window.partitionBy("ip").orderBy("place")
    )
    counts = (
        listed.select(*LISTING_KEY)
        .join(sequence, "ko_timestamp")
        .withColumn("gap", gap)
        .groupBy("ko_timestamp")
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("gap") == 1).alias("kept"),
            F.count_if(F.col("gap").isNull()).alias("first_time"),
            F.count_if(F.col("gap") > 1).alias("returned"),
        )
    )
    previous_counts = listed.groupBy(F.col("ko_timestamp").alias("previous_ko")).agg(
        F.count("*").alias("listed_before")
    )
    return (
        sequence.join(counts, "ko_timestamp", "left")
        .join(previous_counts, "previous_ko", "left")
        .fillna(0)
        .withColumn("dropped", F.col("listed_before") - F.col("kept"))
        .select("ko_timestamp", "previous_ko", *counts.columns[1:], "dropped")
    )


def activity_after_listing(
    flows: DataFrame,
    listed: DataFrame,
    kickoffs: DataFrame,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Sum each IP's bytes before and after the end of the first match it was listed for.

    ``later_matches`` counts the kick-offs at or after that cutoff during whose match the IP was
    active. Flows are aggregated per minute, then joined to a lookup of matches in progress.
    """
    first_listings = listed.groupBy("ip").agg(F.min("ko_timestamp").alias("first_ko"))
    cutoff = period_number("first_ko", 60) + window.match_end
    minute_totals = (
        prefilter_listed_flows(flows.dropna(subset="first_switched"), listed)
        .groupBy("ip", period_number("first_switched", 60).alias("minute"))
        .agg(
            F.sum("in_bytes").alias("bytes"), F.max("first_switched").alias("last_seen")
        )
    )
    start = F.col("start")
    matches_by_minute = (
        kickoffs.select(period_number("ko_timestamp", 60).alias("start"))
        .withColumn(
            "minute", F.explode(F.sequence(start, start + window.match_end - 1))
        )
        .groupBy("minute")
        .agg(F.sort_array(F.collect_set(start)).alias("starts"))
    )
    before_cutoff = F.col("minute") < cutoff
    match_starts = F.array_distinct(F.flatten(F.collect_set("starts")))
    later_matches = F.filter("matches", lambda kickoff: kickoff >= cutoff)
    return (
        first_listings.join(
            minute_totals.join(matches_by_minute, "minute", "left"), "ip", "left"
        )
        .groupBy("ip", "first_ko")
        .agg(
            null_to_zero(F.sum(F.when(before_cutoff, F.col("bytes")))).alias(
                "bytes_before"
            ),
            null_to_zero(F.sum(F.when(~before_cutoff, F.col("bytes")))).alias(
                "bytes_after"
            ),
            F.max("last_seen").alias("last_seen"),
            match_starts.alias("matches"),
        )
        .withColumn("later_matches", F.size(later_matches).cast("long"))
        .drop("matches")
    )
