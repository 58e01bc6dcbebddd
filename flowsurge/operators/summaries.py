"""Aggregations over the excess traffic report. Each scans the report once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.clock import utc_date
from flowsurge.functions.kickoffs import match_buckets, minutes_from_kickoff
from flowsurge.functions.volumes import null_to_zero
from flowsurge.settings import DEFAULT_WINDOW, MatchWindow

WEEK_KEY = ["season", "game_week"]
# Rank volumes at this precision so that floating-point summation order cannot affect ties.
RANK_DECIMALS = 6


def excess_totals(report: DataFrame) -> DataFrame:
    """Return totals per kick-off, with game week and season subtotals labelled by ``level``."""
    kickoff_key = [*WEEK_KEY, "ko_timestamp"]
    level = (
        F.when(F.grouping("game_week") == 1, "season")
        .when(F.grouping("ko_timestamp") == 1, "game_week")
        .otherwise("kickoff")
    )
    metric_cols = ["kickoffs", "addresses", "gigabits", "piracy_gigabits"]
    return (
        _aggregate_by_listing(report, *WEEK_KEY)
        .groupingSets([kickoff_key, WEEK_KEY, ["season"]], *kickoff_key)
        .agg(
            level.alias("level"),
            _count_distinct_kickoffs(),
            _count_distinct_ips(),
            *_sums("gigabits", "piracy_gigabits"),
        )
        .select("level", *kickoff_key, *metric_cols)
        .withColumn("excess_share", F.try_divide("piracy_gigabits", "gigabits"))
    )


def excess_by_network(report: DataFrame) -> DataFrame:
    """Rank each game week's networks by excess traffic and add their ``share`` of its total."""
    # The windows process one row per network, and there are only about 100,000 networks worldwide.
    by_week = Window.partitionBy(*WEEK_KEY)
    by_excess = by_week.orderBy(_rounded_excess().desc(), F.asc_nulls_last("asn"))
    return (
        _aggregate_by_listing(report, *WEEK_KEY, "asn", "as_name")
        .groupBy(*WEEK_KEY, "asn")
        .agg(
            F.max("as_name").alias("as_name"),
            _count_distinct_ips(),
            *_sums("piracy_gigabits"),
        )
        .withColumn(
            "share",
            F.try_divide("piracy_gigabits", F.sum("piracy_gigabits").over(by_week)),
        )
        .withColumn("rank", F.row_number().over(by_excess).cast("long"))
    )


def excess_by_vpn_service(report: DataFrame) -> DataFrame:
    """Return traffic and ``share`` of season excess per season, VPN service and analysis code."""
    service_key = ["season", "vpn", "vpn_name", "analyse"]
    season_excess = F.sum("piracy_gigabits").over(Window.partitionBy("season"))
    return (
        _aggregate_by_listing(report, *service_key)
        .groupBy(*service_key)
        .agg(
            _count_distinct_ips(),
            _count_distinct_kickoffs(),
            *_sums("gigabits", "piracy_gigabits"),
        )
        .withColumn("share", F.try_divide("piracy_gigabits", season_excess))
    )


def top_offenders(report: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` IPs by excess traffic in each game week."""
    # Spark applies the row_number limit in each task before shuffling by week.
    by_excess = Window.partitionBy(*WEEK_KEY).orderBy(_rounded_excess().desc(), "ip")
    metric_cols = ["piracy_gigabits", "peak_piracy_gbps", "kickoffs"]
    return (
        _aggregate_by_listing(report, *WEEK_KEY)
        .groupBy(*WEEK_KEY, "ip")
        .agg(
            *_sums("piracy_gigabits"),
            F.max("peak_piracy_gbps").alias("peak_piracy_gbps"),
            F.count("*").alias("kickoffs"),
        )
        .filter(_rounded_excess() != 0)
        .withColumn("rank", F.row_number().over(by_excess))
        .filter(F.col("rank") <= count)
        .select(*WEEK_KEY, F.col("rank").cast("long"), "ip", *metric_cols)
    )


def match_curves(report: DataFrame, window: MatchWindow = DEFAULT_WINDOW) -> DataFrame:
    """Return total and excess bandwidth per reported match and time bucket, zero-filling gaps."""
    totals = F.struct(
        F.count("*").alias("addresses"),
        *_sums("gbps", "piracy_gbps", "piracy_gigabits"),
    )
    bucket = F.try_element_at("curve", F.col("timestamp"))
    by_time = Window.partitionBy("ko_timestamp").orderBy("timestamp")
    return (
        report.groupBy("ko_timestamp", "timestamp")
        .agg(totals.alias("totals"))
        .groupBy("ko_timestamp")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("timestamp", "totals"))).alias(
                "curve"
            )
        )
        .withColumn(
            "timestamp", F.explode(match_buckets(F.col("ko_timestamp"), window))
        )
        .select(
            "ko_timestamp",
            "timestamp",
            minutes_from_kickoff("timestamp", "ko_timestamp")
            .cast("int")
            .alias("minute"),
            *[
                null_to_zero(bucket[name]).alias(name)
                for name in ("addresses", "gbps", "piracy_gbps")
            ],
            F.sum(null_to_zero(bucket["piracy_gigabits"]))
            .over(by_time)
            .alias("running_piracy_gigabits"),
        )
    )


def overlap_free_excess(report: DataFrame) -> DataFrame:
    """Return daily excess both as reported and deduplicated across overlapping matches."""
    return (
        report.groupBy("ip", "timestamp")
        .agg(
            F.count("*").alias("kickoffs"),
            F.sum("piracy_gigabits").alias("reported_gigabits"),
            F.max("piracy_gigabits").alias("net_gigabits"),
        )
        .groupBy(utc_date("timestamp").alias("bf_date"))
        .agg(
            _count_distinct_ips(),
            F.count_if(F.col("kickoffs") > 1).alias("shared_buckets"),
            *_sums("reported_gigabits", "net_gigabits"),
        )
    )


def _aggregate_by_listing(report: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate each listing's time buckets into one row so distinct counts shuffle less."""
    return report.groupBy("ko_timestamp", "ip", *group_cols).agg(
        *_sums("gigabits", "piracy_gigabits"),
        F.max("piracy_gbps").alias("peak_piracy_gbps"),
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _count_distinct_ips() -> Column:
    return F.count_distinct("ip").alias("addresses")


def _count_distinct_kickoffs() -> Column:
    return F.count_distinct("ko_timestamp").alias("kickoffs")


def _rounded_excess() -> Column:
    return F.round("piracy_gigabits", RANK_DECIMALS)
