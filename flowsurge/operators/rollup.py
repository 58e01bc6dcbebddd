"""Daily rollup: aggregate sampled flows into five-minute rates per ASN and source IP."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowsurge.functions.clock import bucket_date_time, floor_to_bucket, slot_start
from flowsurge.functions.volumes import sampled_gbps, summed_bytes
from flowsurge.operators.flows import (
    Lookups,
    filter_ipv4_sources,
    filter_flagged_routers,
    filter_flows_by_day,
    join_scale,
    filter_suspect_asns,
)
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.settings import MIN_GBPS_DAY

SOURCE_DAY_KEY = ["bf_date", "asn", "ip"]


def filter_eligible_flows(
    flows: DataFrame, lookups: Lookups, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Filter to the flows eligible for the rollup and add ``ip``, ``asn`` and ``bucket_start``."""
    return (
        filter_flows_by_day(flows, days)
        .transform(filter_ipv4_sources)
        .transform(filter_suspect_asns, lookups.suspect_asn)
        .transform(filter_flagged_routers, lookups.routers)
        .withColumns(
            {"asn": F.col("src_asn"), "bucket_start": floor_to_bucket("first_switched")}
        )
    )


def bucket_gbps(eligible_flows: DataFrame, bucket_scale: DataFrame) -> DataFrame:
    """Aggregate batch or streaming flows into ``gbps`` per ``bucket_start``, ``asn`` and ``ip``."""
    gbps = sampled_gbps(F.col("in_bytes"), F.col("scale"))
    return (
        eligible_flows.groupBy("bucket_start", "asn", "ip")
        .agg(summed_bytes())
        .transform(join_scale, bucket_scale)
        .select("bucket_start", "asn", "ip", gbps.alias("gbps"))
    )


def source_rates(
    flows: DataFrame, lookups: Lookups, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Compute rates by ``bf_date`` and ``bf_time`` for all eligible sources, of any volume."""
    rates = bucket_gbps(
        filter_eligible_flows(flows, lookups, days), lookups.bucket_scale
    )
    return rates.select(*bucket_date_time("bucket_start"), "asn", "ip", "gbps")


def attach_day_total(rates: DataFrame) -> DataFrame:
    """Add ``gbps_day``, the sum of each source's rates for the day.

    Rates are summed in time order, so the floating-point total is deterministic. The data is
    repartitioned by date and IP so that the downstream detector needs no further shuffle.
    """
    ordered_window = _source_day_window().orderBy("bf_time")
    full_day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rates.repartition("bf_date", "ip").withColumn(
        "gbps_day", F.sum("gbps").over(full_day_window)
    )


def heavy_hitters(traffic: DataFrame, min_gbps_day: float = MIN_GBPS_DAY) -> DataFrame:
    """Filter to sources (ASN and IP pairs) whose daily total exceeds ``min_gbps_day``."""
    return traffic.filter(F.col("gbps_day") > min_gbps_day)


def daily_ip_traffic(
    flows: DataFrame,
    lookups: Lookups,
    days: DayRange = ALL_DAYS,
    min_gbps_day: float = MIN_GBPS_DAY,
) -> DataFrame:
    """Return the five-minute rates of every high-volume source on the given days."""
    return heavy_hitters(
        attach_day_total(source_rates(flows, lookups, days)), min_gbps_day
    )


def order_traffic(traffic: DataFrame, date_col: str = "bf_date") -> DataFrame:
    """Sort rates by date, IP (lexicographically), time and ASN."""
    return traffic.orderBy(date_col, "ip", "bf_time", "asn")


def aggregate_daily_totals(
    rates: DataFrame, min_gbps_day: float = MIN_GBPS_DAY
) -> DataFrame:
    """Compute the bucket count, total, peak rate and ``heavy`` flag per source and day."""
    return (
        rates.groupBy(*SOURCE_DAY_KEY)
        .agg(
            F.count("*").alias("buckets"),
            F.sum("gbps").alias("gbps_day"),
            F.max("gbps").alias("peak_gbps"),
        )
        .withColumn("heavy", F.coalesce(F.col("gbps_day") > min_gbps_day, F.lit(False)))
    )


def find_threshold_crossings(
    vectors: DataFrame, min_gbps_day: float = MIN_GBPS_DAY
) -> DataFrame:
    """Find where the running total of each daily ``gbps`` vector first exceeds ``min_gbps_day``.

    ``crossed_at`` is the start of that bucket, or null if the threshold is never exceeded.
    ``gbps_so_far`` is the running total at that point, or the full-day total if there is none.
    """

    def accumulate(acc: Column, rate: Column) -> Column:
        next_acc = F.struct(
            (acc.slot + 1).alias("slot"), (acc.total + rate).alias("total")
        )
        return F.when(acc.total > min_gbps_day, acc).otherwise(next_acc)

    initial = F.struct(F.lit(-1).alias("slot"), F.lit(0.0).alias("total"))
    crossed_at = F.when(
        F.col("total") > min_gbps_day, slot_start("bf_date", F.col("slot"))
    )
    return vectors.select(
        *SOURCE_DAY_KEY, F.inline(F.array(F.aggregate("gbps", initial, accumulate)))
    ).select(
        *SOURCE_DAY_KEY,
        crossed_at.alias("crossed_at"),
        F.col("total").alias("gbps_so_far")
    )


def _source_day_window() -> WindowSpec:
    """Return a window partitioned by source and day. Each partition has at most 288 rows."""
    return Window.partitionBy("ip", "bf_date", "asn")
