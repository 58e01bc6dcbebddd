"""Compact flow summaries: distinct source counts, quantiles, heavy hitters and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.functions.clock import utc_date
from flowsurge.operators.flows import with_source_ip
from flowsurge.operators.joins import prefilter
from flowsurge.session import materialise

# HyperLogLog with 2**14 registers: about 8 KB per sketch and a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
COUNTERS_PER_DAY = 1 << 16


def approx_distinct_sources(flows: DataFrame) -> DataFrame:
    """Return the exact ``flow_count`` and estimated distinct ``sources`` per day and network."""
    sketches = _sketch_sources(flows.withColumnRenamed("src_asn", "asn"), "asn")
    return sketches.withColumn("sources", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def daily_source_sketches(flows: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of distinct sources per exporter and day."""
    renamed = flows.withColumnRenamed("exporter_ipv4_address", "exporter")
    with_exporter = renamed.dropna(subset="exporter")
    return _sketch_sources(with_exporter, "exporter").select(
        "exporter", "bf_date", "sketch"
    )


def sliding_source_counts(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each exporter's distinct sources per day and over a trailing window of ``days``."""
    window = (
        Window.partitionBy("exporter")
        .orderBy(F.unix_date("bf_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "exporter",
        "bf_date",
        F.count("*").over(window).alias("days_seen"),
        F.hll_sketch_estimate("sketch").alias("day_sources"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "week_sources"
        ),
    )


def approx_rate_quantiles(
    rates: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each day's non-null five-minute rates."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        rates.dropna(subset="gbps")
        .groupBy("bf_date")
        .agg(
            F.count("*").alias("rate_count"),
            F.percentile_approx("gbps", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
        )
        .select(
            "bf_date",
            "percentile",
            "rate_count",
            F.get("quantiles", "index").alias("gbps"),
        )
    )


def find_heavy_hitters(flows: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Find the IPs that sent at least ``1 / share_denominator`` of a day's bytes.

    The first pass hashes IPs into a fixed number of byte counters. A heavy hitter's counter always
    reaches the threshold, so the second pass only aggregates the IPs in those few counters. No
    single task handles all IPs, and ``estimated_bytes`` is exact despite its name.
    """
    counter = F.pmod(F.xxhash64("ip"), COUNTERS_PER_DAY).alias("counter")
    valid_flows = with_source_ip(
        flows.dropna(subset="first_switched").filter(F.col("in_bytes") > 0)
    )
    flow_bytes = valid_flows.select(
        utc_date("first_switched").alias("bf_date"), counter, "ip", "in_bytes"
    )
    meets_threshold = F.col("bytes") >= F.col("day_bytes") / share_denominator
    heavy_counters = materialise(
        flow_bytes.groupBy("bf_date", "counter")
        .agg(F.sum("in_bytes").alias("bytes"))
        .withColumn("day_bytes", F.sum("bytes").over(Window.partitionBy("bf_date")))
        .filter(meets_threshold)
        .drop("bytes")
    )
    counter_key = F.xxhash64("bf_date", "counter")
    return (
        prefilter(flow_bytes, counter_key, heavy_counters.select(counter_key))
        .groupBy("bf_date", "counter", "ip")
        .agg(F.sum("in_bytes").alias("bytes"))
        .join(heavy_counters, ["bf_date", "counter"])
        .filter(meets_threshold)
        .select("bf_date", "ip", F.col("bytes").alias("estimated_bytes"), "day_bytes")
    )


def sample_flows_by_size(
    flows: DataFrame, threshold: int = 1_000_000, seed: int = 0
) -> DataFrame:
    """Sample each flow with probability ``min(1, in_bytes / threshold)`` and add its ``weight``.

    Sums of ``in_bytes * weight`` are unbiased estimates of the true totals. Sampling uses a row
    hash, so it is deterministic and needs no shuffle. Duplicate rows are kept or dropped together.
    """
    size = F.col("in_bytes")
    row_hash = F.pmod(F.xxhash64(F.lit(seed), *schemas.FLOWS.names), threshold)
    return flows.filter(row_hash < size).withColumn(
        "weight", F.greatest(threshold / size, F.lit(1.0))
    )


def _sketch_sources(flows: DataFrame, key: str) -> DataFrame:
    return (
        with_source_ip(flows.dropna(subset="first_switched"))
        .select(
            utc_date("first_switched").alias("bf_date"),
            key,
            F.xxhash64("ip").alias("source"),
        )
        .groupBy("bf_date", key)
        .agg(
            F.count("*").alias("flow_count"),
            F.hll_sketch_agg("source", SKETCH_BITS).alias("sketch"),
        )
    )
