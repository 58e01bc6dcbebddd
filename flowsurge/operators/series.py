"""Aggregate five-minute rates into one vector per IP address and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.clock import time_string_to_slot, slot_to_time_string
from flowsurge.functions.vectors import minmax_normalise, to_dense_vector, zeros
from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.rollup import heavy_hitters
from flowsurge.settings import BUCKET_SECONDS, DEFAULT_RULE, SLOTS_PER_DAY, SurgeRule

IP_DAY_KEY = ["bf_date", "ip"]
# Compare rates at this precision so that floating-point summation order cannot affect ties.
RATE_DECIMALS = 9


def ip_series(traffic: DataFrame) -> DataFrame:
    """Sum ``gbps`` across networks per date, IP and ``slot``, treating null rates as 0."""
    return (
        traffic.withColumn("slot", time_string_to_slot("bf_time"))
        .dropna(subset=["bf_date", "bf_time", "ip"])
        .groupBy(*IP_DAY_KEY, "slot")
        .agg(null_to_zero(F.sum("gbps")).alias("gbps"))
    )


def densify(series: DataFrame) -> DataFrame:
    """Return a zero-filled ``gbps`` vector, its peak and the observed ``slots`` per date and IP."""
    points = F.collect_list(F.struct("slot", F.col("gbps").alias("value")))
    gbps = to_dense_vector(F.col("points")).alias("gbps")
    slots = F.col("points.slot").alias("slots")
    return (
        series.groupBy("ip", "bf_date")
        .agg(points.alias("points"), F.max("gbps").alias("peak_gbps"))
        .select(*IP_DAY_KEY, gbps, "peak_gbps", slots)
    )


def high_volume_vectors(
    traffic: DataFrame, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Return the daily vectors of all high-volume IPs."""
    return densify(ip_series(_partition_high_volume_rates(traffic, rule)))


def top_talkers(traffic: DataFrame, rule: SurgeRule = DEFAULT_RULE) -> DataFrame:
    """Return the daily vectors of high-volume IPs whose peak exceeds the detector's minimum."""
    return high_volume_vectors(traffic, rule).filter(
        F.col("peak_gbps") > rule.min_peak_gbps
    )


def day_vectors(traffic: DataFrame, rule: SurgeRule = DEFAULT_RULE) -> DataFrame:
    """Return the daily ``gbps`` and ``normalised`` vectors of each top talker."""
    normalised = minmax_normalise(F.col("gbps")).alias("normalised")
    return top_talkers(traffic, rule).select(*IP_DAY_KEY, "gbps", normalised)


def describe_top_talkers(
    traffic: DataFrame, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Return each top talker's peak rate, peak time, active slots, volume and network count."""
    gbps, peak = F.col("gbps"), F.col("peak_gbps")
    peak_time = F.when(gbps >= peak - 10.0**-RATE_DECIMALS, F.col("bf_time"))
    network_count = F.size(F.array_distinct(F.flatten(F.collect_set("asns"))))
    return (
        _partition_high_volume_rates(traffic, rule)
        .groupBy(*IP_DAY_KEY, "bf_time")
        .agg(
            null_to_zero(F.sum(gbps)).alias("gbps"), F.collect_set("asn").alias("asns")
        )
        .withColumn("peak_gbps", F.max(gbps).over(Window.partitionBy(*IP_DAY_KEY)))
        .filter(peak > rule.min_peak_gbps)
        .groupBy(*IP_DAY_KEY, peak)
        .agg(
            F.min(peak_time).alias("peak_time"),
            F.count_if(gbps > 0).alias("active_slots"),
            (F.sum(gbps) * BUCKET_SECONDS).alias("gigabits"),
            network_count.cast("long").alias("networks"),
        )
    )


def traffic_matrix(
    vectors: DataFrame, ips: Sequence[str] | None = None, busiest: int = 10
) -> DataFrame:
    """Pivot to a time-by-IP matrix with 288 rows per date and columns ``gbps_1``, ``gbps_2``, etc.

    The columns correspond to ``ips`` if given, otherwise to each date's top ``busiest`` IPs by peak
    rate, and are listed in the ``ips`` column. An IP without traffic has rate 0, and a column
    without an IP is null.
    """
    num_columns = busiest if ips is None else len(ips)
    if num_columns < 1:
        raise ValueError("The matrix needs at least one address")
    columns = (
        _busiest_columns(vectors, busiest)
        if ips is None
        else _chosen_columns(vectors, ips)
    )
    sorted_columns = F.sort_array(F.collect_list(F.struct("place", "ip", "gbps")))
    rate_cols = [
        F.get(F.get("columns", index)["gbps"], F.col("slot")).alias(f"gbps_{index + 1}")
        for index in range(num_columns)
    ]
    return (
        columns.groupBy("bf_date")
        .agg(sorted_columns.alias("columns"))
        .withColumn("ips", F.array_join("columns.ip", ","))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))))
        .select(
            "bf_date",
            slot_to_time_string(F.col("slot")).alias("bf_time"),
            "ips",
            *rate_cols,
        )
    )


def _partition_high_volume_rates(traffic: DataFrame, rule: SurgeRule) -> DataFrame:
    """Repartition high-volume rates so that slot and daily aggregations need no further shuffle.

    The input has one rate per slot and network, so aggregating before the shuffle would save little.
    """
    rates = heavy_hitters(traffic, rule.min_gbps_day)
    return rates.dropna(subset=[*IP_DAY_KEY, "bf_time"]).repartition(*IP_DAY_KEY)


def _busiest_columns(vectors: DataFrame, top_n: int) -> DataFrame:
    # Spark applies the row_number limit in each task before shuffling by date.
    peak = F.round("peak_gbps", RATE_DECIMALS)
    by_peak = Window.partitionBy("bf_date").orderBy(peak.desc(), "ip")
    return vectors.withColumn("place", F.row_number().over(by_peak)).filter(
        F.col("place") <= top_n
    )


def _chosen_columns(vectors: DataFrame, ips: Sequence[str]) -> DataFrame:
    return (
        vectors.select("bf_date")
        .distinct()
        .select("bf_date", F.posexplode(F.lit(list(ips))).alias("place", "ip"))
        .join(vectors.filter(F.col("ip").isin(list(ips))), IP_DAY_KEY, "left")
        .withColumn("gbps", F.coalesce("gbps", zeros(F.lit(SLOTS_PER_DAY))))
    )
