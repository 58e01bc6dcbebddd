"""Per-ASN bandwidth statistics: peak rates and normal traffic levels."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import utc_date
from flowsurge.functions.vectors import vector_sum, zeros
from flowsurge.functions.volumes import gigabits_to_gbps, null_to_zero
from flowsurge.operators.flows import Lookups, bucket_volumes
from flowsurge.operators.series import RATE_DECIMALS
from flowsurge.settings import SLOTS_PER_DAY

# Rank used in carriers' 95th-percentile billing: the 274th smallest of a day's 288 rates.
P95_RANK = 274
# Tolerance added to the clipping threshold so that rounding errors cannot clip a constant series.
CLIP_MARGIN = 1e-9


def network_peak_rates(flows: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute each ASN's daily mean, 95th-percentile and peak rate. Empty buckets count as 0."""
    observed_rates = F.col("observed")
    sorted_rates = F.sort_array(
        F.concat(observed_rates, zeros(SLOTS_PER_DAY - F.size(observed_rates)))
    )
    return (
        bucket_volumes(flows, lookups, F.col("src_asn").alias("asn"))
        .groupBy(utc_date("timestamp").alias("bf_date"), "asn")
        .agg(F.collect_list(gigabits_to_gbps(F.col("gigabits"))).alias("observed"))
        .withColumn("rates", sorted_rates)
        .select(
            "bf_date",
            "asn",
            F.size(observed_rates).cast("long").alias("active_buckets"),
            (vector_sum(F.col("rates")) / SLOTS_PER_DAY).alias("mean_gbps"),
            F.element_at("rates", P95_RANK).alias("p95_gbps"),
            F.element_at("rates", -1).alias("peak_gbps"),
        )
    )


def network_normal_levels(traffic: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each ASN's mean rate and standard deviation after iterative sigma clipping.

    Buckets more than ``num_stddevs`` standard deviations above the mean of the remaining buckets
    are dropped until no outliers remain. Pre-aggregation limits an ASN to 288 values per day
    regardless of its traffic, so the loop runs in one task and avoids a shuffle per iteration.
    """

    def sigma_clip(key: tuple, buckets: pd.DataFrame) -> pd.DataFrame:
        inliers = np.sort(buckets["gbps"].to_numpy())
        while inliers[-1] > (
            threshold := inliers.mean() + num_stddevs * inliers.std() + CLIP_MARGIN
        ):
            inliers = inliers[: np.searchsorted(inliers, threshold, side="right")]
        stats = (
            *key,
            len(buckets),
            len(buckets) - len(inliers),
            inliers.mean(),
            inliers.std(),
        )
        return pd.DataFrame([stats])

    output_schema = (
        "asn long, buckets long, discarded long, normal_gbps double, spread_gbps double"
    )
    return (
        traffic.groupBy("asn", "bf_date", "bf_time")
        .agg(null_to_zero(F.sum("gbps")).alias("gbps"))
        .select("asn", "gbps")
        .groupBy("asn")
        .applyInPandas(sigma_clip, output_schema)
        .withColumn("spread_gbps", F.round("spread_gbps", RATE_DECIMALS))
    )
