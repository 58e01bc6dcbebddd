"""Unsupervised clustering and anomaly scoring of daily traffic profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.vectors import (
    dot,
    evaluate_once,
    slice_vector,
    squared_distance,
    vector_sum,
)
from flowsurge.operators.series import IP_DAY_KEY, RATE_DECIMALS
from flowsurge.session import materialise
from flowsurge.settings import SLOTS_PER_DAY

HOURS = 24
SLOTS_PER_HOUR = SLOTS_PER_DAY // HOURS


def hourly_profiles(vectors: DataFrame) -> DataFrame:
    """Downsample each ``normalised`` day vector to a ``profile`` of 24 hourly means."""

    def hourly_means(vector: Column) -> Column:
        starts = F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1), F.lit(SLOTS_PER_HOUR))
        return F.transform(
            starts,
            lambda start: vector_sum(
                slice_vector(vector, start, start + SLOTS_PER_HOUR)
            )
            / SLOTS_PER_HOUR,
        )

    return vectors.select(
        *IP_DAY_KEY, evaluate_once(F.col("normalised"), hourly_means).alias("profile")
    )


def day_shape_clusters(
    vectors: DataFrame, num_clusters: int = 8, seed: int = 7
) -> DataFrame:
    """Return each daily profile's k-means ``cluster`` and its ``distance`` to the centroid."""
    profiles = materialise(hourly_profiles(vectors))
    # Spark's k-means fails with fewer than two distinct points.
    min_profile, max_profile = profiles.agg(F.min("profile"), F.max("profile")).first()
    if min_profile == max_profile:
        return profiles.select(
            *IP_DAY_KEY, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
    )
    points = profiles.withColumn("features", array_to_vector("profile"))
    assignments = k_means.fit(points).transform(points)
    # Recompute the centroids: if fitting stops before convergence, the model's centres differ
    # slightly from the cluster means.
    centroids = assignments.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    distance = F.sqrt(squared_distance(F.col("profile"), F.col("centre")))
    # Broadcast the centroids, as there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        *IP_DAY_KEY, "cluster", distance.alias("distance")
    )


def unusual_day_scores(vectors: DataFrame, num_components: int = 3) -> DataFrame:
    """Compute PCA-based anomaly scores for each daily profile.

    ``deviation`` is the squared distance to the mean profile, and ``residual`` is the squared
    reconstruction error after projecting onto the leading principal components.
    """
    profiles = materialise(hourly_profiles(vectors))
    hourly_means = [F.avg(F.col("profile")[hour]) for hour in range(HOURS)]
    profile_count, mean_profile = profiles.agg(
        F.count("*"), F.array(*hourly_means)
    ).first()
    centred = F.zip_with(
        "profile", F.lit(mean_profile).cast("array<double>"), lambda a, b: a - b
    )
    scored = profiles.withColumn("centred", centred).withColumn(
        "deviation", dot(F.col("centred"), F.col("centred"))
    )
    # With at most num_components + 1 profiles, the components explain all of the deviation.
    explained = F.col("deviation")
    if profile_count > num_components + 1:
        scored = scored.withColumn("features", array_to_vector("centred"))
        pca = PCA(k=num_components, inputCol="features", outputCol="scores")
        scored = pca.fit(scored).transform(scored)
        explained = evaluate_once(
            vector_to_array("scores"), lambda scores: dot(scores, scores)
        )
    residual = F.greatest(F.col("deviation") - explained, F.lit(0.0))
    return scored.select(
        *IP_DAY_KEY,
        F.round("deviation", RATE_DECIMALS).alias("deviation"),
        F.round(residual, RATE_DECIMALS).alias("residual"),
    )
