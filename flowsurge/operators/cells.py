"""A distributed vector index per date: a k-means tree over downsampled vectors (sketches).

Each date starts as one root cell. At each level, oversized cells are split with k-means and their
members are assigned to the nearest centroid. Queries traverse the tree by beam search, keeping their
nearest cells. Centroids are fitted independently per cell and never collected to the driver.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.vectors import vector_sum
from flowsurge.operators.series import IP_DAY_KEY, RATE_DECIMALS
from flowsurge.operators.tiles import compare_in_tiles, make_knn_comparator
from flowsurge.session import materialise

CELL_KEYS = ["bf_date", "cell"]
# Maximum length of a sketch, which downsamples a vector by summing adjacent slots.
SKETCH_LENGTH = 48
# Per cell split: maximum child cells, number of k-means iterations, and maximum sample size.
FANOUT, PASSES, DRAW = 64, 8, 2_048


def partition_into_cells(
    members: DataFrame, queries: DataFrame, visits: int, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Index ``members`` and route ``queries``; both have ``bf_date``, ``ip`` and ``vector``.

    A leaf cell has at most ``cell_size`` members, unless their sketches are indistinguishable.

    Returns:
        Each member with its ``cell``, and each query once for each of its ``visits`` nearest cells.
    """
    root_cols = [
        *IP_DAY_KEY,
        F.lit("").alias("cell"),
        F.lit(0.0).alias("distance"),
        _sketch_vector(),
    ]
    members = materialise(members.select(*root_cols))
    queries = queries.select(*root_cols)
    by_distance = Window.partitionBy(*IP_DAY_KEY).orderBy(
        F.round("distance", RATE_DECIMALS), "cell"
    )
    leaf_members = members.limit(0)
    while not (centroids := materialise(_select_centres(members, cell_size))).isEmpty():
        leaf_members = leaf_members.unionByName(
            members.join(centroids, CELL_KEYS, "left_anti")
        )
        members = materialise(_assign_to_child_cells(members, centroids, 1))
        queries = materialise(
            queries.join(centroids, CELL_KEYS, "left_anti")
            .unionByName(
                _assign_to_child_cells(
                    queries,
                    centroids.join(_non_empty_cell_ids(members), IP_DAY_KEY),
                    visits,
                )
            )
            .withColumn("place", F.row_number().over(by_distance))
            .where(F.col("place") <= visits)
            .drop("place")
        )
    return leaf_members.unionByName(members).select(
        *IP_DAY_KEY, "cell"
    ), queries.select(*IP_DAY_KEY, "cell")


def _sketch_vector() -> Column:
    width = F.ceil(F.size("vector") / SKETCH_LENGTH).cast("int")
    starts = F.sequence(F.lit(1), F.size("vector"), width)
    sums = F.transform(
        starts, lambda start: vector_sum(F.slice("vector", start, width))
    )
    return sums.alias("vector")


def _select_centres(members: DataFrame, cell_size: int) -> DataFrame:
    """Fit k-means centroids to split each oversized ``cell``. ``ip`` holds the child cell ID."""

    def fit_centroids(sample: pd.DataFrame) -> pd.DataFrame:
        day, cell, member_count = sample.iloc[0][[*CELL_KEYS, "count"]]
        points = np.stack(sample.sort_values("place")["vector"])
        unique_indices = np.sort(np.unique(points, axis=0, return_index=True)[1])
        centroids = points[
            unique_indices[: min(FANOUT, 2 * member_count // cell_size + 1)]
        ]
        for _ in range(PASSES):
            labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
                axis=1
            )
            centroids = np.stack(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        rows = [
            (day, cell, f"{cell}/{index}", centroid)
            for index, centroid in enumerate(centroids)
        ]
        return pd.DataFrame(
            rows if len(rows) > 1 else [], columns=[*CELL_KEYS, "ip", "vector"]
        )

    oversized_cells = (
        members.groupBy(*CELL_KEYS).count().where(F.col("count") > cell_size)
    )
    # Sample one member per hash bucket with an aggregation, so no task has to load a whole cell.
    sample_hash = F.xxhash64("ip", "cell")
    return (
        members.join(oversized_cells, CELL_KEYS)
        .groupBy(*CELL_KEYS, "count", F.pmod(sample_hash, DRAW).alias("place"))
        .agg(F.min_by("vector", sample_hash).alias("vector"))
        .groupBy(*CELL_KEYS)
        .applyInPandas(
            fit_centroids, "bf_date date, cell string, ip string, vector array<double>"
        )
    )


def _non_empty_cell_ids(members: DataFrame) -> DataFrame:
    """Return the non-empty cells, with ``cell`` renamed to ``ip`` for joining to the centroids."""
    return members.select(*CELL_KEYS).distinct().toDF(*IP_DAY_KEY)


def _assign_to_child_cells(
    points: DataFrame, centroids: DataFrame, k: int
) -> DataFrame:
    """Assign each point in a split cell to its ``k`` nearest child cells, one row per assignment."""
    neighbours = compare_in_tiles(points, centroids, CELL_KEYS, make_knn_comparator(k))
    assignments = neighbours.select("bf_date", "left_ip", "right_ip", "measure")
    sketches = points.select(*IP_DAY_KEY, "vector").dropDuplicates(IP_DAY_KEY)
    return assignments.toDF(*IP_DAY_KEY, "cell", "distance").join(sketches, IP_DAY_KEY)
