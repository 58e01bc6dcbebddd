"""Find IP addresses with similar daily traffic patterns."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.addresses import is_dotted, subnet_of
from flowsurge.operators.cells import partition_into_cells
from flowsurge.operators.series import IP_DAY_KEY, RATE_DECIMALS
from flowsurge.operators.tiles import (
    TILE_SIZE,
    Matches,
    compare_in_tiles,
    make_knn_comparator,
)
from flowsurge.session import materialise


def mirrored_server_pairs(
    vectors: DataFrame, min_correlation: float = 0.9, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find pairs of IPs in the same subnet whose daily ``gbps`` vectors are strongly correlated."""

    def find_correlated_pairs(left: np.ndarray, right: np.ndarray) -> Matches:
        centred = [side - side.mean(axis=1, keepdims=True) for side in (left, right)]
        left, right = (
            side / np.linalg.norm(side, axis=1, keepdims=True) for side in centred
        )
        correlations = np.minimum(left @ right.T, 1.0)
        rows, columns = np.nonzero(correlations >= min_correlation)
        return rows, columns, correlations[rows, columns]

    group_cols = ["bf_date", "subnet"]
    subnet = subnet_of(F.col("ip")).alias("subnet")
    ipv4_vectors = materialise(
        vectors.filter(is_dotted(F.col("ip"))).select(
            *IP_DAY_KEY, subnet, F.col("gbps").alias("vector")
        )
    )
    non_constant = ipv4_vectors.filter(F.array_max("vector") > F.array_min("vector"))
    multi_ip_subnets = (
        non_constant.groupBy(*group_cols).count().filter(F.col("count") > 1)
    )
    candidates = non_constant.join(
        materialise(multi_ip_subnets), group_cols, "left_semi"
    )
    ip_cols = "left_ip", "right_ip"
    return (
        compare_in_tiles(candidates, None, group_cols, find_correlated_pairs, tile_size)
        .select("bf_date", F.least(*ip_cols), F.greatest(*ip_cols), "subnet", "measure")
        .toDF("bf_date", "ip_a", "ip_b", "subnet", "correlation")
    )


def lookalike_series(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    visits: int = 8,
    cell_size: int = 64,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query IP on the same date.

    Each date's vectors are partitioned into cells, and each query searches its nearest cells
    exhaustively. The cost per query therefore does not grow with the date's vector count, and the
    result does not depend on other dates.

    Args:
        vectors: Rows of ``bf_date``, ``ip`` and the ``normalised`` vector.
        queries: The ``bf_date`` and ``ip`` pairs to find neighbours for.
        k: Number of neighbours per query, excluding the query itself.
        visits: Number of cells to search per query, raised to ``k + 1`` if lower. The default gives
            about 99% recall; searching every cell gives an exact result.
        cell_size: Target maximum number of vectors per cell.
        tile_size: Number of vectors per side that a task compares at once.
    """
    vectors = materialise(
        vectors.select(*IP_DAY_KEY, F.col("normalised").alias("vector"))
    )
    # Search for k + 1 neighbours because a query may match itself.
    cell_members, query_cells = partition_into_cells(
        _limit_duplicate_vectors(vectors, k + 1),
        vectors.join(queries, IP_DAY_KEY, "left_semi"),
        max(visits, k + 1),
        cell_size,
    )
    sides = (side.join(vectors, IP_DAY_KEY) for side in (query_cells, cell_members))
    candidates = (
        compare_in_tiles(
            *sides, ["bf_date", "cell"], make_knn_comparator(k + 1), tile_size
        )
        .filter(F.col("left_ip") != F.col("right_ip"))
        .select("bf_date", "left_ip", "right_ip", F.round("measure", RATE_DECIMALS))
        .toDF(*IP_DAY_KEY, "neighbour_ip", "distance")
    )
    return _rank_neighbours(candidates, k)


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*IP_DAY_KEY).orderBy("distance", "neighbour_ip")
    )
    ranked = candidates.select(
        *IP_DAY_KEY, rank.alias("rank"), "neighbour_ip", "distance"
    )
    return ranked.filter(F.col("rank") <= k)


def _limit_duplicate_vectors(vectors: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` IPs per date and distinct vector.

    Ties are broken by IP, so later duplicates can never be selected as neighbours. Spark applies
    the limit in each task before shuffling, so heavily duplicated vectors do not cause skew.
    """
    window = Window.partitionBy("bf_date", F.xxhash64("vector"), "vector").orderBy("ip")
    return vectors.withColumn("copy", F.row_number().over(window)).filter(
        F.col("copy") <= limit
    )
