"""Tiled pairwise vector comparison that avoids materialising a row for every pair.

Spark splits the candidate vectors into tiles of bounded size. A task compares each tile with one
matrix multiplication and emits only the matches. The functions that run in tasks are closures, so
executors need only NumPy and pandas.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.volumes import null_to_zero
from flowsurge.schemas import DOUBLE, STRING, schema
from flowsurge.session import materialise

# Vectors per side of a tile; comparing a full tile needs a 32 MB matrix.
TILE_SIZE = 2_048

# The left row indices, right row indices and measures of the matching pairs.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def make_knn_comparator(k: int) -> Callable[[np.ndarray, np.ndarray], Matches]:
    """Return a comparator that matches each left vector with its ``k`` nearest right vectors."""

    def compare(left: np.ndarray, right: np.ndarray) -> Matches:
        # Round so that ties are broken by right-side row order, not by floating-point error.
        distance_scores = np.round((right**2).sum(axis=1) - 2 * left @ right.T, 12)
        columns = np.argsort(distance_scores, axis=1, kind="stable")[:, :k]
        rows = np.repeat(np.arange(len(left)), columns.shape[1])
        columns = columns.ravel()
        return rows, columns, np.linalg.norm(left[rows] - right[columns], axis=1)

    return compare


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame | None,
    group_cols: Sequence[str],
    comparator: Callable[[np.ndarray, np.ndarray], Matches],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Apply ``comparator`` to the rows of ``left`` and ``right`` within each group.

    Both inputs must contain ``group_cols``, ``ip`` and ``vector``. ``comparator`` receives one tile
    at a time, as two matrices of row vectors sorted by IP. If ``right`` is ``None``, ``left`` is
    compared with itself, and each pair is returned once, in either order.

    Returns:
        The group columns, ``left_ip``, ``right_ip`` and ``measure`` of every match.
    """
    is_self_join = right is None

    def compare_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("ip", ignore_index=True)
        vectors = np.stack(batch["vector"])
        left_mask = batch["is_left"].to_numpy()
        matches = []
        tiles = batch.groupby([*group_cols, "left_block", "right_block"]).indices
        for (*_, left_block, right_block), tile in tiles.items():
            left_rows = tile[left_mask[tile]]
            right_rows = tile[~left_mask[tile]]
            left_idx, right_idx, measures = comparator(
                vectors[left_rows], vectors[right_rows]
            )
            mask = (
                left_idx < right_idx
                if is_self_join and left_block == right_block
                else slice(None)
            )
            matches.append(
                (left_rows[left_idx[mask]], right_rows[right_idx[mask]], measures[mask])
            )
        left_rows, right_rows, measures = map(
            np.concatenate, zip(*matches, strict=True)
        )
        matched = batch.loc[left_rows, [*group_cols, "ip"]].rename(
            columns={"ip": "left_ip"}
        )
        return matched.assign(
            right_ip=batch["ip"].to_numpy()[right_rows], measure=measures
        )

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*group_cols, "ip", "vector", F.lit(is_left).alias("is_left"))

    tagged = tag_side(left, True).union(
        tag_side(left if is_self_join else right, False)
    )
    tiled = _assign_tiles(tagged, group_cols, tile_size)
    if is_self_join:
        tiled = tiled.where(F.col("left_block") <= F.col("right_block"))
    output_schema = schema(
        left.select(*group_cols).schema, left_ip=STRING, right_ip=STRING, measure=DOUBLE
    )
    return tiled.groupBy("bundle").applyInPandas(compare_batch, output_schema)


def _assign_tiles(
    df: DataFrame, group_cols: Sequence[str], tile_size: int
) -> DataFrame:
    """Replicate each row once for every tile it belongs to.

    Each side of a group is split into blocks of about ``tile_size`` rows, and every pair of left
    and right blocks forms a tile, which distributes large groups across the cluster. Most tiles are
    tiny, so they are batched into a ``bundle`` of about one block's size to reduce UDF overhead.
    """
    is_left = F.col("is_left")
    n_left = F.col("lefts")
    n_right = F.col("rights")
    sizes = materialise(
        df.groupBy(*group_cols)
        .agg(F.count_if(is_left).alias("lefts"), F.count_if(~is_left).alias("rights"))
        .where((n_left > 0) & (n_right > 0))
    )
    left_blocks = F.ceil(n_left / tile_size)
    right_blocks = F.ceil(n_right / tile_size)
    (total_rows,) = sizes.agg(
        null_to_zero(F.sum(n_left * right_blocks + n_right * left_blocks))
    ).first()

    def explode_block_ids(n_blocks: Column, is_own_side: Column) -> Column:
        own_block = F.array(F.pmod(F.xxhash64("ip"), n_blocks))
        return F.explode(
            F.when(is_own_side, own_block).otherwise(F.sequence(F.lit(0), n_blocks - 1))
        )

    batch_id = F.pmod(
        F.xxhash64(*group_cols, "left_block", "right_block"),
        total_rows // tile_size + 1,
    )
    return (
        df.join(sizes, list(group_cols))
        .withColumn("left_block", explode_block_ids(left_blocks, is_left))
        .withColumn("right_block", explode_block_ids(right_blocks, ~is_left))
        .withColumn("bundle", batch_id)
        .drop("lefts", "rights")
    )
