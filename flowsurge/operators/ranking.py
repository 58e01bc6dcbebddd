"""Distributed row numbering for groups of any size.

``row_number`` over a window sorts a whole group in one task. This module uses a distributed sort
instead, and derives each partition's offset from the per-partition row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.session import materialise


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, a 1-based row number per ``within`` group, sorted by ``order_by``."""
    return number_presorted_rows(
        df.orderBy(*within, *order_by), F.spark_partition_id(), output_col, within
    )


def number_presorted_rows(
    df: DataFrame, chunk_id: Column, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers to an already sorted DataFrame without sorting it again.

    ``chunk_id`` identifies a range of consecutive rows within one partition, such as a file split.
    Its sort order must match the order of the chunks.
    """
    # Row IDs depend on the partitioning, so materialise them to give both uses the same values.
    rows_with_ids = materialise(
        df.withColumns(
            {
                "_group": F.struct(F.lit(0), *within),
                "_piece": chunk_id,
                "_row": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_piece")
    preceding_count = F.sum("size").over(cumulative_window) - F.col("size")
    offsets = (
        rows_with_ids.groupBy("_group", "_piece")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            "_group",
            "_piece",
            (preceding_count - F.col("first_row") + 1).alias("_shift"),
        )
    )
    return rows_with_ids.join(offsets, ["_group", "_piece"]).select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )
