"""Group overlapping or nearby intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_runs(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
) -> DataFrame:
    """Add ``run``, an ID shared by overlapping or nearby intervals within a partition.

    An interval continues a run if it starts at most ``max_gap`` after the latest preceding end.
    Each window partition is sorted by a single task, so callers must bound its row count first.
    """
    window = Window.partitionBy(*partition_cols).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens_run", start - previous_max_end > max_gap)
        .withColumn("run", F.count_if("opens_run").over(window))
        .drop("opens_run")
    )
