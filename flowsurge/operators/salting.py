"""Add group-level aggregates to every row, using salting to handle skewed groups.

A window or a plain join would send a whole group to one task. Instead, each group is split by a
``salt`` column, the partial aggregates are merged, and the result is joined back on group and salt.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALTS = 1_024

# An aggregate function that can also merge its own partial results: sum, min or max.
Combiner = Callable[[Column | str], Column]


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add ``salt`` by hashing ``salt_by``, a column that distinguishes rows within a group."""
    return df.withColumn("salt", F.pmod(F.xxhash64(salt_by), NUM_SALTS))


def totals_per_salt(
    salted: DataFrame,
    group_keys: Sequence[str],
    agg_func: Combiner,
    **values: Column | str,
) -> DataFrame:
    """Aggregate ``values`` over each whole group, returning one row per salt in the group."""
    group_window = Window.partitionBy(*group_keys)
    return (
        salted.groupBy(*group_keys, "salt")
        .agg(*[agg_func(value).alias(name) for name, value in values.items()])
        .withColumns({name: agg_func(name).over(group_window) for name in values})
    )


def with_group_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_by: str,
    agg_func: Combiner,
    **values: Column | str,
) -> DataFrame:
    """Add the group-level aggregates of ``values`` to each row as new columns."""
    salted = with_salt(df, salt_by)
    totals = totals_per_salt(salted, group_keys, agg_func, **values)
    return salted.join(totals, [*group_keys, "salt"]).drop("salt")
