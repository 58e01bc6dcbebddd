"""Time-series operations on array columns.

One day of traffic for an IP is 288 values, so it fits in a single row. Using arrays avoids sorts,
window functions and the extra rows needed to zero-fill a long-format table.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsurge.settings import SLOTS_PER_DAY


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every element, which would make
    the functions below quadratic.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def zeros(count: Column) -> Column:
    """Return an array of ``count`` zeros."""
    return F.array_repeat(F.lit(0.0), count)


def to_dense_vector(points: Column, length: int = SLOTS_PER_DAY) -> Column:
    """Build a zero-filled vector from ``(slot, value)`` structs with distinct slots, in any order."""

    def fill_gaps(sorted_points: Column) -> Column:
        def left_pad(point: Column, index: Column) -> Column:
            prev_slot = F.coalesce(F.get(sorted_points, index - 1)["slot"], F.lit(-1))
            return F.concat(
                zeros(point["slot"] - prev_slot - 1), F.array(point["value"])
            )

        prefix = F.flatten(F.transform(sorted_points, left_pad))
        return evaluate_once(
            prefix, lambda filled: F.concat(filled, zeros(length - F.size(filled)))
        )

    return evaluate_once(F.sort_array(points), fill_gaps)


def sums_by_slot(value_col: str) -> Column:
    """Aggregate a column into a vector of sums per ``slot``, with 0 for empty slots.

    Unlike ``collect_list`` it has a fixed size, so streaming state does not grow with row count.
    """
    sums = (
        f"coalesce(sum(if(slot = {slot}, {value_col}, NULL)), 0)"
        for slot in range(SLOTS_PER_DAY)
    )
    return F.expr(f"array({', '.join(sums)})")


def slice_vector(vector: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice ``[start, end)``, clamped to the vector's bounds."""
    clamped_start = F.greatest(start, F.lit(0))
    return F.slice(vector, clamped_start + 1, F.greatest(end - clamped_start, F.lit(0)))


def vector_sum(vector: Column) -> Column:
    """Sum the elements, returning 0 for an empty vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def count_above(vector: Column, threshold: Column | float) -> Column:
    """Count the elements that exceed the threshold, ignoring nulls."""
    return F.array_size(F.filter(vector, lambda value: value > threshold)).cast("long")


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two vectors of equal length."""
    return vector_sum(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two vectors of equal length."""
    return vector_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def minmax_normalise(vector: Column, whole: Column | None = None) -> Column:
    """Min-max scale by the range of ``whole`` (default: ``vector``); all zeros if it is constant."""
    whole = vector if whole is None else whole
    min_max = evaluate_once(
        whole, lambda values: F.array(F.array_min(values), F.array_max(values))
    )

    def rescale(bounds: Column) -> Column:
        low, high = bounds[0], bounds[1]
        scaled = F.transform(vector, lambda value: (value - low) / (high - low))
        return F.when(high > low, scaled).otherwise(zeros(F.array_size(vector)))

    return evaluate_once(min_max, rescale)


def trailing_sum(vector: Column, last_index: Column, size: int) -> Column:
    """Sum the ``size`` elements ending at ``last_index``; null if any is missing."""
    terms = [F.get(vector, last_index - offset) for offset in reversed(range(size))]
    return sum(terms[1:], terms[0])


def rolling_mean(vector: Column, size: int) -> Column:
    """Compute the mean over a trailing window of ``size`` elements; null until the window is full."""
    return evaluate_once(
        vector,
        lambda values: F.transform(
            values, lambda _, i: trailing_sum(values, i, size) / size
        ),
    )


def shift_series(vector: Column, periods: int) -> Column:
    """Lag the series by ``periods``, or lead it if negative, padding with nulls."""
    return evaluate_once(
        vector,
        lambda values: F.transform(values, lambda _, i: F.get(values, i - periods)),
    )


def lag_diff(vector: Column, periods: int) -> Column:
    """Subtract the value ``periods`` earlier from each element; null where there is none."""
    return evaluate_once(
        vector,
        lambda values: F.transform(values, lambda v, i: v - F.get(values, i - periods)),
    )
