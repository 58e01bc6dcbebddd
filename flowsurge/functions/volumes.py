"""Column expressions that extrapolate traffic volumes and rates from sampled bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsurge.settings import BUCKET_SECONDS, SAMPLE_RATE

BITS_PER_BYTE = 8
GIGA = 1e9


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def summed_bytes() -> Column:
    """Sum ``in_bytes`` for scaling; null if all values are null.

    Summing as a double avoids overflow and is exact up to 2**53, regardless of row order.
    """
    return F.sum(F.col("in_bytes").cast("double")).alias("in_bytes")


def flow_totals() -> tuple[Column, Column]:
    """Return the ``flow_count`` and ``sampled_bytes`` aggregates, treating null bytes as 0."""
    return F.count("*").alias("flow_count"), null_to_zero(F.sum("in_bytes")).alias(
        "sampled_bytes"
    )


def sampled_gigabits(
    in_bytes: Column, scale: Column, sample_rate: int = SAMPLE_RATE
) -> Column:
    """Extrapolate sampled bytes to total gigabits across all providers."""
    return in_bytes.cast("double") * sample_rate * scale * BITS_PER_BYTE / GIGA


def sampled_gbps(
    in_bytes: Column, scale: Column, sample_rate: int = SAMPLE_RATE
) -> Column:
    """Extrapolate one bucket's sampled bytes to a mean rate in Gbps across all providers."""
    return in_bytes * scale * BITS_PER_BYTE * sample_rate / BUCKET_SECONDS / GIGA


def gigabits_to_gbps(gigabits: Column) -> Column:
    """Convert one bucket's volume in gigabits to its mean rate in Gbps."""
    return gigabits / BUCKET_SECONDS


def excess_over_noise(gigabits: Column, baseline: Column) -> Column:
    """Return the volume above the baseline, floored at 0. A null baseline is treated as 0."""
    return F.greatest(gigabits - null_to_zero(baseline), F.lit(0.0))
