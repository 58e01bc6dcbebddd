"""Join helpers that avoid row fan-out and unnecessary shuffles of a very large DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of hash buckets for join keys, which caps the broadcast at about two million integers.
FILTER_CELLS = 1 << 21


def prefilter(frame: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in the single-column ``wanted``, without shuffling ``frame``.

    Like a Bloom filter, this allows false positives but no false negatives, so an exact join must
    follow. Only the non-empty hash buckets are broadcast, so the broadcast stays bounded as
    ``wanted`` grows and the filter just becomes less selective.
    """
    return frame.join(
        _broadcast_hash_buckets(wanted),
        _hash_bucket(key) == F.col("wanted_cell"),
        "left_semi",
    )


def with_prefilter_flag(
    frame: DataFrame, key: Column, wanted: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column that is true if :func:`prefilter` would keep the row."""
    joined = frame.join(
        _broadcast_hash_buckets(wanted),
        _hash_bucket(key) == F.col("wanted_cell"),
        "left",
    )
    return joined.withColumn(flag, F.col("wanted_cell").isNotNull()).drop("wanted_cell")


def semi_join(frame: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Keep rows whose key is in the single-column ``wanted``. Null keys never match."""
    return frame.join(
        wanted.toDF("wanted_key"), key == F.col("wanted_key"), "left_semi"
    )


def anti_join(frame: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Keep rows whose key is not in the single-column ``unwanted``. Null keys never match."""
    return frame.join(
        unwanted.toDF("unwanted_key"), key == F.col("unwanted_key"), "left_anti"
    )


def with_exists_flag(
    frame: DataFrame, key: Column, known: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column that is true if the key is in the single-column ``known``."""
    return (
        frame.join(
            known.toDF("known_key").distinct(), key == F.col("known_key"), "left"
        )
        .withColumn(flag, F.col("known_key").isNotNull())
        .drop("known_key")
    )


def _hash_bucket(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), FILTER_CELLS)


def _broadcast_hash_buckets(wanted: DataFrame) -> DataFrame:
    buckets = wanted.toDF("key").select(_hash_bucket(F.col("key")).alias("wanted_cell"))
    return F.broadcast(buckets.distinct())
