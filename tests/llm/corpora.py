"""Helpers for building small test corpora."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flowsurge.session import create_control_df

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row doc score spans start end kind words label tile bucket salt votes prior host source "
    "pretoken anchor vector kept rest item rank token_ids decoded restored language"
).split()


def table(schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_control_df(SparkSession.active(), rows, DataType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns({name: F.lit(name) for name in names})


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with conflicting columns that must not affect results."""
    return with_conflicting_columns(table("doc_id long, text string", rows))


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(5, 11))) for _ in range(count)]


def replace_words(
    words: list[str], positions: Iterable[int], suffix: object = ""
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at the given positions."""
    to_replace = set(positions)
    return [
        f"new{i}x{suffix}" if i in to_replace else word for i, word in enumerate(words)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
