"""Helpers for reading documents and joining results back to them.

Ids may be null or duplicated, so results are joined on a composite ``row`` key of the id and a hash
of the text. Rows with the same key are duplicates and always get the same result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.sources.files import escape_glob

ROW_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` under ``base_dir``."""
    return spark.read.parquet(
        escape_glob(f"{str(base_dir).rstrip('/')}/{name}.parquet")
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """Build a document's ``row`` join key, which is never null."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row")


def select_row_key_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's ``row`` key and sanitized ``text``."""
    return docs.select(row_key(), sanitize_text().alias("text"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's ``doc_id`` and sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and nest all columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("doc"))


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on the ``row`` key, preserving all document columns."""
    return (
        pack_documents(docs)
        .join(excluded_df.select("row"), "row", "left_anti")
        .select("doc.*")
    )
