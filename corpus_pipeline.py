"""Preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the document schema.

Every stage processes texts without truncation, returns an empty DataFrame for empty input, and
passes extra columns through unchanged unless it adds a column with the same name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.llm.bpe import BpeCodec
from flowsurge.llm.credentials import redact_credentials
from flowsurge.llm.decontamination import remove_contaminated
from flowsurge.llm.documents import read_table
from flowsurge.llm.language import filter_by_language, train_language_model
from flowsurge.llm.minhash import NearDuplicateRule
from flowsurge.llm.near_duplicates import remove_near_duplicates
from flowsurge.llm.queries import WORD_TOKENIZER, tokenizer_path
from flowsurge.session import materialise_as_parquet


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages in ``lang``.

    ``lang`` is only a training label, so unlabelled rows are classified too; with no labels at all,
    the result is empty. Null texts, empty texts and ties between two languages are dropped. Null
    sources are grouped as one host. Rows with null or duplicate ids are classified by their own text.
    """
    return filter_by_language(docs, train_language_model(docs), address="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    The similarity threshold is inclusive, and rows with the same id and text are deduplicated. Rows
    with a null id, null text or empty text never match and are always kept.
    """
    return remove_near_duplicates(
        docs, NearDuplicateRule(shingle_words=5, min_percent=80)
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and null and empty items never match. Each row is checked by its
    own text, even if its id is null or duplicated, so duplicate rows get the same outcome.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in ``text`` and recompute ``n_chars``.

    No rows are dropped. A null text stays null and gets a null ``n_chars``. Overlapping matches are
    replaced by a single mask.
    """
    return redact_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids``, token count and decoded text.

    All rows are kept, including duplicates. Null and empty texts yield no tokens or decoded text.
    """
    encoded = BpeCodec(spark, tokenizer_path(WORD_TOKENIZER)).round_trip(docs)
    return encoded.drop("token_bytes").withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
