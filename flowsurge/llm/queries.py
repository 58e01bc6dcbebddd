"""Queries that run the operators on full tables. Each takes a SparkSession and the input directory.

Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.llm.bpe import BpeCodec
from flowsurge.llm.credentials import STRONG_KINDS, find_credentials
from flowsurge.llm.decontamination import find_contamination
from flowsurge.llm.documents import read_table
from flowsurge.llm.extraction import extract_main_text
from flowsurge.llm.language import (
    declared_language,
    identify_languages,
    train_language_model,
)
from flowsurge.llm.minhash import NearDuplicateRule
from flowsurge.llm.near_duplicates import find_near_duplicates
from flowsurge.llm.neighbours import nearest_neighbours
from flowsurge.llm.substrings import remove_repeated_passages
from flowsurge.llm.token_counts import count_tokens
from flowsurge.llm.toxicity import score_toxicity, train_toxicity_model

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1_024
# One in FOLDS documents is held out of training; one in QUERY_SPACING vectors is used as a query.
FOLDS, QUERY_SPACING = 5, 50


def tokenizer_path(name: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the matched item, score and span."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages across documents; return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=50
    )
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~is_held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of each document and page. Each row has a ``doc_id`` or a ``page_id``.

    The text model is trained on the document labels. Pages also use their markup and URL as
    signals, and documents use their source, treated as a hostname.
    """
    docs, pages = (read_table(spark, sf_dir, name) for name in ("documents", "pages"))
    model = train_language_model(docs)
    articles = extract_main_text(pages).withColumns(
        {"doc_id": F.col("page_id"), "declared": declared_language(F.col("html"))}
    )
    page_languages = identify_languages(
        articles, model, address="url", declared="declared"
    )
    return (
        identify_languages(docs, model, address="source")
        .unionByName(
            page_languages.withColumnRenamed("doc_id", "page_id"),
            allowMissingColumns=True,
        )
        .select("doc_id", "page_id", "language", "confidence", "accepted")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_path(WORD_TOKENIZER))
    return codec.round_trip(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return nearest_neighbours(queries, embeddings, count=5)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    rule = NearDuplicateRule(shingle_words=2, min_percent=80)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), rule)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all credential spans per document, plus counts and a digest of those in ``STRONG_KINDS``."""
    credentials = find_credentials(read_table(spark, sf_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return credentials.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_spans(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
