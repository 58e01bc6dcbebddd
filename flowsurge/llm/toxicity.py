"""Deobfuscate documents and score them for toxicity.

The model is a sparse logistic regression over the words and word stems of the deobfuscated text.
Spark computes each term's document frequency in toxic and clean training examples and selects the
most discriminative terms, whose weights are then fitted. Term weights are constrained to be
non-negative, so benign words cannot offset toxic ones.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.llm.batches import Columns, batch_column, map_batches
from flowsurge.llm.deobfuscation import (
    Deobfuscator,
    deobfuscate_texts,
    train_deobfuscator,
)
from flowsurge.llm.documents import select_id_and_text, sanitize_text
from flowsurge.llm.words import (
    GOLDEN_RATIO_64,
    code_points,
    mix64,
    tokenize_alphanumeric,
)
from flowsurge.session import materialise_as_parquet

# Word prefixes of these lengths are added as terms, so inflected forms also match.
STEM_LENGTHS = range(4, 8)
# L1 penalty on term weights, and the number of coordinate descent passes.
PENALTY, PASSES = 1.0, 40
# Text length, in terms, at which the length feature is zero and does not affect the score.
TYPICAL_TERMS = 1_000


class _FeatureMatrix(NamedTuple):
    """A sparse (COO) matrix of log-scaled vocabulary term frequencies, plus each text's log length."""

    texts: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator and logistic regression weights for the sorted hashes in ``terms``."""

    deobfuscator: Deobfuscator
    terms: np.ndarray
    weights: np.ndarray
    length_weight: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        deobfuscated = pa.array(self.deobfuscator.restore(texts), pa.large_string())
        features = _build_feature_matrix(deobfuscated, self.terms)
        term_logits = np.bincount(
            features.texts,
            features.strengths * self.weights[features.terms],
            len(texts),
        )
        return _sigmoid(
            self.intercept + self.length_weight * features.lengths + term_logits
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train the deobfuscator's character model on all documents and the classifier on labelled ones.

    Labels with a null id or value are ignored. Each id is one example, which uses its
    lexicographically smallest text and is toxic if any of its labels is. With no training examples,
    every score is 0.5.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1) columns.
        max_examples: Maximum number of labelled ids to fit the classifier on, sampled by hash.
        max_terms: Maximum vocabulary size. With ``max_examples``, bounds memory use during fitting.
    """
    deobfuscator = train_deobfuscator(docs)
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        # Deduplicate, since repeated texts would make all their terms look discriminative.
        .select("toxic", "text")
        .distinct()
        .transform(deobfuscate_texts, deobfuscator)
        .select(F.xxhash64("text", "toxic").alias("example"), "toxic", "restored")
        .transform(materialise_as_parquet, "examples")
    )
    vocabulary = _select_top_terms(examples, max_terms)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = _build_feature_matrix(batch["restored"], vocabulary)
        bounds = np.searchsorted(features.texts, np.arange(len(batch) + 1))
        return {
            "example": batch["example"],
            "toxic": batch["toxic"],
            "length": features.lengths,
            "terms": pa.ListArray.from_arrays(bounds, features.terms),
            "strengths": pa.ListArray.from_arrays(bounds, features.strengths),
        }

    schema = "example long, toxic boolean, length double, terms array<int>, strengths array<float>"
    feature_table = (
        map_batches(examples, extract_features, schema).toArrow().sort_by("example")
    )
    (intercept, length_weight), weights = np.split(
        _fit_weights(feature_table, len(vocabulary)), [2]
    )
    is_active = weights > 0
    return ToxicityModel(
        deobfuscator,
        vocabulary[is_active],
        weights[is_active],
        length_weight,
        intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1 that depends only on the row's full ``text``.

    Null text is scored as an empty string. All input rows and columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = batch_column(
        lambda texts: broadcast_model.value.scores(texts), "double", sanitize_text()
    )
    return docs.withColumn("score", score)


def _select_top_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most associated with toxic examples by G-test and return their sorted hashes."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        text_indices, term_hashes = _hash_terms(batch["restored"])
        pairs = (
            pa.table({"text": text_indices, "term": term_hashes})
            .group_by(["text", "term"])
            .aggregate([])
        )
        labelled = pairs.append_column("toxic", batch["toxic"].take(pairs["text"]))
        counts = labelled.group_by("term").aggregate(
            [("toxic", "sum"), ("toxic", "count")]
        )
        return dict(
            zip(("term", "toxic", "total"), (column.to_numpy() for column in counts))
        )

    n_toxic, n_examples = examples.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    toxic, total = F.col("toxic"), F.col("total")

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (total * expected_rate))
        ).otherwise(0)

    top_terms = (
        map_batches(
            examples, count_doc_frequencies, "term long, toxic long, total long"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(total).alias("total"))
        .filter((toxic > 1) & (toxic > total * base_rate))
        .orderBy(
            -log_likelihood_ratio(toxic, base_rate)
            - log_likelihood_ratio(total - toxic, 1 - base_rate),
            "term",
        )
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and signed hash of every word and each of its stems."""
    words = tokenize_alphanumeric(texts)
    codes, offsets = code_points(texts.to_pylist())
    starts = words.starts + offsets[words.owners]
    lengths = words.ends - words.starts
    text_indices = [words.owners]
    hashes = [words.hashes]
    stem_hashes = np.zeros_like(words.hashes)
    for length in range(1, max(STEM_LENGTHS) + 1):
        stem_hashes = (
            stem_hashes + codes.take(starts + length - 1, mode="clip")
        ) * GOLDEN_RATIO_64
        if length in STEM_LENGTHS:
            eligible_indices = np.flatnonzero(lengths >= length)
            text_indices.append(words.owners[eligible_indices])
            hashes.append(mix64(stem_hashes[eligible_indices]))
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _build_feature_matrix(texts: pa.Array, vocabulary: np.ndarray) -> _FeatureMatrix:
    text_indices, term_hashes = _hash_terms(texts)
    # Prefilter on the low bits of the vocabulary hashes so most terms skip the binary search.
    low_bits_filter = np.zeros(1 << 16, bool)
    low_bits_filter[vocabulary.astype(np.uint16)] = True
    candidates = np.flatnonzero(low_bits_filter[term_hashes.astype(np.uint16)])
    term_indices = np.searchsorted(vocabulary, term_hashes[candidates])
    is_match = vocabulary.take(term_indices, mode="clip") == term_hashes[candidates]
    pair_keys, counts = np.unique(
        text_indices[candidates[is_match]] << 32 | term_indices[is_match],
        return_counts=True,
    )
    terms_per_text = np.bincount(text_indices, minlength=len(texts))
    log_lengths = np.log((1 + terms_per_text / TYPICAL_TERMS) / 2)
    return _FeatureMatrix(
        pair_keys >> 32, pair_keys & 0xFFFFFFFF, np.log2(1 + counts), log_lengths
    )


def _fit_weights(examples: pa.Table, term_count: int) -> np.ndarray:
    """Fit by coordinate descent and return the intercept, length weight and term weights, in order."""
    labels = examples["toxic"].to_numpy().astype(float)
    all_rows = np.arange(len(examples))
    term_lists = examples["terms"].combine_chunks()
    term_indices = term_lists.flatten().to_numpy()
    order = np.argsort(term_indices, kind="stable")
    rows = term_lists.value_parent_indices().to_numpy()[order]
    values = examples["strengths"].combine_chunks().flatten().to_numpy()[order]
    bounds = np.searchsorted(term_indices[order], np.arange(term_count + 1))
    columns = [
        (all_rows, np.ones(len(examples))),
        (all_rows, examples["length"].to_numpy()),
    ]
    n_unpenalised = len(columns)
    columns += [
        (rows[start:end], values[start:end]) for start, end in zip(bounds, bounds[1:])
    ]

    weights = np.zeros(len(columns))
    logits = np.zeros(len(examples))
    for _ in range(PASSES):
        for index, (row_indices, feature_values) in enumerate(columns):
            probs = _sigmoid(logits[row_indices])
            gradient = feature_values @ (probs - labels[row_indices]) + (
                PENALTY if index >= n_unpenalised else 0
            )
            step = -gradient / (feature_values**2 @ (probs * (1 - probs)) + 1)
            step = max(
                min(step, 1), -1, -weights[index] if index >= n_unpenalised else -1
            )
            weights[index] += step
            logits[row_indices] += step * feature_values
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
