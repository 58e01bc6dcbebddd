"""Deduplicate long passages across documents using relative Lempel-Ziv parsing.

A document's reference is all documents with smaller ids, split into blocks. To avoid comparing
against every block, blocks are indexed by *anchors* (minimizers): the anchor of a window of words
is its n-gram with the smallest hash, so identical windows have identical anchors.

1. The index maps each anchor shared between documents to the block where it first occurs.
2. Each document is joined to the blocks its anchors point to and greedily factorized against them.
   A factor at least one window long is a duplicate span.
3. A window that crosses a factor boundary differs from its anchor's block but may still occur in
   another document, where it differs from the same block. Comparing boundary windows with each
   other therefore finds all remaining duplicates, giving the same result as comparing all windows.

Words, anchors and windows are compared by 64-bit hash. Windows are only compared within an anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.llm.batches import Columns, batch_column, map_batches
from flowsurge.llm.documents import select_row_key_and_text
from flowsurge.llm.words import (
    Words,
    doubling_steps,
    ngram_hashes,
    lengths_to_offsets,
    tokenize_whitespace,
)
from flowsurge.operators.joins import prefilter
from flowsurge.session import materialise_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
PARSE_SCHEMA = f"struct<factors: {SPANS_SCHEMA}, starts: array<long>, anchors: array<long>, hashes: array<long>>"
REMAINDER_SCHEMA = (
    f"struct<n_words: long, n_removed: long, spans: {SPANS_SCHEMA}, text: string>"
)

# Half-open range of word positions: [start, end).
Span = tuple[int, int]


class _Anchors(NamedTuple):
    """Anchor occurrences, each with the range of consecutive windows that it anchors."""

    hashes: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


class _IndexEntry(NamedTuple):
    """An anchor's first occurrence: document id, block word hashes and position within the block."""

    source: int
    block: np.ndarray
    position: int


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, block_size: int = 512
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and not normalised. Windows are matched on the original
    input, and repeats within a single document are kept. Returns one row per input row. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Null and empty texts have no words.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        window: Minimum number of consecutive words that counts as a duplicate.
        block_size: Number of words per reference block. Does not affect the result.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as ranges of zero-based word
        positions, and the remaining ``text`` with its original whitespace.
    """
    if window < 1 or block_size < 1:
        raise ValueError("The window and the block size must be at least one word")
    texts = select_row_key_and_text(docs).withColumn("doc_id", F.col("row.doc_id"))
    lookups = materialise_as_parquet(
        _index_lookups(texts.dropna(subset="doc_id"), window), "lookups"
    )
    lookups = lookups.withColumn("block", F.floor(F.col("position") / block_size))
    blocks = materialise_as_parquet(
        _reference_blocks(texts, lookups, window, block_size), "blocks"
    )
    references = (
        lookups.groupBy("doc_id", "source", "block")
        .agg(F.collect_set(F.struct("anchor", "position")).alias("entries"))
        .join(blocks, ["source", "block"])
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source", "first_word", "words", "entries")).alias(
                "blocks"
            )
        )
    )
    parses = materialise_as_parquet(
        prefilter(texts, F.col("doc_id"), lookups.select("doc_id"))
        .join(materialise_as_parquet(references, "references"), "doc_id")
        .select("row", _parse_column(window).alias("parse"))
        .select("row", "parse.*"),
        "parses",
    )
    spans = (
        parses.select("row", F.inline("factors"))
        .union(_repeated_boundary_windows(parses, window))
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return (
        texts.join(materialise_as_parquet(spans, "spans"), "row", "left")
        .select(
            "doc_id",
            batch_column(_remove_spans, REMAINDER_SCHEMA, "text", "spans").alias(
                "remainder"
            ),
        )
        .select("doc_id", "remainder.*")
    )


def _index_lookups(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's shared anchors, with the ``source`` and ``position`` of their first occurrence."""

    def find_first_occurrences(batch: pa.RecordBatch) -> Columns:
        words = tokenize_whitespace(batch["text"])
        batch_anchors = _find_anchors(words, window)
        text_indices = words.owners[batch_anchors.positions]
        columns = {
            "doc_id": batch["doc_id"].take(text_indices),
            "anchor": batch_anchors.hashes,
            "position": batch_anchors.positions - words.bounds[text_indices],
        }
        first_occurrences = (
            pa.table(columns)
            .group_by(["doc_id", "anchor"])
            .aggregate([("position", "min")])
        )
        return {
            name: column.to_numpy()
            for name, column in zip(columns, first_occurrences.columns)
        }

    schema = "doc_id long, anchor long, position long"
    anchors = map_batches(
        texts.select("doc_id", "text"), find_first_occurrences, schema
    )
    anchors = materialise_as_parquet(anchors, "anchors")
    index = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id"), F.min_by("position", "doc_id"), F.max("doc_id"))
        .toDF("anchor", "source", "position", "latest")
        .filter(F.col("source") < F.col("latest"))
        .drop("latest")
    )
    return anchors.drop("position").join(
        materialise_as_parquet(index, "index"), "anchor"
    )


def _reference_blocks(
    texts: DataFrame, lookups: DataFrame, window: int, block_size: int
) -> DataFrame:
    """Return the ``words`` of each block the index references, extended by one window on each side."""
    required_blocks = lookups.groupBy("source").agg(
        F.collect_set("block").alias("wanted")
    )
    required_blocks = materialise_as_parquet(required_blocks, "wanted")

    def slice_block(block: Column) -> Column:
        start = F.greatest(block * block_size - window, F.lit(0))
        words = F.array_join(
            F.slice("words", (start + 1).cast("int"), block_size + 2 * window), " "
        )
        return F.struct(
            block.alias("block"), start.alias("first_word"), words.alias("words")
        )

    word_array = F.explode(
        F.array(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    )
    return (
        prefilter(texts, F.col("doc_id"), required_blocks.select("source"))
        .join(required_blocks, F.col("doc_id") == F.col("source"))
        # The explode generator makes Spark split the text once instead of once per block.
        .select("source", "wanted", word_array.alias("words"))
        .select("source", F.inline(F.transform("wanted", slice_block)))
        # For duplicate ids, any row's block is valid as long as all consumers see the same one.
        .dropDuplicates(["source", "block"])
    )


def _repeated_boundary_windows(parses: DataFrame, window: int) -> DataFrame:
    """Return the spans of boundary windows that also occur in a document with a smaller id."""
    windows = parses.select(
        "row", F.inline(F.arrays_zip("starts", "anchors", "hashes"))
    )
    windows = windows.toDF("row", "start", "anchor", "hash")
    duplicate_windows = (
        windows.groupBy("anchor", "hash")
        .agg(F.min("row.doc_id").alias("earliest"), F.max("row.doc_id").alias("latest"))
        .filter(F.col("earliest") < F.col("latest"))
    )
    return (
        windows.join(
            materialise_as_parquet(duplicate_windows, "windows"), ["anchor", "hash"]
        )
        .filter(F.col("earliest") < F.col("row.doc_id"))
        .select("row", "start", (F.col("start") + window).alias("end"))
    )


def _find_anchors(words: Words, window: int) -> _Anchors:
    # Longer anchors produce fewer chance matches; shorter ones cover more windows each.
    ngram_size = max(1, 2 * window // 5)
    ngrams = ngram_hashes(words.hashes, ngram_size)
    # Pack the position into the low 32 bits so the min also gives the argmin (leftmost on ties).
    minimizers = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    for step in doubling_steps(window - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = words.ngram_starts(window)
    minimizer_positions = minimizers[starts].astype(np.uint32).astype(np.int64)
    run_bounds = np.flatnonzero(np.diff(minimizer_positions, prepend=-1, append=-1))
    positions = minimizer_positions[run_bounds[:-1]]
    hashes = ngrams[positions].view(np.int64)
    return _Anchors(
        hashes, positions, starts[run_bounds[:-1]], starts[run_bounds[1:] - 1]
    )


def _parse_column(window: int) -> Column:
    """Build a column of each document's long ``factors`` and boundary window starts, anchors and hashes."""

    def parse_batch(
        doc_ids: pa.Array, texts: pa.Array, blocks: pa.Array
    ) -> list[tuple]:
        words = tokenize_whitespace(texts)
        batch_anchors = _find_anchors(words, window)
        bounds = np.searchsorted(batch_anchors.positions, words.bounds)
        window_hashes = ngram_hashes(words.hashes, window).view(np.int64)
        parses = []
        for text_idx, (doc_id, index) in enumerate(
            zip(doc_ids.to_pylist(), _build_indexes(blocks))
        ):
            doc_slice, offset = (
                slice(bounds[text_idx], bounds[text_idx + 1]),
                words.bounds[text_idx],
            )
            anchors = _Anchors(
                batch_anchors.hashes[doc_slice],
                *(pos[doc_slice] - offset for pos in batch_anchors[1:]),
            )
            word_hashes = words.hashes[words.of(text_idx)]
            factors, boundary_anchors = _factorize_document(
                doc_id, word_hashes, anchors, index, window
            )
            starts = np.fromiter(boundary_anchors, np.int64)
            parses.append(
                (
                    factors,
                    starts,
                    [*boundary_anchors.values()],
                    window_hashes[starts + offset],
                )
            )
        return parses

    return batch_column(parse_batch, PARSE_SCHEMA, "doc_id", "text", "blocks")


def _build_indexes(block_lists: pa.Array) -> Iterator[dict[int, _IndexEntry]]:
    """Yield the index entries that each document looked up, keyed by anchor."""
    blocks = block_lists.flatten()
    words = tokenize_whitespace(blocks.field("words"))
    sources, first_words, entries = (
        blocks.field(name).to_pylist() for name in ("source", "first_word", "entries")
    )
    bounds = lengths_to_offsets(block_lists.value_lengths().to_numpy())
    for start, end in zip(bounds, bounds[1:]):
        index = {}
        for block_idx in range(start, end):
            hashes = words.hashes[words.of(block_idx)]
            for entry in entries[block_idx]:
                position = entry["position"] - first_words[block_idx]
                index[entry["anchor"]] = _IndexEntry(
                    sources[block_idx], hashes, position
                )
        yield index


def _factorize_document(
    doc_id: int,
    word_hashes: np.ndarray,
    anchors: _Anchors,
    index: dict[int, _IndexEntry],
    window: int,
) -> tuple[list[Span], dict[int, int]]:
    """Parse one document from left to right, taking the longest match at each uncovered anchor.

    Returns:
        The factors from earlier documents that are at least one window long, and the boundary
        windows' anchors keyed by window start. Words without a shared anchor are literals.
    """
    factors = []
    boundary_anchors = {}
    covered_windows = range(0)
    for anchor, position, first_window, last_window in zip(
        *(column.tolist() for column in anchors)
    ):
        if anchor not in index or (
            first_window in covered_windows and last_window in covered_windows
        ):
            continue
        source, block, block_position = index[anchor]
        start = position - _common_prefix_length(
            word_hashes[:position][::-1], block[:block_position][::-1]
        )
        end = position + _common_prefix_length(
            word_hashes[position:], block[block_position:]
        )
        matched_windows = range(start, end - window + 1)
        for window_start in range(first_window, last_window + 1):
            if (
                window_start not in matched_windows
                and window_start not in covered_windows
            ):
                boundary_anchors[window_start] = anchor
        if matched_windows and source < doc_id:
            factors.append((start, end))
            covered_windows = matched_windows
    return factors, boundary_anchors


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _remove_spans(
    texts: pa.Array, span_lists: pa.Array
) -> list[tuple[int, int, list[Span], bytes]]:
    """Remove the given word spans and their trailing whitespace from each text."""
    words, results = tokenize_whitespace(texts), []
    encoded = texts.cast(pa.large_binary()).to_pylist()
    for text_idx, (text, raw_spans) in enumerate(zip(encoded, span_lists.to_pylist())):
        starts = np.append(words.starts[words.of(text_idx)], len(text))
        spans = _merge_spans(
            sorted((span["start"], span["end"]) for span in raw_spans or ())
        )
        byte_offsets = [
            0,
            *(starts[word_idx] for span in spans for word_idx in span),
            len(text),
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
        )
        results.append(
            (
                len(starts) - 1,
                sum(end - start for start, end in spans),
                spans,
                remaining_text,
            )
        )
    return results


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
