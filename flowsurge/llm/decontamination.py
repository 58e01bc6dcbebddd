"""Detect benchmark contamination in training documents, including edited copies.

All word n-grams of the benchmark items are used as seeds, regardless of their frequency. Passages
around seed hits are joined to the items on those seeds, and each pair with at least two hits is
scored by Smith-Waterman (1981) local alignment. Only passages are shuffled, never the full corpus,
and the benchmark may be of any size.

Additional skip-gram seeds tolerate single-word edits, so a copy is detected even if every second
word is edited. Items too short to produce two seeds are matched in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.llm.batches import Columns, batch_column, map_batches
from flowsurge.llm.bloom import BloomFilter
from flowsurge.llm.documents import select_row_key_and_text, sanitize_text, exclude_rows
from flowsurge.llm.words import GOLDEN_RATIO_64, Words, tokenize_cjk_aware
from flowsurge.session import materialise_as_parquet

# Alignment scores for a word match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SEED_HITS = 2
# Step sizes between consecutive words of a skip-gram seed. Longer seeds repeat the pattern.
SEED_STEPS = tuple(product((1, 2), repeat=3))

PASSAGE_SCHEMA = (
    "struct<words: array<long>, starts: array<int>, ends: array<int>, "
    "hit_grams: array<long>, hit_positions: array<int>>"
)

# The start word index and signed hash of each seed.
Seeds = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds. Scores are in words: an exact ten-word match scores 10.

    Attributes:
        seed_words: The seed length in words. Items of this length or shorter must match in full.
        min_similarity: The minimum alignment score as a fraction of the item's length.
        min_score: The minimum absolute score, unless the whole item matches.
        sure_score: The score at which a match always counts, regardless of item length.
    """

    seed_words: int = 3
    min_similarity: float = 0.6
    min_score: float = 8
    sure_score: float = 13


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it contains.

    Words are alphanumeric runs or single Chinese or Japanese characters; case, punctuation and
    whitespace are ignored. Null and empty texts never match, null ids are preserved, and duplicate
    rows count once. Ties within a document are broken by the earliest match.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark_df: DataFrame with ``item_id`` and ``text`` columns.
        rule: The contamination thresholds.

    Returns:
        ``doc_id``, ``item_id``, the best alignment's ``score``, that score normalized to a
        ``similarity`` between 0 and 1, and the match's ``start`` and ``end`` in code points.
    """
    pairs_df = _find_contaminated_pairs(docs, benchmark_df, rule)
    return pairs_df.select(
        "row.doc_id", "item_id", "score", "similarity", "start", "end"
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_df = (
        _find_contaminated_pairs(docs, benchmark_df, rule).select("row").distinct()
    )
    return exclude_rows(docs, materialise_as_parquet(contaminated_df, "leaking"))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's raw score and start and end word offsets in ``passage``."""
    # Each cell packs the score into its high 32 bits and the alignment start into its low 32 bits.
    match, mismatch, gap = (np.int64(score << 32) for score in (MATCH, MISMATCH, GAP))
    initial_cells = np.arange(len(passage) + 1)
    gap_penalties = initial_cells * gap
    cells = initial_cells
    best = (0, 0, 0)
    for word in item:
        diagonal = cells[:-1] + np.where(passage == word, match, mismatch)
        cells = np.maximum(cells + gap, initial_cells)
        cells[1:] = np.maximum(cells[1:], diagonal)
        cells = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int(np.argmax(cells >> 32))
        score, start = divmod(int(cells[end]), 1 << 32)
        if score > best[0]:
            best = score, start, end
    return best


def _find_contaminated_pairs(
    docs: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    texts_df = select_row_key_and_text(docs)
    item_texts_df = benchmark_df.select("item_id", sanitize_text().alias("text"))
    item_texts_df = item_texts_df.withColumn("item", F.md5("text"))
    items_df = materialise_as_parquet(
        _tokenize_items(item_texts_df.select("item", "text").distinct(), rule), "items"
    )
    seeds_df, group_items_df = _group_seeds_by_items(items_df)
    passages_df = materialise_as_parquet(
        _extract_candidate_passages(texts_df, seeds_df, items_df, rule), "passages"
    )

    hits_df = passages_df.select(
        "passage", F.inline(F.arrays_zip("hit_grams", "hit_positions"))
    )
    candidates_df = (
        hits_df.toDF("passage", "gram", "position")
        .join(seeds_df, "gram")
        .groupBy("passage", "stretch")
        .agg(F.min("position"), F.max("position"), F.count("*"))
        .toDF("passage", "stretch", "first_hit", "last_hit", "hits")
        .join(group_items_df, "stretch")
        .groupBy("passage", "item")
        .agg(F.min("first_hit"), F.max("last_hit"), F.sum("hits"))
        .toDF("passage", "item", "first_hit", "last_hit", "hits")
        .filter(F.col("hits") >= MIN_SEED_HITS)
    )
    input_cols = ["item_words", "words", "starts", "ends", "first_hit", "last_hit"]
    alignment = batch_column(
        _compute_alignments,
        "struct<score: double, start: long, end: long>",
        *input_cols,
    )
    base_threshold = F.greatest(
        F.col("length") * rule.min_similarity, F.lit(rule.min_score)
    )
    threshold = F.least(base_threshold, F.lit(rule.sure_score), "length")
    # Words missing from the passage cannot score, so pairs sharing only a short template are pruned.
    score_upper_bound = F.col("length") - F.size(F.array_except("item_words", "words"))
    sort_key = F.struct(-F.col("alignment.score"), "alignment")
    best_alignment = F.min_by(F.struct("alignment.*", "length"), sort_key)
    return (
        candidates_df.join(items_df, "item")
        .join(passages_df, "passage")
        .filter(score_upper_bound >= threshold)
        .select("row", "item", "length", alignment.alias("alignment"))
        .groupBy("row", "item")
        .agg(best_alignment.alias("best"))
        .select("row", "item", "best.*")
        .filter(F.col("score") >= threshold)
        .withColumn("similarity", F.col("score") / F.col("length"))
        .join(
            materialise_as_parquet(
                item_texts_df.select("item", "item_id").distinct(), "names"
            ),
            "item",
        )
    )


def _tokenize_items(items_df: DataFrame, rule: ContaminationRule) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_cjk_aware(batch["text"])
        lengths = np.diff(words.bounds)
        seeds = list(_generate_seeds(words, rule))
        for size in range(1, rule.seed_words + 1):
            starts, ngrams = _whole_item_seeds(words, size)
            is_whole_item = lengths[words.owners[starts]] == size
            seeds.append((starts[is_whole_item], ngrams[is_whole_item]))
        starts, ngrams = _sort_seeds(seeds)
        return {
            "item": batch["item"],
            "length": lengths,
            "item_words": pa.ListArray.from_arrays(
                words.bounds, words.hashes.view(np.int64)
            ),
            "grams": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds), ngrams
            ),
        }

    schema = "item string, length long, item_words array<long>, grams array<long>"
    return map_batches(items_df, tokenize_batch, schema)


def _group_seeds_by_items(items_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``gram``-to-``stretch`` and ``stretch``-to-``item`` mappings.

    ``stretch`` identifies a group of seeds that occur in the same set of items. Hits are aggregated
    per group, so text shared by many items is looked up once and joined to each item once.
    """
    ngrams_df = items_df.select(
        "item", F.explode(F.array_distinct("grams")).alias("gram")
    )
    group_key = F.bit_xor(F.xxhash64("item")).alias("stretch")
    seeds_df = materialise_as_parquet(ngrams_df.groupBy("gram").agg(group_key), "seeds")
    group_items_df = (
        ngrams_df.join(seeds_df, "gram").select("stretch", "item").distinct()
    )
    return seeds_df, materialise_as_parquet(group_items_df, "holders")


def _generate_seeds(words: Words, rule: ContaminationRule) -> Iterator[Seeds]:
    """Yield contiguous n-grams, then skip-grams of n + 1 words that may skip single words.

    Skips do not affect the hash, so skip-grams match across substitutions, insertions and deletions.
    """
    yield words.ngrams(rule.seed_words)
    for offsets in {
        tuple(np.resize(steps, rule.seed_words).cumsum()) for steps in SEED_STEPS
    }:
        starts = words.ngram_starts(offsets[-1] + 1)
        ngrams = words.hashes[: -offsets[-1]]
        for offset in offsets:
            ngrams = (
                ngrams * GOLDEN_RATIO_64 + words.hashes[offset : offset + len(ngrams)]
            )
        yield starts, ngrams[starts].view(np.int64)


def _whole_item_seeds(words: Words, size: int) -> Seeds:
    """Return n-grams of ``size`` words, with hashes inverted so they only match whole items."""
    starts, ngrams = words.ngrams(size)
    return starts, ~ngrams


def _sort_seeds(seeds: list[Seeds]) -> Seeds:
    starts, ngrams = map(np.concatenate, zip(*seeds))
    order = np.argsort(starts, kind="stable")
    return starts[order], ngrams[order]


def _find_seed_hits(
    words: Words,
    bloom_filter: BloomFilter,
    rule: ContaminationRule,
    short_lengths: list[int],
) -> Seeds:
    """Return seeds that pass the Bloom filter. A whole-item hit counts ``MIN_SEED_HITS`` times."""

    def filter_seeds(starts: np.ndarray, ngrams: np.ndarray, repeats: int) -> Seeds:
        indices = np.flatnonzero(bloom_filter.may_hold(ngrams)).repeat(repeats)
        return starts[indices], ngrams[indices]

    ngram_hits = [filter_seeds(*seeds, 1) for seeds in _generate_seeds(words, rule)]
    whole_item_hits = [
        filter_seeds(*_whole_item_seeds(words, size), MIN_SEED_HITS)
        for size in short_lengths
    ]
    return _sort_seeds(ngram_hits + whole_item_hits)


def _extract_candidate_passages(
    texts_df: DataFrame,
    seeds_df: DataFrame,
    items_df: DataFrame,
    rule: ContaminationRule,
) -> DataFrame:
    """Extract one passage per cluster of seed hits, with enough context to contain any item."""
    short_length = F.when(F.col("length").between(1, rule.seed_words), F.col("length"))
    max_length, short_lengths = items_df.agg(
        F.max("length"), F.collect_set(short_length)
    ).first()
    bloom_filter = BloomFilter(seeds_df.select("gram"))
    margin = 2 * (max_length or 0)

    def cluster_hits(
        words: Words, doc_slice: slice, hits: np.ndarray, ngrams: np.ndarray
    ) -> Iterator[dict]:
        split_indices = np.flatnonzero(np.diff(hits) > margin) + 1
        for positions, hit_ngrams in zip(
            np.split(hits, split_indices), np.split(ngrams, split_indices)
        ):
            if len(positions) >= MIN_SEED_HITS:
                start = max(doc_slice.start, positions[0] - margin)
                window = slice(start, min(doc_slice.stop, positions[-1] + margin))
                yield {
                    "words": words.hashes[window].view(np.int64),
                    "starts": words.starts[window].astype(np.int32),
                    "ends": words.ends[window].astype(np.int32),
                    "hit_grams": hit_ngrams,
                    "hit_positions": (positions - start).astype(np.int32),
                }

    def extract_passages(batch: pa.Array) -> list[list[dict]]:
        words = tokenize_cjk_aware(batch)
        positions, ngrams = _find_seed_hits(words, bloom_filter, rule, short_lengths)
        bounds = np.searchsorted(positions, words.bounds)
        passages = [[] for _ in range(len(batch))]
        for doc_index in np.flatnonzero(np.diff(bounds) >= MIN_SEED_HITS):
            hit_slice = slice(bounds[doc_index], bounds[doc_index + 1])
            passages[doc_index] += cluster_hits(
                words, words.of(doc_index), positions[hit_slice], ngrams[hit_slice]
            )
        return passages

    passages_df = texts_df.select(
        "row",
        F.inline(batch_column(extract_passages, f"array<{PASSAGE_SCHEMA}>", "text")),
    )
    return passages_df.withColumn("passage", F.monotonically_increasing_id())


def _compute_alignments(*columns: pa.Array) -> list[tuple[float, int, int]]:
    """Return the score and code point span of each item's best alignment near its seed hits."""
    results, cache = [], {}
    for item, passage, starts, ends, first_hit, last_hit in zip(*columns):
        margin = 2 * len(item)
        offset = max(0, first_hit.as_py() - margin)
        window = passage.values.to_numpy()[offset : last_hit.as_py() + margin]
        raw_score, start, end = _align_cached(item.values.to_numpy(), window, cache)
        span = starts[offset + start].as_py(), ends[offset + end - 1].as_py()
        results.append((raw_score / MATCH, *span))
    return results


def _align_cached(
    item: np.ndarray, passage: np.ndarray, cache: dict
) -> tuple[int, int, int]:
    """Run :func:`align`, reusing the cached result for pairs that differ only in unshared words."""
    _, masked_item = _mask_unshared_words(item, passage, blank=0)
    offset, masked_passage = _mask_unshared_words(passage, item, blank=1)
    key = masked_item.tobytes(), masked_passage.tobytes()
    if key not in cache:
        cache[key] = align(masked_item, masked_passage)
    score, start, end = cache[key]
    return score, offset + start, offset + end


def _mask_unshared_words(
    words: np.ndarray, other_words: np.ndarray, blank: int
) -> tuple[int, np.ndarray]:
    """Replace words missing from ``other_words`` with ``blank`` and trim them from both ends.

    Returns:
        The offset of the first shared word, and the masked, trimmed array.
    """
    is_shared = np.isin(words, other_words)
    start = int(is_shared.argmax())
    end = len(words) - int(is_shared[::-1].argmax())
    return start, np.where(is_shared, words, blank)[start:end]
