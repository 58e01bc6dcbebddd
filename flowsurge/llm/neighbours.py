"""Nearest neighbours by cosine, as a block matrix join with 8-bit products.

Queries and candidates are dealt into blocks, and each pair of blocks is one tile of bounded size.
A tile multiplies the vectors' 8-bit codes. The length of each vector's rounding error bounds how
far a product can be from the true cosine, which rules out nearly all pairs. The others are computed
again in double precision, and heaps merge the tiles' winners. Since the bounds are strict, the
result is that of comparing everything exactly.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.llm.batches import Columns, map_partitions, prepare

MAX_QUANTIZED_VALUE = 127
# Sums of products of codes are exact in single precision, where BLAS is fastest, up to this length.
MAX_EXACT_FLOAT32_DIMENSIONS = (1 << 24) // MAX_QUANTIZED_VALUE**2
# Covers the floating-point rounding in the bounds themselves.
ERROR_TOLERANCE = 1e-5
# The number of values in the largest array that a tile makes at a time.
WORK_VALUES = 1 << 20

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
RESULT_BATCH_SIZE = 10_000


class _QuantizedBlock(NamedTuple):
    """Vectors and their 8-bit codes: ``vector / norm`` is within ``error`` of ``step * code``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 5,
    block_values: int = 1 << 20,
) -> DataFrame:
    """For each query, the ``count`` candidates with the largest cosine, or all if there are fewer.

    A query never finds its own id, and ties go to the smaller id. Rows with a null id, and vectors
    that are null, zero or hold null or non-finite values, take no part. Only vectors of equal
    length are compared. Each candidate row can take a rank, also if it repeats another. Of queries
    with the same id only the least vector is asked. If either table is empty, so is the result.

    Args:
        queries: Rows of ``vec_id`` and ``embedding``.
        candidates: Rows of ``vec_id`` and ``embedding``.
        count: Neighbours per query.
        block_values: The numbers per block, of eight bytes each. Larger blocks mean less shuffling.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and the cosine as ``score``.
    """
    if count < 1:
        raise ValueError("At least one neighbour must be asked for")
    prepare(queries.sparkSession)
    asked = (
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    offered = _filter_valid_embeddings(candidates)
    rows = _block_count(asked, block_values)
    columns = _block_count(offered, block_values)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        found = (
            _search_tile(_quantize_block(left), _quantize_block(right), count)
            if len(left) and len(right)
            else ()
        )
        return pa.Table.from_batches(
            [pa.record_batch(part, schema) for part in found], schema
        )

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        ranked = _merge_top_k(batches, count)
        while part := list(islice(ranked, RESULT_BATCH_SIZE)):
            yield dict(zip(("query_id", "rank", "vec_id", "score"), zip(*part)))

    tile = ["tile_row", "tile_column", "dimensions"]
    rankable = _limit_duplicate_rows(offered, count)
    winners = (
        _assign_block_pairs(asked, "tile_row", rows, "tile_column", columns)
        .groupBy(*tile)
        .cogroup(
            _assign_block_pairs(
                rankable, "tile_column", columns, "tile_row", rows
            ).groupBy(*tile)
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    by_query = winners.repartition("query_id").sortWithinPartitions("query_id")
    return map_partitions(by_query, merge, RESULT_SCHEMA)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    # NaN counts as greater than infinity here, so it fails the test as well.
    largest = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    complete = F.size(F.array_compact(vector)) == F.size(vector)
    usable = (
        F.col("vec_id").isNotNull() & complete & (largest > 0) & (largest < math.inf)
    )
    return embeddings.filter(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def _limit_duplicate_rows(vectors: DataFrame, count: int) -> DataFrame:
    """Each row as often as it can take a rank. All its repeats would fall into one block."""
    repeats = F.least(F.count("*"), F.lit(count)).cast("int").alias("repeats")
    repeated = F.explode(F.array_repeat("vector", F.col("repeats"))).alias("vector")
    return vectors.groupBy("vec_id", "vector").agg(repeats).select("vec_id", repeated)


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(F.size("vector"))).first()[0] or 1) / block_values
    )


def _assign_block_pairs(
    vectors: DataFrame, own: str, blocks: int, other: str, other_blocks: int
) -> DataFrame:
    """Put each vector in one of its ``own`` side's blocks, to meet every block of the other."""
    return (
        vectors.withColumn(own, F.pmod(F.hash("vec_id", "vector"), blocks))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
        .withColumn("dimensions", F.size("vector"))
    )


def _quantize_block(table: pa.Table) -> _QuantizedBlock:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(len(table), -1)
    # Scaling by a power of two changes no cosine, and keeps the squares from overflowing.
    largest, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    norms = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    codes = np.rint(vectors * (MAX_QUANTIZED_VALUE / largest)).astype(np.int8)
    steps = largest / MAX_QUANTIZED_VALUE / norms
    errors = np.linalg.norm(vectors / norms - steps * codes, axis=1)
    return _QuantizedBlock(
        table["vec_id"].to_numpy(), vectors, norms[:, 0], codes, steps[:, 0], errors
    )


def _search_tile(
    queries: _QuantizedBlock, candidates: _QuantizedBlock, count: int
) -> Iterator[list[np.ndarray]]:
    """The ids and exact cosines of each query's best ``count`` candidates, strip by strip."""
    candidates = _limit_duplicate_vectors(candidates, count)
    exact_type = (
        np.float32
        if queries.codes.shape[1] <= MAX_EXACT_FLOAT32_DIMENSIONS
        else np.float64
    )
    candidate_codes = candidates.codes.T.astype(exact_type)
    height = max(1, WORK_VALUES // len(candidates.ids))
    for top in range(0, len(queries.ids), height):
        strip = _QuantizedBlock(*(part[top : top + height] for part in queries))
        products = strip.codes.astype(exact_type) @ candidate_codes
        rows, columns = _prune_candidates(strip, candidates, products, count)
        scores = _cosine_similarities(strip, candidates, rows, columns)
        order = np.lexsort((candidates.ids[columns], -scores, rows))
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        yield [strip.ids[rows[best]], candidates.ids[columns[best]], scores[best]]


def _limit_duplicate_vectors(
    candidates: _QuantizedBlock, count: int
) -> _QuantizedBlock:
    """Those copies of each vector that can take a rank. No error bound could rule out the others.

    Copies rank by id, and a query passes over at most ``count`` of them for having its own.
    """
    as_bytes = candidates.vectors.view(f"V{candidates.vectors[0].nbytes}")[:, 0]
    kinds = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((candidates.ids, kinds))
    places = np.arange(len(order)) - np.searchsorted(kinds[order], kinds[order])
    return _QuantizedBlock(*(part[order[places < 2 * count]] for part in candidates))


def _prune_candidates(
    queries: _QuantizedBlock,
    candidates: _QuantizedBlock,
    products: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose upper bound reaches what ``count`` candidates of their query are sure of."""
    estimates = products * queries.steps[:, None] * candidates.steps
    own = queries.ids[:, None] == candidates.ids
    estimates[own] = -np.inf
    errors = np.outer(1 + queries.errors, 1 + candidates.errors) - (1 - ERROR_TOLERANCE)
    place = max(len(candidates.ids) - count, 0)
    assured = np.partition(estimates - errors, place, axis=1)[:, [place]]
    return np.nonzero((estimates + errors >= assured) & ~own)


def _cosine_similarities(
    left: _QuantizedBlock, right: _QuantizedBlock, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    dots = np.empty(len(rows))
    step = max(1, WORK_VALUES // left.vectors.shape[1])
    for start in range(0, len(rows), step):
        part = slice(start, start + step)
        dots[part] = (left.vectors[rows[part]] * right.vectors[columns[part]]).sum(
            axis=1
        )
    return dots / (left.norms[rows] * right.norms[columns])


def _merge_top_k(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[tuple]:
    """Rank the tiles' winners, which arrive sorted by query, in a heap of ``count`` entries."""
    winners = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for query_id, own in groupby(winners, itemgetter(0)):
        best = heapq.nsmallest(count, ((-score, vec_id) for _, vec_id, score in own))
        for rank, (negated, vec_id) in enumerate(best, 1):
            yield query_id, rank, vec_id, -negated
