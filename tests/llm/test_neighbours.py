import math

import numpy as np
import pytest

from flowsurge.llm.neighbours import nearest_neighbours
from tests.llm.corpora import table, with_conflicting_columns


def embeddings(rows):
    return with_conflicting_columns(table("vec_id long, embedding array<double>", rows))


def collect_ranked_neighbours(queries, candidates, **options):
    result = nearest_neighbours(embeddings(queries), embeddings(candidates), **options)
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("block_values", [1_000, 1 << 20])
def test_matches_brute_force_even_when_quantized_codes_collide(block_values):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 24)) * rng.lognormal(size=(900, 1))
    vectors[::3] = vectors[0] + rng.normal(size=(300, 24)) * 1e-3
    vectors[1:100:3] = vectors[1]
    rows = list(enumerate(vectors.tolist()))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = []
    for query_id, _ in rows[::10]:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = sorted(
            set(range(900)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for rank, vec_id in enumerate(ranked_ids[:5], 1):
            expected.append(
                (query_id, rank, vec_id, pytest.approx(scores[vec_id], abs=1e-14))
            )
    assert (
        collect_ranked_neighbours(rows[::10], rows, block_values=block_values)
        == expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (2, [3.0 * 2**600, 4.0 * 2**600]),
        (1, [6.0, 8.0]),
        (3, [0.0, -1.0]),
        (3, [0.0, -1.0]),
        (4, [3.0, 4.0, 0.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors, 10),
    ]
    queries = [row for row in rows if row[0] not in (1, 2, 3)]
    assert collect_ranked_neighbours(queries, rows) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 3, -0.8),
        (0, 4, 3, -0.8),
    ]


def test_ranks_many_identical_vectors_by_id_even_when_query_id_is_duplicated():
    vector = [1.0] * 64
    rows = [(vec_id, vector) for vec_id in [*[0] * 3_000, 1, *range(1, 12_000)]]
    queries = [(vec_id, vector) for vec_id in range(0, 12_000, 6)]
    expected = [
        (query_id, rank, vec_id, 1)
        for query_id, _ in queries
        for rank, vec_id in enumerate([0] * 5 if query_id else [1, 1, 2, 3, 4], 1)
    ]
    assert collect_ranked_neighbours(queries, rows) == expected


def test_empty_queries_or_candidates_return_no_rows():
    assert (
        collect_ranked_neighbours([], [(1, [1.0])])
        == collect_ranked_neighbours([(1, [1.0])], [])
        == []
    )
