from itertools import combinations

import numpy as np
import pytest

from flowsurge.operators import similarity
from flowsurge.operators.cells import CELL_KEYS, partition_into_cells
from flowsurge.operators.fixtures import with_kickoff_date
from flowsurge.queries.detection import ip_day_vectors
from flowsurge.sources.warehouse import Warehouse
from tests.builders import DAY, day, make_df, collect_sorted_rows


def make_noisy_series(count, seed):
    rng = np.random.default_rng(seed)
    base_vectors = rng.random((4, 12))
    return [
        (base_vectors[n % 4] + rng.normal(0, 0.08, 12)).tolist() for n in range(count)
    ]


def test_mirrored_pairs_match_brute_force_with_tiled_subnets():
    series = {
        f"10.0.{n % 3 // 2}.{n}": v for n, v in enumerate(make_noisy_series(60, seed=6))
    }
    expected = {
        (a, b): correlation
        for a, b in combinations(sorted(series), 2)
        if a.rpartition(".")[0] == b.rpartition(".")[0]
        and (correlation := np.corrcoef(series[a], series[b])[0, 1]) >= 0.9
    }
    base_vector = series["10.0.0.0"]
    ignored = [(DAY, "10.0.0.200", [1.0] * 12), (day(1), "10.0.0.201", base_vector)]
    ignored += [(DAY, "2001:db8::1", base_vector), (DAY, "2001:db8::2", base_vector)]
    rows = [(DAY, ip, vector) for ip, vector in series.items()] + ignored
    vectors = make_df(rows, "bf_date date, ip string, gbps array<double>")

    actual = similarity.mirrored_server_pairs(vectors, tile_size=3).collect()

    assert len(actual) == len(expected) > 50
    assert {(row.ip_a, row.ip_b): row.correlation for row in actual} == pytest.approx(
        expected
    )


def test_nearest_neighbour_search_is_exact_when_probing_all_cells():
    rows = [
        (DAY, f"10.0.0.{n}", vector)
        for n, vector in enumerate(make_noisy_series(90, seed=7))
    ]
    rows += [(DAY, f"10.0.1.{n}", [0.0] * 12) for n in range(45)]
    rows += [(day(1), "10.0.0.1", [0.0] * 12), (day(1), "10.0.0.2", [1.0] * 12)]
    rows += [(day(2), "10.0.0.1", [0.5] * 12)]
    expected = []
    for date, ip, vector in rows:
        neighbours = sorted(
            (
                round(float(np.linalg.norm(np.subtract(vector, other_vector))), 9),
                other_ip,
            )
            for other_date, other_ip, other_vector in rows
            if other_date == date and other_ip != ip
        )
        expected += [
            (date, ip, n + 1, other_ip, distance)
            for n, (distance, other_ip) in enumerate(neighbours[:5])
        ]
    vectors = make_df(rows, "bf_date date, ip string, normalised array<double>")

    actual = similarity.lookalike_series(
        vectors, vectors, visits=1_000, cell_size=8, tile_size=10
    )

    assert collect_sorted_rows(actual) == sorted(expected)


def test_comparisons_per_probe_are_bounded_and_dates_are_indexed_independently():
    def build_index(sizes):
        rows = [
            (day(offset), f"10.0.{n // 256}.{n % 256}", vector)
            for offset, size in enumerate(sizes)
            for n, vector in enumerate(make_noisy_series(size, seed=offset))
        ]
        vectors = make_df(rows, "bf_date date, ip string, vector array<double>")
        return partition_into_cells(
            vectors, vectors.where("ip LIKE '%0'"), visits=8, cell_size=32
        )

    members, probes = build_index([600, 6_000])
    comparisons = (
        probes.join(members.drop("ip"), CELL_KEYS).groupBy("bf_date", "ip").count()
    )
    (_, small_day_avg), (_, large_day_avg) = collect_sorted_rows(
        comparisons.groupBy("bf_date").avg("count")
    )
    assert large_day_avg < 1.3 * small_day_avg and max(
        collect_sorted_rows(members.groupBy(CELL_KEYS).count(), "count")
    ) <= (32,)
    for multi_day_df, single_day_df in zip((members, probes), build_index([600])):
        assert collect_sorted_rows(
            multi_day_df.where(multi_day_df.bf_date == DAY)
        ) == collect_sorted_rows(single_day_df)


def test_nearest_neighbour_search_has_high_recall_with_default_visits(
    spark, large_data_dir
):
    vectors = ip_day_vectors(spark, large_data_dir)
    probes = with_kickoff_date(
        Warehouse(spark, large_data_dir).ip_verdicts.where("is_restream")
    )
    actual = similarity.lookalike_series(vectors, probes, cell_size=16).toPandas()
    vectors_by_date = {
        date: pdf.set_index("ip") for date, pdf in vectors.toPandas().groupby("bf_date")
    }
    matrices = {date: np.stack(pdf.normalised) for date, pdf in vectors_by_date.items()}

    hits = 0
    for (date, ip), neighbours in actual.groupby(["bf_date", "ip"]):
        distances = np.linalg.norm(
            matrices[date] - vectors_by_date[date].normalised[ip], axis=1
        )
        assert neighbours.neighbour_ip.nunique() == 5
        hits += (neighbours.distance <= np.sort(distances)[5] + 1e-6).sum()
    assert hits / len(actual) > 0.97
