import math
from datetime import timedelta

import numpy as np
import pytest

from flowsurge.operators import sketches
from flowsurge.queries import sketches as queries
from flowsurge.queries.common_sql import FLOWS
from flowsurge.queries.rollup_sql import SOURCE_RATES
from tests.builders import (
    DAY,
    KICKOFF,
    ROUTER,
    A,
    B,
    at,
    day,
    make_flow,
    flows,
    collect_sorted_rows,
)
from tests.comparing import run_sql

SOURCES = f"SELECT * FROM ({FLOWS}) WHERE source IS NOT NULL AND flow_date IS NOT NULL"


def assert_close_counts(estimates, exact_counts):
    assert (abs(estimates - exact_counts) <= np.maximum(0.03 * exact_counts, 1)).all()


def test_distinct_sources_are_close_to_exact_counts(spark, large_data_dir):
    exact = run_sql(
        large_data_dir,
        f"""SELECT flow_date AS bf_date, src_asn AS asn, count(*) AS flow_count,
                   count(DISTINCT source) AS truth
            FROM ({SOURCES}) GROUP BY ALL""",
    ).to_pandas()
    approx = queries.approx_distinct_sources(spark, large_data_dir).toPandas()
    merged = exact.merge(approx, how="outer")
    assert len(merged) == len(exact) == len(approx)
    assert_close_counts(merged.sources, merged.truth)


def test_weekly_sources_are_close_to_exact_counts(spark, large_data_dir):
    exact = run_sql(
        large_data_dir,
        f"""WITH seen AS (
                SELECT DISTINCT exporter_ipv4_address AS exporter, flow_date, source
                FROM ({SOURCES})
            )
            SELECT exporter, bf_date, count(DISTINCT flow_date) AS days_seen,
                   count(DISTINCT source) FILTER (flow_date = bf_date) AS day_truth,
                   count(DISTINCT source) AS week_truth
            FROM (SELECT DISTINCT exporter, flow_date AS bf_date FROM seen)
            JOIN seen USING (exporter)
            WHERE bf_date - flow_date BETWEEN 0 AND 6 GROUP BY exporter, bf_date""",
    ).to_pandas()
    approx = queries.approx_weekly_sources(spark, large_data_dir).toPandas()
    merged = exact.merge(approx, how="outer")
    assert len(merged) == len(exact) == len(approx)
    assert_close_counts(merged.day_sources, merged.day_truth)
    assert_close_counts(merged.week_sources, merged.week_truth)


def test_sliding_window_counts_distinct_ips_over_seven_calendar_days():
    rows = [
        make_flow(at("12:00", n), ip)
        for n, ip in [(0, A), (0, A), (0, ""), (6, A), (7, B)]
    ]
    rows += [make_flow(None), make_flow(KICKOFF, None), make_flow(KICKOFF, router=None)]
    weekly_df = sketches.sliding_source_counts(
        sketches.daily_source_sketches(flows(rows))
    )
    expected = [(day(0), 1, 2, 2), (day(6), 2, 1, 2), (day(7), 2, 1, 2)]
    assert collect_sorted_rows(weekly_df) == [(ROUTER, *row) for row in expected]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    rates = run_sql(data_dir, SOURCE_RATES).to_pandas().dropna(subset="gbps")
    rates_by_date = {
        bf_date: np.sort(gbps) for bf_date, gbps in rates.groupby("bf_date").gbps
    }
    quantiles = queries.approx_rate_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * len(rates_by_date)
    for bf_date, percentile, count, gbps in quantiles:
        low, high = np.quantile(
            rates_by_date[bf_date], [(percentile + d) / 100 for d in (-0.5, 0.5)]
        )
        assert count == len(rates_by_date[bf_date]) and low <= gbps <= high


def test_heavy_hitter_share_threshold_is_inclusive():
    rows = [
        make_flow(KICKOFF, A, 2),
        make_flow(KICKOFF, B, 1),
        make_flow(KICKOFF, "big", 1_997),
    ]
    rows += [make_flow(KICKOFF, None), make_flow(KICKOFF, size=None), make_flow(None)]
    rows += [make_flow(at("12:00", 1), size=0)]
    expected = [(DAY, A, 2, 2_000), (DAY, "big", 1_997, 2_000)]
    assert collect_sorted_rows(sketches.find_heavy_hitters(flows(rows))) == expected


def test_sample_is_unbiased_and_independent_of_row_order():
    sizes = [None, 0, 1_000_000, 5_000_000, *[50_000, 400_000] * 5_000]
    rows = [
        make_flow(KICKOFF + timedelta(seconds=n), size=size)
        for n, size in enumerate(sizes)
    ]
    sample = collect_sorted_rows(sketches.sample_flows_by_size(flows(rows)))

    assert sample == collect_sorted_rows(
        sketches.sample_flows_by_size(flows(rows[::-1]).repartition(3))
    )
    assert sample[:2] == [(*rows[2], 1.0), (*rows[3], 1.0)]
    expected_small_count = sum(sizes[4:]) / 1_000_000
    assert abs(len(sample) - 2 - expected_small_count) < 4 * math.sqrt(
        expected_small_count
    )
    estimated_bytes = sum(size * weight for *_, size, _, _, weight in sample)
    assert estimated_bytes == pytest.approx(sum(sizes[2:]), rel=0.08)
