"""Tests for the IP list queries: row ordering and file names with boundary dates."""

from pathlib import Path

import pytest

from flowsurge.queries import lists, report
from flowsurge.sources.warehouse import Warehouse
from tests.builders import BOUNDARY_FILE_NAMES, KICKOFF, A, make_list_lines


@pytest.fixture(scope="module")
def with_edge_lists(spark, data_dir, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("edges")
    boundary_lines = make_list_lines(
        *((name, KICKOFF, [A]) for name in BOUNDARY_FILE_NAMES)
    )
    lines = Warehouse(spark, data_dir).ip_list_lines.union(boundary_lines)
    lines.write.parquet(str(warehouse_dir / "ip_list_lines.parquet"))
    for table_path in Path(data_dir).iterdir():
        if not (warehouse_dir / table_path.name).exists():
            (warehouse_dir / table_path.name).symlink_to(table_path)
    return str(warehouse_dir)


@pytest.mark.parametrize(
    ("query", "more_rows"),
    [
        (report.match_ip_traffic, 0),
        (report.flows_around_kickoffs, 0),
        (report.replace_report_by_kickoff, 0),
        (report.missing_listed_ips, 3),
        (lists.lists_against_detector, 0),
        (lists.list_churn, 3),
        (lists.repeat_offenders, 1),
    ],
)
def test_boundary_date_kickoffs_behave_like_kickoffs_without_flows(
    spark, data_dir, with_edge_lists, query, more_rows
):
    assert (
        query(spark, with_edge_lists).count()
        == query(spark, data_dir).count() + more_rows
    )


def test_match_traffic_is_sorted_by_kickoff_and_timestamp(spark, data_dir):
    rows = report.match_ip_traffic(spark, data_dir).collect()
    sort_keys = [(row.ko_timestamp, row.timestamp) for row in rows]
    assert len(set(sort_keys)) > 100 and sort_keys == sorted(sort_keys)
