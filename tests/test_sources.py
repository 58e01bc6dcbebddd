import os

import pytest
from pyspark.errors import AnalysisException, ParseException

from flowsurge import schemas
from flowsurge.periods import DayRange
from flowsurge.plans.daily import load_flows
from flowsurge.sources import catalog
from flowsurge.sources.files import FileStore
from flowsurge.sources.tables import (
    PartitionedTable,
    SchemaError,
    report_table,
    scan_flows,
)
from flowsurge.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    KICKOFF,
    A,
    B,
    C,
    at,
    day,
    files_in,
    make_flow,
    flows,
    kickoffs,
    listed,
    collect_sorted_rows,
    traffic,
)

LATER_KICKOFF = at("20:15")


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "table"), schemas.LISTED, "ko_timestamp"
    )


def test_missing_table_reads_as_empty_and_allows_delete(table):
    table.delete([KICKOFF])
    assert table.read().isEmpty() and table.read().schema == schemas.LISTED


def test_replace_is_idempotent_and_preserves_other_partitions(table, tmp_path):
    table.append(listed({KICKOFF: [A, B], LATER_KICKOFF: [A]}))
    other_partition = tmp_path / "table" / "kickoff=20210412T201500Z"
    files_before = files_in(other_partition)

    for _ in range(2):
        table.replace(listed({KICKOFF: [C]}), [KICKOFF])
    assert collect_sorted_rows(table.read()) == [(KICKOFF, C), (LATER_KICKOFF, A)]

    table.replace(listed({}), [KICKOFF])
    assert collect_sorted_rows(table.read()) == [(LATER_KICKOFF, A)]
    assert files_before and files_in(other_partition) == files_before


def test_delete_removes_only_exact_timestamp_matches_from_storage(spark, table):
    table.append(listed({KICKOFF: [A], LATER_KICKOFF: [A]}))
    table.delete([KICKOFF.replace(tzinfo=None), at("20:15:00.000001"), at("09:00")])
    assert collect_sorted_rows(spark.read.parquet(table.path), "ko_timestamp") == [
        (LATER_KICKOFF,)
    ]


def test_replace_adds_no_rows_when_delete_fails(table, monkeypatch):
    def fail_delete(keys):
        raise OSError("storage refused")

    table.append(listed({KICKOFF: [A]}))
    monkeypatch.setattr(table, "delete", fail_delete)
    with pytest.raises(OSError):
        table.replace(listed({LATER_KICKOFF: [B]}), [KICKOFF, LATER_KICKOFF])
    assert collect_sorted_rows(table.read()) == [(KICKOFF, A)]


def test_delete_rejects_schema_mismatch_and_unexpected_files(spark, table, tmp_path):
    table.append(listed({KICKOFF: [A]}))
    with pytest.raises(SchemaError):
        report_table(spark, table.path).delete([KICKOFF])
    assert collect_sorted_rows(table.read()) == [(KICKOFF, A)]

    unexpected_file = tmp_path / "table" / "kickoff=20210412T180000Z" / "note.txt"
    unexpected_file.write_text("keep")
    with pytest.raises(FileExistsError):
        table.delete([KICKOFF])
    assert unexpected_file.exists()


def test_replace_leaves_table_unchanged_when_input_evaluation_fails(table):
    table.append(listed({KICKOFF: [A], LATER_KICKOFF: [B]}))
    failing_df = table.read([KICKOFF]).selectExpr(
        "ko_timestamp", "string(raise_error(ip)) AS ip"
    )
    with pytest.raises(Exception, match=A):
        table.replace(failing_df, [KICKOFF, LATER_KICKOFF])
    assert collect_sorted_rows(table.read()) == [(KICKOFF, A), (LATER_KICKOFF, B)]


def test_scan_prunes_partitions_and_reload_overwrites_date_partition(spark, tmp_path):
    expected = [
        make_flow(None, None, None, None, None, ipv6=None),
        *[make_flow(at("12:00:00.000001"))] * 2,
    ]
    load_flows(flows([*expected, make_flow(KICKOFF, late=2)]), str(tmp_path))
    load_flows(flows(expected), str(tmp_path))

    scanned_df = scan_flows(spark, str(tmp_path), DayRange(DAY, day(1)))
    assert collect_sorted_rows(scanned_df) == expected
    assert all(f"partition_date={DAY}" in path for path in scanned_df.inputFiles())
    assert scan_flows(spark, str(tmp_path)).count() == 4
    assert scan_flows(spark, str(tmp_path), DayRange.single(day(1))).isEmpty()


def test_missing_column_raises_schema_error(spark, tmp_path):
    path = str(tmp_path / "flows.parquet")
    flows([make_flow(KICKOFF)]).drop("src_asn").write.partitionBy(
        "partition_date"
    ).parquet(path)
    with pytest.raises(SchemaError, match="columns src_asn$"):
        scan_flows(spark, path)
    with pytest.raises(SchemaError, match="columns src_asn$"):
        Warehouse(spark, tmp_path).flows.count()


def test_parameterized_queries_prevent_sql_injection(spark):
    flows(
        [make_flow(KICKOFF, size=None), make_flow(LATER_KICKOFF)]
    ).createOrReplaceTempView("some_flows")
    result_df = catalog.sources_in_period(spark, "some_flows", KICKOFF, LATER_KICKOFF)
    assert collect_sorted_rows(result_df) == [(A, 1, 0, KICKOFF, KICKOFF)]

    # The SQL injection payloads are synthetic test data.
    sql = "SELECT * FROM IDENTIFIER(:table) WHERE ipv4_src_addr = :ip"
    assert catalog.query_tables(
        spark, sql, table="some_flows", ip="' OR '1'='1"
    ).isEmpty()
    with pytest.raises(ParseException):
        catalog.query_tables(spark, sql, table="some_flows WHERE 1=1 --", ip=A)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        catalog.query_tables(spark, sql, table="no_such_table", ip=A)
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        catalog.query_tables(spark, sql, table="some_flows")
    with pytest.raises(ValueError, match="ip"):
        catalog.query_tables(spark, sql, table="some_flows", ip=None)


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(FileExistsError):
        FileStore(spark).move(str(tmp_path / "a"), str(tmp_path / "b"))
    assert (tmp_path / "b").read_text() == "b"
