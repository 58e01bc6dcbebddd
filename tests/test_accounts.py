"""Tests for jobs that produce a per-file audit summary. The malformed files are synthetic."""

import os

from flowsurge.cli import EXIT_PARTIALLY_REJECTED, main
from flowsurge.plans.imports import TrafficImport
from tests.builders import (
    DAY,
    A,
    B,
    C,
    at,
    collect_sorted_rows,
    warehouse,
)

STANDARD_HEADER = "bf_date,bf_time,asn,ip,gbps,gbps_day"


def test_import_uses_per_file_headers_and_does_not_duplicate_on_rerun(
    spark, tmp_path, caplog
):
    record = f"{DAY},18:00:00,7,{A},0.5,9"
    custom_header = 'note,"gbps_day",gbps,ip,bf_time,bf_date,gbps'
    custom_record = f'"a, b",9,0.25,{B},18:05:00,{DAY},junk'
    files = {
        "plain.csv": [
            STANDARD_HEADER,
            record,
            "",
            record,
            STANDARD_HEADER,
            f"{DAY},18:00:00,7,{C},1,1",
            "junk",
        ],
        "other.csv": [
            custom_header,
            custom_record,
            custom_header,
            f"{custom_record},more",
            STANDARD_HEADER,
        ],
        "headless.csv": [record, STANDARD_HEADER, record],
        "bare.csv": [STANDARD_HEADER],
    }
    exports_dir = tmp_path / "exports"
    table_path = str(tmp_path / "table")
    output_path = str(tmp_path / "out")
    exports_dir.mkdir()
    for name, lines in files.items():
        (exports_dir / name).write_text("\n".join(lines))
    job = TrafficImport(spark, table_path)

    expected_audit = [
        ("bare.csv", True, 0, 0, 0, 0, 0),
        ("headless.csv", False, 0, 0, 0, 0, 0),
        ("other.csv", True, 1, 2, 1, 1, 0.25),
    ]
    assert collect_sorted_rows(job.run(str(exports_dir))) == [
        *expected_audit,
        ("plain.csv", True, 3, 1, 2, 1, 1),
    ]
    assert "headless.csv" in caplog.text

    (exports_dir / "plain.csv").write_text("\n".join([*files["plain.csv"], record]))
    rerun_args = [
        "import",
        "--traffic",
        str(exports_dir),
        "--table",
        table_path,
        "--output",
        output_path,
    ]
    assert main(rerun_args, spark) == EXIT_PARTIALLY_REJECTED
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        *expected_audit,
        ("plain.csv", True, 4, 1, 3, 1, 1.5),
    ]
    assert collect_sorted_rows(job.table.read(), "asn", "ip") == [
        (None, B),
        (7, A),
        (7, A),
        (7, A),
    ]
    assert collect_sorted_rows(job.rejects.read(), "line") == [
        (f"{custom_record},more",),
        (STANDARD_HEADER,),
        ("junk",),
    ]
