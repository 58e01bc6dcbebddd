import pytest

from flowsurge.cli import EXIT_PARTIALLY_REJECTED, main
from flowsurge.sources.tables import report_table
from tests.builders import (
    DAY,
    KICKOFF,
    SEASON,
    A,
    make_list_file_name,
    rates,
    collect_sorted_rows,
    make_surge_flows,
    traffic,
    warehouse,
)

LOOKUP_TABLES = [
    "bucket_scale",
    "suspect_asn",
    "routers",
    "vpn_ips",
    "season_fixtures",
    "match_calendar",
]
STREAM_COMMAND = "stream --data {data} --folder {out} --state-partitions 2"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    tables = warehouse(make_surge_flows())
    for name in LOOKUP_TABLES:
        getattr(tables, name).coalesce(1).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    tables.flows.coalesce(1).write.parquet(str(data_dir / "new"))
    main(
        f"load-flows --source {data_dir}/new --table {data_dir}/flows.parquet".split(),
        spark,
    )
    return data_dir


@pytest.fixture
def run(spark, data, tmp_path):
    return lambda command: main(command.format(data=data, out=tmp_path).split(), spark)


def test_commands_chain_end_to_end(spark, run, tmp_path, capsys):
    (tmp_path / "fixtures.csv").write_text(
        f"season,date,ko_time\n{SEASON},{DAY},18:00:00\n"
    )
    report = report_table(spark, str(tmp_path / "report"))

    run("rollup --data {data} --table {out}/traffic --first-day 2021-04-12")
    run("export --table {out}/traffic --folder {out}/csv")
    run("detect --traffic {out}/csv --fixtures {out}/fixtures.csv --lists {out}/inbox")
    assert capsys.readouterr().out.split() == [make_list_file_name(KICKOFF)]

    (tmp_path / "inbox" / "notes.txt").write_text("ip\n")
    exit_code = run(
        "report --data {data} --inbox {out}/inbox --processed {out}/done --table {out}/report"
    )
    assert exit_code == EXIT_PARTIALLY_REJECTED
    assert collect_sorted_rows(report.read(), "ip", "piracy_gbps") == [(A, 1.0)] * 22

    run("summarise top-offenders --table {out}/report --output {out}/top")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")), "rank", "ip"
    ) == [(1, A)]

    run("withdraw --table {out}/report 2021-04-12T19:00+01:00")
    assert report.read().isEmpty()


def test_report_accepts_custom_file_name_pattern(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "2021-04-12T19h00+0100.txt").write_text(A)
    pattern = r"(\d+)-(\d+)-(\d+)T(\d+)h(\d+)(.+)\.txt"
    path_args = (
        "--data {data} --inbox {out}/inbox --processed {out}/done --table {out}/report"
    )
    assert run(f"report {path_args} --name-pattern {pattern}") == 0
    assert report_table(spark, str(tmp_path / "report")).keys() == [KICKOFF]


def test_close_day_flushes_pending_live_alerts(spark, run, tmp_path):
    traffic(rates(A, range(216, 227))).write.parquet(str(tmp_path / "new"))
    assert run(f"{STREAM_COMMAND} live-alerts --close-day --arrivals {{out}}/new") == 0
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == 1


def test_thresholds_are_configurable(run, tmp_path):
    command = "match-days --data {data} --lists {out}/lists --table {out}/report --min-rise 0.2"
    assert run(command) == 0
    assert (tmp_path / "lists" / make_list_file_name(KICKOFF)).read_text() == "ip\n"


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("query source_day_totals --data {data} --output {out}/totals", "totals", 1),
        ("merge-late --data {data} --table {out}/rates 2021-04-12", "rates", 22),
        (
            "backfill --data {data} --folder {out} 2021-04-11 2021-04-12",
            "detections",
            1,
        ),
        (f"{STREAM_COMMAND} rates --close-day --arrivals {{data}}/new", "rates", 22),
        (f"{STREAM_COMMAND} dedup --arrivals {{data}}/flows.parquet", "flows", 22),
    ],
)
def test_command_writes_output_table(spark, run, tmp_path, command, table, rows):
    assert run(command) == 0
    assert spark.read.parquet(str(tmp_path / table)).count() == rows
