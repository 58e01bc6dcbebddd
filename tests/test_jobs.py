import os

import pytest

from flowsurge import schemas
from flowsurge.periods import DayRange
from flowsurge.plans.backfill import Backfill
from flowsurge.plans.match_day import run_match_days
from flowsurge.plans.publish import publish_ip_lists
from tests.builders import (
    DAY,
    KICKOFF,
    SEASON,
    A,
    B,
    C,
    at,
    day,
    files_in,
    make_flow,
    make_list_file_name,
    rates,
    collect_sorted_rows,
    make_surge_flows,
    warehouse,
)

NEXT_KICKOFF = at("18:00", 2)


def raise_storage_error(*args):
    raise OSError("storage is down")


def reported(table):
    return collect_sorted_rows(table.read().select("ko_timestamp", "ip").distinct())


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_publishes_ip_lists_for_dates_with_fixture_and_traffic(spark, tmp_path, caplog):
    rows = [row for offset in (0, 1, 3) for row in rates(A, range(216, 238), offset)]
    lines = [schemas.IP_TRAFFIC.names, *rows, ["no record"]]
    (tmp_path / "traffic.csv").write_text(
        "\n".join(",".join(map(str, line)) for line in lines)
    )
    matches = [(0, "18:00:00"), (0, "18:00:00"), (0, "12:00:00"), (0, "TBC")]
    matches += [(2, "18:00:00"), (3, "18:00:00")]
    fixtures = [
        "season,date,ko_time",
        *(f"{SEASON},{day(n)},{time}" for n, time in matches),
    ]
    (tmp_path / "fixtures.csv").write_text("\n".join(fixtures))

    paths = [str(tmp_path / name) for name in ("traffic.csv", "fixtures.csv", "lists")]
    file_names = publish_ip_lists(spark, *paths, days=DayRange(last=day(2)))

    written_files = {
        path.name: path.read_text() for path in (tmp_path / "lists").iterdir()
    }
    assert written_files == {
        make_list_file_name(at("12:00")): "ip\n",
        make_list_file_name(KICKOFF): f"ip\n{A}\n",
    }
    assert (
        file_names == sorted(written_files) and "Bad traffic lines: 1," in caplog.text
    )


def test_match_day_pipeline_end_to_end_and_rerun_without_detections(tmp_path):
    unscheduled_kickoff = at("12:00")
    mapped_ip = f"::ffff:{B}"
    rows = [
        *make_surge_flows(),
        *make_surge_flows(ipv6=mapped_ip, ip=B),
        *make_surge_flows(unscheduled_kickoff, C),
        *make_surge_flows(NEXT_KICKOFF, C),
    ]
    matches = [KICKOFF, unscheduled_kickoff, NEXT_KICKOFF]
    calendar = [(SEASON, 31, kickoff, "PL") for kickoff in (KICKOFF, NEXT_KICKOFF)]
    paths = str(tmp_path / "lists"), str(tmp_path / "report")

    idle_day_flows = make_surge_flows(at("18:00", 1))
    run = run_match_days(
        warehouse(rows + idle_day_flows, matches, match_calendar=calendar), *paths
    )

    assert run.list_names == sorted(map(make_list_file_name, matches))
    assert (
        tmp_path / "lists" / make_list_file_name(KICKOFF)
    ).read_text() == f"ip\n{A}\n{mapped_ip}\n"
    assert list(run.rejected) == [unscheduled_kickoff]
    assert collect_sorted_rows(run.missing) == [(KICKOFF, mapped_ip)]
    assert reported(run.table) == [(KICKOFF, A), (NEXT_KICKOFF, C)]
    assert collect_sorted_rows(run.table.read(), "piracy_gbps") == [(1.0,)] * 44

    rerun = run_match_days(warehouse([], matches), *paths, days=DayRange.single(DAY))
    assert reported(rerun.table) == [(NEXT_KICKOFF, C)]


def test_rerun_deletes_rows_for_rejected_kickoff_and_keeps_list_for_expired_day(
    tmp_path,
):
    paths = str(tmp_path / "lists"), str(tmp_path / "report")
    assert reported(run_match_days(warehouse(make_surge_flows()), *paths).table) == [
        (KICKOFF, A)
    ]

    ambiguous_calendar = [(SEASON, week, KICKOFF, "PL") for week in (31, 32)]
    rerun = run_match_days(
        warehouse(make_surge_flows(), match_calendar=ambiguous_calendar), *paths
    )
    assert list(rerun.rejected) == [KICKOFF] and reported(rerun.table) == []

    run_match_days(warehouse([make_flow(at("12:00", 1))]), *paths)
    assert (
        tmp_path / "lists" / make_list_file_name(KICKOFF)
    ).read_text() == f"ip\n{A}\n"


def test_backfill_reprocesses_date_on_late_arrivals_but_not_on_expiry(tmp_path):
    def run_backfill(rows):
        job = Backfill(warehouse(rows), str(tmp_path))
        return job.run(DAY, DAY), collect_sorted_rows(job.status())

    late_flows = make_surge_flows(ip=B, late=1)
    assert run_backfill(make_surge_flows()) == ([DAY], [(DAY, "done", 1, 22, 1)])
    assert run_backfill(make_surge_flows() + late_flows) == (
        [DAY],
        [(DAY, "done", 1, 44, 2)],
    )
    assert run_backfill(late_flows * 3) == ([], [(DAY, "done", 1, 44, 2)])


def test_resumed_backfill_reprocesses_only_incomplete_dates(tmp_path, monkeypatch):
    tables = warehouse(
        [*make_surge_flows(), *make_surge_flows(NEXT_KICKOFF)],
        [KICKOFF, NEXT_KICKOFF, at("18:00", 3)],
    )
    initial_job = Backfill(tables, str(tmp_path))
    initial_job.run(DAY, DAY)
    completed_files = files_in(tmp_path / "traffic") | files_in(tmp_path / "detections")

    monkeypatch.setattr(initial_job.detections, "replace", raise_storage_error)
    with pytest.raises(OSError):
        initial_job.run(DAY, day(3))
    assert initial_job.traffic.read([day(2)]).count() == 22

    resumed_job = Backfill(tables, str(tmp_path))
    assert resumed_job.run(DAY, day(3)) == [day(2), day(3)]
    assert collect_sorted_rows(resumed_job.status()) == [
        (day(0), "done", 1, 22, 1),
        (day(1), "skipped", 0, 0, 0),
        (day(2), "done", 1, 22, 1),
        (day(3), "done", 1, 0, 0),
    ]
    assert completed_files <= files_in(tmp_path)
    assert resumed_job.run(DAY, day(3)) == []
