import pytest

from flowsurge.operators import baselines, fixtures, match_traffic, report, summaries
from tests.builders import (
    DAY,
    IDLE_ROUTER,
    KICKOFF,
    NETWORK,
    OTHER_NETWORK,
    SEASON,
    A,
    B,
    C,
    D,
    at,
    day,
    make_flow,
    make_df,
    kickoffs,
    listed,
    collect_sorted_rows,
    make_surge_flows,
    warehouse,
)

MATCH_TRAFFIC = (
    "ko_timestamp timestamp, timestamp timestamp, ip string, asn long, as_name string, "
    "analyse long, vpn boolean, vpn_name string, gigabits double"
)


def make_volumes_df(*rows):
    return make_df(
        [
            (KICKOFF, at(t), ip, asn, None, None, False, None, gigabits)
            for ip, t, asn, gigabits in rows
        ],
        MATCH_TRAFFIC,
    )


def build_report(tables, listings):
    traffic = match_traffic.match_ip_traffic(tables.flows, listed(listings), tables)
    return report.excess_traffic_report(traffic, tables.match_calendar)


def test_report_matches_hand_computed_values():
    traffic = make_volumes_df(
        (A, "16:30", NETWORK, 60.0),
        (A, "17:25", None, 60.0),
        (A, "17:30", NETWORK, 999.0),
        (A, "18:00", NETWORK, 200.0),
        (A, "18:00", None, 110.0),
        (A, "18:05", OTHER_NETWORK, 6.0),
        (A, "19:45", NETWORK, 40.0),
        (A, "19:50", NETWORK, 500.0),
        (B, "18:00", None, 150.0),
        (B, "18:05", None, None),
        (C, "17:00", NETWORK, 12.0),
    )
    result = report.excess_traffic_report(traffic, warehouse().match_calendar)
    columns = ["ip", "timestamp", "asn", "gigabits", "piracy_gigabits", "piracy_gbps"]
    assert collect_sorted_rows(result, *columns) == [
        (A, at("18:00"), OTHER_NETWORK, 310, 300, 1.0),
        (A, at("18:05"), OTHER_NETWORK, 6, 0, 0.0),
        (A, at("19:45"), OTHER_NETWORK, 40, 30, 0.1),
        (B, at("18:00"), None, 150, 150, 0.5),
        (B, at("18:05"), None, 0, 0, 0.0),
    ]
    assert collect_sorted_rows(report.noise_baseline(traffic).drop("ko_timestamp")) == [
        (A, OTHER_NETWORK, 2, 2, 3, 10.0, 1),
        (B, None, 0, 0, 2, 0.0, 0),
        (C, NETWORK, 1, 1, 0, 1.0, 0),
    ]
    missing = match_traffic.missing_ips(listed({KICKOFF: [A, B, C, D]}), traffic)
    assert collect_sorted_rows(missing) == [(KICKOFF, D)]


def test_unaligned_kickoff_filters_by_flow_time_and_assigns_phase_by_bucket():
    times = [
        "16:32:59.999",
        "16:33",
        "16:35",
        "18:04",
        "18:05",
        "19:52:59.999",
        "19:53",
    ]
    tables = warehouse([make_flow(at(t)) for t in times])
    listings = listed({at("18:03"): [A]})
    window_flows = match_traffic.flows_around_kickoff(tables.flows, listings)
    phases = ["neither", "baseline", "neither", "match", "match"]
    assert collect_sorted_rows(window_flows, "first_switched", "phase") == list(
        zip(map(at, times[1:-1]), phases)
    )
    buckets = match_traffic.bucket_gigabits(tables.flows, listings, tables)
    starts = ["16:30", "16:35", "18:00", "18:05", "19:50"]
    assert collect_sorted_rows(buckets, "timestamp", "gigabits") == [
        (at(start), 300.0) for start in starts
    ]


def test_late_flows_count_only_if_window_overlaps_ingestion_day():
    tables = warehouse([make_flow(at("22:30"), late=1, asn=None, ipv6="2001:db8::1")])
    listings = listed({at("22:05"): [A], at("22:10"): [A]})
    traffic = match_traffic.match_ip_traffic(tables.flows, listings, tables)
    assert collect_sorted_rows(traffic, "ko_timestamp") == [(at("22:10"),)]


def test_duplicate_lookup_keys_fan_out_traffic_and_report_uses_max_row_attributes():
    tables = warehouse(
        [make_flow(KICKOFF)],
        suspect_asn=[
            (NETWORK, "Zed", 1, True),
            (NETWORK, "Zed", 1, None),
            (NETWORK, "Abe", 1, False),
        ],
        vpn_ips=[(A, None, "b"), (A, True, "a")],
    )
    traffic = match_traffic.match_ip_traffic(
        tables.flows, listed({KICKOFF: [A]}), tables
    )
    columns = ["as_name", "analyse", "vpn", "vpn_name", "gigabits"]
    assert collect_sorted_rows(traffic, *columns) == [
        ("Abe", 2, False, "b", 300.0),
        ("Abe", 2, True, "a", 300.0),
        ("Zed", 1, False, "b", 600.0),
        ("Zed", 1, True, "a", 600.0),
    ]
    assert collect_sorted_rows(build_report(tables, {KICKOFF: [A]}), *columns) == [
        ("Zed", 1, True, "a", 1800.0)
    ]


def test_missing_ips_get_first_applicable_reason():
    rows = [make_flow(at("17:00"), A, size=None), make_flow(at("12:00"), B)]
    rows += [make_flow(KICKOFF, C, router=IDLE_ROUTER)]
    tables = warehouse(rows)
    listings = listed({KICKOFF: [A, B, C, f" {A}"]})
    missing = match_traffic.explain_missing_ips(tables.flows, listings, tables)
    expected = [(f" {A}", "never_seen"), (B, "outside_window"), (C, "filtered")]
    assert collect_sorted_rows(missing, "ip", "reason") == expected


def test_kickoff_requires_exactly_one_league_game_week():
    entries_by_time = {
        "10:00": [(SEASON, 31, "PL"), (SEASON, 31, "PL"), (SEASON, 4, "CUP")],
        "11:00": [(None, 31, "PL")],
        "12:00": [(SEASON, 31, "PL"), (None, 31, "PL")],
        "13:00": [(SEASON, None, "PL")],
        "14:00": [(SEASON, 31, "pl")],
    }
    rows = [
        (s, week, at(t), kind)
        for t, entries in entries_by_time.items()
        for s, week, kind in entries
    ]
    calendar = warehouse(match_calendar=rows).match_calendar
    resolved = fixtures.resolve_game_weeks(
        kickoffs(*map(at, entries_by_time)), calendar
    )
    assert [row[1:] for row in collect_sorted_rows(resolved)] == [
        (1, "ok", SEASON, 31),
        (1, "ok", None, 31),
        (2, "several", None, None),
        (1, "no_week", None, None),
        (0, "none", None, None),
    ]
    with pytest.raises(fixtures.GameWeekError, match="T12:00.*T13:00.*T14:00"):
        fixtures.require_game_weeks(resolved)
    assert fixtures.require_game_weeks(resolved.filter("status = 'ok'")).count() == 2


def test_overlapping_matches_share_buckets_across_midnight():
    first, second = at("23:00"), at("00:20", 1)
    result = build_report(
        warehouse(make_surge_flows(first), [first, second]), {first: [A], second: [A]}
    )
    # The second match's baseline includes ten buckets of the first, so its excess is 50 gigabits per bucket.
    assert collect_sorted_rows(summaries.overlap_free_excess(result)) == [
        (DAY, 1, 0, 3600.0, 3600.0),
        (day(1), 1, 6, 3300.0, 3000.0),
    ]


def test_match_curves_include_every_bucket():
    kickoff = at("18:03")
    result = build_report(
        warehouse([make_flow(at("18:10"))], [kickoff]), {kickoff: [A]}
    )
    curves = summaries.match_curves(result)
    curve = collect_sorted_rows(
        curves, "minute", "addresses", "running_piracy_gigabits"
    )
    assert curve == [
        (2, 0, 0.0),
        (7, 1, 300.0),
        *[(m, 0, 300.0) for m in range(12, 110, 5)],
    ]


def test_same_time_baseline_averages_over_all_non_match_days():
    non_match_flows = [
        make_flow(at("18:00", 1)),
        make_flow(at("09:00", 2), B, router=IDLE_ROUTER),
    ]
    tables = warehouse([make_flow(KICKOFF), *non_match_flows])
    result = baselines.same_time_baseline(
        tables.flows, listed({KICKOFF: [A, C]}), tables.season_fixtures, tables
    )
    assert collect_sorted_rows(result.drop("ko_timestamp")) == [
        (A, 300.0, 150.0, 150.0),
        (C, 0.0, 0.0, 0.0),
    ]
