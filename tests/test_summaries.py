"""Test summaries and comparisons against manually calculated results."""

import pytest

from flowsurge import schemas
from flowsurge.operators import baselines, detection, summaries, tuning
from tests.builders import (
    IDLE_ROUTER,
    KICKOFF,
    SEASON,
    UNANALYSED_NETWORK,
    A,
    B,
    C,
    D,
    at,
    make_flow,
    make_df,
    kickoffs,
    listed,
    rates,
    collect_sorted_rows,
    traffic,
    warehouse,
)

NOON = at("12:00")
NEXT_WEEK = at("18:00", 7)
SEASONLESS = at("18:00", 14)


@pytest.fixture(scope="module")
def report(spark):
    """Return a report with excess only in week 31: A and B tie at 30 gigabits and C has 60."""

    def make_row(kickoff, week, ip, asn, vpn_service, gigabits, excess, season=SEASON):
        network_name = asn and f"Net {asn}"
        attributes = (
            ip,
            asn,
            network_name,
            asn and 1,
            vpn_service is not None,
            vpn_service,
            season,
            week,
        )
        return (
            *attributes,
            kickoff,
            kickoff,
            gigabits,
            excess,
            gigabits / 300,
            excess / 300,
        )

    rows = [
        make_row(NOON, 31, A, 2, "Tunnel", 30.0, 15.0),
        make_row(KICKOFF, 31, A, 2, "Tunnel", 30.0, 15.0),
        make_row(KICKOFF, 31, B, None, None, 60.0, 30.0),
        make_row(KICKOFF, 31, C, 1, None, 60.0, 60.0),
        make_row(NEXT_WEEK, 32, A, 2, "Tunnel", 60.0, 0.0),
        make_row(SEASONLESS, 33, D, 1, None, 0.0, 0.0, season=None),
    ]
    return make_df(rows, schemas.REPORT)


def test_totals_count_distinct_ips_per_level_and_return_null_share_for_zero_traffic(
    report,
):
    assert collect_sorted_rows(summaries.excess_totals(report)) == [
        ("game_week", None, 33, None, 1, 1, 0, 0, None),
        ("game_week", SEASON, 31, None, 2, 3, 180, 120, 0.666666667),
        ("game_week", SEASON, 32, None, 1, 1, 60, 0, 0),
        ("kickoff", None, 33, SEASONLESS, 1, 1, 0, 0, None),
        ("kickoff", SEASON, 31, NOON, 1, 1, 30, 15, 0.5),
        ("kickoff", SEASON, 31, KICKOFF, 1, 3, 150, 105, 0.7),
        ("kickoff", SEASON, 32, NEXT_WEEK, 1, 1, 60, 0, 0),
        ("season", None, None, None, 1, 1, 0, 0, None),
        ("season", SEASON, None, None, 3, 3, 240, 120, 0.5),
    ]


def test_null_asn_ranks_last_among_tied_networks(report):
    assert collect_sorted_rows(summaries.excess_by_network(report)) == [
        (None, 33, 1, "Net 1", 1, 0, None, 1),
        (SEASON, 31, None, None, 1, 30, 0.25, 3),
        (SEASON, 31, 1, "Net 1", 1, 60, 0.5, 1),
        (SEASON, 31, 2, "Net 2", 1, 30, 0.25, 2),
        (SEASON, 32, 2, "Net 2", 1, 0, None, 1),
    ]


def test_vpn_service_share_is_relative_to_season_excess(report):
    assert collect_sorted_rows(summaries.excess_by_vpn_service(report)) == [
        (None, False, None, 1, 1, 1, 0, 0, None),
        (SEASON, False, None, None, 1, 1, 60, 30, 0.25),
        (SEASON, False, None, 1, 1, 1, 60, 60, 0.5),
        (SEASON, True, "Tunnel", 1, 1, 3, 120, 30, 0.25),
    ]


def test_top_offenders_breaks_ties_by_ip_and_excludes_zero_excess(report):
    assert collect_sorted_rows(summaries.top_offenders(report, count=2)) == [
        (SEASON, 31, 1, C, 60, 0.2, 1),
        (SEASON, 31, 2, A, 30, 0.05, 2),
    ]


def test_reconciles_lists_with_detections():
    counts = [(KICKOFF, A, 11), (KICKOFF, B, 10), (KICKOFF, C, 12), (NOON, B, 0)]
    rising_slots_df = make_df(
        counts, "ko_timestamp timestamp, ip string, rising_slots long"
    )
    assert collect_sorted_rows(
        tuning.reconcile_lists_with_detections(
            listed({KICKOFF: [A, B, D]}), rising_slots_df
        )
    ) == [
        (KICKOFF, A, "both", 11),
        (KICKOFF, B, "list_only", 10),
        (KICKOFF, C, "detector_only", 12),
        (KICKOFF, D, "list_only", None),
    ]


def test_unanalysed_network_uplift_includes_late_flows_and_uses_whole_buckets():
    unaligned_kickoff = at("18:08")
    unanalysed_asn = UNANALYSED_NETWORK
    unknown_asn = 7
    rows = [
        make_flow(at("17:00"), asn=unanalysed_asn),
        make_flow(at("18:10"), asn=unanalysed_asn, late=5),
        make_flow(at("18:15"), asn=unanalysed_asn, size=None),
        make_flow(at("19:59:59"), asn=unanalysed_asn),
        make_flow(at("20:00"), asn=unanalysed_asn),
        make_flow(at("18:10"), asn=unanalysed_asn, router=IDLE_ROUTER),
        make_flow(at("18:10"), asn=unknown_asn, size=0),
        make_flow(at("18:10"), asn=None),
        make_flow(at("18:10")),
    ]
    tables = warehouse(rows)
    uplift_df = baselines.unanalysed_network_uplift(
        tables.flows, kickoffs(unaligned_kickoff), tables
    )
    assert collect_sorted_rows(uplift_df) == [
        (unaligned_kickoff, unknown_asn, 0, 0, 0),
        (unaligned_kickoff, unanalysed_asn, 600, 25, 550),
    ]


def test_step_series_has_eleven_rising_slots_and_flat_series_has_none():
    rows = rates(A, dict.fromkeys(range(100, 288), 2.0) | {0: None}) + rates(
        B, range(288)
    )
    series = collect_sorted_rows(
        detection.rise_series(traffic(rows)), "ip", "slot", "smoothed", "rise"
    )
    step_series = series[:288]
    flat_series = series[288:]
    expected_eighths = [0] * 89 + [1, 2, 3, 4, 4, 4, 4, 4, 3, 2, 1] + [0] * 177
    assert [rise for *_, rise in step_series] == [None] * 7 + [
        n / 8 for n in expected_eighths
    ] + [None] * 4
    assert [smoothed for _, _, smoothed, _ in flat_series] == [None] * 3 + [0] * 281 + [
        None
    ] * 4


def test_detections_are_ranked_by_rising_slots_then_lexicographically_by_ip():
    ips = [
        "1.2",
        "1.2.3.4",
        "1.2.30.1",
        "1.20.0.1",
        "1.2-",
        "10.0.0.1",
        "::1",
        "::ffff:1.2.3.4",
    ]
    rows = [(KICKOFF, ip, 11) for ip in ips] + [(KICKOFF, "9.9.9.9", 12), (NOON, A, 11)]
    detections_df = make_df(
        rows, "ko_timestamp timestamp, ip string, rising_slots long"
    )
    ranked_rows = collect_sorted_rows(
        detection.rank_detections(detections_df), "ko_timestamp", "rank", "ip"
    )
    assert [row[1:] for row in ranked_rows] == [
        (1, A),
        *enumerate(["9.9.9.9", *sorted(ips)], 1),
    ]
