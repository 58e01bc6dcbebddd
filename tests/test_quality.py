import random
from datetime import timedelta
from itertools import product
from statistics import fmean, pstdev

import pytest

from flowsurge.operators import attribution, joins, networks, quality
from tests.builders import (
    DAY,
    NETWORK,
    ONE_GBPS_BYTES,
    ROUTER,
    A,
    B,
    C,
    at,
    day,
    make_flow,
    flows,
    kickoffs,
    rates,
    collect_sorted_rows,
    slot_time,
    traffic,
    warehouse,
)

NOON = at("12:00")


def test_ingestion_lateness_counts_redeliveries_as_duplicates_even_with_nulls():
    duplicates = [
        make_flow(NOON, asn=None, size=5, late=days_late) for days_late in (1, 0, 0)
    ]
    lateness = quality.ingestion_lateness(
        flows([*duplicates, make_flow(None, size=None)])
    )
    assert collect_sorted_rows(lateness) == [
        (ROUTER, None, 1, 0, 0.25, 0),
        (ROUTER, 0, 2, 10, 0.5, 1),
        (ROUTER, 1, 1, 5, 0.25, 1),
    ]


def test_scale_gaps_report_missing_null_and_duplicate_factors():
    factors = {"12:00": [1.0], "12:06": [1.0], "12:10": [None], "12:15": [1.0, None]}
    tables = warehouse(
        [
            make_flow(at(time_of_day))
            for time_of_day in ("12:00", "12:06", "12:10", "12:15")
        ],
        bucket_scale=[
            (at(time_of_day), value)
            for time_of_day, values in factors.items()
            for value in values
        ],
    )
    assert collect_sorted_rows(
        quality.scale_gaps(tables.flows, tables.bucket_scale)
    ) == [
        (at("12:05"), "missing", 0, 1, ONE_GBPS_BYTES),
        (at("12:10"), "null_factor", 1, 1, ONE_GBPS_BYTES),
        (at("12:15"), "repeated", 2, 1, ONE_GBPS_BYTES),
    ]


def test_repeated_lookup_keys_distinguish_exact_duplicates_from_conflicts():
    tables = warehouse(
        [make_flow(NOON, size=7)],
        suspect_asn=[(NETWORK, None, 1, None)] * 2 + [(None, "x", 1, None)] * 2,
        vpn_ips=[(A, True, "x"), (B, True, "x"), (B, None, "x")],
    )
    assert collect_sorted_rows(quality.repeated_lookup_keys(tables.flows, tables)) == [
        ("suspect_asn", str(NETWORK), 2, 1, 1, 7),
        ("vpn_ips", B, 2, 2, 0, 0),
    ]


def test_exporter_gaps_span_midnight_and_count_each_kickoff_once():
    timestamps = [at("12:00"), at("12:30"), at("13:05"), at("02:00", 1)]
    tables = warehouse([make_flow(ts) for ts in timestamps])
    matches = kickoffs(at("10:45"), at("23:30"), at("03:30", 1))
    assert collect_sorted_rows(
        quality.exporter_silences(tables.flows, tables.routers, matches)
    ) == [
        (ROUTER, at("12:35"), at("13:05"), 6, 0),
        (ROUTER, at("13:10"), at("02:00", 1), 154, 1),
    ]


def assert_fill_matches_reference(rows):
    def find_expected_fill(ts, ip):
        ip_records = [
            (t, asn) for t, row_ip, _, asn, *_ in rows if ts and ip and row_ip == ip
        ]
        candidates = [(t, asn) for t, asn in ip_records if t and asn]
        if earlier := [candidate for candidate in candidates if candidate[0] <= ts]:
            return max(earlier)[1], "earlier"
        return (
            (min(candidates, key=lambda c: (c[0], -c[1]))[1], "later")
            if candidates
            else (None, "none")
        )

    expected = [
        (size, *find_expected_fill(ts, ip))
        for ts, ip, _, asn, size, *_ in rows
        if asn is None
    ]
    filled = attribution.fill_missing_asn(flows(rows))
    assert collect_sorted_rows(
        filled, "in_bytes", "filled_asn", "filled_from"
    ) == sorted(expected)


def test_fill_missing_asn_matches_brute_force_search(as_if_large):
    rng = random.Random(3)
    rows = [
        make_flow(
            NOON + timedelta(seconds=20 * rng.randrange(150)),
            rng.choice([A] * 6 + [B]),
            size,
            rng.choice([None, None, None, 1, 2, 3]),
        )
        for size in range(200)
    ]
    rows += [
        make_flow(at("09:00"), A, 200, None),
        make_flow(NOON, C, 201, None),
        make_flow(None, A, 202, None),
    ]
    rows += [
        make_flow(NOON, None, 203, None),
        make_flow(NOON, None, 204, 9),
        make_flow(None, C, 205, 9),
    ]
    assert_fill_matches_reference(rows)


@pytest.mark.parametrize("cells", [joins.FILTER_CELLS, 64, 1])
def test_fill_missing_asn_fills_across_days_with_any_number_of_asns(monkeypatch, cells):
    monkeypatch.setattr(joins, "FILTER_CELLS", cells)
    rng, rows = random.Random(5), []
    times = [
        "00:00",
        "00:00:00.000001",
        "09:30",
        "09:30:00.5",
        "09:45",
        "23:59:59.999999",
    ]
    for host, offset in product(range(40), range(5)):
        asns = rng.choice(
            [[None], [None, 1], [None, -2], [None, 1, -2, 3], [3], [1, -2]]
        )
        for _ in range(rng.randrange(7)):
            ts = at(rng.choice(times), offset)
            asn = rng.choice(asns)
            rows.append(
                make_flow(
                    ts, f"198.51.100.{host}", len(rows), asn, late=rng.randrange(3)
                )
            )
    for ts, ip, asn in product([NOON, None], [A, None], [9, None]):
        rows.append(make_flow(ts, ip, len(rows), asn))
    assert_fill_matches_reference(rows + rows[::3])


@pytest.mark.parametrize("asns", [[], [None], [1, 2]])
def test_fill_missing_asn_handles_empty_all_null_and_complete_input(asns):
    assert_fill_matches_reference([make_flow(NOON, asn=asn) for asn in asns])


def test_network_history_spans_inactive_days_and_allows_recurring_asns():
    asns_by_day = {0: [1, 1, 2], 3: [1], 4: [1, 2], 5: [None], 6: [1]}
    rows = [
        make_flow(at("12:00", offset), asn=asn)
        for offset, asns in asns_by_day.items()
        for asn in asns
    ]
    assert collect_sorted_rows(attribution.address_network_history(flows(rows))) == [
        (A, day(0), day(4), 1, 2),
        (A, day(4), day(6), 2, 1),
        (A, day(6), None, 1, 1),
    ]


def test_95th_percentile_excludes_top_14_buckets():
    tables = warehouse(
        [
            make_flow(at(slot_time(n)), size=n * ONE_GBPS_BYTES, asn=None)
            for n in range(1, 17)
        ]
    )
    peaks = networks.network_peak_rates(tables.flows, tables)
    assert collect_sorted_rows(peaks) == [
        (DAY, None, 16, round(136 / 288, 9), 2.0, 16.0)
    ]


def test_network_normal_levels_remove_outliers_iteratively():
    inliers = [1.0 + n % 3 / 10 for n in range(40)]
    rates_by_slot = dict(enumerate([*inliers, 10.0, 100.0, 1000.0]))
    rows = [
        *rates(A, rates_by_slot),
        *rates(A, {0: None}, asn=7),
        *rates(A, range(30), asn=8),
    ]
    assert collect_sorted_rows(networks.network_normal_levels(traffic(rows))) == [
        (7, 1, 0, 0.0, 0.0),
        (8, 30, 0, 1.0, 0.0),
        (NETWORK, 43, 3, round(fmean(inliers), 9), round(pstdev(inliers), 9)),
    ]
