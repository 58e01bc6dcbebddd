import random
from statistics import fmean

import pytest

from flowsurge.operators import detection, series, tuning
from flowsurge.operators.live import live_surge_alerts
from flowsurge.settings import SurgeRule
from tests.builders import (
    DAY,
    KICKOFF,
    OTHER_NETWORK,
    A,
    B,
    C,
    at,
    day,
    make_df,
    kickoffs,
    rates,
    collect_sorted_rows,
    slot_time,
    traffic,
)

MATCH_SLOTS = range(216, 238)

# Traffic patterns around an 18:00 kickoff, with hand-computed rising slot counts.
SURGE_CASES = {
    "starts at kick-off": (MATCH_SLOTS, 11),
    "starts 10 minutes early": (range(214, 238), 11),
    "starts 15 minutes early": (range(213, 238), 10),
    "starts 70 minutes late": (range(230, 252), 11),
    "starts 75 minutes late": (range(231, 253), 10),
    "lasts 11 slots": (range(216, 227), 11),
    "lasts 10 slots": (range(216, 226), 10),
    "single spike": ({216: 2.0}, 4),
    "constant": (range(288), 0),
    "morning surge": (range(100, 122), 0),
    "dwarfed by another peak": ({**dict.fromkeys(MATCH_SLOTS, 1.0), 50: 2.0}, 9),
}

EDGE_CASE_KICKOFFS = [
    at(clock) for clock in ("00:00", "00:20", "00:27", "09:03", "18:00", "23:45")
]


@pytest.fixture(scope="module")
def random_days():
    """Generate 40 noisy one-day series with plateaus; some slots are missing from every series."""
    rng = random.Random(1)
    missing_slots = {3, 60, 61, 200}
    series_by_ip = {}
    for host in range(40):
        start = rng.choice([0, 5, 9, 108, 214, 276]) + rng.randrange(6)
        plateau = range(start, start + rng.randrange(5, 30))
        series_by_ip[f"10.0.0.{host}"] = {
            slot: rng.random() / 10 + (slot in plateau)
            for slot in range(288)
            if slot not in missing_slots and (slot in plateau or rng.random() < 0.3)
        }
    return series_by_ip


def make_traffic_df(series_by_ip):
    return traffic(
        [
            row
            for ip, slot_rates in series_by_ip.items()
            for row in rates(ip, slot_rates)
        ]
    )


def reference_rising_slots(values, kickoff, rule, wrap_negative_start):
    low, high = min(values), max(values)
    scaled = [(value - low) / (high - low) for value in values]
    following = rule.smoothing_slots // 2
    preceding = rule.smoothing_slots - following - 1
    centres = range(preceding, len(values) - following)
    means = {i: fmean(scaled[i - preceding : i + following + 1]) for i in centres}
    kickoff_slot = 12 * kickoff.hour + kickoff.minute / 5
    start = int(kickoff_slot - rule.slots_before)
    end = int(kickoff_slot + rule.slots_after)
    window = range(len(values))[start if wrap_negative_start else max(start, 0) : end]
    valid_slots = [i for i in window if i in means and i - rule.lag_slots in means]
    return sum(
        means[i] - means[i - rule.lag_slots] > rule.min_rise for i in valid_slots
    )


def test_rising_slot_counts_for_known_patterns():
    traffic_df = make_traffic_df(
        {name: slots for name, (slots, _) in SURGE_CASES.items()}
    )
    evaluated_df = detection.evaluate_top_talkers(traffic_df, kickoffs(KICKOFF))
    expected = {name: count for name, (_, count) in SURGE_CASES.items()}
    assert dict(collect_sorted_rows(evaluated_df, "ip", "rising_slots")) == expected
    flagged = sorted(name for name, count in expected.items() if count > 10)
    detections_df = detection.detect_ips(traffic_df, kickoffs(KICKOFF))
    assert collect_sorted_rows(detections_df, "rank", "ip") == list(
        enumerate(flagged, start=1)
    )


@pytest.mark.parametrize("grid", ["dense", "observed"])
@pytest.mark.parametrize(
    "rule", [SurgeRule(), SurgeRule(smoothing_slots=5, lag_slots=2)]
)
def test_rising_slot_counts_match_python_reference(random_days, grid, rule):
    observed = sorted(
        {slot for slot_rates in random_days.values() for slot in slot_rates}
    )
    slots = observed if grid == "observed" else range(288)
    expected = [
        (
            ko,
            ip,
            reference_rising_slots(
                [slot_rates.get(s, 0) for s in slots], ko, rule, grid == "observed"
            ),
        )
        for ko in EDGE_CASE_KICKOFFS
        for ip, slot_rates in random_days.items()
    ]
    evaluated_df = detection.evaluate_top_talkers(
        make_traffic_df(random_days), kickoffs(*EDGE_CASE_KICKOFFS), rule, grid
    )
    assert collect_sorted_rows(
        evaluated_df, "ko_timestamp", "ip", "rising_slots"
    ) == sorted(expected)


def test_live_alerts_match_python_reference(random_days):
    expected = []
    for ip, slot_rates in random_days.items():
        gbps = [slot_rates.get(slot, 0) for slot in range(288)]
        rising_slots = [
            t
            for t in range(11, 288)
            if (high := max(gbps[: t + 1])) > max(0.02, low := min(gbps[: t + 1]))
            and (sum(gbps[t - 3 : t + 1]) - sum(gbps[t - 11 : t - 7]))
            / 8
            / (high - low)
            > 0.1
        ]
        for ko in EDGE_CASE_KICKOFFS:
            kickoff_slot = 12 * ko.hour + ko.minute // 5
            for t in [
                t for t in rising_slots if kickoff_slot - 2 <= t <= kickoff_slot + 24
            ][10:11]:
                expected.append(
                    (ko, ip, at(slot_time(t + 1)), round(max(gbps[: t + 1]), 9))
                )
    series_df = series.ip_series(make_traffic_df(random_days))
    assert len(expected) > 10
    assert collect_sorted_rows(
        live_surge_alerts(series_df, kickoffs(*EDGE_CASE_KICKOFFS))
    ) == sorted(expected)


def test_top_talkers_filter_on_total_before_and_peak_after_summing_asns():
    rows = [
        *rates(A, {5: 0.015, 6: None}),
        *rates(A, {5: 0.015}, asn=OTHER_NETWORK),
        *rates(B, {5: 0.02}),
        *rates(C, {5: 3.0}, total=1.0),
        *rates(C, {6: 3.0}, total=None),
    ]
    top_talkers_df = series.describe_top_talkers(traffic(rows))
    assert collect_sorted_rows(top_talkers_df) == [
        (DAY, A, 0.03, "00:25:00", 1, 9.0, 2)
    ]


def test_detection_runs_per_day_and_skips_days_without_kickoffs():
    rows = [
        *rates(A, MATCH_SLOTS),
        *rates(A, {50: 9.0}, offset=1),
        *rates(B, MATCH_SLOTS, offset=2),
    ]
    detections_df = detection.detect_ips(
        traffic(rows), kickoffs(KICKOFF, at("18:00", 1))
    )
    assert collect_sorted_rows(detections_df) == [(KICKOFF, A, 11, 1)]
    assert detection.detect_ips(traffic(rows), kickoffs()).isEmpty()


def test_rejects_unknown_grid():
    with pytest.raises(ValueError, match="grid"):
        detection.evaluate_top_talkers(traffic([]), kickoffs(), grid="sparse")


def test_window_scores_report_onset_and_near_misses():
    rows = [
        *rates(A, MATCH_SLOTS),
        *rates(B, range(213, 238)),
        *rates(C, range(100, 122)),
    ]
    scores_df = detection.window_scores(
        detection.evaluate_top_talkers(traffic(rows), kickoffs(KICKOFF))
    )
    assert collect_sorted_rows(scores_df.drop("ko_timestamp")) == [
        (A, 11, at("17:40"), 0.5, "flagged"),
        (B, 10, at("17:30"), 0.5, "near_miss"),
        (C, 0, None, 0.0, "clear"),
    ]


def test_episodes_are_assigned_to_earliest_kickoff_with_max_overlap():
    two_surges_df = traffic(rates(A, [*range(100, 122), *MATCH_SLOTS]))
    episodes_df = tuning.surge_episodes(
        two_surges_df, kickoffs(at("16:30"), at("17:30"), KICKOFF)
    )
    assert collect_sorted_rows(episodes_df.drop("bf_date", "ip")) == [
        (96, 106, 1.0, None, 0),
        (212, 222, 1.0, at("17:30"), 11),
    ]


def test_false_alarms_are_counted_on_idle_days_only():
    rows = [
        *rates(A, MATCH_SLOTS),
        *rates(A, MATCH_SLOTS, offset=1),
        *rates(B, [7], offset=1),
    ]
    alarms_df = tuning.idle_day_false_alarms(
        traffic(rows), kickoffs(KICKOFF, at("12:03", 9))
    )
    assert collect_sorted_rows(alarms_df) == [
        (day(1), "12:03:00", 2, 0, 0.0),
        (day(1), "18:00:00", 2, 1, 0.5),
    ]


def test_threshold_sweep_counts_duplicate_labels_and_labels_without_traffic():
    evaluated_df = detection.evaluate_top_talkers(
        traffic(rates(A, MATCH_SLOTS) + rates(B, MATCH_SLOTS)), kickoffs(KICKOFF)
    )
    labels = [(A, True), (A, True), (A, False), (B, None), (C, True)]
    labels_df = make_df(
        [(KICKOFF, *label) for label in labels],
        "ko_timestamp timestamp, ip string, is_restream boolean",
    )
    assert collect_sorted_rows(
        tuning.threshold_sweep(evaluated_df, labels_df, [10], [10, 11])
    ) == [
        (10, 10, 2, 2, 1, 1, 0.666666667, 0.666666667),
        (10, 11, 0, 0, 0, 3, None, 0.0),
    ]


def test_traffic_matrix_uses_top_n_or_explicit_ips():
    vectors_df = series.top_talkers(
        traffic(rates(A, {0: 1.0}) + rates(B, {0: 2.0, 1: 3.0}))
    )
    top_n_rows = collect_sorted_rows(series.traffic_matrix(vectors_df, busiest=3))
    assert len(top_n_rows) == 288
    assert top_n_rows[1] == (DAY, "00:05:00", f"{B},{A}", 3.0, 0.0, None)
    explicit_ip_rows = collect_sorted_rows(series.traffic_matrix(vectors_df, [C, A]))
    assert explicit_ip_rows[0] == (DAY, "00:00:00", f"{C},{A}", 0.0, 1.0)
