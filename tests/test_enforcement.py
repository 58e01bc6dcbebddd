import json
import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from flowsurge import schemas
from flowsurge.cli import main
from flowsurge.operators.backtest import prematch_block_backtest
from flowsurge.operators.block_lists import explode_block_addresses
from flowsurge.operators.notices import notice_blocks
from flowsurge.operators.outages import detections_after_silence
from flowsurge.operators.reliability import (
    excess_sampling_error,
    report_without_redeliveries,
)
from flowsurge.plans.notices import NoticeStore
from flowsurge.settings import DEFAULT_WINDOW, MatchWindow
from flowsurge.sources.tables import report_table
from tests.builders import (
    BOUNDARY_FILE_NAMES,
    IDLE_ROUTER,
    KICKOFF,
    NETWORK,
    ONE_GBPS_BYTES,
    OTHER_NETWORK,
    ROUTER,
    SEASON,
    A,
    B,
    C,
    D,
    at,
    make_flow,
    make_df,
    kickoffs,
    make_list_lines,
    make_list_file_name,
    listed,
    collect_sorted_rows,
    make_surge_flows,
    warehouse,
)


def excess(
    ip,
    gigabits=1.0,
    kickoff=KICKOFF,
    minute=0,
    asn=NETWORK,
    name=None,
    week=(SEASON, 31),
):
    bucket_ts = kickoff + timedelta(minutes=minute)
    return (
        ip,
        asn,
        name,
        1,
        False,
        None,
        *week,
        kickoff,
        bucket_ts,
        gigabits,
        gigabits,
        0.0,
        0.0,
    )


def report(*rows):
    return make_df(rows, schemas.REPORT)


def test_excess_is_significant_for_many_small_samples_but_not_one_large_sample():
    rows = [
        *make_surge_flows(),
        make_flow(at("16:30")),
        make_flow(at("17:30")),
        make_flow(KICKOFF, router=IDLE_ROUTER),
    ]
    rows += [
        make_flow(KICKOFF, B, 100 * ONE_GBPS_BYTES),
        make_flow(KICKOFF, C, None),
        make_flow(at("17:00"), D),
    ]
    tables = warehouse(
        [*rows, make_flow(at("12:00"))], vpn_ips=[(B, True, "One"), (B, True, "Two")]
    )
    listed_ips_df = listed({KICKOFF: [A, B, C, D], at("12:00"): [A]})

    errors_df = excess_sampling_error(
        tables.flows, listed_ips_df, tables, tables.match_calendar
    )

    expected_surge_error = pytest.approx(
        300 * math.sqrt(0.9999 * (22 + (22 / 12) ** 2))
    )
    assert collect_sorted_rows(errors_df.drop("ko_timestamp")) == [
        (A, 22, 1, 6_600, 550, expected_surge_error, True),
        (B, 1, 0, 60_000, 0, pytest.approx(60_000 * math.sqrt(0.9999)), False),
        (C, 1, 0, 0, 0, 0, False),
    ]


def test_excess_is_attributed_to_redeliveries_and_duplicate_lookup_rows():
    late_kickoff = at("23:00")
    # A late kickoff's window reads its own and the next ingestion date, but not the previous one.
    rows = [
        make_flow(late_kickoff, A, late=delay_days) for delay_days in (-1, 0, 0, 1, 2)
    ]
    rows += [
        make_flow(late_kickoff, B),
        *[make_flow(at("21:30"), B, 6 * ONE_GBPS_BYTES)] * 2,
    ]
    rows += [
        make_flow(at("23:05"), C),
        make_flow(at("23:10"), D),
        make_flow(at("23:15"), D),
    ]
    scales = [(at("21:30"), 1.0), (late_kickoff, 1.0), (at("23:10"), None)]
    scales += [(at("23:05"), scale) for scale in (1.0, 1.0, 3.0, None)]
    tables = warehouse(
        rows, [late_kickoff], bucket_scale=scales, vpn_ips=[(C, True, "One")] * 2
    )

    restated_df = report_without_redeliveries(
        tables.flows,
        listed({late_kickoff: [A, B, C, D]}),
        tables,
        tables.match_calendar,
    )

    assert collect_sorted_rows(
        restated_df.drop("ko_timestamp", "season", "game_week")
    ) == [
        (A, 900, 300, 300, 600, 0),
        (B, 0, 150, 150, -150, 0),
        (C, 3_000, 3_000, 600, 0, 2_400),
        (D, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("window", [DEFAULT_WINDOW, MatchWindow(-1_440, -30, 1_500)])
def test_deduplicated_excess_matches_python_reference_across_ingestion_dates(window):
    rng = random.Random(7)
    rows = [make_flow(None)] * 2
    for _ in range(600):
        event_time = at("20:00", rng.randrange(3)) + timedelta(
            minutes=7 * rng.randrange(60)
        )
        ip, size = rng.choice([A, A, B, C, None]), rng.choice(
            [ONE_GBPS_BYTES, 3 * ONE_GBPS_BYTES, None]
        )
        asn = rng.choice([NETWORK, None])
        ipv6 = rng.choice(["::", "", None])
        for delay_days in rng.choices(range(-4, 5), k=rng.randrange(1, 9)):
            rows.append(
                make_flow(event_time, ip, size, asn, late=delay_days, ipv6=ipv6)
            )
    ip_lists = {
        at("21:30", 1): [A, B],
        at("23:03", 1): [A, C, None],
        at("01:30", 2): [A, B],
    }
    tables = warehouse(rows, ip_lists)

    def sum_excess(records, kickoff):
        gigabits = Counter()
        for event_time, _, _, _, size, _ in records:
            bucket = event_time - timedelta(minutes=event_time.minute % 5)
            gigabits[(bucket - kickoff) / timedelta(minutes=1)] += (
                300 * (size or 0) / ONE_GBPS_BYTES
            )
        baseline_minutes = range(window.baseline_start, window.baseline_end)
        baseline = (
            sum(gigabits[minute] for minute in baseline_minutes)
            / window.baseline_buckets
        )
        return pytest.approx(
            sum(max(gigabits[m] - baseline, 0) for m in range(window.match_end))
        )

    def build_expected_row(kickoff, ip):
        start = kickoff + timedelta(minutes=window.baseline_start)
        end = kickoff + timedelta(minutes=window.match_end)
        ip_rows = [
            row for row in rows if row[1] == ip and row[0] and start <= row[0] < end
        ]
        records = [row[:-1] for row in ip_rows if start.date() <= row[-1] <= end.date()]
        return (
            kickoff,
            ip,
            sum_excess(records, kickoff),
            sum_excess(set(records), kickoff),
        )

    restated_df = report_without_redeliveries(
        tables.flows, listed(ip_lists), tables, tables.match_calendar, window
    )

    assert collect_sorted_rows(
        restated_df, "ko_timestamp", "ip", "reported_excess", "deduplicated_excess"
    ) == [
        build_expected_row(kickoff, ip)
        for kickoff, ips in ip_lists.items()
        for ip in ips
        if ip
    ]


@pytest.mark.parametrize(
    ("rows", "lists"), [([], {KICKOFF: [A]}), (make_surge_flows(), {})]
)
def test_deduplicated_report_is_empty_without_flows_or_ip_lists(rows, lists):
    tables = warehouse(rows)
    calendar_df = tables.match_calendar
    assert report_without_redeliveries(
        tables.flows, listed(lists), tables, calendar_df
    ).isEmpty()


def test_detection_is_attributed_to_outage_only_when_surge_coincides_with_router_recovery():
    healthy_router = "192.0.2.3"
    recovered_router = "192.0.2.4"
    rows = [
        make_flow(at("12:00"), D),
        *make_surge_flows(size=3 * ONE_GBPS_BYTES),
        *make_surge_flows(router=healthy_router),
    ]
    rows += make_surge_flows(ip=B, router=healthy_router)
    rows += [
        make_flow(at(time), D, router=recovered_router)
        for time in ("12:00", "17:05", "17:30")
    ]
    rows += make_surge_flows(ip=C, router=recovered_router)
    tables = warehouse(
        rows,
        routers=[
            (router, True) for router in (ROUTER, healthy_router, recovered_router)
        ],
    )

    post_outage_df = detections_after_silence(tables.flows, kickoffs(KICKOFF), tables)

    assert collect_sorted_rows(post_outage_df) == [
        (KICKOFF, A, 11, at("17:40"), ROUTER, at("12:05"), KICKOFF, 0.75)
    ]


def test_backtest_blocks_only_ips_known_before_kickoff():
    yesterday = at("18:00", -1)
    before_lookback = at("17:59", -1)
    zero_excess_kickoff = at("18:00", 30)
    lines_df = make_list_lines(
        (make_list_file_name(yesterday), at("08:00"), [D]),
        (make_list_file_name(yesterday), at("09:00"), [A, A]),
        (make_list_file_name(yesterday), KICKOFF, [C]),
        (make_list_file_name(before_lookback), at("09:00"), [A, B, D]),
        (make_list_file_name(at("18:01")), at("09:00"), [C]),
        *((name, at("09:00"), [C]) for name in BOUNDARY_FILE_NAMES),
    )
    rows = (
        excess(A),
        excess(B, 3.0),
        excess(C, 4.0),
        excess(D, 0.0),
        excess(A, 0.0, zero_excess_kickoff),
    )

    assert collect_sorted_rows(
        prematch_block_backtest(report(*rows), lines_df, [1, 3])
    ) == [
        (KICKOFF, 1, 1, 3, 1, 8, 1, 0.125),
        (KICKOFF, 3, 3, 3, 2, 8, 4, 0.5),
        (zero_excess_kickoff, 1, 0, 0, 0, 0, 0, None),
        (zero_excess_kickoff, 3, 0, 0, 0, 0, 0, None),
    ]


def test_notice_blocks_cover_exactly_the_ips_with_evidence():
    later_kickoff = at("20:00")
    isolated_ip = "198.51.100.10"
    week = (None, 31)
    rows = [
        (isolated_ip,),
        (B,),
        (C, 2.0, KICKOFF, 5),
        (C, 4.0, later_kickoff, 10),
        (D, 0.0),
        (f"::ffff:{A}",),
    ]
    evidence = [excess(*row, week=week) for row in rows]
    evidence += [excess(A, name="Net", week=week), excess(D, asn=None, week=week)]

    assert collect_sorted_rows(notice_blocks(report(*evidence))) == [
        (*week, NETWORK, "Net", 1, f"{A}/32", 1, KICKOFF, KICKOFF, 1, 1),
        (*week, NETWORK, "Net", 2, f"{B}/31", 2, KICKOFF, at("20:10"), 2, 7),
        (*week, NETWORK, "Net", 3, f"{isolated_ip}/32", 1, KICKOFF, KICKOFF, 1, 1),
    ]


def test_exploding_multi_zone_block_yields_each_address_once():
    addresses_df = explode_block_addresses(
        make_df([(1 << 17, 1 << 17)], "first long, addresses long")
    )
    stats_df = addresses_df.selectExpr(
        "count(*)", "count(distinct number)", "min(number)", "max(number)"
    )
    assert tuple(stats_df.first()) == (1 << 17, 1 << 17, 1 << 17, (1 << 18) - 1)


def test_rerun_overwrites_notices_only_for_selected_game_weeks(spark, tmp_path):
    table_path = str(tmp_path / "report")
    notices_dir = tmp_path / "notices"
    store = NoticeStore(spark, str(notices_dir))
    assert store.read().isEmpty()
    rows = [excess(D), excess(A), excess(B, asn=OTHER_NETWORK)]
    rows += [excess(C, week=(SEASON, game_week)) for game_week in (32, 33)]
    report_table(spark, table_path).append(report(*rows))

    assert (
        main(["notices", "--table", table_path, "--folder", str(notices_dir)], spark)
        == 0
    )
    (notice_file,) = notices_dir.glob(
        f"edition=1/week={SEASON}_31/network={NETWORK}/*.json"
    )
    blocks = [json.loads(line)["cidr"] for line in notice_file.read_text().splitlines()]
    assert blocks == [f"{A}/32", f"{D}/32"]

    store.write(
        report(excess(B), excess(D, week=(SEASON, 32))), [(SEASON, 31), (SEASON, 33)]
    )
    current_notices = collect_sorted_rows(store.read(), "game_week", "asn", "cidr")
    assert current_notices == [(31, NETWORK, f"{B}/32"), (32, NETWORK, f"{C}/32")]
