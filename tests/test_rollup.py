from collections import Counter

from flowsurge.operators import quality, rollup
from flowsurge.periods import DayRange
from flowsurge.plans import late_flows
from flowsurge.plans.daily import run_rollup
from flowsurge.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    IDLE_ROUTER,
    NETWORK,
    ONE_GBPS_BYTES,
    OTHER_NETWORK,
    ROUTER,
    UNANALYSED_NETWORK,
    A,
    B,
    C,
    at,
    day,
    files_in,
    make_flow,
    collect_sorted_rows,
    warehouse,
)

NOON = at("12:00")
TWO_GBPS_BYTES = 2 * ONE_GBPS_BYTES

ONE_FLOW_PER_OUTCOME = {
    "no_time": make_flow(None),
    "early": make_flow(NOON, late=-1),
    "too_late": make_flow(NOON, late=2),
    "router": make_flow(NOON, router=IDLE_ROUTER),
    "network": make_flow(NOON, asn=UNANALYSED_NETWORK),
    "address": make_flow(NOON, ipv6="2001:db8::1"),
    "no_scale": make_flow(at("12:00", -5)),
    "kept": make_flow(NOON, late=1),
}


def test_source_rates_include_only_flows_passing_all_filters():
    with_nulls = [
        make_flow(NOON, **{field: None}) for field in ("ip", "asn", "router", "ipv6")
    ]
    ipv4_mapped = make_flow(NOON, ipv6=f"::ffff:{B}")
    tables = warehouse([*ONE_FLOW_PER_OUTCOME.values(), *with_nulls, ipv4_mapped])
    assert collect_sorted_rows(rollup.source_rates(tables.flows, tables)) == [
        (DAY, "12:00:00", NETWORK, A, 1.0),
        (DAY, "12:00:00", NETWORK, f"::ffff:{B}", 1.0),
    ]


def test_filter_funnel_reports_drop_reason_for_each_flow():
    tables = warehouse(ONE_FLOW_PER_OUTCOME.values(), routers=[(ROUTER, True)] * 2)
    funnel = quality.flow_filter_funnel(tables.flows, tables)
    expected = sorted((outcome, 1) for outcome in ONE_FLOW_PER_OUTCOME)
    assert collect_sorted_rows(funnel, "outcome", "flow_count") == expected


def test_flows_fan_out_on_scale_rows_but_not_on_router_rows():
    tables = warehouse(
        [
            make_flow(NOON),
            make_flow(NOON, size=None),
            make_flow(at("12:05")),
            make_flow(at("12:10"), size=None),
        ],
        bucket_scale=[
            *[(NOON, factor) for factor in (2.0, 3.0, None)],
            (at("12:05"), None),
            (at("12:10"), 1.0),
        ],
        routers=[(ROUTER, True), (ROUTER, True), (ROUTER, False)],
    )
    expected = [
        ("12:00:00", 5.0, 5.0),
        ("12:05:00", None, 5.0),
        ("12:10:00", None, 5.0),
    ]
    traffic = rollup.daily_ip_traffic(tables.flows, tables)
    assert collect_sorted_rows(traffic, "bf_time", "gbps", "gbps_day") == expected


def test_daily_threshold_is_exclusive_and_applied_per_asn():
    multi_asn_flows = [
        make_flow(NOON, B, int(0.6 * ONE_GBPS_BYTES), asn)
        for asn in (NETWORK, OTHER_NETWORK)
    ]
    tables = warehouse(
        [make_flow(NOON, A), *multi_asn_flows, make_flow(NOON, C, ONE_GBPS_BYTES + 1)]
    )
    assert collect_sorted_rows(rollup.daily_ip_traffic(tables.flows, tables), "ip") == [
        (C,)
    ]
    totals = rollup.aggregate_daily_totals(rollup.source_rates(tables.flows, tables))
    assert collect_sorted_rows(totals, "ip", "heavy") == [
        (A, False),
        (B, False),
        (B, False),
        (C, True),
    ]


def test_single_day_rollup_includes_late_flows_and_excludes_adjacent_days():
    boundary_times = [at("23:59:59", -1), at("00:00"), at("23:59:59"), at("00:00", 1)]
    tables = warehouse(
        [make_flow(ts, late=days_late) for ts in boundary_times for days_late in (0, 1)]
    )
    traffic = rollup.daily_ip_traffic(tables.flows, tables, DayRange.single(DAY))
    assert collect_sorted_rows(traffic, "bf_date", "bf_time", "gbps") == [
        (DAY, "00:00:00", 2.0),
        (DAY, "23:55:00", 2.0),
    ]


def test_rollup_is_independent_of_date_range_splits_and_partitioning(spark, data_dir):
    tables = Warehouse(spark, data_dir)
    full_rollup = rollup.daily_ip_traffic(tables.flows, tables)
    shuffled = tables.flows.repartition(5, "in_bytes")
    day_ranges = [DayRange(last=day(-1)), DayRange.single(DAY), DayRange(first=day(1))]
    partial_rollups = [
        rollup.daily_ip_traffic(shuffled, tables, days).collect() for days in day_ranges
    ]
    assert Counter(full_rollup.collect()) == Counter(
        row for rows in partial_rollups for row in rows
    )


def test_rerun_overwrites_only_requested_partitions(tmp_path):
    initial_flows = [
        make_flow(at("12:00", offset), A, TWO_GBPS_BYTES) for offset in range(3)
    ]
    run_rollup(warehouse(initial_flows), str(tmp_path))
    files_before = files_in(tmp_path / f"bf_date={DAY}")

    corrected = warehouse([make_flow(at("12:00", 1), B, TWO_GBPS_BYTES)])
    table = run_rollup(corrected, str(tmp_path), DayRange(day(1), day(2)))

    assert collect_sorted_rows(table.read(), "bf_date", "ip") == [(DAY, A), (day(1), B)]
    assert files_in(tmp_path / f"bf_date={DAY}") == files_before


def test_full_run_preserves_partitions_whose_source_flows_expired(tmp_path):
    expired = [make_flow(at("12:00", offset), A, TWO_GBPS_BYTES) for offset in (0, 4)]
    retained = [
        make_flow(at("12:00", 4), A, TWO_GBPS_BYTES, late=1),
        make_flow(at("12:00", 5), A, TWO_GBPS_BYTES),
    ]
    run_rollup(warehouse(expired + retained), str(tmp_path))
    table = run_rollup(warehouse(retained), str(tmp_path))
    assert collect_sorted_rows(table.read(), "bf_date", "gbps") == [
        (DAY, 2.0),
        (day(4), 4.0),
        (day(5), 2.0),
    ]


def test_late_flows_merge_regardless_of_load_order(spark, tmp_path):
    tables = warehouse(
        [
            make_flow(NOON, A),
            make_flow(NOON, A, TWO_GBPS_BYTES, late=1),
            make_flow(NOON, B, late=1),
            make_flow(NOON, C, size=None),
            make_flow(at("12:00", 4), A),
        ]
    )
    table = late_flows.rate_table(spark, str(tmp_path))
    late_flows.merge_ingestion_days(table, tables.flows, tables, [day(1), day(4)])
    files_before = files_in(tmp_path / f"bf_date={day(4)}")
    for ingestion_day in (day(0), day(1)):
        late_flows.merge_ingestion_days(table, tables.flows, tables, [ingestion_day])

    assert collect_sorted_rows(
        table.read([DAY]), "ip", "gbps", "first_gbps", "change"
    ) == [
        (A, 3.0, 1.0, "updated"),
        (B, 1.0, None, "inserted"),
        (C, None, None, "unchanged"),
    ]
    assert files_in(tmp_path / f"bf_date={day(4)}") == files_before
