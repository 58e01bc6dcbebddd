"""Tests for the data skew helpers and the query plans of the main pipeline stages."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from flowsurge import session
from flowsurge.operators import attribution, joins, match_traffic, reliability
from flowsurge.operators.attribution import fill_missing_asn
from flowsurge.operators.detection import evaluate_top_talkers
from flowsurge.operators.fixtures import season_kickoffs
from flowsurge.operators.ranking import number_rows
from flowsurge.operators.rollup import daily_ip_traffic
from flowsurge.operators.salting import with_group_totals
from flowsurge.periods import DayRange
from flowsurge.plans.daily import load_flows
from flowsurge.queries import enforcement, networks, report, report_sql
from flowsurge.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    KICKOFF,
    A,
    B,
    at,
    require_incremental_writes,
    make_flow,
    flows,
    listed,
    collect_sorted_rows,
    warehouse,
)
from tests.comparing import assert_matches_sql, assert_same_frame


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null group key."""
    group = F.when(F.col("id") % 2 == 1, F.col("id") % 50)
    return spark.range(20_000).select(
        "id", group.alias("group"), F.hash("id").alias("value")
    )


def test_row_numbers_match_window_function_without_partition_skew(skewed, as_if_large):
    order = [F.desc("value"), "id"]
    numbered = number_rows(skewed, order, "n", within=["group"])
    window_row_number = (
        F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("long")
    )
    assert_same_frame(numbered, skewed.withColumn("n", window_row_number))
    assert max_partition_fraction(numbered) < 0.4


def test_group_totals_match_window_function_without_partition_skew(skewed, as_if_large):
    df = skewed.fillna(0)
    totals = with_group_totals(df, ["group"], "id", F.sum, total="value")
    expected = df.withColumn("total", F.sum("value").over(Window.partitionBy("group")))
    assert_same_frame(totals.select(*expected.columns), expected)
    assert max_partition_fraction(totals) < 0.2


@pytest.mark.parametrize(
    ("cells", "most_kept"), [(joins.FILTER_CELLS, 210), (16, 20_000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    skewed, monkeypatch, cells, most_kept
):
    monkeypatch.setattr(joins, "FILTER_CELLS", cells)
    is_target = F.col("id") % 100 == 0
    filtered_df = joins.prefilter(
        skewed, F.col("id"), skewed.filter(is_target).select("id")
    )
    assert (
        filtered_df.filter(is_target).count() == 200
        and filtered_df.count() <= most_kept
    )


@pytest.mark.parametrize(
    "keep_raw_flows",
    [
        lambda df: match_traffic.flows_around_kickoff(df, listed({KICKOFF: [A, B]})),
        lambda df: match_traffic.filter_listed_flows(df, listed({KICKOFF: [A, B]})),
        fill_missing_asn,
    ],
    ids=["evidence", "listed", "repair"],
)
def test_raw_flow_joins_spread_skewed_key_across_partitions(
    settings, as_if_large, keep_raw_flows
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    duplicates = session.materialise(
        flows([make_flow(KICKOFF, asn=None)] * 20_000).repartition(8)
    )
    result = keep_raw_flows(duplicates)
    assert result.count() == 20_000
    assert max_partition_fraction(session.materialise(result)) < 0.4


def test_collect_distinct_values_raises_above_row_limit(skewed, monkeypatch):
    monkeypatch.setattr(session, "MAX_CONTROL_ROWS", 25)
    assert session.collect_distinct_values(skewed, "group") == list(range(1, 50, 2))
    with pytest.raises(ValueError, match="More than 25"):
        session.collect_distinct_values(skewed, "id")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {session.new_scratch_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(session.get_checkpoint_dir(spark)) for path in paths
    )


def test_jobs_prune_ingestion_day_partitions(spark, tmp_path, capsys):
    load_flows(flows([make_flow(KICKOFF)]), str(tmp_path / "flows.parquet"))
    stored_flows = Warehouse(spark, tmp_path).flows

    rollup_plan = get_query_plan(
        daily_ip_traffic(stored_flows, warehouse(), DayRange.single(DAY)), capsys
    )
    assert re.search(r"PartitionFilters: .*>= 2021-04-12.*<= 2021-04-13", rollup_plan)
    traffic = match_traffic.match_ip_traffic(
        stored_flows, listed({KICKOFF: [A]}), warehouse()
    )
    traffic_plan = get_query_plan(traffic, capsys)
    assert re.search(r"PartitionFilters: .* = 2021-04-12", traffic_plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(first_switched", traffic_plan
    )


def test_rollup_and_detector_shuffle_traffic_twice_in_total(spark, data_dir, capsys):
    tables = Warehouse(spark, data_dir)
    evaluated = evaluate_top_talkers(
        daily_ip_traffic(tables.flows, tables), season_kickoffs(tables.season_fixtures)
    )
    plan = get_query_plan(evaluated, capsys)
    assert len(re.findall(r"hashpartitioning\(.*\bip#", plan)) == 2
    assert plan.count("flows.parquet") == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_detector_shuffles_stored_rates_once(spark, data_dir, capsys):
    tables = Warehouse(spark, data_dir)
    plan = get_query_plan(
        evaluate_top_talkers(
            tables.traffic_export, season_kickoffs(tables.season_fixtures)
        ),
        capsys,
    )
    assert len(re.findall(r"hashpartitioning\(.*\bip#", plan)) == 1


def test_fill_missing_asn_scans_flows_twice(spark, data_dir, monkeypatch, capsys):
    def explain_and_materialise(df):
        df.explain("formatted")
        return session.materialise(df)

    monkeypatch.setattr(attribution, "materialise", explain_and_materialise)
    plans = get_query_plan(fill_missing_asn(Warehouse(spark, data_dir).flows), capsys)
    assert plans.count("flows.parquet") == 2


def test_fill_missing_asn_does_not_materialise_candidates_for_single_asn_days(
    monkeypatch,
):
    row_counts = []

    def materialise_and_count(df):
        materialised_df = session.materialise(df)
        row_counts.append(materialised_df.count())
        return materialised_df

    monkeypatch.setattr(attribution, "materialise", materialise_and_count)
    with_asn = [
        make_flow(KICKOFF + timedelta(days, n), asn=days)
        for days in (1, 2)
        for n in range(500)
    ]
    without_asn = [
        make_flow(KICKOFF + timedelta(days, 250), asn=None) for days in (1, 2)
    ]
    assert collect_sorted_rows(
        fill_missing_asn(flows(with_asn + without_asn)), "filled_asn"
    ) == [(1,), (2,)]
    assert max(row_counts) <= 4


def test_deduplicated_report_shuffles_full_records_once(spark, data_dir, capsys):
    plan = get_query_plan(
        enforcement.report_without_redeliveries(spark, data_dir), capsys
    )
    assert len(re.findall(r"hashpartitioning\(.*\bipv6_src_addr#", plan)) == 1
    assert plan.count("flows.parquet") == 1


def test_deduplicated_report_shuffles_each_ip_only_on_its_listed_days(monkeypatch):
    shuffled_rows = []
    original_aggregate = reliability._deliveries_per_minute

    def capture_and_aggregate(df, *args):
        shuffled_rows.extend(collect_sorted_rows(df, "ip", "first_switched"))
        return original_aggregate(df, *args)

    monkeypatch.setattr(reliability, "_deliveries_per_minute", capture_and_aggregate)
    late_kickoff = at("23:00", 1)
    past_midnight = at("00:30", 2)
    rows = [
        make_flow(ts, ip)
        for ts in (KICKOFF, late_kickoff, past_midnight, None)
        for ip in (A, B, None)
    ]
    tables = warehouse(rows, [KICKOFF, late_kickoff])
    listings = listed({KICKOFF: [A], late_kickoff: [B]})
    calendar = tables.match_calendar
    deduplicated = reliability.report_without_redeliveries(
        tables.flows, listings, tables, calendar
    )
    assert collect_sorted_rows(deduplicated, "ip", "reported_excess") == [
        (A, 300),
        (B, 600),
    ]
    assert shuffled_rows == [(A, KICKOFF), (B, late_kickoff), (B, past_midnight)]


def test_network_uplift_pushes_down_time_window_filters(spark, data_dir, capsys):
    plan = get_query_plan(networks.unanalysed_network_uplift(spark, data_dir), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(first_switched", plan)
    assert "partition_date" not in plan


def test_report_scans_flows_once_without_python_udfs(spark, data_dir, capsys):
    plan = get_query_plan(report.excess_totals(spark, data_dir), capsys)
    assert plan.count("flows.parquet") == 1 and "ipv6_src_addr" not in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def test_report_matches_sql_without_auto_broadcast(spark, data_dir, as_if_large):
    assert_matches_sql(
        report.current_report(spark, data_dir), data_dir, report_sql.CURRENT_REPORT
    )


def test_load_flows_writes_interleaved_days_incrementally(tmp_path):
    interleaved_flows = flows(
        [make_flow(KICKOFF, late=days_late) for days_late in range(3)] * 10_000
    )
    table = load_flows(
        require_incremental_writes(interleaved_flows, tmp_path, 3), str(tmp_path)
    )
    assert_same_frame(table.read(), interleaved_flows)
