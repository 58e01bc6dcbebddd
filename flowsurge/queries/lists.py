"""Queries on uploaded IP lists: data quality, history and downstream analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.operators import (
    block_lists,
    fixtures,
    graphs,
    list_history,
    lists,
    tuning,
)
from flowsurge.operators.detection import evaluate_top_talkers
from flowsurge.operators.joins import with_exists_flag
from flowsurge.plans.match_day import rollup_traffic_for_days
from flowsurge.plans.register import OffenderRegister
from flowsurge.session import collect_distinct_values, materialise, new_scratch_path
from flowsurge.settings import DEFAULT_RULE, DEFAULT_SEASON
from flowsurge.sources.warehouse import Warehouse


def check_list_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload with its kick-off, whether it is current, and its line quality metrics."""
    return lists.check_uploads(Warehouse(spark, data_dir).ip_list_lines)


def list_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of corrected lists: the IPs each new upload added and removed."""
    return lists.list_corrections(Warehouse(spark, data_dir).ip_list_lines)


def list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn in listed IPs between consecutive kick-offs."""
    warehouse = Warehouse(spark, data_dir)
    return list_history.list_churn(
        load_current_listings(warehouse), lists.listed_kickoffs(warehouse.ip_list_lines)
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the offender register, loading the original lists and then corrections."""
    lines = Warehouse(spark, data_dir).ip_list_lines
    register = OffenderRegister(spark, new_scratch_path(spark, "offenders"))
    uploads = materialise(lists.number_versions(lists.valid_uploads(lines)))
    for batch_filter in (F.col("version") == 1, F.col("version") > 1):
        register.apply(
            lines.join(uploads.filter(batch_filter), lists.UPLOAD, "left_semi")
        )
    return register.read()


def block_list_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each kick-off's listed IPs into the fewest CIDR blocks that cover them exactly."""
    lines = Warehouse(spark, data_dir).ip_list_lines
    return block_lists.block_list_ranges(lists.current_lists(lines))


def activity_after_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether servers remain active after the first match they were listed for."""
    warehouse = Warehouse(spark, data_dir)
    kickoffs = lists.listed_kickoffs(warehouse.ip_list_lines)
    return list_history.activity_after_listing(
        warehouse.flows, load_current_listings(warehouse), kickoffs
    )


def kickoff_game_weeks(
    spark: SparkSession,
    data_dir: str,
    season: str = DEFAULT_SEASON,
    strict: bool = False,
) -> DataFrame:
    """Resolve each scheduled or listed kick-off to a season and game week, or a failure reason.

    Raises:
        GameWeekError: If ``strict`` is set and any kick-off has no unique game week.
    """
    warehouse = Warehouse(spark, data_dir)
    listed_kickoffs = lists.listed_kickoffs(warehouse.ip_list_lines)
    resolved_kickoffs = (
        fixtures.season_kickoffs(warehouse.season_fixtures, season)
        .union(listed_kickoffs)
        .distinct()
        .transform(with_exists_flag, F.col("ko_timestamp"), listed_kickoffs, "has_list")
        .transform(fixtures.resolve_game_weeks, warehouse.match_calendar)
    )
    return (
        fixtures.require_game_weeks(resolved_kickoffs) if strict else resolved_kickoffs
    )


def lists_against_detector(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Reconcile the uploaded lists with detections from the flows for the same kick-offs."""
    warehouse = Warehouse(spark, data_dir)
    scheduled_kickoffs = fixtures.season_kickoffs(warehouse.season_fixtures, season)
    common_kickoffs = scheduled_kickoffs.intersect(
        lists.listed_kickoffs(warehouse.ip_list_lines)
    )
    kickoff_timestamps = collect_distinct_values(common_kickoffs, "ko_timestamp")
    kickoffs = scheduled_kickoffs.filter(F.col("ko_timestamp").isin(kickoff_timestamps))
    traffic = rollup_traffic_for_days(
        warehouse, {kickoff.date() for kickoff in kickoff_timestamps}, DEFAULT_RULE
    )
    listings = lists.current_lists(warehouse.ip_list_lines).join(
        scheduled_kickoffs, "ko_timestamp", "left_semi"
    )
    return tuning.reconcile_lists_with_detections(
        listings, evaluate_top_talkers(traffic, kickoffs)
    )


def restream_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listed IPs by likely operator, based on shared subnets and VPN services."""
    warehouse = Warehouse(spark, data_dir)
    return graphs.find_restream_rings(
        lists.current_lists(warehouse.ip_list_lines), warehouse.vpn_ips
    )


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers to monitor by propagating suspicion scores over shared subnets and networks."""
    warehouse = Warehouse(spark, data_dir)
    return graphs.propagate_suspicion_scores(
        warehouse.flows, lists.current_lists(warehouse.ip_list_lines)
    )


def load_current_listings(warehouse: Warehouse) -> DataFrame:
    """Return the currently listed (kick-off, IP) pairs, materialised for reuse."""
    return materialise(lists.current_lists(warehouse.ip_list_lines).drop("file_name"))
