"""End-to-end pipeline for a range of match days: rollup, detection, IP lists and report."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import utc_date
from flowsurge.operators.detection import (
    evaluate_top_talkers,
    filter_flagged,
    rank_detections,
)
from flowsurge.operators.fixtures import (
    GAME_WEEK_ERROR_MESSAGES,
    resolve_game_weeks,
    season_kickoffs,
)
from flowsurge.operators.rollup import daily_ip_traffic
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.plans.daily import resolve_day_range
from flowsurge.plans.report import StoredReport
from flowsurge.session import create_control_df, collect_control_rows, materialise
from flowsurge.settings import (
    DEFAULT_RULE,
    DEFAULT_SEASON,
    DEFAULT_WINDOW,
    LATE_DAYS,
    MatchWindow,
    SurgeRule,
)
from flowsurge.sources.ip_lists import kickoffs_with_lists, write_ip_lists
from flowsurge.sources.tables import PartitionedTable
from flowsurge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchDayRun:
    """Result of a match-day pipeline run.

    Attributes:
        list_names: The names of the IP list files written.
        rejected: The kick-offs excluded from the report, mapped to the rejection reason.
        table: The persisted report table.
        missing: The detections for which the report found no traffic.
    """

    list_names: list[str]
    rejected: dict[datetime, str]
    table: PartitionedTable
    missing: DataFrame


def rollup_traffic_for_days(
    warehouse: Warehouse, days: set[date], rule: SurgeRule
) -> DataFrame:
    """Roll up traffic for any set of days, reading only the required ingestion partitions."""
    ingestion_dates = {
        day + timedelta(lag) for day in days for lag in range(LATE_DAYS + 1)
    }
    flows = warehouse.flows.filter(
        F.col("partition_date").isin(sorted(ingestion_dates))
        & utc_date("first_switched").isin(sorted(days))
    )
    return daily_ip_traffic(flows, warehouse, min_gbps_day=rule.min_gbps_day)


def run_match_days(
    warehouse: Warehouse,
    lists_folder: str,
    report_path: str,
    *,
    season: str = DEFAULT_SEASON,
    days: DayRange = ALL_DAYS,
    rule: SurgeRule = DEFAULT_RULE,
    window: MatchWindow = DEFAULT_WINDOW,
) -> MatchDayRun:
    """Build and write the IP lists and report from flows for the season's fixtures on ``days``.

    An open-ended range extends to the limits of the flow data. Dates without a fixture are skipped.
    Every kick-off's stored rows are overwritten, even if no IP surged or it has no unique game week.
    """
    report = StoredReport(warehouse.spark, report_path)
    processed_kickoffs = [
        *report.table.keys(),
        *kickoffs_with_lists(warehouse.spark, lists_folder),
    ]
    day_range = resolve_day_range(
        days, warehouse.flows, {kickoff.date() for kickoff in processed_kickoffs}
    )
    in_range = day_range.covers(F.col("date")) if day_range else F.lit(False)
    scheduled_kickoffs = season_kickoffs(
        warehouse.season_fixtures.filter(in_range), season
    )
    game_week_rows = collect_control_rows(
        resolve_game_weeks(scheduled_kickoffs, warehouse.match_calendar)
    )
    error_by_kickoff = {
        row.ko_timestamp: GAME_WEEK_ERROR_MESSAGES.get(row.status)
        for row in game_week_rows
    }
    rejected = {
        kickoff: error for kickoff, error in sorted(error_by_kickoff.items()) if error
    }
    for kickoff, error in rejected.items():
        log.warning("No report for %s: %s", kickoff, error)

    kickoffs = create_control_df(
        warehouse.spark, zip(error_by_kickoff), scheduled_kickoffs.schema
    )
    traffic = rollup_traffic_for_days(
        warehouse, {kickoff.date() for kickoff in error_by_kickoff}, rule
    )
    detections = materialise(
        filter_flagged(evaluate_top_talkers(traffic, kickoffs, rule), rule)
    )
    list_names = write_ip_lists(rank_detections(detections), kickoffs, lists_folder)
    report.replace(warehouse, detections, error_by_kickoff.keys(), window)
    return MatchDayRun(
        list_names, rejected, report.table, report.missing.read(error_by_kickoff.keys())
    )
