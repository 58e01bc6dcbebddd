"""Enforcement queries: reliability checks, network notices and blocking backtests."""

from pyspark.sql import DataFrame, SparkSession

from flowsurge.operators import backtest, outages, reliability
from flowsurge.operators.fixtures import season_kickoffs
from flowsurge.plans.notices import NoticeStore
from flowsurge.queries import lists, report
from flowsurge.session import new_scratch_path, materialise_as_parquet
from flowsurge.settings import DEFAULT_SEASON
from flowsurge.sources.warehouse import Warehouse


def excess_sampling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each reported IP's excess traffic is significant given flow sampling error."""
    warehouse = Warehouse(spark, data_dir)
    listings = lists.load_current_listings(warehouse)
    calendar = warehouse.match_calendar
    return reliability.excess_sampling_error(
        warehouse.flows, listings, warehouse, calendar
    )


def report_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much reported excess is due to redelivered flows and duplicate lookup keys."""
    warehouse = Warehouse(spark, data_dir)
    listings = lists.load_current_listings(warehouse)
    calendar = warehouse.match_calendar
    return reliability.report_without_redeliveries(
        warehouse.flows, listings, warehouse, calendar
    )


def detections_after_silence(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Find likely false alarms: detections that start when a router carrying the IP recovers."""
    warehouse = Warehouse(spark, data_dir)
    kickoffs = season_kickoffs(warehouse.season_fixtures, season)
    return outages.detections_after_silence(warehouse.flows, kickoffs, warehouse)


def prematch_block_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how much excess traffic is stopped by blocking IPs listed before each kick-off."""
    lines = Warehouse(spark, data_dir).ip_list_lines
    return backtest.prematch_block_backtest(
        report.current_report(spark, data_dir), lines
    )


def network_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one notice per network and game week, and return the CIDR blocks they contain."""
    notice_store = NoticeStore(spark, new_scratch_path(spark, "notices"))
    notice_store.write(
        materialise_as_parquet(report.current_report(spark, data_dir), "report")
    )
    return notice_store.read()
