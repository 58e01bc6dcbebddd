"""Queries for the excess traffic report, its supporting extracts and its summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.operators import baselines, lists, match_traffic, report, summaries
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.plans.match_day import run_match_days
from flowsurge.plans.report import store_evidence
from flowsurge.queries.lists import load_current_listings
from flowsurge.session import collect_distinct_values, materialise, new_scratch_path
from flowsurge.settings import DEFAULT_SEASON
from flowsurge.sources.tables import PartitionedTable
from flowsurge.sources.warehouse import Warehouse

REPORT_WITH_LOAD = schemas.schema(schemas.REPORT, load_no=schemas.INTEGER)


def match_day_run(
    spark: SparkSession,
    data_dir: str,
    season: str = DEFAULT_SEASON,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Run the pipeline from flows to detections, lists and report; return the stored report."""
    tables = Warehouse(spark, data_dir)
    out_dir = new_scratch_path(spark, "match-days")
    run = run_match_days(
        tables, f"{out_dir}/lists", f"{out_dir}/report", season=season, days=days
    )
    return run.table.read()


def replace_report_by_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the original lists (load 1), then overwrite corrected ones (load 2).

    Corrected kick-off partitions are overwritten twice to simulate a retry. ``load_no`` identifies
    the load that wrote each row.
    """
    tables = Warehouse(spark, data_dir)
    path = new_scratch_path(spark, "report")
    table = PartitionedTable(spark, path, REPORT_WITH_LOAD, "ko_timestamp")
    uploads = materialise(
        lists.number_versions(lists.valid_uploads(tables.ip_list_lines))
    )
    originals = uploads.filter(F.col("version") == 1)
    corrections = uploads.filter(
        (F.col("version") > 1) & (F.col("version") == F.col("versions"))
    )

    def build_report_batch(load_no: int, batch_uploads: DataFrame) -> DataFrame:
        listings = materialise(
            lists.get_upload_addresses(tables.ip_list_lines, batch_uploads)
        )
        return build_report_for_listings(tables, listings).withColumn(
            "load_no", F.lit(load_no)
        )

    table.append(build_report_batch(1, originals))
    corrected_report = materialise(build_report_batch(2, corrections))
    kickoffs = collect_distinct_values(corrections, "ko_timestamp")
    for _ in range(2):
        table.replace(corrected_report, kickoffs)
    return table.read()


def match_ip_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute volumes of listed IPs around each kick-off, with ASN and VPN details."""
    return match_traffic.order_match_traffic(listed_traffic(Warehouse(spark, data_dir)))


def flows_around_kickoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an extract of each listing's raw flows, labelled by match phase."""
    tables = Warehouse(spark, data_dir)
    path = new_scratch_path(spark, "evidence")
    listings = load_current_listings(tables)
    return store_evidence(
        tables.flows, listings, collect_distinct_values(listings, "ko_timestamp"), path
    ).read()


def missing_listed_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed IPs for which the report finds no traffic, with the reason for each."""
    tables = Warehouse(spark, data_dir)
    return match_traffic.explain_missing_ips(
        tables.flows, load_current_listings(tables), tables
    )


def listed_ip_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's pre-match baseline and data coverage to assess its excess estimate."""
    return report.noise_baseline(listed_traffic(Warehouse(spark, data_dir)))


def same_time_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match volumes with the same hours on non-match days to control for evening peaks."""
    tables = Warehouse(spark, data_dir)
    listings = load_current_listings(tables)
    return baselines.same_time_baseline(
        tables.flows, listings, tables.season_fixtures, tables
    )


def excess_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report totals by kick-off, game week and season."""
    return summaries.excess_totals(current_report(spark, data_dir))


def excess_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank networks by excess traffic in each game week to prioritise notifications."""
    return summaries.excess_by_network(current_report(spark, data_dir))


def excess_by_vpn_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate excess traffic by VPN service."""
    return summaries.excess_by_vpn_service(current_report(spark, data_dir))


def top_offenders(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top ``count`` IPs by excess traffic in each game week."""
    return summaries.top_offenders(current_report(spark, data_dir), count)


def match_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-minute time series of total and excess bandwidth for each match."""
    return summaries.match_curves(current_report(spark, data_dir))


def overlap_free_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily excess traffic, deduplicated by IP and bucket across overlapping matches."""
    return summaries.overlap_free_excess(current_report(spark, data_dir))


def current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for the current lists without writing it."""
    tables = Warehouse(spark, data_dir)
    return build_report_for_listings(tables, load_current_listings(tables))


def build_report_for_listings(tables: Warehouse, listings: DataFrame) -> DataFrame:
    """Build the report for the given (kick-off, IP) pairs."""
    traffic = match_traffic.match_ip_traffic(tables.flows, listings, tables)
    return report.excess_traffic_report(traffic, tables.match_calendar)


def listed_traffic(tables: Warehouse) -> DataFrame:
    """Return unsorted match traffic for the current lists."""
    return match_traffic.match_ip_traffic(
        tables.flows, load_current_listings(tables), tables
    )
