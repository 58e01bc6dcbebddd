"""Queries that expose each intermediate step of the rollup, detection and report pipelines.

Use them to find the step that filtered out an IP or to trace how a metric was computed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.functions import addresses, clock, kickoffs, vectors, volumes
from flowsurge.operators import (
    detection,
    fixtures,
    flows,
    lists,
    match_traffic,
    report,
    rollup,
    series,
)
from flowsurge.operators.match_traffic import LISTING_KEY
from flowsurge.queries.detection import score_archived_traffic, ip_day_vectors
from flowsurge.queries.lists import kickoff_game_weeks, load_current_listings
from flowsurge.queries.report import current_report, listed_traffic
from flowsurge.session import new_scratch_path
from flowsurge.settings import DEFAULT_RULE
from flowsurge.sources.tables import report_table
from flowsurge.sources.warehouse import Warehouse


def filter_on_time_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows ingested on their event date or the following day."""
    return flows.filter_flows_by_day(Warehouse(spark, data_dir).flows)


def add_source_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the resolved source IP to each flow."""
    return Warehouse(spark, data_dir).flows.withColumn("ip", addresses.source_ip())


def dotted_ips_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows from IPv4 or IPv4-mapped sources."""
    return flows.filter_ipv4_sources(Warehouse(spark, data_dir).flows)


def suspect_asns_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows from the ASNs under analysis."""
    tables = Warehouse(spark, data_dir)
    return flows.filter_suspect_asns(tables.flows, tables.suspect_asn)


def flagged_routers_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows exported by flagged routers."""
    tables = Warehouse(spark, data_dir)
    return flows.filter_flagged_routers(tables.flows, tables.routers)


def add_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each flow's time bucket, both as a timestamp and as date and time columns."""
    return (
        Warehouse(spark, data_dir)
        .flows.withColumn("bucket_start", clock.floor_to_bucket("first_switched"))
        .select("*", *clock.bucket_date_time("bucket_start"))
    )


def join_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join flows to their bucket's scale factor and estimate gigabits per flow."""
    bucket_scale_df = Warehouse(spark, data_dir).bucket_scale
    scaled_df = flows.join_scale(add_time_bucket(spark, data_dir), bucket_scale_df)
    gigabits = volumes.sampled_gigabits(F.col("in_bytes"), F.col("scale"))
    return scaled_df.select(*schemas.FLOWS.names, "scale", gigabits.alias("gigabits"))


def aggregate_bucket_gbps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute rates for all sources that pass the flow filters."""
    tables = Warehouse(spark, data_dir)
    return rollup.source_rates(tables.flows, tables)


def add_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily total to each source's rates, before the high-volume filter."""
    return rollup.attach_day_total(aggregate_bucket_gbps(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived rates that pass the high-volume filter."""
    return rollup.heavy_hitters(Warehouse(spark, data_dir).traffic_export)


def match_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived rates for dates with a scheduled kick-off in the season."""
    tables = Warehouse(spark, data_dir)
    kickoffs_df = fixtures.season_kickoffs(tables.season_fixtures)
    return fixtures.filter_match_days(
        tables.traffic_export, F.col("bf_date"), kickoffs_df
    )


def build_ip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each high-volume IP's rate per slot, summed across ASNs."""
    return series.ip_series(heavy_hitters(spark, data_dir))


def densify_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill missing slots in the high-volume series, before the peak rate filter."""
    return _explode_slots(
        series.densify(build_ip_series(spark, data_dir)), F.col("gbps")
    )


def minmax_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalise each top talker's series to [0, 1]."""
    return _explode_slots(ip_day_vectors(spark, data_dir), F.col("normalised"))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing moving average of the normalised series."""
    trailing_mean = vectors.rolling_mean(
        F.col("normalised"), DEFAULT_RULE.smoothing_slots
    )
    return _explode_slots(ip_day_vectors(spark, data_dir), trailing_mean)


def shift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the trailing moving average earlier to centre it."""
    return _explode_slots(
        ip_day_vectors(spark, data_dir), detection.smooth(F.col("normalised"))
    )


def compute_lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rise, defined as the centred moving average minus its 20-minute lag."""
    return _explode_slots(
        ip_day_vectors(spark, data_dir), detection.rise(F.col("normalised"))
    )


def filter_match_window_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top talker's non-null rise per slot in each kick-off's detection window."""
    return (
        score_archived_traffic(Warehouse(spark, data_dir))
        .select(
            *LISTING_KEY,
            "first_slot",
            F.posexplode_outer("rises").alias("offset", "rise")
        )
        .filter(F.col("rise").isNotNull())
        .select(
            *LISTING_KEY, (F.col("first_slot") + F.col("offset")).alias("slot"), "rise"
        )
    )


def count_rising_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection window bounds and rising slot count per top talker and kick-off."""
    start, end = kickoffs.kickoff_slot_bounds(clock.minute_of_day("ko_timestamp"))
    return score_archived_traffic(Warehouse(spark, data_dir)).select(
        *LISTING_KEY, start.alias("start_slot"), end.alias("end_slot"), "rising_slots"
    )


def parse_list_kickoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the kick-off from each IP list line's file name and add the canonical file name."""
    parsed_df = lists.with_kickoff(Warehouse(spark, data_dir).ip_list_lines)
    return parsed_df.withColumn("standard_name", kickoffs.ip_list_name("ko_timestamp"))


def add_analysis_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the start and end of the report's analysis window to each current listing."""
    start, end = kickoffs.analysis_bounds("ko_timestamp")
    listings_df = lists.current_lists(Warehouse(spark, data_dir).ip_list_lines)
    return listings_df.select(
        *LISTING_KEY, start.alias("analysis_start"), end.alias("analysis_end")
    )


def find_game_week_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled or listed kick-offs that fail the report's game week validation."""
    return fixtures.game_week_violations(kickoff_game_weeks(spark, data_dir))


def filter_listed_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows from IPs on a current list, regardless of event time."""
    tables = Warehouse(spark, data_dir)
    return match_traffic.filter_listed_flows(
        tables.flows, load_current_listings(tables)
    )


def aggregate_bucket_gigabits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gigabits per listing, bucket and ASN, before lookup joins can fan out rows."""
    tables = Warehouse(spark, data_dir)
    return match_traffic.bucket_gigabits(
        tables.flows, load_current_listings(tables), tables
    )


def enrich_asn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich listing volumes with only the AS name and analysis code."""
    suspect_asn_df = Warehouse(spark, data_dir).suspect_asn
    return match_traffic.enrich_asn(
        aggregate_bucket_gigabits(spark, data_dir), suspect_asn_df
    )


def enrich_vpn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich listing volumes with only the VPN flag and service name."""
    vpn_ips_df = Warehouse(spark, data_dir).vpn_ips
    return match_traffic.enrich_vpn(
        aggregate_bucket_gigabits(spark, data_dir), vpn_ips_df
    )


def merge_split_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-aggregate enriched volumes to one row per listing and bucket."""
    return report.merge_split_buckets(listed_traffic(Warehouse(spark, data_dir))).drop(
        "attributes"
    )


def select_ip_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ASN and VPN attributes reported for each listing."""
    buckets_df = report.merge_split_buckets(listed_traffic(Warehouse(spark, data_dir)))
    return (
        report.resolve_ip_attributes(buckets_df)
        .drop("timestamp", "gigabits")
        .distinct()
    )


def label_match_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing's buckets as baseline, match or neither."""
    return report.with_phase(merge_split_buckets(spark, data_dir))


def add_baseline_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-match buckets with noise and excess, including kick-offs with no game week."""
    return report.attach_noise(merge_split_buckets(spark, data_dir))


def append_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the report to a new scratch table and read it back."""
    table = report_table(spark, new_scratch_path(spark, "report"))
    table.append(current_report(spark, data_dir))
    return table.read()


def _explode_slots(day_vectors_df: DataFrame, vector: Column) -> DataFrame:
    return day_vectors_df.select(
        *series.IP_DAY_KEY, F.posexplode_outer(vector).alias("slot", "value")
    )
