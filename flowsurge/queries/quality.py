"""Data quality checks and repairs for the flow feed and its lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from flowsurge.operators import attribution, quality
from flowsurge.operators.fixtures import season_kickoffs
from flowsurge.settings import DEFAULT_SEASON
from flowsurge.sources.warehouse import Warehouse


def flow_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows and bytes dropped by each rollup filter per ingestion day."""
    tables = Warehouse(spark, data_dir)
    return quality.flow_filter_funnel(tables.flows, tables)


def ingestion_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion lag and duplicate flow deliveries per router."""
    return quality.ingestion_lateness(Warehouse(spark, data_dir).flows)


def scale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buckets with a missing, null or duplicate scale factor.

    Traffic in these buckets is silently dropped or overcounted.
    """
    tables = Warehouse(spark, data_dir)
    return quality.scale_gaps(tables.flows, tables.bucket_scale)


def repeated_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ASN and VPN lookup keys that would fan out joins, and the affected traffic."""
    tables = Warehouse(spark, data_dir)
    return quality.repeated_lookup_keys(tables.flows, tables)


def exporter_silences(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Find gaps in each router's feed; traffic resuming after a gap can look like a surge."""
    tables = Warehouse(spark, data_dir)
    kickoffs = season_kickoffs(tables.season_fixtures, season)
    return quality.exporter_silences(tables.flows, tables.routers, kickoffs)


def fill_missing_asn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows with a missing ASN, imputing it from other flows with the same source IP."""
    return attribution.fill_missing_asn(Warehouse(spark, data_dir).flows)
