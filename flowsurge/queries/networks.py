"""Traffic queries by source network (ASN)."""

from pyspark.sql import DataFrame, SparkSession

from flowsurge.operators import attribution, baselines, networks
from flowsurge.operators.fixtures import season_kickoffs
from flowsurge.settings import DEFAULT_SEASON
from flowsurge.sources.warehouse import Warehouse


def network_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, 95th-percentile and peak bandwidth per source network."""
    tables = Warehouse(spark, data_dir)
    return networks.network_peak_rates(tables.flows, tables)


def network_normal_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's baseline rate, removing surges by iterative sigma clipping."""
    return networks.network_normal_levels(Warehouse(spark, data_dir).traffic_export)


def unanalysed_network_uplift(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Compute the match-time uplift of unanalysed networks to find watch list candidates."""
    tables = Warehouse(spark, data_dir)
    kickoffs = season_kickoffs(tables.season_fixtures, season)
    return baselines.unanalysed_network_uplift(tables.flows, kickoffs, tables)


def address_network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each IP's ASN to track servers that change provider."""
    return attribution.address_network_history(Warehouse(spark, data_dir).flows)
