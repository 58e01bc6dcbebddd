"""Approximate aggregation and sampling queries over flow records."""

from pyspark.sql import DataFrame, SparkSession

from flowsurge.operators import sketches
from flowsurge.operators.rollup import source_rates
from flowsurge.plans.daily import store_source_sketches
from flowsurge.session import new_scratch_path
from flowsurge.sources.warehouse import Warehouse


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct source IPs per network and day."""
    return sketches.approx_distinct_sources(Warehouse(spark, data_dir).flows)


def approx_weekly_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sources per router over a sliding week using only stored daily sketches."""
    path = new_scratch_path(spark, "source-sketches")
    table = store_source_sketches(Warehouse(spark, data_dir).flows, path)
    return sketches.sliding_source_counts(table.read())


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of five-minute rates to calibrate the volume thresholds."""
    tables = Warehouse(spark, data_dir)
    return sketches.approx_rate_quantiles(source_rates(tables.flows, tables))


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: source IPs that sent at least 0.1% of a day's bytes."""
    return sketches.find_heavy_hitters(Warehouse(spark, data_dir).flows)


def sample_flows_weighted_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a size-weighted sample of flows for long-term storage, favouring large flows."""
    return sketches.sample_flows_by_size(Warehouse(spark, data_dir).flows)
