"""Queries that fit models to archived traffic rates and analyst verdicts."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.models import classifiers, match_effects, shapes
from flowsurge.operators.fixtures import season_kickoffs
from flowsurge.periods import as_utc
from flowsurge.queries.detection import score_archived_traffic, ip_day_vectors
from flowsurge.session import new_scratch_path
from flowsurge.settings import DEFAULT_SEASON
from flowsurge.sources.warehouse import Warehouse

# Default train/test split: models train on data before this timestamp and predict the rest.
TRAINING_CUTOFF = datetime(2021, 3, 15, tzinfo=UTC)


def boosted_restream_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train boosted trees on verdicts before ``cutoff`` and score the remaining verdicts."""
    tables = Warehouse(spark, data_dir)
    model_path = new_scratch_path(spark, "boosted-model")
    traffic = tables.traffic_export
    verdicts = tables.ip_verdicts
    return classifiers.boosted_restream_scores(traffic, verdicts, cutoff, model_path)


def logistic_surge_model(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Predict re-streaming probability from detector metrics for each scored (kick-off, IP)."""
    tables = Warehouse(spark, data_dir)
    detector_scores = score_archived_traffic(tables, season)
    return classifiers.logistic_surge_probabilities(detector_scores, tables.ip_verdicts)


def mlm_restream_model(
    spark: SparkSession,
    data_dir: str,
    season: str = DEFAULT_SEASON,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score each (kick-off, IP) evaluated by the detector with a Minimal Learning Machine.

    The model is trained on verdicts before ``cutoff``.
    """
    tables = Warehouse(spark, data_dir)
    labels = tables.ip_verdicts.filter(F.col("ko_timestamp") < as_utc(cutoff))
    return classifiers.minimal_learning_scores(
        score_archived_traffic(tables, season), labels
    )


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster daily traffic profiles to separate match-time servers from steady or bursty ones."""
    return shapes.day_shape_clusters(ip_day_vectors(spark, data_dir))


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per IP and day to find profiles the rule-based detector misses."""
    return shapes.unusual_day_scores(ip_day_vectors(spark, data_dir))


def match_uplift_fit(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Estimate each IP's traffic uplift while any match is in progress."""
    tables = Warehouse(spark, data_dir)
    kickoffs = season_kickoffs(tables.season_fixtures, season)
    return match_effects.match_uplift_fit(tables.traffic_export, kickoffs)


def match_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    season: str = DEFAULT_SEASON,
    first_day: date = TRAINING_CUTOFF.date(),
) -> DataFrame:
    """Forecast total five-minute traffic from ``first_day`` onward using history and fixtures."""
    tables = Warehouse(spark, data_dir)
    kickoffs = season_kickoffs(tables.season_fixtures, season)
    return match_effects.match_traffic_forecast(
        tables.traffic_export, kickoffs, first_day
    )
