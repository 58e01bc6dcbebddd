"""Queries for surge detection on archived traffic, its input time series and its evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsurge.operators import detection, series, similarity, tuning
from flowsurge.operators.fixtures import with_kickoff_date, season_kickoffs
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.settings import DEFAULT_RULE, DEFAULT_SEASON, SurgeRule
from flowsurge.sources.warehouse import Warehouse


def detect_surging_ips(
    spark: SparkSession,
    data_dir: str,
    season: str = DEFAULT_SEASON,
    days: DayRange = ALL_DAYS,
    rule: SurgeRule = DEFAULT_RULE,
    grid: detection.Grid = "dense",
) -> DataFrame:
    """Detect and rank the IPs with a sustained traffic rise around each kick-off."""
    warehouse = Warehouse(spark, data_dir)
    traffic = warehouse.traffic_export.filter(
        days.covers(warehouse.traffic_export.bf_date)
    )
    kickoffs = season_kickoffs(warehouse.season_fixtures, season, days)
    return detection.detect_ips(traffic, kickoffs, rule, grid)


def detect_on_observed_times(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Run the detector on observed time slots only, so gaps in the data shift the windows."""
    return detect_surging_ips(spark, data_dir, season, grid="observed")


def kickoff_window_scores(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Score each top talker at each kick-off, including near misses and surge start times."""
    return detection.window_scores(
        score_archived_traffic(Warehouse(spark, data_dir), season)
    )


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's IPs with enough traffic to be scored, with their peak rate and volume."""
    return series.describe_top_talkers(Warehouse(spark, data_dir).traffic_export)


def rise_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled, normalised, smoothed and differenced series of each top talker."""
    return detection.rise_series(Warehouse(spark, data_dir).traffic_export)


def ip_day_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and normalised vectors of 288 rates per top talker and day."""
    return series.day_vectors(Warehouse(spark, data_dir).traffic_export)


def traffic_matrix(
    spark: SparkSession, data_dir: str, ips: Sequence[str] | None = None
) -> DataFrame:
    """Pivot traffic into a time-by-IP matrix for ``ips`` (default: each day's ten busiest)."""
    return series.traffic_matrix(
        series.top_talkers(Warehouse(spark, data_dir).traffic_export), ips
    )


def surge_episodes(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Find sustained surges at any time of day and link each to an overlapping match, if any."""
    warehouse = Warehouse(spark, data_dir)
    kickoffs = season_kickoffs(warehouse.season_fixtures, season)
    return tuning.surge_episodes(warehouse.traffic_export, kickoffs)


def threshold_sweep(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Evaluate detections against analyst verdicts over a grid of thresholds."""
    warehouse = Warehouse(spark, data_dir)
    return tuning.threshold_sweep(
        score_archived_traffic(warehouse, season), warehouse.ip_verdicts
    )


def idle_day_false_alarms(
    spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Compute the false alarm rate at the season's kick-off times on days without a match."""
    warehouse = Warehouse(spark, data_dir)
    kickoffs = season_kickoffs(warehouse.season_fixtures, season)
    return tuning.idle_day_false_alarms(warehouse.traffic_export, kickoffs)


def mirrored_server_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs in the same subnet with correlated traffic, which suggests a shared stream."""
    vectors = series.top_talkers(Warehouse(spark, data_dir).traffic_export)
    return similarity.mirrored_server_pairs(vectors)


def lookalike_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five IPs whose daily series is most similar to each confirmed re-streamer's."""
    warehouse = Warehouse(spark, data_dir)
    confirmed_restreamers = with_kickoff_date(
        warehouse.ip_verdicts.filter("is_restream")
    )
    return similarity.lookalike_series(
        series.day_vectors(warehouse.traffic_export), confirmed_restreamers
    )


def score_archived_traffic(
    warehouse: Warehouse, season: str = DEFAULT_SEASON
) -> DataFrame:
    """Score each archived top talker at the season's kick-offs on the same date."""
    return detection.evaluate_top_talkers(
        warehouse.traffic_export, season_kickoffs(warehouse.season_fixtures, season)
    )
