"""Daily detection job: read CSV exports and write one IP list per kick-off."""

from collections.abc import Sequence

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions.clock import utc_date
from flowsurge.operators.detection import (
    Grid,
    score_day_vectors,
    filter_flagged,
    rank_detections,
)
from flowsurge.operators.fixtures import season_kickoffs
from flowsurge.operators.joins import semi_join
from flowsurge.operators.series import high_volume_vectors
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.session import create_control_df, collect_distinct_values, materialise
from flowsurge.settings import DEFAULT_RULE, DEFAULT_SEASON, SurgeRule
from flowsurge.sources.csv_files import (
    read_fixtures_csv,
    report_bad_lines,
    scan_traffic_csv,
    warn_of_bad_lines,
)
from flowsurge.sources.ip_lists import write_ip_lists


def publish_ip_lists(
    spark: SparkSession,
    traffic_paths: str | Sequence[str],
    fixtures_path: str,
    output_folder: str,
    *,
    season: str = DEFAULT_SEASON,
    days: DayRange = ALL_DAYS,
    rule: SurgeRule = DEFAULT_RULE,
    grid: Grid = "dense",
    rejects_path: str | None = None,
) -> list[str]:
    """Detect surges in CSV traffic exports and write one IP list file per kick-off.

    Lists are written only for dates with both a fixture and traffic, so an empty list always means
    that nothing surged, never that the export was missing. The number of malformed lines is logged,
    and the lines are appended to the table at ``rejects_path`` if it is set.

    Returns:
        The names of the files written in ``output_folder``.
    """
    scheduled_kickoffs = season_kickoffs(
        read_fixtures_csv(spark, fixtures_path), season, days
    )
    kickoff_timestamps = collect_distinct_values(scheduled_kickoffs, "ko_timestamp")
    if not kickoff_timestamps:
        return []
    kickoffs = create_control_df(
        spark, zip(kickoff_timestamps), scheduled_kickoffs.schema
    )
    match_dates = sorted({kickoff.date() for kickoff in kickoff_timestamps})

    parsed_df = scan_traffic_csv(spark, traffic_paths)
    observation = Observation()
    traffic = parsed_df.observe(
        observation, F.count_if(~F.col("good")).alias("bad")
    ).filter("good")
    vectors = materialise(
        high_volume_vectors(traffic.filter(F.col("bf_date").isin(match_dates)), rule)
    )
    # Materialising already counted the malformed lines; a second scan is only needed to save them.
    if observation.get["bad"] and rejects_path:
        report_bad_lines(parsed_df, rejects_path)
    else:
        warn_of_bad_lines(observation.get["bad"])

    detections = materialise(
        filter_flagged(score_day_vectors(vectors, kickoffs, rule, grid), rule)
    )
    kickoffs_with_traffic = semi_join(
        kickoffs, utc_date("ko_timestamp"), vectors.select("bf_date").distinct()
    )
    return write_ip_lists(
        rank_detections(detections), kickoffs_with_traffic, output_folder
    )
