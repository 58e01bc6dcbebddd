"""Derive kick-offs, match days and game weeks from the fixture list and match calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.clock import utc_date
from flowsurge.functions.kickoffs import fixture_kickoff
from flowsurge.operators.joins import semi_join
from flowsurge.operators.ranking import number_rows
from flowsurge.periods import ALL_DAYS, DayRange
from flowsurge.session import collect_distinct_values
from flowsurge.settings import DEFAULT_SEASON, LEAGUE

STATUS_OK = "ok"
GAME_WEEK_ERROR_MESSAGES = {
    "none": "no league match starts at this kick-off",
    "several": "the kick-off belongs to several game weeks",
    "no_week": "the match has no game week",
}


class GameWeekError(ValueError):
    """Raised when a kick-off does not map to exactly one game week."""


def fixtures_for_season(fixtures: DataFrame, season: str = DEFAULT_SEASON) -> DataFrame:
    """Filter fixtures by exact match on ``season``."""
    return fixtures.filter(F.col("season") == season)


def order_fixtures(fixtures: DataFrame) -> DataFrame:
    """Sort fixtures by date descending, then kick-off time, and add a ``position`` row number."""
    sort_cols = [F.desc_nulls_last("date"), F.asc_nulls_last("ko_time")]
    numbered = number_rows(fixtures, sort_cols, "position")
    return numbered.select("position", *fixtures.columns).orderBy("position")


def season_kickoffs(
    fixtures: DataFrame, season: str = DEFAULT_SEASON, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the season's distinct ``ko_timestamp`` on ``days``; simultaneous matches share one."""
    return (
        fixtures_for_season(fixtures, season)
        .filter(days.covers(F.col("date")))
        .select(fixture_kickoff(F.col("date"), F.col("ko_time")).alias("ko_timestamp"))
        .dropna()
        .distinct()
    )


def with_kickoff_date(kickoffs: DataFrame) -> DataFrame:
    """Add ``bf_date``, the UTC date of the traffic used to evaluate each kick-off."""
    return kickoffs.withColumn("bf_date", utc_date("ko_timestamp"))


def match_days(kickoffs: DataFrame) -> DataFrame:
    """Return the distinct ``bf_date`` values that have a kick-off."""
    return with_kickoff_date(kickoffs).select("bf_date").distinct()


def filter_match_days(
    df: DataFrame, date_col: Column, kickoffs: DataFrame
) -> DataFrame:
    """Keep rows whose ``date_col`` is a date with a kick-off."""
    return semi_join(df, date_col, match_days(kickoffs))


def resolve_game_weeks(
    kickoffs: DataFrame, calendar: DataFrame, competition: str = LEAGUE
) -> DataFrame:
    """Look up each kick-off's ``season`` and ``game_week``, and add the lookup ``status``.

    ``pairs`` counts the distinct (season, game week) pairs in the calendar for that timestamp. The
    status is ``ok`` or a key of ``GAME_WEEK_ERROR_MESSAGES``; season and game week are null unless
    it is ``ok``.
    """
    return (
        kickoffs.join(_resolve_calendar(calendar, competition), "ko_timestamp", "left")
        .fillna({"pairs": 0, "status": "none"})
        .select(*kickoffs.columns, "pairs", "status", "season", "game_week")
    )


def game_weeks(calendar: DataFrame, competition: str = LEAGUE) -> DataFrame:
    """Return ``season`` and ``game_week`` for each ``ko_timestamp`` with exactly one game week."""
    resolved = _resolve_calendar(calendar, competition)
    return resolved.filter(F.col("status") == STATUS_OK).drop("pairs", "status")


def game_week_violations(resolved: DataFrame) -> DataFrame:
    """Return the :func:`resolve_game_weeks` rows that the report must reject."""
    return resolved.filter(F.col("status") != STATUS_OK).drop("season", "game_week")


def require_game_weeks(resolved: DataFrame) -> DataFrame:
    """Validate the output of :func:`resolve_game_weeks` and return it unchanged.

    Raises:
        GameWeekError: If any kick-offs do not have exactly one game week. The message lists them.
    """
    invalid_kickoffs = collect_distinct_values(
        game_week_violations(resolved), "ko_timestamp"
    )
    if invalid_kickoffs:
        timestamps = ", ".join(kickoff.isoformat() for kickoff in invalid_kickoffs)
        raise GameWeekError(f"Kick-offs without exactly one game week: {timestamps}")
    return resolved


def _resolve_calendar(calendar: DataFrame, competition: str) -> DataFrame:
    weeks = F.collect_set(F.struct("season", "game_week"))
    week_count = F.size(weeks).cast("long")
    week = F.get(weeks, 0)
    status = (
        F.when(week_count > 1, "several")
        .when(week["game_week"].isNull(), "no_week")
        .otherwise(STATUS_OK)
    )
    return (
        calendar.filter(F.col("type") == competition)
        .groupBy(F.col("match_time_utc").alias("ko_timestamp"))
        .agg(
            week_count.alias("pairs"),
            status.alias("status"),
            F.when(status == STATUS_OK, week["season"]).alias("season"),
            F.when(status == STATUS_OK, week["game_week"]).alias("game_week"),
        )
    )
