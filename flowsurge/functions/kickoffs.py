"""Column expressions for kick-off timestamps, match windows and IP list file names.

Kick-offs are always whole minutes in UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsurge.functions import clock
from flowsurge.settings import (
    BUCKET_MINUTES,
    DEFAULT_RULE,
    DEFAULT_WINDOW,
    MatchWindow,
    SurgeRule,
)

TIME_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# IP lists are named ips_YYYYMMDD_HHMM_ZONE.csv; ZONE is UTC, Z or an offset such as +0100.
LIST_NAME_PATTERN = (
    r"ips_(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)_(UTC|Z|[+-]\d{4})\.csv"
)

BASELINE = "baseline"
MATCH = "match"
NEITHER = "neither"


def fixture_kickoff(day: Column, ko_time: Column) -> Column:
    """Return the kick-off, truncated to the minute; null without a date and valid ``HH:mm:ss``."""
    return F.when(
        ko_time.rlike(TIME_PATTERN),
        clock.timestamp_at_minute(day, clock.time_string_to_minute(ko_time)),
    )


def kickoff_from_name(file_name: Column, pattern: str = LIST_NAME_PATTERN) -> Column:
    """Parse the kick-off from an IP list's file name; null without a valid time and time zone.

    ``pattern`` must match the whole name and capture year, month, day, hour, minute and zone.
    """
    return clock.parse_timestamp(
        file_name, rf"\A(?:{pattern})\z", "$1-$2-$3T$4:$5:00$6"
    )


def ip_list_name(kickoff: Column | str) -> Column:
    """Build the IP list file name for a kick-off."""
    return F.regexp_replace(
        clock.format_stamp(kickoff), r"\A(\d{8})T(\d{4}).*", "ips_$1_$2_UTC.csv"
    )


def kickoff_slot_bounds(
    minute: Column, rule: SurgeRule = DEFAULT_RULE
) -> tuple[Column, Column]:
    """Return the detection window's ``[start, end)`` slots for a kick-off at a minute of the day.

    Both bounds are truncated toward zero and may fall outside the day.
    """
    slot = minute / BUCKET_MINUTES
    return (slot - rule.slots_before).cast("int"), (slot + rule.slots_after).cast("int")


def analysis_bounds(
    kickoff: Column | str, window: MatchWindow = DEFAULT_WINDOW
) -> tuple[Column, Column]:
    """Return the ``[start, end)`` bounds of the report's analysis window around a kick-off."""
    start = clock.add_minutes(kickoff, window.baseline_start)
    return start, clock.add_minutes(kickoff, window.match_end)


def match_buckets(kickoff: Column, window: MatchWindow = DEFAULT_WINDOW) -> Column:
    """Return an array of the buckets that start during the match."""
    return clock.buckets_between(kickoff, clock.add_minutes(kickoff, window.match_end))


def minutes_from_kickoff(ts: Column | str, kickoff: Column | str) -> Column:
    """Return the minutes elapsed since kick-off; negative before kick-off."""
    return (F.unix_seconds(ts) - F.unix_seconds(kickoff)) / 60


def phase_of(
    bucket: Column | str, kickoff: Column | str, window: MatchWindow = DEFAULT_WINDOW
) -> Column:
    """Classify a bucket as ``baseline``, ``match`` or ``neither`` by its start time."""
    minute = minutes_from_kickoff(bucket, kickoff)
    return (
        F.when(
            (minute >= window.baseline_start) & (minute < window.baseline_end), BASELINE
        )
        .when((minute >= 0) & (minute < window.match_end), MATCH)
        .otherwise(NEITHER)
    )
