"""Column expressions for UTC dates, time buckets and slots.

A *bucket* is a five-minute interval identified by its start time; its *slot* is its index within
the day. All functions use epoch arithmetic, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsurge.settings import BUCKET_MINUTES, BUCKET_SECONDS

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600
# Epoch microseconds from the start of year 1 to the end of year 9999, inclusive.
DATETIME_RANGE_MICROS = -62_135_596_800_000_000, 253_402_300_799_999_999


def period_number(ts: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(ts) / seconds)


def floor_to_bucket(ts: Column | str, seconds: int = BUCKET_SECONDS) -> Column:
    """Round a timestamp down to the start of its bucket."""
    return F.timestamp_seconds(period_number(ts, seconds) * seconds)


def buckets_between(start: Column, end: Column) -> Column:
    """Return an array of bucket starts in ``[start, end)``, which must span at least one bucket."""
    start_index, end_index = (
        F.ceil(F.unix_seconds(bound) / BUCKET_SECONDS) for bound in (start, end)
    )
    return F.transform(
        F.sequence(start_index, end_index - 1),
        lambda index: F.timestamp_seconds(index * BUCKET_SECONDS),
    )


def add_minutes(ts: Column | str, minutes: int) -> Column:
    """Add a fixed number of minutes to a timestamp."""
    return F.timestamp_micros(F.unix_micros(ts) + minutes * 60_000_000)


def clamp_to_datetime_range(ts: Column | str) -> Column:
    """Clamp a timestamp to the range of Python's ``datetime`` (years 1 to 9999)."""
    micros, (min_micros, max_micros) = F.unix_micros(ts), DATETIME_RANGE_MICROS
    clamped = (
        F.when(micros < min_micros, min_micros)
        .when(micros > max_micros, max_micros)
        .otherwise(micros)
    )
    return F.timestamp_micros(clamped)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(ts, DAY_SECONDS).cast("int"))


def dates_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of the UTC dates from ``start`` to ``end``, inclusive."""
    epoch_days = F.sequence(
        period_number(start, DAY_SECONDS), period_number(end, DAY_SECONDS)
    )
    return F.transform(
        epoch_days, lambda epoch_day: F.date_from_unix_date(epoch_day.cast("int"))
    )


def minute_of_day(ts: Column | str) -> Column:
    """Return the number of whole minutes since UTC midnight."""
    return (F.pmod(F.unix_seconds(ts), DAY_SECONDS) / 60).cast("int")


def slot_of(ts: Column | str) -> Column:
    """Return the slot index of a timestamp."""
    return (minute_of_day(ts) / BUCKET_MINUTES).cast("int")


def timestamp_at_minute(day: Column | str, minute: Column) -> Column:
    """Return the timestamp ``minute`` minutes after UTC midnight on ``day``."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * DAY_SECONDS + minute * 60
    )


def slot_start(day: Column | str, slot: Column) -> Column:
    """Return the start timestamp of a slot on ``day``."""
    return timestamp_at_minute(day, slot * BUCKET_MINUTES)


def time_string_to_minute(time_str: Column | str) -> Column:
    """Convert an ``HH:mm:ss`` string to minutes since midnight, ignoring seconds."""
    return F.substring(time_str, 1, 2).try_cast("int") * 60 + F.substring(
        time_str, 4, 2
    ).try_cast("int")


def time_string_to_slot(time_str: Column | str) -> Column:
    """Convert an ``HH:mm:ss`` string to a slot index."""
    return (time_string_to_minute(time_str) / BUCKET_MINUTES).cast("int")


def minute_to_time_string(minute: Column) -> Column:
    """Format a minute of the day as ``HH:mm:ss``."""
    hours = (minute / 60).cast("int")
    minutes = minute % 60
    padded = [F.lpad(part.cast("string"), 2, "0") for part in (hours, minutes)]
    return F.concat(padded[0], F.lit(":"), padded[1], F.lit(":00"))


def slot_to_time_string(slot: Column) -> Column:
    """Format a slot's start time as ``HH:mm:ss``."""
    return minute_to_time_string(slot * BUCKET_MINUTES)


def bucket_date_time(bucket: Column | str) -> tuple[Column, Column]:
    """Split a bucket into the ``bf_date`` and ``bf_time`` columns of the traffic tables."""
    return utc_date(bucket).alias("bf_date"), minute_to_time_string(
        minute_of_day(bucket)
    ).alias("bf_time")


def format_stamp(ts: Column | str) -> Column:
    """Format a timestamp column like :func:`flowsurge.periods.format_path_timestamp`."""
    minute = minute_of_day(ts)
    micros = F.pmod(F.unix_micros(ts), 1_000_000)
    time = F.format_string(
        "T%02d%02d%02d",
        (minute / 60).cast("int"),
        minute % 60,
        F.pmod(F.unix_seconds(ts), 60),
    )
    fraction = F.when(micros > 0, F.format_string(".%06d", micros)).otherwise("")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), time, fraction, F.lit("Z"))


def parse_timestamp(text: Column, pattern: str, iso_template: str) -> Column:
    """Parse a timestamp with the regex ``pattern``; null if it does not match or is invalid.

    ``iso_template`` rewrites the capture groups as an ISO timestamp with a time zone.
    """
    iso = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, iso_template))
    return iso.try_cast("timestamp")
