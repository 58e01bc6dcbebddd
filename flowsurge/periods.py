"""Date range and timestamp helpers for job parameters."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days. A bound of ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def single(cls, day: date) -> "DayRange":
        """Return a range containing only ``day``."""
        return cls(day, day)

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def days(self) -> list[date]:
        """List every day of a bounded range, in order."""
        if self.first is None or self.last is None:
            raise ValueError("An open range cannot be listed")
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def extended(self, days: int) -> "DayRange":
        """Return a copy of the range with its end extended by ``days``."""
        return DayRange(self.first, self.last and self.last + timedelta(days))

    def covers(self, day: Column) -> Column:
        """Build a range predicate on ``day``, using literal bounds to allow partition pruning."""
        after_start = F.lit(True) if self.first is None else day >= F.lit(self.first)
        before_end = F.lit(True) if self.last is None else day <= F.lit(self.last)
        return after_start & before_end


ALL_DAYS = DayRange()


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, clamped to the years 1 to 9999."""
    try:
        return EPOCH + timedelta(microseconds=micros)
    except OverflowError:
        return as_utc(datetime.min if micros < 0 else datetime.max)


def format_path_timestamp(timestamp: datetime) -> str:
    """An instant as text that is safe in a path, like ``20210412T180000Z``."""
    utc = as_utc(timestamp)
    return f"{utc.year:04}{utc:%m%dT%H%M%S.%f}".removesuffix(".000000") + "Z"
