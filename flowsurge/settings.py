"""Flow feed constants and default thresholds for detection and reporting."""

from dataclasses import dataclass

# The flow feed is sampled at 1 in 10,000 records, and traffic is measured in five-minute buckets.
SAMPLE_RATE = 10_000
BUCKET_SECONDS = 300
BUCKET_MINUTES = BUCKET_SECONDS // 60
SLOTS_PER_DAY = 24 * 60 // BUCKET_MINUTES

# Number of ingestion days that the rollup waits for late-arriving flows.
LATE_DAYS = 1
# A source is high-volume if the daily sum of its five-minute rates exceeds this threshold.
MIN_GBPS_DAY = 1.0
# Excess traffic at or below this tolerance is treated as rounding error.
NEGLIGIBLE_GIGABITS = 1e-6

# Default season to analyse, and the match calendar's type code for league matches.
DEFAULT_SEASON = "2020-2021"
LEAGUE = "PL"


@dataclass(frozen=True)
class SurgeRule:
    """Surge detection parameters. All ``min_`` thresholds are exclusive.

    Attributes:
        min_gbps_day: Daily sum of rates above which an (ASN, IP) pair is included.
        min_peak_gbps: Peak rate above which an IP is scored.
        smoothing_slots: Window size of the centred moving average.
        lag_slots: Lag, in slots, of the difference used to compute the rise.
        slots_before: Window start (inclusive), in slots before the kick-off slot.
        slots_after: Window end (exclusive), in slots after the kick-off slot.
        min_rise: Rise, as a fraction of the daily range, above which a slot counts as rising.
        min_rising_slots: Number of rising slots in the window above which an IP is flagged.
    """

    min_gbps_day: float = MIN_GBPS_DAY
    min_peak_gbps: float = 0.02
    smoothing_slots: int = 8
    lag_slots: int = 4
    slots_before: int = 6
    slots_after: int = 21
    min_rise: float = 0.1
    min_rising_slots: int = 10

    def __post_init__(self) -> None:
        if self.smoothing_slots < 1 or self.lag_slots < 1 or self.window_slots < 1:
            raise ValueError(
                "Smoothing, lag and window must each span at least one slot"
            )

    @property
    def window_slots(self) -> int:
        """Number of slots in the detection window around a kick-off."""
        return self.slots_before + self.slots_after

    @property
    def look_ahead(self) -> int:
        """Number of following slots needed to compute a slot's rise."""
        return self.smoothing_slots // 2

    @property
    def look_back(self) -> int:
        """Number of preceding slots needed to compute a slot's rise."""
        return self.smoothing_slots - 1 - self.look_ahead + self.lag_slots


@dataclass(frozen=True)
class MatchWindow:
    """The report's baseline and match windows, in minutes from kick-off. Ends are exclusive."""

    baseline_start: int = -90
    baseline_end: int = -30
    match_end: int = 110

    def __post_init__(self) -> None:
        if not self.baseline_start < self.baseline_end <= 0 < self.match_end:
            raise ValueError(
                "The baseline must end by the kick-off and the match after it"
            )
        bounds = (self.baseline_start, self.baseline_end, self.match_end)
        if any(minutes % BUCKET_MINUTES for minutes in bounds):
            raise ValueError(
                f"Window bounds must be multiples of {BUCKET_MINUTES} minutes"
            )

    @property
    def baseline_buckets(self) -> int:
        """Number of buckets that start in the baseline window."""
        return (self.baseline_end - self.baseline_start) // BUCKET_MINUTES

    @property
    def match_buckets(self) -> int:
        """Number of buckets that start during the match."""
        return self.match_end // BUCKET_MINUTES


DEFAULT_RULE = SurgeRule()
DEFAULT_WINDOW = MatchWindow()
