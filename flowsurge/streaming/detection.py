"""Streaming surge detection on five-minute rates: exact for complete days, or live in a match."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions.clock import time_string_to_slot, slot_start, utc_date
from flowsurge.functions.vectors import sums_by_slot
from flowsurge.operators import live
from flowsurge.operators.detection import (
    score_day_vectors,
    filter_flagged,
    rank_detections,
)
from flowsurge.operators.fixtures import with_kickoff_date, filter_match_days
from flowsurge.operators.rollup import heavy_hitters
from flowsurge.operators.series import IP_DAY_KEY, ip_series
from flowsurge.periods import DayRange
from flowsurge.schemas import (
    DATE,
    DOUBLE,
    INTEGER,
    LISTED,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from flowsurge.session import (
    create_control_df,
    collect_control_rows,
    collect_distinct_values,
    materialise,
)
from flowsurge.settings import DEFAULT_RULE, SLOTS_PER_DAY, SurgeRule
from flowsurge.sources.tables import PartitionedTable, detection_table
from flowsurge.streaming.job import StreamJob
from flowsurge.streaming.logs import BatchLog, BatchStateStore

log = logging.getLogger(__name__)

# A day closes once this many buckets of later days have arrived with no new data for that day.
GRACE_BUCKETS = 6

FLAGGED_IPS = schema(LISTED, rising_slots=LONG, bf_date=DATE)
SLOT_TOTALS = schema(bf_date=DATE, ip=STRING, slot=INTEGER, gbps=DOUBLE)
DAY_PROGRESS = schema(bf_date=DATE, later_buckets=LONG)
LIVE_ALERTS = schema(LISTED, alert_at=TIMESTAMP, peak_gbps=DOUBLE)


class DailyDetection(StreamJob):
    """Runs exact detection on exports that arrive by date, in any order within a date.

    The state holds one rate vector per IP and day, until rates that are ``wait_days`` newer arrive.
    Only the IPs updated by a batch are rescored, which retracts detections that no longer hold.
    The few flagged IPs on the affected dates are then re-ranked.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kickoffs: DataFrame,
        rule: SurgeRule = DEFAULT_RULE,
        wait_days: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.kickoffs = kickoffs
        self.rule = rule
        self.wait_days = wait_days
        self.log = BatchLog(spark, f"{folder}/flagged", FLAGGED_IPS, "bf_date")
        self.table = detection_table(spark, f"{folder}/detections")

    def prepare(self, traffic: DataFrame) -> DataFrame:
        heavy_hitter_rates = heavy_hitters(traffic, self.rule.min_gbps_day).dropna(
            subset=["ip", "bf_time"]
        )
        return (
            filter_match_days(heavy_hitter_rates, F.col("bf_date"), self.kickoffs)
            .withColumns(
                {
                    "day": slot_start("bf_date", F.lit(0)),
                    "slot": time_string_to_slot("bf_time"),
                }
            )
            .withWatermark("day", f"{self.wait_days} days")
            .groupBy("day", "ip")
            .agg(sums_by_slot("gbps").alias("gbps"))
            .withColumns({"bf_date": utc_date("day"), "peak_gbps": F.array_max("gbps")})
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialise(batch_df)
        days = collect_distinct_values(updates, "bf_date")
        if not days:
            return
        scored = score_day_vectors(updates, self.kickoffs, self.rule)
        flagged = (
            self.log.last_added(days, before_batch=batch_id)
            .join(updates.select(*IP_DAY_KEY), IP_DAY_KEY, "left_anti")
            .unionByName(with_kickoff_date(filter_flagged(scored, self.rule)))
            # A null-IP placeholder row gives each date a new version even if no IP is flagged.
            .unionByName(updates.select("bf_date").distinct(), allowMissingColumns=True)
        )
        self.log.add(flagged, batch_id)
        latest_flagged = self.log.last_added(days, before_batch=batch_id + 1).dropna(
            subset="ip"
        )
        self.table.replace(rank_detections(latest_flagged), days)

    def result(self) -> DataFrame:
        return self.table.read().drop("bf_date")


class LiveSurgeAlerts(StreamJob):
    """Raises surge alerts during a match, from rates that arrive in event-time order.

    A slot is complete once data for a later slot arrives. Only complete slots raise alerts, so an
    alert is never retracted. The state is one small record per IP and open day.

    Progress is tracked per date and IP, so a future-dated row cannot suppress other alerts, as it
    would by advancing a global watermark. Rates that arrive out of order for their IP, or after
    their day has closed, are written to the ``late`` table and trigger a warning.
    """

    has_state = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        kickoffs: DataFrame,
        rule: SurgeRule = DEFAULT_RULE,
    ) -> None:
        super().__init__(spark, folder)
        self.kickoffs = kickoffs
        self.rule = rule
        self.tracks = BatchStateStore(spark, f"{folder}/tracks", live.IP_STATES)
        self.progress = BatchStateStore(spark, f"{folder}/progress", DAY_PROGRESS)
        self.late = BatchLog(spark, f"{folder}/late", SLOT_TOTALS, "bf_date")
        self.table = PartitionedTable(
            spark, f"{folder}/alerts", LIVE_ALERTS, "ko_timestamp"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        series = materialise(ip_series(batch_df))
        closed_days, slot_by_day = self._advance_days(series, batch_id)
        is_closed_day = F.col("bf_date").isin(closed_days)
        ip_states = self.tracks.before(batch_id)
        ip_states = materialise(
            live.update_states(
                ip_states, series.filter(~is_closed_day), self.kickoffs, self.rule
            )
        )
        self._raise_alerts(ip_states, slot_by_day)

        late_rates = ip_states.select(
            *IP_DAY_KEY, F.explode("late").alias("slot", "gbps")
        ).unionByName(
            filter_match_days(
                series.filter(is_closed_day), F.col("bf_date"), self.kickoffs
            )
        )
        for day in self.late.add(late_rates, batch_id):
            log.warning(
                "Batch %d has late rates of %s; see %s", batch_id, day, self.late.path
            )
        newly_closed_days = [
            day for day, slot in slot_by_day.items() if slot == SLOTS_PER_DAY
        ]
        self.tracks.hand_on(
            ip_states.filter(~F.col("bf_date").isin(newly_closed_days)), batch_id
        )

    def close_day(self) -> None:
        ip_states = self.tracks.before(self.next_batch())
        self._raise_alerts(
            ip_states,
            dict.fromkeys(collect_distinct_values(ip_states, "bf_date"), SLOTS_PER_DAY),
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _advance_days(
        self, series: DataFrame, batch_id: int
    ) -> tuple[list[date], dict[date, int]]:
        """Update day progress; return the already closed days and each advanced day's new slot."""
        batch_slots = collect_control_rows(
            series.groupBy("bf_date").agg(F.collect_set("slot"))
        )
        later_buckets = dict(collect_control_rows(self.progress.before(batch_id)))
        closed_days = [
            day for day, count in later_buckets.items() if count >= GRACE_BUCKETS
        ]
        slot_by_day = {
            day: max(slots) for day, slots in batch_slots if day not in closed_days
        }
        later_buckets |= dict.fromkeys(slot_by_day, 0)
        for day in later_buckets.keys() - closed_days:
            later_buckets[day] += sum(
                len(slots) for other_day, slots in batch_slots if other_day > day
            )
            if later_buckets[day] >= GRACE_BUCKETS:
                slot_by_day[day] = SLOTS_PER_DAY
        progress = create_control_df(self.spark, later_buckets.items(), DAY_PROGRESS)
        self.progress.hand_on(progress.coalesce(1), batch_id)
        return closed_days, slot_by_day

    def _raise_alerts(self, ip_states: DataFrame, slot_by_day: dict[date, int]) -> None:
        """Append the alerts before each day's slot in ``slot_by_day``, skipping existing ones."""
        if slot_by_day:
            cutoff_slot = _map_lookup(slot_by_day, F.col("bf_date"))
            alerts = live.alerts_before(
                ip_states.filter(cutoff_slot.isNotNull()), cutoff_slot, self.rule
            )
            existing_alerts = self.table.read_days(
                DayRange(min(slot_by_day), max(slot_by_day))
            )
            self.table.append(alerts.join(existing_alerts, LISTED.names, "left_anti"))


def _map_lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        key
    ]
