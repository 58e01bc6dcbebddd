"""Resumable backfill of the traffic rollup and detections over a date range."""

import logging
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.operators.detection import detect_ips
from flowsurge.operators.fixtures import with_kickoff_date, season_kickoffs
from flowsurge.periods import DayRange
from flowsurge.plans.match_day import rollup_traffic_for_days
from flowsurge.schemas import DATE, LONG, STRING, schema
from flowsurge.session import collect_control_rows, collect_distinct_values
from flowsurge.settings import DEFAULT_RULE, DEFAULT_SEASON, LATE_DAYS, SurgeRule
from flowsurge.sources.tables import (
    Journal,
    PartitionedTable,
    detection_table,
    traffic_table,
)
from flowsurge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DONE, SKIPPED = "done", "skipped"
DATE_STATUS = schema(run_date=DATE, status=STRING, kickoffs=LONG)
# Adds the counts of flows ingested on the date and during its late-arrival window.
FINISHED_DATES = schema(DATE_STATUS, on_day=LONG, after_day=LONG)


class Backfill:
    """Backfill a folder's ``traffic`` and ``detections`` tables, checkpointing to ``finished``.

    A date is added to the journal only after both tables are written. Partial output from an
    interrupted run is overwritten when its dates are reprocessed. A match day becomes pending
    again if more flows have since been ingested for it, unless some of its flows have expired.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        season: str = DEFAULT_SEASON,
        rule: SurgeRule = DEFAULT_RULE,
    ) -> None:
        self.warehouse = warehouse
        self.season = season
        self.rule = rule
        self.traffic = traffic_table(warehouse.spark, f"{folder}/traffic")
        self.detections = detection_table(warehouse.spark, f"{folder}/detections")
        self.finished = Journal(warehouse.spark, f"{folder}/finished", FINISHED_DATES)

    def run(
        self, start_date: date, end_date: date, days_per_batch: int = 7
    ) -> list[date]:
        """Process and return the pending dates from ``start_date`` to ``end_date``, inclusive.

        Each batch processes ``days_per_batch`` match days in one Spark job, so a failure loses at
        most one batch of work. Dates without a kick-off are recorded as skipped.
        """
        days = DayRange(start_date, end_date)
        flow_counts = self._ingested(days)
        pending = self._unfinished(days, flow_counts)
        kickoffs = season_kickoffs(self.warehouse.season_fixtures, self.season, days)
        kickoff_counts = Counter(
            kickoff.date()
            for kickoff in collect_distinct_values(kickoffs, "ko_timestamp")
        )

        def mark_finished(dates: list[date], status: str) -> None:
            self.finished.append(
                [(day, status, kickoff_counts[day], *flow_counts[day]) for day in dates]
            )

        mark_finished([day for day in pending if not kickoff_counts[day]], SKIPPED)
        match_days = [day for day in pending if kickoff_counts[day]]
        for offset in range(0, len(match_days), days_per_batch):
            batch = match_days[offset : offset + days_per_batch]
            self.traffic.replace(
                rollup_traffic_for_days(self.warehouse, set(batch), self.rule), batch
            )
            detections = detect_ips(self.traffic.read(batch), kickoffs, self.rule)
            self.detections.replace(with_kickoff_date(detections), batch)
            mark_finished(batch, DONE)
            log.info("Finished the match days from %s to %s", batch[0], batch[-1])
        return pending

    def status(self) -> DataFrame:
        """Return one row per finished date, with its traffic and detection row counts."""

        def count_rows_by_date(table: PartitionedTable, count_col: str) -> DataFrame:
            return table.read().groupBy("bf_date").count().toDF("run_date", count_col)

        return (
            self._last_entries()
            .select(*DATE_STATUS.names)
            .join(count_rows_by_date(self.traffic, "traffic_rows"), "run_date", "left")
            .join(count_rows_by_date(self.detections, "detections"), "run_date", "left")
            .fillna(0)
        )

    def _last_entries(self) -> DataFrame:
        latest = F.max(F.struct("on_day", "after_day", "status", "kickoffs")).alias(
            "last"
        )
        return (
            self.finished.read()
            .groupBy("run_date")
            .agg(latest)
            .select("run_date", "last.*")
        )

    def _ingested(self, days: DayRange) -> dict[date, tuple[int, int]]:
        """Count the flows ingested on each date and during its late-arrival window."""
        flows = self.warehouse.flows.filter(
            days.extended(LATE_DAYS).covers(F.col("partition_date"))
        )
        counts = Counter(
            dict(collect_control_rows(flows.groupBy("partition_date").count()))
        )
        lags = [timedelta(lag + 1) for lag in range(LATE_DAYS)]
        return {
            day: (counts[day], sum(counts[day + lag] for lag in lags))
            for day in days.days()
        }

    def _unfinished(
        self, days: DayRange, flow_counts: dict[date, tuple[int, int]]
    ) -> list[date]:
        finished = set()
        for entry in collect_control_rows(
            self._last_entries().filter(days.covers(F.col("run_date")))
        ):
            on_day, after_day = flow_counts[entry.run_date]
            deltas = on_day - entry.on_day, after_day - entry.after_day
            if entry.status == SKIPPED or min(deltas) < 0 or max(deltas) == 0:
                finished.add(entry.run_date)
        return [day for day in days.days() if day not in finished]
