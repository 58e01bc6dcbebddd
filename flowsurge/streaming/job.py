"""The file source and lifecycle base classes shared by all streaming jobs."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flowsurge.session import override_settings
from flowsurge.settings import LATE_DAYS
from flowsurge.sources.files import FileStore
from flowsurge.sources.tables import PartitionedTable
from flowsurge.streaming.logs import BatchLog

log = logging.getLogger(__name__)

# By default a file stream ignores files a week older than the newest, which would drop late files.
MAX_FILE_AGE = "36500d"
# A flow from the start of a day may be ingested at the very end of its allowed lateness period.
FLOW_WATERMARK_DELAY = f"{LATE_DAYS + 1} days"
# This cannot be changed after a stream's first run, so the default is sized for a large cluster.
STATE_PARTITIONS = 1_024
MIN_STATE_PARTITIONS = 4
# A task holds several copies of the keys in its partition of a batch.
ROWS_PER_STATE_PARTITION = 250_000
# Each run reloads its state, so a catch-up run unloads each partition when its task commits.
# An executor then holds state only for its running tasks, rather than for every recent run.
CATCH_UP_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
# A task aggregates or sorts its entire input, which takes many times the file size in memory.
READ_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "512k",
}
POLL_INTERVAL_SECONDS = 5


def estimate_state_partitions(max_batch_rows: int) -> int:
    """Return the number of state partitions needed for a stream's largest batch."""
    return max(
        MIN_STATE_PARTITIONS, math.ceil(max_batch_rows / ROWS_PER_STATE_PARTITION)
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, glob pattern or partitioned table, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def monitor_query(query: StreamingQuery) -> int:
    """Wait for a query to terminate, logging a warning for each batch that dropped late rows.

    Returns:
        The number of keys, such as a source's bucket, whose rows were dropped by the watermark.
    """
    total_dropped = 0
    next_batch_id = 0
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(POLL_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped and progress.batchId >= next_batch_id:
                message = "Batch %d had rows for %d keys that were released at the watermark %s"
                log.warning(
                    message,
                    progress.batchId,
                    dropped,
                    progress.eventTime.get("watermark"),
                )
                total_dropped = total_dropped + dropped
                next_batch_id = progress.batchId + 1
    return total_dropped


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables in a shared ``folder``.

    After a failure Spark replays the uncommitted batch to :meth:`store` with the same rows and ID,
    so every job's writes must be idempotent.
    """

    output_mode = "append"
    # Whether the job uses Spark's state store. The settings below apply only if it does.
    has_state = True
    settings = {
        # No result waits for the watermark, so state eviction can be left to the next data batch.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        # Checkpoint only the state that each batch changed.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of :meth:`prepare`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last batch."""

    def close_day(self) -> None:
        """Close all open days and flush their pending output, for example when the feed ends."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start or resume the query.

        Without a trigger ``interval`` such as ``"1 minute"``, it processes the available data and
        stops. ``state_partitions`` applies only to the first run; state is never repartitioned.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.store)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        settings = {
            **self.settings,
            **({} if interval else CATCH_UP_SETTINGS),
            "spark.sql.shuffle.partitions": str(state_partitions),
        }
        # A query copies the session's settings on start, so they can be restored immediately.
        with override_settings(self.spark, settings if self.has_state else {}):
            return writer.start()

    def run(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> int:
        """Call :meth:`start` and :func:`monitor_query`, with small input splits if stateful."""
        # Files are split by the settings of the session that opened them, not by the stream's copy.
        with override_settings(self.spark, READ_SETTINGS if self.has_state else {}):
            return monitor_query(
                self.start(
                    *streams, interval=interval, state_partitions=state_partitions
                )
            )

    def next_batch(self) -> int:
        """Return the ID of the first uncommitted batch."""
        commits = FileStore(self.spark).children(f"{self.checkpoint}/commits")
        return max(
            (int(entry.name) + 1 for entry in commits if entry.name.isdigit()),
            default=0,
        )


class DailyPartitionJob(StreamJob):
    """A job that logs each batch's changes and compacts each day into ``table`` once it closes.

    The table has one row per key, so any Parquet reader can use it. The ``log`` of a closed day is
    not read again unless that day receives late updates.
    """

    output_mode = "update"
    # A day closes once there are changes for a date this many days later.
    open_days = LATE_DAYS + 1

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        rows: StructType,
        changes: StructType,
    ) -> None:
        super().__init__(spark, folder)
        self.log = BatchLog(spark, f"{folder}/changes", changes, "bf_date")
        self.table = PartitionedTable(spark, f"{folder}/{name}", rows, "bf_date")

    @abstractmethod
    def from_log(self, days: Collection[date]) -> DataFrame:
        """Build the table's rows for the given days from the change log."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_days = self.log.add(batch_df, batch_id)
        logged_days = self.log.keys()
        closed_days = set(self.table.keys())
        expired_days = {
            day for day in logged_days if (logged_days[-1] - day).days >= self.open_days
        }
        self._close(
            (expired_days - closed_days) | closed_days.intersection(changed_days)
        )

    def close_day(self) -> None:
        self._close(self._open())

    def result(self) -> DataFrame:
        return self.table.read().unionByName(self.from_log(self._open()))

    def _open(self) -> set[date]:
        return set(self.log.keys()) - set(self.table.keys())

    def _close(self, days: Collection[date]) -> None:
        if days:
            self.table.replace(self.from_log(days), days)
