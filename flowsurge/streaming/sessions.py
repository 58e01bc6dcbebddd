"""Sessionise flows by source IP to show when servers start and stop sending traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions.clock import HOUR_SECONDS, period_number, utc_date
from flowsurge.functions.volumes import flow_totals, null_to_zero
from flowsurge.operators.flows import filter_flows_by_day, with_source_ip
from flowsurge.schemas import DATE, LONG, STRING, TIMESTAMP, schema
from flowsurge.streaming.job import FLOW_WATERMARK_DELAY, StreamJob
from flowsurge.streaming.logs import BatchLog

SESSIONS = schema(
    ip=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    flow_count=LONG,
    sampled_bytes=LONG,
)


class SourceSessions(StreamJob):
    """Groups each IP's flows into sessions, split by inactivity of more than ``gap_minutes``.

    A batch is merged only with the sessions of the IPs it contains. A session stays in the state
    store while a late flow can still extend it, and is then written to the table. :meth:`result`
    reads both, so open sessions are visible immediately.

    Each batch is first repartitioned by IP and hour into as many tasks as there are state
    partitions. That number, not the file size, determines how many flows a task has to sort.
    """

    settings = StreamJob.settings | {
        # Merge sessions locally before the shuffle by IP, so that a hot key overloads no task.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # A batch's shuffle files are not needed once it has been written.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        log_schema = schema(SESSIONS, end_date=DATE)
        self.log = BatchLog(spark, f"{folder}/sessions", log_schema, "end_date")

    def prepare(self, flows: DataFrame) -> DataFrame:
        return (
            with_source_ip(filter_flows_by_day(flows))
            .select("ip", "first_switched", "in_bytes")
            .repartition("ip", period_number("first_switched", HOUR_SECONDS))
            .withWatermark("first_switched", FLOW_WATERMARK_DELAY)
            .groupBy(
                "ip", F.session_window("first_switched", f"{self.gap_minutes} minutes")
            )
            .agg(
                F.min("first_switched").alias("first_seen"),
                F.max("first_switched").alias("last_seen"),
                *flow_totals(),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.add(batch_df.withColumn("end_date", utc_date("last_seen")), batch_id)

    def result(self) -> DataFrame:
        logged_sessions = self.log.read()
        next_batch_id = self.next_batch()
        closed_sessions = logged_sessions.filter(
            F.col("batch_id") < next_batch_id
        ).select(*SESSIONS.names)
        if not next_batch_id:
            return closed_sessions
        state_df = self.spark.read.format("statestore").load(
            self.checkpoint, batchId=next_batch_id - 1
        )
        session_columns = [
            "value.ip",
            "value.min",
            "value.max",
            "value.count",
            null_to_zero("value.sum"),
        ]
        return closed_sessions.union(state_df.select(*session_columns))
