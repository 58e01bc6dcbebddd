"""Deduplicate redelivered flow records at ingestion, so that they are not extrapolated twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.operators.flows import filter_flows_by_day
from flowsurge.streaming.job import FLOW_WATERMARK_DELAY, StreamJob
from flowsurge.streaming.logs import BatchLog


class FlowDeduplicator(StreamJob):
    """Deduplicates flow records, storing each under its earliest on-time ingestion date.

    The state holds the records that can still be redelivered, so the table is never read back. This
    uses an aggregation because ``dropDuplicates`` would shuffle all copies of a record to one task,
    and keep an arbitrary copy when a batch spans two ingestion dates.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        path = f"{folder}/flows"
        self.log = BatchLog(
            spark, path, schemas.FLOWS, "partition_date", rebalance=False
        )

    def prepare(self, flows: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
        is_new = F.min("batch_time") == F.max("batch_time")
        return (
            filter_flows_by_day(flows)
            .withWatermark("first_switched", FLOW_WATERMARK_DELAY)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*schemas.FLOW_RECORD)
            .agg(
                F.min("partition_date").alias("partition_date"), is_new.alias("is_new")
            )
            .filter("is_new")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.log.read().drop("batch_id")
