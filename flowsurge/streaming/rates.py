"""Five-minute rates and volumes, updated incrementally as flows arrive in ingestion date order."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions.clock import DAY_SECONDS, floor_to_bucket, slot_of, utc_date
from flowsurge.functions.vectors import sums_by_slot
from flowsurge.functions.volumes import sampled_gbps, sampled_gigabits
from flowsurge.operators.flows import Lookups, filter_flows_by_day, join_scale
from flowsurge.operators.rollup import (
    filter_eligible_flows,
    bucket_gbps,
    find_threshold_crossings,
)
from flowsurge.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from flowsurge.settings import MIN_GBPS_DAY
from flowsurge.streaming.job import FLOW_WATERMARK_DELAY, DailyPartitionJob

# Scale factors arrive in date order, but in any order within a day.
FACTOR_WATERMARK_DELAY = "1 day"

RATES = schema(bf_date=DATE, bucket_start=TIMESTAMP, asn=LONG, ip=STRING, gbps=DOUBLE)
ALERTS = schema(
    bf_date=DATE, asn=LONG, ip=STRING, crossed_at=TIMESTAMP, gbps_so_far=DOUBLE
)
SIDE_TOTALS = schema(
    bf_date=DATE,
    bucket_start=TIMESTAMP,
    is_factor=BOOLEAN,
    asn=LONG,
    rows=LONG,
    total=DOUBLE,
)
NETWORK_TRAFFIC = schema(
    bf_date=DATE, bucket_start=TIMESTAMP, asn=LONG, pairs=LONG, gigabits=DOUBLE
)


class BucketRates(DailyPartitionJob):
    """Computes the rollup's rates from a stream of flows, without applying the daily threshold.

    A bucket is logged on its first flow and again whenever a late flow updates it, so the latest
    buckets do not wait for the watermark, which is used only to evict their state.
    """

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups) -> None:
        super().__init__(spark, folder, "rates", RATES, changes=RATES)
        self.lookups = lookups

    def prepare(self, flows: DataFrame) -> DataFrame:
        # Filter first, so that a future-dated flow cannot advance the watermark.
        eligible_flows = filter_eligible_flows(flows, self.lookups).withWatermark(
            "bucket_start", FLOW_WATERMARK_DELAY
        )
        rates = bucket_gbps(eligible_flows, self.lookups.bucket_scale)
        return rates.withColumn("bf_date", utc_date("bucket_start"))

    def from_log(self, days: Collection[date]) -> DataFrame:
        return self.log.latest(["bucket_start", "asn", "ip"], days)

    def result(self) -> DataFrame:
        return super().result().drop("bf_date")


class HeavyHitterAlerts(DailyPartitionJob):
    """Alerts once per source and day, at the bucket where its running total crosses the threshold.

    The state holds one vector per source and day. Only the sources in a batch are evaluated, in
    event time, so a late flow can move an alert earlier but never adds a second one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Lookups,
        min_gbps_day: float = MIN_GBPS_DAY,
    ) -> None:
        super().__init__(spark, folder, "alerts", ALERTS, changes=ALERTS)
        self.lookups = lookups
        self.min_gbps_day = min_gbps_day

    def prepare(self, flows: DataFrame) -> DataFrame:
        day = floor_to_bucket("bucket_start", DAY_SECONDS)
        slot = slot_of("bucket_start")
        scaled_bytes = F.col("in_bytes") * F.col("scale")
        unit_scale = F.lit(1.0)
        return (
            join_scale(
                filter_eligible_flows(flows, self.lookups), self.lookups.bucket_scale
            )
            .withColumns({"day": day, "slot": slot, "scaled": scaled_bytes})
            .withWatermark("day", FLOW_WATERMARK_DELAY)
            .groupBy("day", "asn", "ip")
            .agg(
                sums_by_slot("scaled").alias("sums"),
                F.sum(F.abs("scaled")).alias("turnover"),
            )
            # A source below half the threshold has no alert, and no earlier alert to retract.
            .filter(sampled_gbps(F.col("turnover"), unit_scale) > self.min_gbps_day / 2)
            .withColumn(
                "gbps",
                F.transform("sums", lambda total: sampled_gbps(total, unit_scale)),
            )
            .withColumn("bf_date", utc_date("day"))
            .transform(find_threshold_crossings, self.min_gbps_day)
        )

    def from_log(self, days: Collection[date]) -> DataFrame:
        return self.log.latest(["asn", "ip"], days).dropna(subset="crossed_at")


class ScaledNetworkTraffic(DailyPartitionJob):
    """Computes extrapolated traffic per network from streams of flows and scale factors.

    Every flow joins with every factor of its bucket, regardless of arrival order. The sum over
    those pairs is the product of the two sides' sums, so only the sums are kept: the state holds a
    row per bucket and network, whereas a stream-stream join would buffer two days of raw flows.
    A batch logs only the sums that it changed. A bucket's state is evicted once the watermarks of
    both streams have passed it.
    """

    # The scale factors may be a day ahead of the flows.
    open_days = DailyPartitionJob.open_days + 1

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "traffic", NETWORK_TRAFFIC, changes=SIDE_TOTALS)

    def prepare(self, flows: DataFrame, bucket_scale: DataFrame) -> DataFrame:
        flow_bytes = filter_flows_by_day(flows).select(
            floor_to_bucket("first_switched").alias("bucket_start"),
            F.lit(False).alias("is_factor"),
            F.col("src_asn").alias("asn"),
            F.col("in_bytes").cast("double").alias("amount"),
        )
        scale_factors = bucket_scale.filter(
            F.col("time") == floor_to_bucket("time")
        ).select(
            F.col("time").alias("bucket_start"),
            F.lit(True).alias("is_factor"),
            F.lit(None).cast("long").alias("asn"),
            F.col("scale").alias("amount"),
        )
        return (
            flow_bytes.withWatermark("bucket_start", FLOW_WATERMARK_DELAY)
            .union(scale_factors.withWatermark("bucket_start", FACTOR_WATERMARK_DELAY))
            .groupBy("bucket_start", "is_factor", "asn")
            .agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))
            .withColumn("bf_date", utc_date("bucket_start"))
        )

    def from_log(self, days: Collection[date]) -> DataFrame:
        totals = self.log.latest(["bucket_start", "is_factor", "asn"], days)
        factor_totals = totals.filter("is_factor").select(
            "bucket_start",
            F.col("rows").alias("factors"),
            F.col("total").alias("scale"),
        )
        return (
            totals.filter(~F.col("is_factor"))
            .join(factor_totals, "bucket_start")
            .withColumn("pairs", F.col("rows") * F.col("factors"))
            .withColumn("gigabits", sampled_gigabits(F.col("total"), F.col("scale")))
            .select(*NETWORK_TRAFFIC.names)
        )

    def result(self) -> DataFrame:
        return super().result().drop("bf_date")
