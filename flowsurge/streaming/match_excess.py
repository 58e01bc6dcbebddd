"""Match volume and excess traffic per listed IP, updated incrementally as flows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.flows import Lookups
from flowsurge.operators.match_traffic import LISTING_KEY, match_ip_traffic
from flowsurge.operators.report import excess_per_match
from flowsurge.schemas import DOUBLE, LISTED, LONG, TIMESTAMP, schema
from flowsurge.settings import DEFAULT_WINDOW, MatchWindow
from flowsurge.sources.tables import PartitionedTable
from flowsurge.streaming.job import StreamJob
from flowsurge.streaming.logs import BatchLog

VOLUMES = schema(LISTED, timestamp=TIMESTAMP, gigabits=DOUBLE)
EXCESS = schema(
    LISTED, buckets=LONG, gigabits=DOUBLE, noise_gigabits=DOUBLE, piracy_gigabits=DOUBLE
)


class MatchExcess(StreamJob):
    """Computes volume, noise and excess for every listed IP that has traffic during its match.

    Volumes are additive across batches but excess is not, since a late baseline flow changes every
    bucket's contribution. Each batch therefore logs its volumes and recomputes affected kick-offs.
    """

    has_state = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listed_ips: DataFrame,
        lookups: Lookups,
        window: MatchWindow = DEFAULT_WINDOW,
    ) -> None:
        super().__init__(spark, folder)
        self.listed = listed_ips
        self.lookups = lookups
        self.window = window
        self.log = BatchLog(spark, f"{folder}/volumes", VOLUMES, "ko_timestamp")
        self.table = PartitionedTable(spark, f"{folder}/excess", EXCESS, "ko_timestamp")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        volumes = match_ip_traffic(batch_df, self.listed, self.lookups, self.window)
        bucket_totals = (
            self.log.read(self.log.add(volumes, batch_id))
            .groupBy(*LISTING_KEY, "timestamp")
            .agg(null_to_zero(F.sum("gigabits")).alias("gigabits"))
        )
        self.table.overwrite(excess_per_match(bucket_totals, window=self.window))

    def result(self) -> DataFrame:
        return self.table.read()
