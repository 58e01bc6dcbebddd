"""Tables with idempotent micro-batch writes."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsurge import schemas
from flowsurge.session import create_control_df
from flowsurge.sources.files import escape_glob
from flowsurge.sources.tables import (
    PartitionKey,
    PartitionedTable,
    overwrite_parquet,
    read_parquet,
)


class BatchLog(PartitionedTable):
    """A partitioned table that is subpartitioned by micro-batch ID.

    A retried batch overwrites only its own output, which gives exactly-once appends. Write cost
    scales with the size of the batch rather than the size of the partitions it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        rebalance: bool = True,
    ) -> None:
        super().__init__(
            spark, path, schemas.schema(schema, batch_id=schemas.LONG), key, rebalance
        )
        self._folder_columns.append("batch_id")

    def add(self, df: DataFrame, batch_id: int) -> list[PartitionKey]:
        """Write a batch's rows and return the keys of the affected partitions."""
        self.overwrite(df.withColumn("batch_id", F.lit(batch_id)))
        pattern = (
            f"{escape_glob(self.path)}/{self._folder_columns[0]}=*/batch_id={batch_id}"
        )
        return [
            self._key_of(folder.path.split("/")[-2])
            for folder in self._store.glob(pattern)
        ]

    def latest(
        self, id_columns: Sequence[str], partition_keys: Collection[PartitionKey]
    ) -> DataFrame:
        """Return the latest version of each row, identified by ``id_columns`` in its partition."""
        columns = [name for name in self.schema.names if name != "batch_id"]
        value_columns = [
            name for name in columns if name not in (self.key, *id_columns)
        ]
        latest_values = [
            F.max_by(name, "batch_id").alias(name) for name in value_columns
        ]
        return (
            self.read(partition_keys)
            .groupBy(self.key, *id_columns)
            .agg(*latest_values)
            .select(*columns)
        )

    def last_added(
        self, partition_keys: Collection[PartitionKey], before_batch: int
    ) -> DataFrame:
        """Return the rows of each partition's last non-empty batch before ``before_batch``."""
        folders = []
        for folder in map(self._folder, partition_keys):
            batch_folders = self._store.glob(f"{escape_glob(folder)}/batch_id=*")
            batch_ids = [int(entry.name.partition("=")[2]) for entry in batch_folders]
            if earlier_ids := [
                batch_id for batch_id in batch_ids if batch_id < before_batch
            ]:
                folders.append(f"{folder}/batch_id={max(earlier_ids)}")
        return self._read_folders(folders).drop("batch_id")


class BatchStateStore:
    """Persists state between micro-batches. Rows that a batch does not write back are evicted.

    Batches alternate between two directories, so a retried batch can still read its input state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def before(self, batch_id: int) -> DataFrame:
        """Return the state at the start of the given batch."""
        if batch_id == 0:
            return create_control_df(self.spark, [], self.schema)
        return read_parquet(self.spark, self._folder(batch_id - 1), self.schema)

    def hand_on(self, state_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the state at the end of the given batch, and return it read back from storage."""
        overwrite_parquet(state_df, self._folder(batch_id), self.schema)
        return self.before(batch_id + 1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id % 2}"
