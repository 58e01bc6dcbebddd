"""Parquet tables with explicit schemas, partitioned by date or kick-off."""

from collections.abc import Collection, Sequence
from datetime import date, datetime
from fnmatch import fnmatch
from itertools import chain

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsurge import schemas
from flowsurge.functions.clock import format_stamp, clamp_to_datetime_range
from flowsurge.periods import ALL_DAYS, DayRange, as_utc, format_path_timestamp
from flowsurge.session import (
    UNSORTED_WRITE_SETTINGS,
    create_control_df,
    collect_distinct_values,
    materialise,
    override_settings,
)
from flowsurge.sources.files import FileStore, escape_glob

PartitionKey = date | datetime
# Data and metadata files that Spark writes to a partition directory.
TABLE_FILE_PATTERNS = "part-*.parquet", "_SUCCESS", ".*.crc"


class SchemaError(ValueError):
    """Raised when a table or file is missing a required column."""


def require_columns(columns: Collection[str], schema: StructType, source: str) -> None:
    """Raise :class:`SchemaError` if any column in ``schema`` is missing from ``columns``."""
    actual_columns = {name.lower() for name in columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing_columns)}")


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_dirs: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet table with ``schema``, optionally limited to the given partition directories.

    Raises:
        SchemaError: If the table is missing a column, which Spark would silently read as nulls.
    """
    reader = spark.read.schema(schema)
    if partition_dirs:
        reader = reader.option("basePath", path)
    df = reader.parquet(*map(escape_glob, partition_dirs or [path]))
    _require_stored_columns(FileStore(spark), path, schema)
    return df if df.columns == schema.names else df.select(*schema.names)


def overwrite_parquet(df: DataFrame, path: str, schema: StructType) -> None:
    """Overwrite a Parquet table with ``df``, writing only the columns in ``schema``.

    Raises:
        SchemaError: If an existing table at the path is missing a required column.
        FileExistsError: If the path contains entries that do not belong to the table.
    """
    store = FileStore(df.sparkSession)
    _require_only_table_files(store, [path])
    _require_stored_columns(store, path, schema)
    df.select(*schema.names).write.mode("overwrite").parquet(path)


class PartitionedTable:
    """A Parquet table partitioned by ``key``, a date or kick-off timestamp column.

    Jobs overwrite whole partitions, so reruns are idempotent and other partitions are unaffected.
    Concurrent writes to the same partition are not supported. A missing table reads as empty, and
    writes fail if an existing table at the path is missing a required column.

    Writes are rebalanced by default, which coalesces a small partition into one file and splits a
    large one across tasks. Set ``rebalance=False`` for large inputs where each task holds only a
    few partition keys; rows are then written directly, without a shuffle or sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.rebalance = rebalance
        self._store = FileStore(spark)
        # Spark formats timestamp partitions in the session time zone, so use a UTC string instead.
        self._stamped = schema[key].dataType == schemas.TIMESTAMP
        self._folder_columns = ["kickoff" if self._stamped else key]

    def keys(self) -> list[PartitionKey]:
        """Return the sorted keys of the existing partition directories."""
        partition_dirs = self._store.glob(
            f"{escape_glob(self.path)}/{self._folder_columns[0]}=*"
        )
        return sorted(self._key_of(entry.name) for entry in partition_dirs)

    def read(self, keys: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read all partitions, or only ``keys`` without listing files in other partitions."""
        existing_keys = self.keys() if keys is None else self._stored(keys)
        return self._read_folders([self._folder(key) for key in existing_keys])

    def read_days(self, days: DayRange) -> DataFrame:
        """Read the partitions within the given date range."""
        return self.read(self.keys_on(days))

    def keys_on(self, days: DayRange) -> list[PartitionKey]:
        """Return the existing partition keys within the given date range."""
        return [
            key for key in self.keys() if (key.date() if self._stamped else key) in days
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self._save(self._writer(df).mode("append"), df.sparkSession)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df`` using dynamic partition overwrite.

        Spark finishes writing the new files before replacing a partition's existing files.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        self._save(writer.mode("overwrite"), df.sparkSession)

    def replace(self, df: DataFrame, keys: Collection[PartitionKey]) -> None:
        """Like :meth:`overwrite`, but also truncate partitions in ``keys`` with no rows in ``df``.

        Truncation runs first, so no new data is written to the table if it fails.
        """
        existing_keys = self._stored(keys)
        if existing_keys:
            df = materialise(df)
            self.delete(set(existing_keys) - set(collect_distinct_values(df, self.key)))
        self.overwrite(df)

    def delete(self, keys: Collection[PartitionKey]) -> None:
        """Truncate the given partitions, ignoring keys that do not exist.

        Raises:
            FileExistsError: If a target partition contains entries that do not belong to the table.
        """
        partition_dirs = [self._folder(key) for key in self._stored(keys)]
        _require_only_table_files(self._store, partition_dirs)
        _require_stored_columns(self._store, self.path, self.schema)
        empty_df = create_control_df(self.spark, [], self.schema).drop(
            *self._folder_columns
        )
        for partition_dir in partition_dirs:
            empty_df.write.mode("overwrite").parquet(partition_dir)

    def _read_folders(self, partition_dirs: Sequence[str]) -> DataFrame:
        if not partition_dirs:
            return create_control_df(self.spark, [], self.schema)
        return read_parquet(self.spark, self.path, self.schema, partition_dirs)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        _require_stored_columns(self._store, self.path, self.schema)
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        if self._stamped:
            df = df.withColumn(
                self._folder_columns[0], format_stamp(clamp_to_datetime_range(self.key))
            )
        if (
            self.rebalance
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            df = df.hint("rebalance", self._folder_columns[0])
        return df.write.partitionBy(*self._folder_columns)

    def _save(self, writer: DataFrameWriter, spark: SparkSession) -> None:
        with override_settings(
            spark, {} if self.rebalance else UNSORTED_WRITE_SETTINGS
        ):
            writer.parquet(self.path)

    def _stored(self, keys: Collection[PartitionKey]) -> list[PartitionKey]:
        requested_keys = {as_utc(key) if self._stamped else key for key in keys}
        return [key for key in self.keys() if key in requested_keys]

    def _folder(self, key: PartitionKey) -> str:
        return f"{self.path}/{self._folder_columns[0]}={format_path_timestamp(key) if self._stamped else key}"

    def _key_of(self, dir_name: str) -> PartitionKey:
        return (datetime if self._stamped else date).fromisoformat(
            dir_name.partition("=")[2]
        )


class Journal:
    """An append-only Parquet table that tracks a job's completed work."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, entries: Collection[Sequence]) -> None:
        """Append entries atomically by writing them to a single file."""
        if entries:
            self.append_frame(
                create_control_df(self.spark, entries, self.schema).coalesce(1)
            )

    def append_frame(self, entries_df: DataFrame) -> None:
        """Append a DataFrame of any size. Not atomic: a failure may leave a partial write."""
        entries_df.select(*self.schema.names).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all entries, deduplicating any that were written again by a retry."""
        if not FileStore(self.spark).exists(self.path):
            return create_control_df(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(escape_glob(self.path))
            .distinct()
        )


def flow_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the flow table, partitioned by ingestion date to match how records arrive."""
    return PartitionedTable(
        spark, path, schemas.FLOWS, "partition_date", rebalance=False
    )


def traffic_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the traffic rollup table, partitioned by date."""
    return PartitionedTable(spark, path, schemas.IP_TRAFFIC, "bf_date")


def detection_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the detection table, partitioned by kick-off date (``bf_date``)."""
    schema = schemas.schema(schemas.DETECTIONS, bf_date=schemas.DATE)
    return PartitionedTable(spark, path, schema, "bf_date")


def report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the excess traffic report table, partitioned by kick-off."""
    return PartitionedTable(spark, path, schemas.REPORT, "ko_timestamp")


def scan_flows(spark: SparkSession, path: str, days: DayRange = ALL_DAYS) -> DataFrame:
    """Read flows for an inclusive range of ingestion dates."""
    return flow_table(spark, path).read_days(days)


def _require_only_table_files(store: FileStore, directories: Sequence[str]) -> None:
    for entry in chain.from_iterable(map(store.children, directories)):
        if not (
            entry.is_file
            and any(fnmatch(entry.name, glob) for glob in TABLE_FILE_PATTERNS)
        ):
            raise FileExistsError(
                f"{entry.path} is not part of the table; move it away first"
            )


def _require_stored_columns(store: FileStore, path: str, schema: StructType) -> None:
    if store.exists(path) and (columns := store.parquet_columns(path)):
        require_columns(columns, schema, path)
