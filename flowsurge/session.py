"""Helpers for Spark session setup, checkpointing and small driver-side control data."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsurge.periods import from_micros
from flowsurge.sources.files import FileStore, escape_glob

# Settings that cannot be changed once a session has started.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless overridden by the cluster or the caller.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state holds two days of buckets, which may not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Shuffle files are not reused once an intermediate table is written, so clean them up.
WORK_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Each task keeps one writer open per output partition to avoid sorting before the write.
# Above this many partitions, it falls back to sorting the remaining rows.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Limit on rows collected for job control. Decades of dates and kick-offs stay well below it.
MAX_CONTROL_ROWS = 100_000


def build_session(
    name: str = "flowsurge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, which ``settings`` may extend or override."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(name).config(map=options).getOrCreate()
    apply_defaults(spark, RUNTIME_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    Uses ``spark.checkpoint.dir``, then the SparkContext's checkpoint directory. Both may be unset
    only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowsurge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/work-{uuid.uuid4().hex}"
    FileStore(spark).make_temporary_folder(scratch_dir)
    return f"{scratch_dir}/{label}"


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def materialise_as_parquet(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    Prefer this to :func:`materialise` for large or wide intermediate results, as it enables column
    pruning and gives Spark accurate size statistics for join planning.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    with override_settings(spark, WORK_TABLE_SETTINGS):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(escape_glob(path))


def collect_control_rows(frame: DataFrame) -> list[Row]:
    """Collect a small DataFrame (one row per date, kick-off or file in a job step) to the driver.

    Timestamps are returned in UTC and clamped to Python's datetime range. Select epoch values
    instead if out-of-range timestamps must stay distinct or be used in arithmetic.

    Raises:
        ValueError: If the row count exceeds ``MAX_CONTROL_ROWS``.
    """
    timestamp_flags = {
        f"_{i}": dtype == "timestamp" for i, (_, dtype) in enumerate(frame.dtypes)
    }
    columns = [
        F.unix_micros(name) if is_ts else name
        for name, is_ts in timestamp_flags.items()
    ]
    rows = frame.toDF(*timestamp_flags).select(*columns).take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"More than {MAX_CONTROL_ROWS} rows of {', '.join(frame.columns)}"
        )

    def decode_value(value: Any, is_ts: bool) -> Any:
        return from_micros(value) if is_ts and value is not None else value

    row_factory = Row(*frame.columns)
    return [
        row_factory(*map(decode_value, row, timestamp_flags.values())) for row in rows
    ]


def collect_distinct_values(frame: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as dates."""
    distinct_df = frame.select(column).toDF("value").dropna().distinct()
    return sorted(row.value for row in collect_control_rows(distinct_df))


def create_control_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small control DataFrame via Arrow so that Spark knows its exact size."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
