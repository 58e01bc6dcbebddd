"""Helpers for running NumPy code over size-limited Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from flowsurge.session import apply_defaults

# Default Spark configuration, applied unless overridden by the cluster or the caller.
CORPUS_DEFAULTS = {
    # Arrays derived from a text batch are about 50x its size and should fit in the CPU cache.
    "spark.sql.execution.arrow.maxBytesPerBatch": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
PACKAGE_ROOT = str(Path(__file__).parents[2])

# Equal-length lists, NumPy arrays or Arrow arrays, keyed by column name.
Columns = Mapping[str, Any]


def prepare(spark: SparkSession) -> None:
    """Apply the default configuration and add the package root to the workers' ``PYTHONPATH``."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if PACKAGE_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, PACKAGE_ROOT])


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns that match ``schema``."""
    prepare(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each Arrow batch to any number of rows that match ``schema``."""
    return map_partitions(df, partial(map, func), schema)


def batch_column(
    func: Callable[..., Any], data_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF that maps Arrow arrays to one value per row."""
    prepare(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type)

    return F.arrow_udf(process_batch, data_type)(*inputs)
