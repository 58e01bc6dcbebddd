"""Import CSV traffic exports with varying column layouts into a single table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.operators.rollup import heavy_hitters
from flowsurge.session import collect_distinct_values, materialise_as_parquet
from flowsurge.settings import MIN_GBPS_DAY
from flowsurge.sources import csv_files
from flowsurge.sources.tables import Journal, PartitionedTable

log = logging.getLogger(__name__)

IMPORTED_TRAFFIC = schemas.schema(schemas.IP_TRAFFIC, file_name=schemas.STRING)
BAD_LINES = schemas.schema(file_name=schemas.STRING, line=schemas.STRING)


class TrafficImport:
    """Import traffic rates into a table and bad lines into a journal. Both are append-only.

    Attributes:
        table: The valid high-volume rows with their ``file_name``, partitioned by date.
        rejects: The distinct invalid lines of each file, stored at ``<path>_rejects``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = PartitionedTable(spark, path, IMPORTED_TRAFFIC, "bf_date")
        self.rejects = Journal(spark, f"{self.table.path}_rejects", BAD_LINES)

    def run(
        self, paths: str | Sequence[str], min_gbps_day: float = MIN_GBPS_DAY
    ) -> DataFrame:
        """Import each file using its own header, and return a summary with one row per file name.

        Only rows not already stored under the same file name are appended, so reimporting is
        idempotent and completes a partially failed import. A file whose header lacks a required
        column is not ``accepted``: it is logged, and all its metrics are 0.

        Returns:
            ``file_name``, ``accepted``, ``good_lines`` and ``bad_lines``, plus the file's
            ``stored_rows``, distinct ``addresses`` and ``gbps_sum`` as read from the table.
        """
        lines = csv_files.read_lines(self.spark, paths)
        headers = materialise_as_parquet(csv_files.file_headers(lines), "headers")
        for file in (
            headers.filter("not accepted").select("file_path").toLocalIterator()
        ):
            log.warning(
                "Skipped %s: its header lacks a required column", file.file_path
            )
        files = headers.groupBy("file_name").agg(F.every("accepted").alias("accepted"))

        is_valid = F.col("good")
        parsed = csv_files.parse_by_header(lines, headers.filter("accepted"))
        parsed = parsed.select(
            *IMPORTED_TRAFFIC.names,
            is_valid,
            F.when(~is_valid, F.col("line")).alias("line"),
        )
        parsed = materialise_as_parquet(parsed, "parsed")
        incoming = heavy_hitters(parsed.filter(is_valid), min_gbps_day).select(
            *IMPORTED_TRAFFIC.names
        )
        days = collect_distinct_values(incoming, "bf_date")

        def read_stored_rows() -> DataFrame:
            file_rows = self.table.read(days).join(files, "file_name", "left_semi")
            return file_rows.select(*IMPORTED_TRAFFIC.names)

        existing = read_stored_rows()
        invalid = parsed.filter(~is_valid)
        self.table.append(
            incoming if existing.isEmpty() else incoming.exceptAll(existing)
        )
        self.rejects.append_frame(invalid)
        csv_files.warn_of_bad_lines(invalid.count(), self.rejects.path)
        return _summarise_import(files, parsed, read_stored_rows())


def _summarise_import(
    files: DataFrame, parsed: DataFrame, stored: DataFrame
) -> DataFrame:
    is_valid = F.col("good")
    line_counts = parsed.groupBy("file_name").agg(
        F.count_if(is_valid).alias("good_lines"),
        F.count_if(~is_valid).alias("bad_lines"),
    )
    stored_stats = stored.groupBy("file_name").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("ip").alias("addresses"),
        F.sum("gbps").alias("gbps_sum"),
    )
    return (
        files.join(line_counts, "file_name", "left")
        .join(stored_stats, "file_name", "left")
        .fillna(0)
    )
