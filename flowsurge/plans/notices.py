"""Notice job: export the report as one file per network and game week."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.operators.joins import semi_join
from flowsurge.operators.notices import notice_blocks
from flowsurge.session import (
    create_control_df,
    collect_control_rows,
    collect_distinct_values,
)
from flowsurge.sources.files import FileStore, escape_glob
from flowsurge.sources.tables import Journal

# A (season, game week number) pair.
Week = tuple[str | None, int]

WEEKS = schemas.schema(season=schemas.STRING, game_week=schemas.LONG)
EDITIONS = schemas.schema(WEEKS, edition=schemas.LONG)
NOTICE_LINES = schemas.schema(schemas.NOTICE_BLOCKS, edition=schemas.LONG)


class NoticeStore:
    """Versioned store of notices, each a JSON file with one line per CIDR block, sorted by address.

    Notices are immutable because they may already have been sent. Each run writes a new edition to
    ``edition=<n>/week=<season>_<game week>/network=<asn>``, then commits its game weeks to the
    ``index`` table. A week's latest committed edition supersedes all earlier ones, so a failed run
    has no visible effect. Concurrent writes to the same folder are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.index = Journal(spark, f"{self.folder}/index", EDITIONS)

    def write(self, report: DataFrame, weeks: Collection[Week] | None = None) -> str:
        """Write a new edition of the notices for ``weeks`` (default: all) and return its folder.

        If a network is no longer an offender in one of these weeks, its notice for that week is
        no longer current.
        """
        if weeks is None:
            all_weeks = report.select(*WEEKS.names).union(
                self.index.read().select(*WEEKS.names)
            )
            weeks = collect_control_rows(all_weeks.distinct())
        edition = self._next_edition()
        path = self._edition_folder(edition)
        week_key = F.concat_ws(
            "_", F.url_encode("season"), F.col("game_week").cast("string")
        )
        (
            notice_blocks(
                _null_safe_semi_join(
                    report, create_control_df(self.spark, weeks, WEEKS)
                )
            )
            .withColumns(
                {"edition": F.lit(edition), "week": week_key, "network": F.col("asn")}
            )
            .repartition("week", "network")
            .sortWithinPartitions("week", "network", "block_no")
            .write.partitionBy("week", "network")
            .options(maxRecordsPerFile=0, timeZone="UTC")
            .json(path)
        )
        self.index.append([(*week, edition) for week in weeks])
        return path

    def read(self) -> DataFrame:
        """Return the CIDR blocks from the latest edition of each week's notices."""
        latest_editions = (
            self.index.read()
            .groupBy(*WEEKS.names)
            .agg(F.max("edition").alias("edition"))
        )
        folders = [
            self._edition_folder(edition)
            for edition in collect_distinct_values(latest_editions, "edition")
        ]
        if not folders:
            return create_control_df(self.spark, [], schemas.NOTICE_BLOCKS)
        reader = self.spark.read.schema(NOTICE_LINES).options(recursiveFileLookup=True)
        lines = reader.json(
            [escape_glob(folder) for folder in folders], mode="FAILFAST"
        )
        return _null_safe_semi_join(lines, latest_editions).drop("edition")

    def _next_edition(self) -> int:
        folders = FileStore(self.spark).glob(f"{escape_glob(self.folder)}/edition=*")
        return (
            max((int(folder.name.partition("=")[2]) for folder in folders), default=0)
            + 1
        )

    def _edition_folder(self, edition: int) -> str:
        return f"{self.folder}/edition={edition}"


def _null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, treating nulls as equal."""
    join_key = F.struct(*keys_df.columns)
    return semi_join(df, join_key, keys_df.select(join_key))
