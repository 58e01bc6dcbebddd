"""Persisted register of listed IPs, updated from new uploads and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsurge.functions.clock import utc_date, clamp_to_datetime_range
from flowsurge.operators import lists
from flowsurge.operators.list_history import repeat_offenders
from flowsurge.schemas import (
    BOOLEAN,
    DATE,
    LISTED,
    LONG,
    STRING,
    TIMESTAMP,
    UPLOADS,
    schema,
)
from flowsurge.session import collect_distinct_values, materialise
from flowsurge.sources.tables import Journal, PartitionedTable

REGISTER = schema(
    ip=STRING,
    kickoffs=LONG,
    match_days=LONG,
    first_ko=TIMESTAMP,
    last_ko=TIMESTAMP,
    longest_streak=LONG,
    is_repeat=BOOLEAN,
    first_month=DATE,
)


class OffenderRegister:
    """Offender register, stored with the current lists and upload journal it is derived from."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = PartitionedTable(
            spark, f"{folder}/register", REGISTER, "first_month"
        )
        self.listed = PartitionedTable(spark, f"{folder}/lists", LISTED, "ko_timestamp")
        self.uploads = Journal(spark, f"{folder}/uploads", UPLOADS)

    def apply(self, lines: DataFrame) -> None:
        """Ingest the lines of complete uploads. Loads are idempotent and can run in any order.

        Only the lists that these uploads supersede are replaced. The register is then fully
        recomputed from the stored lists, which can insert, update and delete rows: a kick-off that
        falls between two existing ones can end the streak of any IP, even one not on its list.
        """
        incoming_uploads = materialise(lists.valid_uploads(lines))
        all_uploads = self.uploads.read().unionByName(incoming_uploads).distinct()
        uploads_to_apply = lists.current_uploads(all_uploads).join(
            incoming_uploads, lists.UPLOAD, "left_semi"
        )
        affected_kickoffs = collect_distinct_values(uploads_to_apply, "ko_timestamp")
        self.listed.replace(
            lists.get_upload_addresses(lines, uploads_to_apply), affected_kickoffs
        )

        register = repeat_offenders(self.listed.read(), all_uploads)
        first_month = F.trunc(utc_date(clamp_to_datetime_range("first_ko")), "month")
        self.table.replace(
            register.withColumn("first_month", first_month), self.table.keys()
        )
        self.uploads.append_frame(incoming_uploads)

    def read(self) -> DataFrame:
        """Return one row per IP that appears in any current list."""
        return self.table.read().drop("first_month")
