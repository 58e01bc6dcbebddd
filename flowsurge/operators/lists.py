"""Parse, validate, version and diff uploaded IP lists.

``lines`` has the columns ``file_name``, ``uploaded_at`` and ``line``. An *upload* is keyed by the
first two. Its kick-off is parsed from the file name, and the latest upload for a kick-off fully
replaces the earlier ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.addresses import is_ipv4
from flowsurge.functions.kickoffs import LIST_NAME_PATTERN, kickoff_from_name
from flowsurge.functions.volumes import null_to_zero

UPLOAD = ["file_name", "uploaded_at"]
UPLOAD_ORDER = ["uploaded_at", "file_name"]
LIST_HEADER = "ip"
CURRENT = "current"
SUPERSEDED = "superseded"
BAD_NAME = "bad_name"


def is_address_line(line: Column) -> Column:
    """Return false for header and blank lines. Any other line is treated verbatim as an address."""
    return (line != LIST_HEADER) & (F.trim(line) != "")


def with_kickoff(
    uploads: DataFrame, name_pattern: str = LIST_NAME_PATTERN
) -> DataFrame:
    """Add ``ko_timestamp`` parsed from ``file_name``, or null if the name is invalid."""
    return uploads.withColumn(
        "ko_timestamp", kickoff_from_name(F.col("file_name"), name_pattern)
    )


def valid_uploads(lines: DataFrame) -> DataFrame:
    """Return one row per upload with a valid file name, including its ``ko_timestamp``."""
    # Using an aggregate expression parses the file name once per upload instead of once per line.
    kickoff = kickoff_from_name(F.when(F.count("*") > 0, F.col("file_name")))
    return (
        lines.groupBy(*UPLOAD)
        .agg(kickoff.alias("ko_timestamp"))
        .dropna(subset="ko_timestamp")
    )


def listed_kickoffs(lines: DataFrame) -> DataFrame:
    """Return the distinct kick-offs that have a validly named upload, even an empty one."""
    return valid_uploads(lines).select("ko_timestamp").distinct()


def number_versions(uploads: DataFrame) -> DataFrame:
    """Add each upload's 1-based ``version`` and the total number of ``versions`` per kick-off."""
    kickoff_window = Window.partitionBy("ko_timestamp")
    return uploads.withColumns(
        {
            "version": F.row_number().over(kickoff_window.orderBy(*UPLOAD_ORDER)),
            "versions": F.count("*").over(kickoff_window),
        }
    )


def with_upload_status(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``status``: ``current``, ``superseded`` or ``bad_name``."""
    status = (
        F.when(F.col("ko_timestamp").isNull(), BAD_NAME)
        .when(F.col("version") == F.col("versions"), CURRENT)
        .otherwise(SUPERSEDED)
    )
    return number_versions(uploads).select(*uploads.columns, status.alias("status"))


def current_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each kick-off, breaking ties by greatest file name."""
    return with_upload_status(uploads).filter(F.col("status") == CURRENT).drop("status")


def get_upload_addresses(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return one row per distinct ``ip`` in each of the given uploads."""
    return (
        lines.filter(is_address_line(F.col("line")))
        .select(*UPLOAD, F.col("line").alias("ip"))
        .distinct()
        .join(uploads, UPLOAD)
    )


def current_lists(lines: DataFrame) -> DataFrame:
    """Return ``ko_timestamp``, ``ip`` and ``file_name`` for each IP in the current uploads."""
    addresses = get_upload_addresses(lines, current_uploads(valid_uploads(lines)))
    return addresses.select("ko_timestamp", "ip", "file_name")


def check_uploads(lines: DataFrame) -> DataFrame:
    """Return one row per upload with its kick-off, status and data quality counts."""
    is_address = is_address_line(F.col("line"))
    occurrences = F.col("copies")
    metrics = {
        "line_count": F.sum(occurrences),
        "skipped": F.sum(F.when(~is_address, occurrences)),
        "addresses": F.count_if(is_address),
        "repeats": F.sum(F.when(is_address, occurrences - 1)),
        "malformed": F.count_if(is_address & ~is_ipv4(F.col("line"))),
    }
    return (
        lines.groupBy(*UPLOAD, "line")
        .agg(F.count("*").alias("copies"))
        .groupBy(*UPLOAD)
        .agg(*[null_to_zero(metric).alias(name) for name, metric in metrics.items()])
        .transform(with_kickoff)
        .transform(with_upload_status)
        .select(*UPLOAD, "ko_timestamp", "status", *metrics)
    )


def list_corrections(lines: DataFrame) -> DataFrame:
    """Return the IPs ``added`` or ``removed`` between consecutive versions of a kick-off's list.

    Each IP contributes +1 to its own version and -1 to the next, so unchanged IPs sum to zero.
    """
    versions = number_versions(valid_uploads(lines))
    return (
        get_upload_addresses(lines, versions)
        .select("*", F.posexplode(F.lit([1, -1])).alias("later", "balance"))
        .groupBy(
            "ko_timestamp", (F.col("version") + F.col("later")).alias("version"), "ip"
        )
        .agg(F.sum("balance").alias("balance"))
        .filter((F.col("balance") != 0) & (F.col("version") > 1))
        .join(versions, ["ko_timestamp", "version"])
        .withColumn(
            "change", F.when(F.col("balance") > 0, "added").otherwise("removed")
        )
        .select("ko_timestamp", *UPLOAD, "ip", "change")
    )
