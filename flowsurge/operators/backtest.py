"""Backtest blocking the addresses known before each kick-off over a season."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.clock import DAY_SECONDS, period_number
from flowsurge.functions.volumes import null_to_zero
from flowsurge.operators.lists import (
    UPLOAD,
    UPLOAD_ORDER,
    get_upload_addresses,
    valid_uploads,
)
from flowsurge.operators.match_traffic import LISTING_KEY
from flowsurge.session import materialise
from flowsurge.settings import NEGLIGIBLE_GIGABITS

RETENTION_DAYS = (1, 3, 7, 14)


def prematch_block_backtest(
    report: DataFrame,
    lines: DataFrame,
    retention_days: Collection[int] = RETENTION_DAYS,
) -> DataFrame:
    """Compute block list coverage for each reported kick-off and retention period.

    Each kick-off uses only the lists uploaded before it, in the version current at that time.
    ``blocked`` counts their addresses, ``offenders`` those with excess traffic in the match, and
    ``caught`` those in both sets. ``caught_share`` is null when there are no offenders.

    Args:
        report: The rows of the excess traffic report.
        lines: The lines of all uploads, including superseded ones.
        retention_days: The block durations to evaluate, measured from the kick-off that an
            address was listed for.
    """
    excess = materialise(
        report.groupBy(*LISTING_KEY).agg(F.sum("piracy_gigabits").alias("excess"))
    )
    kickoffs = excess.select("ko_timestamp").distinct()
    known_ips = get_upload_addresses(
        lines,
        _uploads_as_of_kickoff(valid_uploads(lines), kickoffs, max(retention_days)),
    )

    is_blocked = F.col("age") <= F.col("keep_days").cast("long") * DAY_SECONDS
    is_offender = F.col("excess") > NEGLIGIBLE_GIGABITS
    return (
        known_ips.select(*LISTING_KEY, "age")
        .unionByName(excess, allowMissingColumns=True)
        .groupBy(*LISTING_KEY)
        .agg(F.min("age").alias("age"), F.max("excess").alias("excess"))
        .withColumn("keep_days", F.explode(F.lit(sorted(set(retention_days)))))
        .groupBy("ko_timestamp", "keep_days")
        .agg(
            F.count_if(is_blocked).alias("blocked"),
            F.count_if(is_offender).alias("offenders"),
            F.count_if(is_offender & is_blocked).alias("caught"),
            null_to_zero(F.sum(F.when(is_offender, F.col("excess")))).alias(
                "piracy_gigabits"
            ),
            null_to_zero(
                F.sum(F.when(is_offender & is_blocked, F.col("excess")))
            ).alias("caught_gigabits"),
        )
        .withColumn("caught_share", F.try_divide("caught_gigabits", "piracy_gigabits"))
    )


def _uploads_as_of_kickoff(
    uploads: DataFrame, kickoffs: DataFrame, lookback_days: int
) -> DataFrame:
    """Join each kick-off to the upload versions current just before it, within ``lookback_days``.

    ``age`` is the number of seconds since the kick-off that the list was uploaded for.
    """
    version_window = Window.partitionBy("listed_for").orderBy(*UPLOAD_ORDER)
    kickoff = F.col("ko_timestamp")
    first_day = period_number("listed_for", DAY_SECONDS)
    age_seconds = F.unix_seconds(kickoff) - F.unix_seconds("listed_for")
    return (
        uploads.withColumnRenamed("ko_timestamp", "listed_for")
        .withColumn("replaced_at", F.lead("uploaded_at").over(version_window))
        .withColumn("day", F.explode(F.sequence(first_day, first_day + lookback_days)))
        .join(kickoffs.withColumn("day", period_number(kickoff, DAY_SECONDS)), "day")
        .filter(
            (F.col("uploaded_at") < kickoff)
            & (F.coalesce("replaced_at", kickoff) >= kickoff)
        )
        .filter(age_seconds.between(0, lookback_days * DAY_SECONDS))
        .select(*UPLOAD, kickoff, age_seconds.alias("age"))
    )
