"""Data-quality checks for dropped, late-arriving and duplicate flows, and for join fan-out."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.functions.addresses import is_dotted, source_ip
from flowsurge.functions.clock import add_minutes, dates_between, floor_to_bucket
from flowsurge.functions.kickoffs import analysis_bounds
from flowsurge.functions.volumes import flow_totals, null_to_zero
from flowsurge.operators.flows import (
    Lookups,
    analysed_networks,
    flagged_routers,
    filter_flagged_routers,
    ingestion_lag,
    scale_factors,
)
from flowsurge.operators.joins import with_exists_flag, prefilter
from flowsurge.settings import (
    BUCKET_MINUTES,
    BUCKET_SECONDS,
    DEFAULT_WINDOW,
    LATE_DAYS,
    MatchWindow,
)


def flow_filter_funnel(flows: DataFrame, lookups: Lookups) -> DataFrame:
    """Sum flows and bytes by ingestion date and ``outcome`` (first failed filter, or ``kept``)."""
    exporter = F.col("exporter_ipv4_address")
    asn = F.col("src_asn")
    bucket = floor_to_bucket("first_switched")
    outcome = (
        F.when(F.col("first_switched").isNull(), "no_time")
        .when(ingestion_lag() < 0, "early")
        .when(ingestion_lag() > LATE_DAYS, "too_late")
        .when(~F.col("flagged"), "router")
        .when(~F.col("analysed"), "network")
        .when(~is_dotted(source_ip()).eqNullSafe(True), "address")
        .when(~F.col("scaled"), "no_scale")
        .otherwise("kept")
    )
    return (
        flows.transform(
            with_exists_flag, exporter, flagged_routers(lookups.routers), "flagged"
        )
        .transform(
            with_exists_flag, asn, analysed_networks(lookups.suspect_asn), "analysed"
        )
        .transform(
            with_exists_flag, bucket, lookups.bucket_scale.select("time"), "scaled"
        )
        .groupBy("partition_date", outcome.alias("outcome"))
        .agg(*flow_totals())
    )


def deduplicate_flows(flows: DataFrame) -> DataFrame:
    """Deduplicate flow records, keeping the earliest ingestion date of each."""
    return flows.groupBy(*schemas.FLOW_RECORD).agg(
        F.min("partition_date").alias("partition_date")
    )


def ingestion_lateness(flows: DataFrame) -> DataFrame:
    """Compute flow totals, their ``share`` and redelivery counts per exporter and ``lag_days``."""
    group_keys = [
        F.col("exporter_ipv4_address").alias("exporter"),
        ingestion_lag().alias("lag_days"),
    ]
    deliveries = flows.select(*group_keys, "in_bytes", F.lit(False).alias("original"))
    first_deliveries = deduplicate_flows(flows).select(
        *group_keys, F.lit(True).alias("original")
    )
    flow_count = F.col("flow_count")
    return (
        deliveries.unionByName(first_deliveries, allowMissingColumns=True)
        .groupBy("exporter", "lag_days")
        .agg(
            F.count_if(~F.col("original")).alias("flow_count"),
            null_to_zero(F.sum("in_bytes")).alias("sampled_bytes"),
            F.count_if("original").alias("originals"),
        )
        .withColumn(
            "share", flow_count / F.sum(flow_count).over(Window.partitionBy("exporter"))
        )
        .withColumn("redelivered", flow_count - F.col("originals"))
        .drop("originals")
    )


def scale_gaps(flows: DataFrame, bucket_scale: DataFrame) -> DataFrame:
    """Find non-empty buckets whose scale is ``missing``, ``repeated`` or a ``null_factor``."""
    scale_row_count = null_to_zero("scale_rows")
    problem = (
        F.when(scale_row_count == 0, "missing")
        .when(scale_row_count > 1, "repeated")
        .when(F.col("scale").isNull(), "null_factor")
    )
    return (
        flows.dropna(subset="first_switched")
        .groupBy(floor_to_bucket("first_switched").alias("bucket_start"))
        .agg(*flow_totals())
        .join(scale_factors(bucket_scale), "bucket_start", "left")
        .withColumns({"problem": problem, "scale_rows": scale_row_count})
        .dropna(subset="problem")
        .select("bucket_start", "problem", "scale_rows", "flow_count", "sampled_bytes")
    )


def repeated_lookup_keys(flows: DataFrame, lookups: Lookups) -> DataFrame:
    """Find duplicate ASN and VPN lookup keys, which inflate traffic, with affected flow totals."""
    duplicate_asns = _find_duplicate_keys(
        flows, "src_asn", lookups.suspect_asn, "asn", "suspect_asn"
    )
    duplicate_ips = _find_duplicate_keys(
        flows, "ipv4_src_addr", lookups.vpn_ips, "ip", "vpn_ips"
    )
    return duplicate_asns.unionByName(duplicate_ips)


def exporter_silences(
    flows: DataFrame,
    routers: DataFrame,
    kickoffs: DataFrame,
    min_buckets: int = 6,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Find reporting outages of flagged routers and count the kick-off windows each overlaps."""
    exporter_window = Window.partitionBy("exporter").orderBy("resumed_at")
    gap_seconds = F.unix_seconds("resumed_at") - F.unix_seconds("silent_from")
    outages = (
        filter_flagged_routers(flows.dropna(subset="first_switched"), routers)
        .select(
            F.col("exporter_ipv4_address").alias("exporter"),
            floor_to_bucket("first_switched").alias("resumed_at"),
        )
        .distinct()
        .withColumn(
            "silent_from",
            add_minutes(F.lag("resumed_at").over(exporter_window), BUCKET_MINUTES),
        )
        .withColumn("buckets", (gap_seconds / BUCKET_SECONDS).cast("long"))
        .filter(F.col("buckets") >= min_buckets)
    )
    window_start, window_end = analysis_bounds("ko_timestamp", window)
    kickoff_windows = kickoffs.withColumn(
        "day", F.explode(dates_between(window_start, window_end))
    )
    overlaps = (window_start < F.col("resumed_at")) & (
        window_end > F.col("silent_from")
    )
    return (
        outages.withColumn("day", F.explode(dates_between("silent_from", "resumed_at")))
        .join(kickoff_windows, "day", "left")
        .groupBy("exporter", "silent_from", "resumed_at", "buckets")
        .agg(
            F.count_distinct(F.when(overlaps, F.col("ko_timestamp"))).alias(
                "kickoffs_hit"
            )
        )
    )


def _find_duplicate_keys(
    flows: DataFrame,
    flow_key: str,
    lookup: DataFrame,
    lookup_key: str,
    lookup_name: str,
) -> DataFrame:
    duplicate_keys = (
        lookup.dropna(subset=lookup_key)
        .groupBy(lookup_key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("*")).alias("variants"),
        )
        .filter(F.col("row_count") > 1)
    )
    affected_totals = (
        prefilter(flows, F.col(flow_key), duplicate_keys.select(lookup_key))
        .groupBy(F.col(flow_key).alias(lookup_key))
        .agg(*flow_totals())
    )
    return duplicate_keys.join(affected_totals, lookup_key, "left").select(
        F.lit(lookup_name).alias("lookup"),
        F.col(lookup_key).cast("string").alias("lookup_key"),
        "row_count",
        "variants",
        null_to_zero("flow_count").alias("flow_count"),
        null_to_zero("sampled_bytes").alias("sampled_bytes"),
    )
