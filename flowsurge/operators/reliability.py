"""Measure how sampling error and double counting affect the reported excess traffic.

Both analyses return one row per listing in the report. As in the report, flows are pre-aggregated
by minute before the join to listings, so a high-volume IP cannot overload a single task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.functions.clock import (
    DAY_SECONDS,
    dates_between,
    floor_to_bucket,
    utc_date,
)
from flowsurge.functions.kickoffs import BASELINE, MATCH, analysis_bounds
from flowsurge.functions.volumes import (
    excess_over_noise,
    null_to_zero,
    sampled_gigabits,
    summed_bytes,
)
from flowsurge.operators.fixtures import game_weeks
from flowsurge.operators.flows import (
    Lookups,
    filter_flagged_routers,
    ingestion_lag,
    join_scale,
)
from flowsurge.operators.joins import prefilter
from flowsurge.operators.match_traffic import (
    LISTING_KEY,
    candidate_flows,
    flow_minute,
    join_windows,
)
from flowsurge.operators.report import filter_match_phase, with_phase
from flowsurge.settings import (
    DEFAULT_WINDOW,
    NEGLIGIBLE_GIGABITS,
    SAMPLE_RATE,
    MatchWindow,
)

# The z-score for a two-sided 95% confidence interval.
CONFIDENT_ERRORS = 1.96


def excess_sampling_error(
    flows: DataFrame,
    listed: DataFrame,
    lookups: Lookups,
    calendar: DataFrame,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compare each listing's match volume with the volume expected from its baseline.

    ``std_error`` is the standard error of the difference, assuming independently sampled flows. An
    increase is ``significant`` if sampling error alone is unlikely to explain it. A few
    extrapolated records are never significant, however large they are.
    """
    in_bytes = F.col("in_bytes").cast("double")
    bucket_ratio = window.match_buckets / window.baseline_buckets
    gigabits_per_byte = sampled_gigabits(F.col("lookup_rows"), F.col("scale"))

    def sum_phase(phase: str, value: Column) -> Column:
        return null_to_zero(F.sum(F.when(F.col("phase") == phase, value)))

    samples = F.col("samples")
    volume = in_bytes * gigabits_per_byte
    squares = F.col("squared_bytes") * gigabits_per_byte * gigabits_per_byte
    variance = (1 - 1 / SAMPLE_RATE) * (
        sum_phase(MATCH, squares) + bucket_ratio**2 * sum_phase(BASELINE, squares)
    )
    increase = F.col("match_gigabits") - F.col("expected_gigabits")
    return (
        filter_flagged_routers(candidate_flows(flows, listed, window), lookups.routers)
        .groupBy("ip", "src_asn", "partition_date", flow_minute())
        .agg(
            F.count("*").alias("samples"),
            summed_bytes(),
            F.sum(in_bytes * in_bytes).alias("squared_bytes"),
        )
        .transform(_join_listings_and_weights, listed, lookups, window)
        .groupBy(*LISTING_KEY)
        .agg(
            sum_phase(MATCH, samples).alias("match_samples"),
            sum_phase(BASELINE, samples).alias("baseline_samples"),
            sum_phase(MATCH, volume).alias("match_gigabits"),
            (bucket_ratio * sum_phase(BASELINE, volume)).alias("expected_gigabits"),
            F.sqrt(variance).alias("std_error"),
        )
        .filter(F.col("match_samples") > 0)
        .join(game_weeks(calendar), "ko_timestamp", "left_semi")
        .withColumn("significant", increase > CONFIDENT_ERRORS * F.col("std_error"))
    )


def report_without_redeliveries(
    flows: DataFrame,
    listed: DataFrame,
    lookups: Lookups,
    calendar: DataFrame,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute each listing's excess traffic before and after deduplication.

    ``deduplicated_excess`` counts each flow record once. ``clean_excess`` also removes lookup
    fan-out and uses the mean of each bucket's distinct scale factors. The differences
    ``due_to_redeliveries`` and ``due_to_lookups`` are negative if duplicates inflate the baseline.
    """
    mean_scales = lookups.bucket_scale.distinct().groupBy(
        F.col("time").alias("timestamp")
    )
    mean_scales = mean_scales.agg(F.avg("scale").alias("mean_scale"))
    window_start, _ = analysis_bounds("ko_timestamp", window)
    # A record is only a duplicate if the kick-off window also covers its previous ingestion date.
    deduped_bytes = F.when(
        F.col("delivered_before") >= utc_date(window_start), 0
    ).otherwise(F.col("in_bytes"))
    effective_scale = F.col("scale") * F.col("lookup_rows")
    volumes = {
        "reported_excess": sampled_gigabits(F.col("delivered_bytes"), effective_scale),
        "deduplicated_excess": sampled_gigabits(deduped_bytes, effective_scale),
        "clean_excess": sampled_gigabits(deduped_bytes, F.col("mean_scale")),
    }

    def compute_excess(name: str) -> Column:
        baseline = F.sum(F.when(F.col("phase") == BASELINE, F.col(name)))
        noise = (
            baseline.over(Window.partitionBy(*LISTING_KEY)) / window.baseline_buckets
        )
        return excess_over_noise(F.col(name), noise)

    metrics = {name: F.col(name) for name in volumes}
    reported, deduplicated, clean = metrics.values()
    metrics["due_to_redeliveries"] = reported - deduplicated
    metrics["due_to_lookups"] = deduplicated - clean
    return (
        filter_flagged_routers(candidate_flows(flows, listed, window), lookups.routers)
        .transform(_prefilter_listed_days, listed, window)
        .transform(_deliveries_per_minute, window)
        .transform(_join_listings_and_weights, listed, lookups, window)
        .join(mean_scales, "timestamp")
        .groupBy(*LISTING_KEY, "timestamp", "phase")
        .agg(
            *[
                null_to_zero(F.sum(volume)).alias(name)
                for name, volume in volumes.items()
            ]
        )
        .withColumns({name: compute_excess(name) for name in volumes})
        .transform(filter_match_phase)
        .groupBy(*LISTING_KEY)
        .agg(*[F.sum(name).alias(name) for name in volumes])
        .join(game_weeks(calendar), "ko_timestamp")
        .withColumns(
            {name: _zero_if_negligible(metric) for name, metric in metrics.items()}
        )
        .select(*LISTING_KEY, "season", "game_week", *metrics)
    )


def _prefilter_listed_days(
    flows: DataFrame, listed: DataFrame, window: MatchWindow
) -> DataFrame:
    """Drop most flows on dates outside their IP's kick-off windows, without a shuffle."""
    window_dates = F.explode(dates_between(*analysis_bounds("ko_timestamp", window)))
    ip_date_hashes = listed.select("ip", window_dates.alias("day")).select(
        F.xxhash64("ip", "day")
    )
    return prefilter(
        flows, F.xxhash64("ip", utc_date("first_switched")), ip_date_hashes
    )


def _deliveries_per_minute(flows: DataFrame, window: MatchWindow) -> DataFrame:
    """Sum raw ``delivered_bytes`` and deduplicated ``in_bytes`` per minute and ingestion date.

    ``delivered_before`` is the previous ingestion date of these records, or null if there is none.
    """
    delivered_bytes = F.sum(F.col("in_bytes").cast("double") * F.col("copies")).alias(
        "delivered_bytes"
    )
    return (
        _count_daily_deliveries(flows, window)
        .withColumnRenamed("ipv4_src_addr", "ip")
        .groupBy("ip", "src_asn", "partition_date", "delivered_before", flow_minute())
        .agg(summed_bytes(), delivered_bytes)
    )


def _count_daily_deliveries(flows: DataFrame, window: MatchWindow) -> DataFrame:
    """Count each record's ``copies`` per ingestion date.

    ``delivered_before`` is the record's previous ingestion date. A kick-off window that contains a
    record only reads dates within one window length of it. These few dates are pivoted into
    columns, so they can be compared without shuffling the records a second time.
    """
    max_lag_days = math.ceil(
        60 * (window.match_end - window.baseline_start) / DAY_SECONDS
    )
    count_cols = {
        lag: f"copies_{lag + max_lag_days}"
        for lag in range(-max_lag_days, max_lag_days + 1)
    }
    stack_args = []
    previous_date = F.lit(None).cast("date")
    for lag, name in count_cols.items():
        ingestion_date = F.date_add(utc_date("first_switched"), lag)
        stack_args += [ingestion_date, F.col(name), previous_date]
        previous_date = F.when(F.col(name) > 0, ingestion_date).otherwise(previous_date)
    unpivoted = F.stack(F.lit(len(count_cols)), *stack_args).alias(
        "partition_date", "copies", "delivered_before"
    )
    return (
        flows.groupBy(*schemas.FLOW_RECORD)
        .agg(
            *[
                F.count_if(ingestion_lag() == lag).alias(name)
                for lag, name in count_cols.items()
            ]
        )
        .select(*schemas.FLOW_RECORD, unpivoted)
        .filter(F.col("copies") > 0)
    )


def _join_listings_and_weights(
    minutes: DataFrame, listed: DataFrame, lookups: Lookups, window: MatchWindow
) -> DataFrame:
    """Join per-minute aggregates to their listings and add the bucket's ``phase`` and ``scale``.

    ``lookup_rows`` is the fan-out factor of the report's ASN and VPN lookup joins.
    """
    asn_counts = (
        lookups.suspect_asn.groupBy("asn").count().toDF("src_asn", "network_rows")
    )
    vpn_counts = lookups.vpn_ips.groupBy("ip").count().toDF("ip", "vpn_rows")
    return (
        join_windows(minutes, listed, window)
        .join(asn_counts, "src_asn", "left")
        .join(vpn_counts, "ip", "left")
        .fillna(1, ["network_rows", "vpn_rows"])
        .withColumn("lookup_rows", F.col("network_rows") * F.col("vpn_rows"))
        .withColumn("timestamp", floor_to_bucket("first_switched"))
        .transform(join_scale, lookups.bucket_scale, "timestamp")
        .transform(with_phase, window)
    )


def _zero_if_negligible(gigabits: Column) -> Column:
    return F.when(F.abs(gigabits) > NEGLIGIBLE_GIGABITS, gigabits).otherwise(0.0)
