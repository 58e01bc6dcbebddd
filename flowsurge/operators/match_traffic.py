"""Compute the traffic of listed IP addresses within each kick-off window.

Unlike the rollup, this stage matches on the raw IPv4 field, does not filter by ASN, and reads only
the ingestion date partitions that overlap a kick-off window.

``listed`` is always a DataFrame of listings, i.e. distinct (``ko_timestamp``, ``ip``) pairs. It is
read several times, so materialise it first if it is expensive to compute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.functions.addresses import recode_analyse, vpn_flag
from flowsurge.functions.clock import (
    DAY_SECONDS,
    HOUR_SECONDS,
    floor_to_bucket,
    period_number,
    utc_date,
)
from flowsurge.functions.kickoffs import analysis_bounds, phase_of
from flowsurge.functions.volumes import sampled_gigabits, summed_bytes
from flowsurge.operators.flows import (
    Lookups,
    flagged_routers,
    filter_flagged_routers,
    join_scale,
)
from flowsurge.operators.joins import semi_join, with_exists_flag, prefilter
from flowsurge.session import collect_distinct_values
from flowsurge.settings import BUCKET_SECONDS, DEFAULT_WINDOW, MatchWindow

LISTING_KEY = ["ko_timestamp", "ip"]


def flows_near_kickoffs(
    flows: DataFrame,
    kickoffs: DataFrame,
    window: MatchWindow = DEFAULT_WINDOW,
    late: bool = False,
) -> DataFrame:
    """Filter flows to the hours that overlap a bucket of any kick-off window.

    Unless ``late`` is set, the ingestion date must also overlap a kick-off window. The bounds are
    literals to enable partition pruning and row group skipping. They are computed in epoch seconds
    because an IP list's name may contain an arbitrary date.
    """
    epochs = collect_distinct_values(kickoffs, F.unix_seconds("ko_timestamp"))
    if not epochs:
        return flows.filter(F.lit(False))
    start_offset = 60 * window.baseline_start
    end_offset = 60 * window.match_end + BUCKET_SECONDS

    def get_overlapping_periods(period: int) -> list[int]:
        ranges = (
            range((ts + start_offset) // period, (ts + end_offset) // period + 1)
            for ts in epochs
        )
        return sorted(set().union(*ranges))

    bounds = (
        F.timestamp_seconds(F.lit(ts))
        for ts in (epochs[0] + start_offset, epochs[-1] + end_offset)
    )
    in_range = F.col("first_switched").between(*bounds) & _flow_hour().isin(
        get_overlapping_periods(HOUR_SECONDS)
    )
    if late:
        return flows.filter(in_range)
    partition_dates = [
        F.date_from_unix_date(F.lit(day))
        for day in get_overlapping_periods(DAY_SECONDS)
    ]
    return flows.filter(F.col("partition_date").isin(partition_dates) & in_range)


def prefilter_listed_flows(flows: DataFrame, listed: DataFrame) -> DataFrame:
    """Add the IPv4 field as ``ip`` and prefilter to listed IPs, allowing a few false positives."""
    flows_with_ip = flows.withColumn("ip", F.col("ipv4_src_addr"))
    return prefilter(flows_with_ip, F.col("ip"), listed.select("ip"))


def filter_listed_flows(flows: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the flows whose IPv4 field is a listed IP, with no false positives."""
    return semi_join(
        prefilter_listed_flows(flows, listed), F.col("ip"), listed.select("ip")
    ).drop("ip")


def flows_around_kickoff(
    flows: DataFrame, listed: DataFrame, window: MatchWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return each listing's raw flows with ``ko_timestamp`` and the ``phase`` of their bucket.

    A flow that falls in two kick-off windows is returned once for each.
    """
    phase = phase_of(floor_to_bucket("first_switched"), "ko_timestamp", window)
    return join_windows(candidate_flows(flows, listed, window), listed, window).select(
        "ko_timestamp", phase.alias("phase"), *schemas.FLOWS.names
    )


def bucket_gigabits(
    flows: DataFrame,
    listed: DataFrame,
    lookups: Lookups,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Aggregate ``gigabits`` from flagged routers by listing, bucket ``timestamp`` and ``asn``.

    Flows are pre-aggregated by minute before the join to listings. This is lossless because
    kick-offs fall on whole minutes, and it reduces even the busiest IP to a few hundred rows per
    ASN and kick-off. The result is partitioned by listing, which downstream report steps reuse.
    """
    gigabits = sampled_gigabits(F.col("in_bytes"), F.col("scale"))
    return (
        filter_flagged_routers(candidate_flows(flows, listed, window), lookups.routers)
        .groupBy("ip", "src_asn", "partition_date", flow_minute())
        .agg(summed_bytes())
        .transform(join_windows, listed, window)
        .repartition(*LISTING_KEY)
        .groupBy(
            *LISTING_KEY,
            floor_to_bucket("first_switched").alias("timestamp"),
            "src_asn"
        )
        .agg(summed_bytes())
        .transform(join_scale, lookups.bucket_scale, "timestamp")
        .select(
            *LISTING_KEY,
            "timestamp",
            F.col("src_asn").alias("asn"),
            gigabits.alias("gigabits")
        )
    )


def enrich_asn(volumes: DataFrame, suspect_asn: DataFrame) -> DataFrame:
    """Add ``as_name`` and the ``analyse`` code, both null for ASNs not in ``suspect_asn``."""
    analyse = recode_analyse(F.col("analyse"), F.col("is_pl2020"))
    asn_lookup = suspect_asn.select(
        "asn", F.col("name").alias("as_name"), analyse.alias("analyse")
    )
    return _join_lookup(volumes, asn_lookup, "asn")


def enrich_vpn(volumes: DataFrame, vpn_ips: DataFrame) -> DataFrame:
    """Add each IP's ``vpn`` flag and its VPN service name as ``vpn_name``."""
    vpn_lookup = vpn_ips.select(
        "ip",
        vpn_flag(F.col("is_vpn_datacenter")).alias("vpn"),
        F.col("vpn_service_name").alias("vpn_name"),
    )
    return _join_lookup(volumes, vpn_lookup, "ip").withColumn(
        "vpn", vpn_flag(F.col("vpn"))
    )


def match_ip_traffic(
    flows: DataFrame,
    listed: DataFrame,
    lookups: Lookups,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute ``gigabits`` per listing, bucket and combination of ASN and VPN attributes."""
    return (
        bucket_gigabits(flows, listed, lookups, window)
        .transform(enrich_asn, lookups.suspect_asn)
        .transform(enrich_vpn, lookups.vpn_ips)
        .select(
            "ko_timestamp", "timestamp", "ip", *schemas.IP_ATTRIBUTES.names, "gigabits"
        )
    )


def order_match_traffic(match_traffic: DataFrame) -> DataFrame:
    """Sort by kick-off, timestamp and IP. Including the IP lets a skewed bucket span partitions."""
    return match_traffic.orderBy("ko_timestamp", "timestamp", "ip")


def missing_ips(listed: DataFrame, match_traffic: DataFrame) -> DataFrame:
    """Return the listings that have no row in ``match_traffic``."""
    observed_listings = match_traffic.select(*LISTING_KEY).distinct()
    return listed.select(*LISTING_KEY).join(observed_listings, LISTING_KEY, "left_anti")


def explain_missing_ips(
    flows: DataFrame,
    listed: DataFrame,
    lookups: Lookups,
    window: MatchWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Return the listings that have no traffic, each with a ``reason``.

    The reason is ``never_seen`` (the IP has no flows), ``outside_window`` (none is in the window)
    or ``filtered`` (those in the window have an unflagged router or a bucket with no scale row).
    """
    exporter = F.col("exporter_ipv4_address")
    bucket = floor_to_bucket("first_switched")
    listings_with_flows = (
        candidate_flows(flows, listed, window)
        .transform(
            with_exists_flag, exporter, flagged_routers(lookups.routers), "flagged"
        )
        .groupBy("ip", "partition_date", flow_minute())
        .agg(F.bool_or("flagged").alias("flagged"))
        .transform(
            with_exists_flag, bucket, lookups.bucket_scale.select("time"), "scaled"
        )
        .transform(join_windows, listed, window)
        .groupBy(*LISTING_KEY)
        .agg(F.bool_or(F.col("flagged") & F.col("scaled")).alias("counted"))
    )
    reason = (
        F.when(~F.col("seen"), "never_seen")
        .when(F.col("counted").isNull(), "outside_window")
        .when(~F.col("counted"), "filtered")
    )
    return (
        listed.join(listings_with_flows, LISTING_KEY, "left")
        .transform(
            with_exists_flag,
            F.col("ip"),
            prefilter_listed_flows(flows, listed).select("ip"),
            "seen",
        )
        .select(*LISTING_KEY, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def flow_minute() -> Column:
    """Truncate ``first_switched`` to the minute, the granularity of kick-off windows."""
    return floor_to_bucket("first_switched", 60).alias("first_switched")


def candidate_flows(
    flows: DataFrame, listed: DataFrame, window: MatchWindow
) -> DataFrame:
    """Prefilter flows by hour and IP during the scan."""
    return prefilter_listed_flows(flows_near_kickoffs(flows, listed, window), listed)


def join_windows(flows: DataFrame, listed: DataFrame, window: MatchWindow) -> DataFrame:
    """Range-join flows to the listings with the same IP whose kick-off window contains them.

    The hour is part of the join key. This reduces skew by spreading a busy IP over many tasks, and
    avoids comparing its flows with kick-offs on other days.
    """
    start, end = analysis_bounds("ko_timestamp", window)
    hours = F.sequence(
        period_number(start, HOUR_SECONDS), period_number(end, HOUR_SECONDS)
    )
    return (
        flows.withColumn("hour", _flow_hour())
        .join(
            listed.select(*LISTING_KEY, F.explode(hours).alias("hour")), ["ip", "hour"]
        )
        .filter((F.col("first_switched") >= start) & (F.col("first_switched") < end))
        .filter(F.col("partition_date").between(utc_date(start), utc_date(end)))
        .drop("hour")
    )


def _flow_hour() -> Column:
    return period_number("first_switched", HOUR_SECONDS)


def _join_lookup(volumes: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table, counting traffic once per matching lookup row.

    Duplicate lookup rows are first collapsed into a multiplier to avoid fan-out and re-aggregation.
    """
    lookup_counts = lookup.groupBy(*lookup.columns).agg(F.count("*").alias("copies"))
    return (
        volumes.join(lookup_counts, join_key, "left")
        .withColumn("gigabits", F.col("gigabits") * F.coalesce("copies", F.lit(1)))
        .drop("copies")
    )
