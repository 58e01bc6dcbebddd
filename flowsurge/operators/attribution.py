"""Attribute IP addresses to networks (ASNs), per flow and over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions.addresses import source_ip
from flowsurge.functions.clock import utc_date
from flowsurge.operators.flows import with_source_ip
from flowsurge.operators.joins import prefilter, with_prefilter_flag
from flowsurge.session import materialise

# Bucket sizes for the as-of join (microseconds per second, seconds per hour). Bucketing bounds
# the number of rows that a task sorts.
STRETCHES = 1_000_000, 3_600


def fill_missing_asn(flows: DataFrame) -> DataFrame:
    """Return the flows with a null ASN, imputing it from a donor flow of the same address.

    The donor is the latest flow with an ASN at or before the flow (``filled_from`` is ``earlier``),
    falling back to the first one after it (``later``). Timestamp ties go to the highest ASN.

    The flows are scanned twice. The first scan aggregates by address and day, which resolves every
    day with at most one ASN. The second selects the flows to fill, plus donors from the remaining
    days only, for an as-of join on exact timestamps. If the flows to fill are skewed towards one
    address, Spark splits them across tasks in the final joins. Flows with a null address or
    timestamp bypass those joins.
    """
    time_cols = {
        "at": F.unix_micros("first_switched"),
        "day": utc_date("first_switched"),
    }
    flows = flows.withColumns({"ip": source_ip(), **time_cols})
    output_cols = [
        "first_switched",
        "ip",
        "in_bytes",
        "exporter_ipv4_address",
        "partition_date",
    ]
    is_missing_asn = F.col("src_asn").isNull()
    needs_lookup = F.col("is_searched")
    has_join_keys = F.col("ip").isNotNull() & F.col("at").isNotNull()
    ip_day_hash = F.xxhash64("ip", "day")

    daily_asns = materialise(_days_with_missing_asn(flows.filter(has_join_keys)))
    relevant_flows = materialise(
        with_prefilter_flag(
            flows,
            ip_day_hash,
            daily_asns.filter("is_mixed").select(ip_day_hash),
            "is_searched",
        )
        .filter(is_missing_asn | needs_lookup)
        .select(*output_cols, "src_asn", "is_searched")
    ).withColumns(time_cols)
    flows_to_fill = relevant_flows.filter(is_missing_asn)
    lookup_flows = relevant_flows.filter(has_join_keys & needs_lookup)
    points = materialise(
        _donor_points(lookup_flows, lookup_flows.filter(is_missing_asn))
    )
    donors = (
        _asof_join_networks(points, STRETCHES)
        .filter("lacks_network")
        .select("ip", "at", F.coalesce("last_asn", "earlier").alias("found_asn"))
    )

    # The as-of join skips days, so its result is only valid from the day's first donor onwards.
    same_day_asn = F.when(
        F.col("at") >= F.col("first_donor_at"), F.coalesce("found_asn", "last_asn")
    )
    earlier_asn = F.coalesce(same_day_asn, "earlier")
    later_asn = F.col("later")
    fill_source = (
        F.when(earlier_asn.isNotNull(), "earlier")
        .when(later_asn.isNotNull(), "later")
        .otherwise("none")
    )
    return (
        lookup_flows.filter(is_missing_asn)
        .join(donors, ["ip", "at"], "left")
        .unionByName(
            flows_to_fill.filter(has_join_keys & ~needs_lookup),
            allowMissingColumns=True,
        )
        .join(daily_asns, ["ip", "day"], "left")
        .unionByName(flows_to_fill.filter(~has_join_keys), allowMissingColumns=True)
        .select(
            *output_cols,
            F.coalesce(earlier_asn, later_asn).alias("filled_asn"),
            fill_source.alias("filled_from"),
        )
    )


def address_network_history(flows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each address's ASN, with one row per validity period.

    An address's ASN on a date is the most frequent in its flows, with ties going to the highest.
    Dates without flows do not end a period. ``valid_to`` is exclusive, and null for the last period.
    """
    by_day = Window.partitionBy("ip").orderBy("day")
    by_period = Window.partitionBy("ip").orderBy("period")
    return (
        with_source_ip(flows.dropna(subset=["src_asn", "first_switched"]))
        .groupBy("ip", utc_date("first_switched").alias("day"), "src_asn")
        .agg(F.count("*").alias("flow_count"))
        .repartition("ip")
        .groupBy("ip", "day")
        .agg(F.max(F.struct("flow_count", "src_asn"))["src_asn"].alias("asn"))
        .withColumn("moved", F.col("asn") != F.lag("asn").over(by_day))
        .withColumn("period", F.count_if("moved").over(by_day))
        .groupBy("ip", "period", "asn")
        .agg(F.min("day").alias("valid_from"), F.count("*").alias("days_seen"))
        .withColumn("valid_to", F.lead("valid_from").over(by_period))
        .select("ip", "valid_from", "valid_to", "asn", "days_seen")
    )


def _days_with_missing_asn(flows: DataFrame) -> DataFrame:
    """Summarise the known ASNs for each address and day that has a flow with a null ASN.

    ``is_mixed`` flags days with multiple ASNs. ``earlier`` is the last ASN seen on previous days,
    and ``later`` is the first ASN ever seen for the address.
    """
    has_asn = F.col("src_asn").isNotNull()
    donor_at = F.when(has_asn, F.col("at"))
    time_bounds = F.min(donor_at).alias("first_at"), F.max(donor_at).alias("last_at")
    asn_spans = materialise(flows.groupBy("ip", "day", "src_asn").agg(*time_bounds))
    daily_asns = (
        prefilter(asn_spans, F.col("ip"), asn_spans.filter(~has_asn).select("ip"))
        .repartition("ip")
        .groupBy("ip", F.col("day").alias("at"))
        .agg(
            F.max(F.struct(-F.col("first_at"), "src_asn"))["src_asn"].alias(
                "first_asn"
            ),
            F.max(F.struct("last_at", "src_asn"))["src_asn"].alias("last_asn"),
            F.min("first_at").alias("first_donor_at"),
            (F.count("src_asn") > 1).alias("is_mixed"),
            F.bool_or(~has_asn).alias("lacks_network"),
        )
    )
    return (
        _asof_join_networks(daily_asns, stretches=())
        .filter("lacks_network")
        .drop("first_asn", "lacks_network")
        .withColumnRenamed("at", "day")
    )


def _donor_points(flows: DataFrame, flows_to_fill: DataFrame) -> DataFrame:
    """Aggregate the flows of the addresses in ``flows_to_fill`` into time points with their ASNs.

    Only seconds that contain a null ASN keep microsecond precision; others collapse to one point.
    """
    second = F.floor(F.col("at") / STRETCHES[0])
    ip_second_hash = F.xxhash64("ip", second)
    asn_cols = {"first_asn": F.col("src_asn"), "last_asn": F.col("src_asn")}
    point_at = F.when(F.col("is_close"), F.col("at")).otherwise(second * STRETCHES[0])
    return (
        prefilter(flows, F.col("ip"), flows_to_fill.select("ip"))
        .transform(
            with_prefilter_flag,
            ip_second_hash,
            flows_to_fill.select(ip_second_hash),
            "is_close",
        )
        .withColumns({**asn_cols, "lacks_network": F.col("src_asn").isNull()})
        .transform(_aggregate_points, point_at)
    )


def _aggregate_points(points: DataFrame, at: Column) -> DataFrame:
    """Group points by address and ``at``, keeping each group's first and last ASN."""
    donor_at = F.when(F.col("first_asn").isNotNull(), F.col("at"))
    return points.groupBy("ip", at.alias("at")).agg(
        F.max(F.struct(-donor_at, "first_asn"))["first_asn"].alias("first_asn"),
        F.max(F.struct(donor_at, "last_asn"))["last_asn"].alias("last_asn"),
        F.bool_or("lacks_network").alias("lacks_network"),
    )


def _asof_join_networks(points: DataFrame, stretches: Sequence[int]) -> DataFrame:
    """Add the last ASN before each point as ``earlier``, and the address's first ASN as ``later``.

    The as-of join is hierarchical, since one address may have too many flows for a single window
    partition. ``stretches`` gives the time bucket size at each level. ASNs are forward-filled within
    each bucket, and recursively across buckets. A later donor is only used when there is no earlier
    one, so it is always the address's first.
    """

    def previous_asn(*partition_cols: str) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy("at")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("last_asn", ignorenulls=True).over(preceding)

    if not stretches:
        first_asn = F.min_by(
            "first_asn", F.when(F.col("first_asn").isNotNull(), F.col("at"))
        )
        later_asn = first_asn.over(Window.partitionBy("ip"))
        return points.withColumns({"earlier": previous_asn("ip"), "later": later_asn})
    bucket = F.floor(F.col("at") / stretches[0])
    bucket_asns = _asof_join_networks(
        _aggregate_points(points, bucket), stretches[1:]
    ).filter("lacks_network")
    return (
        points.withColumn("stretch", bucket)
        .join(
            bucket_asns.selectExpr("ip", "at AS stretch", "earlier", "later"),
            ["ip", "stretch"],
        )
        .withColumn("earlier", F.coalesce(previous_asn("ip", "stretch"), "earlier"))
    )
