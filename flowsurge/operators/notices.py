"""Build notices for each ASN and game week, with the offending IPs and supporting evidence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge import schemas
from flowsurge.functions.addresses import ipv4_to_number, is_ipv4
from flowsurge.operators.block_lists import explode_block_addresses, cidr_blocks
from flowsurge.operators.ranking import number_rows
from flowsurge.session import materialise
from flowsurge.settings import NEGLIGIBLE_GIGABITS


def notice_blocks(report: DataFrame) -> DataFrame:
    """Return one row per season, game week, ASN and ``cidr`` block of offending IPs.

    A report row counts as evidence if it has excess traffic, an ASN and a valid IPv4 address. The
    blocks are the minimal set that covers exactly those IPs, numbered by ``block_no`` in IP order.
    """
    # Using a struct as the join key makes the joins null-safe when the season is null.
    notice_key = F.struct("season", "game_week", "asn").alias("notice")
    has_excess = F.col("piracy_gigabits") > NEGLIGIBLE_GIGABITS
    evidence = materialise(
        report.filter(has_excess & F.col("asn").isNotNull() & is_ipv4(F.col("ip")))
        .groupBy(notice_key, "ip", "ko_timestamp")
        .agg(
            F.max("as_name").alias("as_name"),
            F.min("timestamp").alias("first_evidence"),
            F.max("timestamp").alias("last_evidence"),
            F.sum("piracy_gigabits").alias("piracy_gigabits"),
        )
    )
    block_ips = explode_block_addresses(
        cidr_blocks(evidence.select("notice", "ip").distinct(), "notice")
    )
    blocks = (
        evidence.withColumn("number", ipv4_to_number(F.col("ip")))
        .join(block_ips, ["notice", "number"])
        .groupBy("notice", "first", "cidr", "addresses")
        .agg(
            F.min("first_evidence").alias("first_evidence"),
            F.max("last_evidence").alias("last_evidence"),
            F.count_distinct("ko_timestamp").alias("kickoffs"),
            F.sum("piracy_gigabits").alias("piracy_gigabits"),
        )
    )
    return (
        number_rows(blocks, ["first"], "block_no", within=["notice"])
        .join(
            evidence.groupBy("notice").agg(F.max("as_name").alias("as_name")), "notice"
        )
        .select("notice.*", "*")
        .select(*schemas.NOTICE_BLOCKS.names)
    )
