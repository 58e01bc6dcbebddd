"""Aggregate listed addresses into the minimal set of CIDR blocks that covers them exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsurge.functions.addresses import ipv4_to_number, number_to_ipv4, is_ipv4
from flowsurge.operators.intervals import label_runs

ADDRESS_BITS = 32
ZONE_SIZE = 1 << 16


def address_ranges(listings: DataFrame, group: str = "ko_timestamp") -> DataFrame:
    """Merge each group's consecutive valid IPv4 addresses into maximal ``[low, high]`` ranges.

    Ranges are first merged within each /16 subnet (zone). Only those on a zone boundary can merge
    further, so neither step sorts more than 2**17 rows in one task, regardless of list size.
    """
    ip_number = ipv4_to_number(F.col("ip"))
    low = F.col("low")
    high = F.col("high")
    zone = F.floor(low / ZONE_SIZE)
    is_on_boundary = (low % ZONE_SIZE == 0) | ((high + 1) % ZONE_SIZE == 0)
    return (
        listings.filter(is_ipv4(F.col("ip")))
        .select(group, ip_number.alias("low"), ip_number.alias("high"))
        .transform(_merge_adjacent_ranges, group, zone)
        .transform(
            _merge_adjacent_ranges, group, F.when(is_on_boundary, -1).otherwise(zone)
        )
    )


def block_list_ranges(listings: DataFrame) -> DataFrame:
    """Return one row per kick-off and ``cidr`` block, with the number of ``addresses`` in it."""
    return cidr_blocks(listings, "ko_timestamp").drop("first")


def cidr_blocks(listings: DataFrame, group: str) -> DataFrame:
    """Return each group's ``cidr`` blocks with their size (``addresses``) and start (``first``).

    The minimal cover of a range consists of the aligned blocks that fit in it while their parent
    blocks do not. For each size, only the first and last block in the range can qualify.
    """
    low = F.col("low")
    end = F.col("high") + 1
    size = F.col("addresses")
    block_start = F.col("first")

    def align_down(number: Column, step: Column) -> Column:
        return number - number % step

    def fits_in_range(start: Column, length: Column) -> Column:
        return (start >= low) & (start + length <= end)

    powers_of_two = F.lit([1 << bits for bits in range(ADDRESS_BITS + 1)])
    block_sizes = F.filter(powers_of_two, lambda length: length <= end - low)
    candidate_starts = F.array_distinct(
        F.array(align_down(low + size - 1, size), align_down(end, size) - size)
    )
    cidr = F.concat_ws(
        "/", number_to_ipv4(block_start), (ADDRESS_BITS - F.col("bits")).cast("string")
    )
    return (
        address_ranges(listings, group)
        .select("*", F.posexplode(block_sizes).alias("bits", "addresses"))
        .withColumn("first", F.explode(candidate_starts))
        .filter(
            fits_in_range(block_start, size)
            & ~fits_in_range(align_down(block_start, size * 2), size * 2)
        )
        .select(group, cidr.alias("cidr"), size, block_start)
    )


def explode_block_addresses(blocks: DataFrame) -> DataFrame:
    """Explode each block into one row per address ``number``, by zone first to bound array size."""
    block_last = F.col("first") + F.col("addresses") - 1
    zone_start = F.col("zone_start")
    return (
        blocks.withColumn(
            "zone_start", F.explode(F.sequence("first", block_last, F.lit(ZONE_SIZE)))
        )
        .withColumn(
            "number",
            F.explode(
                F.sequence(zone_start, F.least(zone_start + ZONE_SIZE - 1, block_last))
            ),
        )
        .drop("zone_start")
    )


def _merge_adjacent_ranges(ranges: DataFrame, group: str, zone: Column) -> DataFrame:
    partition_cols = [group, "zone"]
    return (
        label_runs(
            ranges.withColumn("zone", zone),
            partition_cols,
            F.col("low"),
            F.col("high"),
            max_gap=1,
        )
        .groupBy(*partition_cols, "run")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .select(group, "low", "high")
    )
