"""Column expressions for source IPs. Addresses are strings, compared without normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"\A{OCTET}(\.{OCTET}){{3}}\z"
OCTET_SHIFTS = (24, 16, 8, 0)

# Network analysis codes: analysed, and analysed but absent from the previous watch list.
ANALYSED, NEWLY_ANALYSED = 1, 2


def source_ip(ipv4: str = "ipv4_src_addr", ipv6: str = "ipv6_src_addr") -> Column:
    """Return a flow's source IP: the IPv4 column if the IPv6 column is ``::``, otherwise IPv6."""
    return F.when(F.col(ipv6) == "::", F.col(ipv4)).otherwise(F.col(ipv6))


def is_dotted(ip: Column) -> Column:
    """Check whether the address contains a dot, as IPv4 and IPv4-mapped IPv6 addresses do."""
    return ip.contains(".")


def is_ipv4(ip: Column) -> Column:
    """Check for exactly four dot-separated octets from 0 to 255, without leading zeros."""
    return ip.rlike(IPV4)


def subnet_of(ip: Column) -> Column:
    """Return the subnet prefix of a dotted address: everything before the last dot."""
    return F.left(ip, F.length(ip) - F.length(F.substring_index(ip, ".", -1)) - 1)


def ipv4_to_number(ip: Column) -> Column:
    """Convert a valid IPv4 address to its unsigned 32-bit value."""
    octets = F.split(ip, r"\.")
    return sum(
        F.shiftleft(F.get(octets, index).try_cast("smallint").cast("long"), shift)
        for index, shift in enumerate(OCTET_SHIFTS)
    )


def number_to_ipv4(number: Column) -> Column:
    """Convert an unsigned 32-bit value to a dotted-decimal IPv4 address."""
    octets = [
        (F.shiftright(number, shift) % 256).cast("string") for shift in OCTET_SHIFTS
    ]
    return F.concat_ws(".", *octets)


def recode_analyse(analyse: Column, on_earlier_list: Column) -> Column:
    """Recode ``ANALYSED`` as ``NEWLY_ANALYSED`` for networks known to be new to the watch list."""
    return F.when((analyse == ANALYSED) & ~on_earlier_list, NEWLY_ANALYSED).otherwise(
        analyse
    )


def vpn_flag(is_vpn_datacenter: Column) -> Column:
    """Return whether an address belongs to a VPN, treating null as false."""
    return F.coalesce(is_vpn_datacenter, F.lit(False))
