"""Column expressions for parsing IP addresses and URLs from unvalidated strings."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, concat, lit, split, substring_index, when

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def is_ipv4(ip: Column) -> Column:
    """Return whether ``ip`` is exactly four octets from 0 to 255, without leading zeros."""
    return ip.rlike(_IPV4)


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to a long, or return null if it isn't valid IPv4."""
    octets = split(ip, r"\.").try_cast("array<long>")
    ip_long = aggregate(
        octets, lit(0).cast("long"), lambda acc, octet: acc * 256 + octet
    )
    return when(is_ipv4(ip), ip_long)


def subnet(ip: Column, prefix_octets: int) -> Column:
    """Return the CIDR block defined by the first ``prefix_octets`` octets of an IPv4 address."""
    suffix = ".0" * (4 - prefix_octets) + f"/{8 * prefix_octets}"
    return concat(substring_index(ip, ".", prefix_octets), lit(suffix))


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "#", 1), "?", 1)
