"""Subnet rollups and network range lookups for IP addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from clicksieve.functions.addresses import ipv4_to_long, is_ipv4, subnet
from clicksieve.functions.columns import sum_columns
from clicksieve.operators.joins import lookup

_MAX_IPV4_ADDRESS = 2**32 - 1
_CELL_BITS = list(range(4, 33, 4))


def compute_subnet_shares(verdicts: DataFrame) -> DataFrame:
    """Aggregate one row per IP (``events``, ``is_bot``) to /24 and /16 IPv4 subnets."""
    ip = col("ip")
    return (
        verdicts.filter(is_ipv4(ip))
        .withColumn("subnet", explode(array(subnet(ip, 3), subnet(ip, 2))))
        .groupBy("subnet")
        .agg(
            count("*").alias("ips"),
            count_if("is_bot").alias("bot_ips"),
            *sum_columns("events")
        )
        .withColumn("bot_share", col("bot_ips") / col("ips"))
    )


def with_network(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """Enrich one row per ``ip`` with the narrowest range containing it, or nulls if none does.

    Ranges can be nested and vary widely in size, so the address space is indexed by grids with
    cells of 16, 256, 4096... addresses. Each range goes in the finest grid where it spans at most
    two cells. Each address probes its cell in every grid, turning the range join into an equi-join.
    """
    bits, ip_long = col("bits"), col("number")

    def to_cell(address: Column) -> Column:
        return call_function("shiftright", address, bits)

    low = greatest("first_addr", lit(0))
    high = least("last_addr", lit(_MAX_IPV4_ADDRESS))
    width = (col("last_addr").cast("decimal(20)") - col("first_addr")).alias("width")
    binned_ranges = (
        ranges.filter(low <= high)
        .withColumn("bits", coalesce(*(when(high - low < 2**n, n) for n in _CELL_BITS)))
        .select(
            "bits",
            explode(sequence(to_cell(low), to_cell(high))).alias("cell"),
            "first_addr",
            "last_addr",
            struct(width, "range_id", "network_name", "network_kind").alias("network"),
        )
    )
    probes = (
        addresses.withColumn("number", ipv4_to_long(col("ip")))
        .withColumn("bits", explode_outer(when(ip_long.isNotNull(), lit(_CELL_BITS))))
        .withColumn("cell", to_cell(ip_long))
    )
    is_in_range = ip_long.between(col("first_addr"), col("last_addr"))
    return (
        lookup(probes, binned_ranges, ["bits", "cell"], "left")
        .groupBy(*addresses.columns)
        .agg(F.min(when(is_in_range, col("network"))).alias("network"))
        .select(*addresses.columns, "network.*")
        .drop("width")
    )
