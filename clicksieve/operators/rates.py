"""Rate limiting: block IP addresses that send too many requests within a few seconds.

Requests have the columns ``ip`` and ``event_s``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    least,
    lit,
    min_by,
    sort_array,
    struct,
)

from clicksieve.operators.expiry import build_listed_spans
from clicksieve.operators.frames import with_rolling_aggregate
from clicksieve.operators.intervals import mark_covered
from clicksieve.operators.joins import lookup
from clicksieve.settings import RateLimit
from clicksieve.storage.folders import materialize


def count_requests_per_second(requests: DataFrame) -> DataFrame:
    return requests.groupBy("ip", "event_s").agg(count("*").alias("requests"))


def trips(per_second: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Return each second ``detected_s`` in which an IP exceeds the limit, with its ``burst`` size."""
    panes = per_second.withColumnRenamed("event_s", "pane")
    bursts = with_rolling_aggregate(panes, "ip", limit.span_s, "requests", "burst")
    return bursts.filter(col("burst") > limit.max_requests).select(
        "ip", col("pane").alias("detected_s"), "burst"
    )


def get_block_intervals(
    breaches: DataFrame, limit: RateLimit = RateLimit()
) -> DataFrame:
    """Return the possibly overlapping intervals during which these breaches block their IPs."""
    return build_listed_spans(breaches, limit.block_s).select("ip", "from_s", "to_s")


def get_breaches_with_known_time(
    requests: DataFrame, limit: RateLimit = RateLimit()
) -> DataFrame:
    """Return breaches ``(ip, detected_s)`` with ``known_s``, the time each became detectable.

    Requests must also have ``known_s``. Only the earliest ``max_requests + 1`` are kept per IP and
    second, which is enough to establish a breach.
    """
    breach_size = limit.max_requests + 1

    def take_earliest(arrays: Column | str) -> Column:
        return F.slice(sort_array(flatten(arrays)), 1, breach_size)

    known_times = array_repeat("known_s", least("count", lit(breach_size)).cast("int"))
    per_second = (
        requests.groupBy("ip", col("event_s").alias("pane"), "known_s")
        .count()
        .groupBy("ip", "pane")
        .agg(take_earliest(collect_list(known_times)).alias("own"))
    )
    bursts = with_rolling_aggregate(
        per_second, "ip", limit.span_s, "own", "burst", collect_list
    )
    limit_exceeded_s = get(take_earliest("burst"), breach_size - 1)
    return bursts.filter(limit_exceeded_s.isNotNull()).select(
        "ip",
        col("pane").alias("detected_s"),
        greatest(limit_exceeded_s, col("own")[0]).alias("known_s"),
    )


def with_block_known_time(
    requests: DataFrame, breaches: DataFrame, limit: RateLimit = RateLimit()
) -> DataFrame:
    """Add ``block_known_s``: the earliest ``known_s`` of a breach blocking the request, or null."""
    candidate_requests = lookup(
        requests, breaches.select("ip").distinct(), ["ip"], "left_semi"
    )
    per_second = (
        breaches.withColumnRenamed("detected_s", "pane")
        .unionByName(
            candidate_requests.selectExpr("ip", "event_s AS pane"),
            allowMissingColumns=True,
        )
        .groupBy("ip", "pane")
        .agg(F.min("known_s").alias("known_s"))
    )
    blocks = with_rolling_aggregate(
        per_second, "ip", limit.block_s, "known_s", "block_known_s", F.min
    )
    block_times = blocks.selectExpr("ip", "pane AS event_s", "block_known_s")
    return lookup(requests, block_times, ["ip", "event_s"], "left")


def summarize_bursts(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Summarize the breach count, breach times and peak burst of each IP that exceeds the limit."""
    detected_s = col("detected_s")
    return (
        trips(count_requests_per_second(requests), limit)
        .groupBy("ip")
        .agg(
            count("*").alias("trip_seconds"),
            F.min(detected_s).alias("first_trip_s"),
            F.max(detected_s).alias("last_trip_s"),
            F.max("burst").alias("peak_requests"),
            min_by(detected_s, struct(-col("burst"), detected_s)).alias("peak_s"),
        )
    )


def with_block_flag(requests: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Add ``is_bot``: whether the request's IP is blocked at its event time."""
    intervals = get_block_intervals(
        trips(count_requests_per_second(requests), limit), limit
    )
    return mark_covered(
        requests, "event_s", materialize(intervals, "blocked-spans"), limit.block_s
    )
