"""Filter invalid rows out of the typed feeds. Supports both batch and streaming input.

Strings are never trimmed or case-folded, and redelivered rows are not deduplicated.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clicksieve.functions.rules import is_click
from clicksieve.functions.times import parse_epoch_seconds, is_early, is_late
from clicksieve.settings import MAX_DELAY_S


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows like ``dropna``, using predicates that can be pushed down to the Parquet scan."""
    return df.filter(reduce(and_, (col(column).isNotNull() for column in columns)))


def with_counters(df: DataFrame, event_type_col: str) -> DataFrame:
    """Add ``clicks`` and ``views`` as complementary 0/1 indicator columns."""
    clicks = is_click(col(event_type_col)).cast("long")
    return df.withColumns({"clicks": clicks, "views": 1 - clicks})


def valid_events(ad_events: DataFrame) -> DataFrame:
    """Drop ad events missing any of the four message fields and add the counter columns."""
    complete = drop_nulls(ad_events, "unix_time", "category_id", "ip", "type_id")
    return with_counters(complete, "type_id")


def clean_requests(banner_requests: DataFrame) -> DataFrame:
    """Parse ``event_time`` into ``event_s``, dropping incomplete or unparseable banner requests."""
    complete = drop_nulls(banner_requests, "event_type", "ip", "event_time", "url")
    parsed = complete.withColumn("event_s", parse_epoch_seconds(col("event_time")))
    return with_counters(drop_nulls(parsed, "event_s").drop("event_time"), "event_type")


def clean_reports(bot_reports: DataFrame) -> DataFrame:
    """Return the reports with non-null ``ip`` and ``detected_s``."""
    return drop_nulls(bot_reports, "ip", "detected_s").select("ip", "detected_s")


def filter_clicks(df: DataFrame) -> DataFrame:
    return df.filter(col("clicks") > 0)


def filter_on_time(
    df: DataFrame,
    time_col: str,
    max_delay_s: int = MAX_DELAY_S,
    arrival: str = "received_at",
) -> DataFrame:
    """Keep rows whose ``arrival`` is neither before ``time_col`` nor ``max_delay_s`` after it.

    In arrival order, no remaining row is ``max_delay_s`` older than a preceding one. Streaming
    jobs rely on this bound to evict state, and it protects them from future-dated events.
    """
    event_time = col(time_col)
    arrival_time = col(arrival)
    return df.filter(
        ~is_early(event_time, arrival_time)
        & ~is_late(event_time, arrival_time, max_delay_s)
    )
