"""Decode and validate the raw feeds. Supports both batch and streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from clicksieve.functions.rules import is_click
from clicksieve.functions.strict_json import decode_object
from clicksieve.functions.times import parse_epoch_seconds
from clicksieve.operators.cleaning import with_counters, drop_nulls

# The fields of the two wire formats, in the order producers write them.
MESSAGE_FIELDS = {
    "unix_time": "bigint",
    "category_id": "bigint",
    "ip": "string",
    "typeID": "string",
}
PARTNER_FIELDS = {
    "type": "string",
    "ip": "string",
    "event_time": "string",
    "url": "string",
}


def validate_messages(records: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into columns, recording any validation error in ``fault``."""
    decoded = decode_object(records, "msg_value", MESSAGE_FIELDS)
    return decoded.withColumnRenamed("typeID", "type_id")


def get_valid_messages(records: DataFrame) -> DataFrame:
    """Return the valid messages as events with ``clicks`` and ``views``."""
    valid = validate_messages(records).filter(col("fault").isNull())
    return with_counters(valid.drop("msg_value", "fault"), "type_id")


def get_invalid_messages(records: DataFrame) -> DataFrame:
    """Return the original records that fail validation, with a rejection ``reason``."""
    invalid = validate_messages(records).filter(col("fault").isNotNull())
    return invalid.select(*records.columns, col("fault").alias("reason"))


def validate_partner_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``event_type``, ``ip``, ``event_s``, ``url`` and any ``fault``."""
    decoded = decode_object(lines, "line_text", PARTNER_FIELDS)
    event_s = parse_epoch_seconds(col("event_time"))
    return decoded.select(
        *lines.columns,
        col("type").alias("event_type"),
        "ip",
        event_s.alias("event_s"),
        "url",
        coalesce("fault", when(event_s.isNull(), "bad_time")).alias("fault"),
    )


def get_valid_partner_lines(lines: DataFrame) -> DataFrame:
    """Return the valid partner lines as decoded requests."""
    return (
        validate_partner_lines(lines)
        .filter(col("fault").isNull())
        .drop("line_text", "fault")
    )


def unify_feeds(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the valid events of both feeds into one schema, filling missing columns with null."""
    topic_events = get_valid_messages(records).select(
        lit("topic").alias("feed"),
        "ip",
        col("unix_time").alias("event_s"),
        is_click(col("type_id")).alias("is_click"),
        "category_id",
    )
    partner_events = get_valid_partner_lines(lines).select(
        lit("partner").alias("feed"),
        "ip",
        "event_s",
        is_click(col("event_type")).alias("is_click"),
        "url",
    )
    return topic_events.unionByName(partner_events, allowMissingColumns=True)


def parse_site_events(site_log: DataFrame) -> DataFrame:
    """Parse a site log into events by ``user_id``, with the integer ``props.k`` as the category."""
    complete = drop_nulls(site_log, "ts", "user_id", "event_type")
    decoded = decode_object(complete, "props", {"k": "bigint"})
    return with_counters(decoded.filter(col("fault").isNull()), "event_type").select(
        "user_id",
        unix_seconds("ts").alias("unix_time"),
        col("k").alias("category_id"),
        "clicks",
        "views",
    )
