"""Aggregation and bot detection over archived traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve import jobs
from clicksieve.functions.columns import sort_and_join
from clicksieve.functions.rules import is_bot
from clicksieve.functions.times import is_late
from clicksieve.operators import paths, rates, verdicts, windows
from clicksieve.operators.decoding import parse_site_events
from clicksieve.plans.inputs import load_events, load_requests
from clicksieve.settings import (
    DAY_S,
    HOUR_S,
    MAX_DELAY_S,
    RateLimit,
    Thresholds,
    Windowing,
)
from clicksieve.sources.files import archive_messages
from clicksieve.sources.tables import read_table
from clicksieve.storage.folders import new_output_path, get_shared_folder


def per_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, views and distinct categories per IP and second."""
    counts = windows.compute_partial_counts(
        load_events(spark, data_dir), "ip", "unix_time"
    )
    return counts.withColumn("categories", sort_and_join(col("categories")))


def window_counts(
    spark: SparkSession, data_dir: str, windowing: Windowing = Windowing()
) -> DataFrame:
    """Aggregate clicks, views and distinct categories per IP and sliding window."""
    runs = windows.compute_window_set_runs(load_events(spark, data_dir), windowing)
    runs_with_counts = windows.with_category_count(runs)
    formatted_runs = runs_with_counts.withColumn(
        "categories", sort_and_join(col("categories"))
    )
    return windows.explode_runs_to_windows(formatted_runs, windowing).select(
        "ip",
        "start_s",
        (col("start_s") + windowing.size).alias("end_s"),
        "clicks",
        "views",
        "categories",
        "n_categories",
    )


def rule_hits(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Every flagged window with its totals and the rules that fired."""
    flagged = verdicts.flagged_windows(
        load_events(spark, data_dir), thresholds=thresholds
    )
    return verdicts.with_rule_hits(flagged, thresholds)


def bot_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged IPs with their first and last detection times."""
    return verdicts.get_flagged_ips(load_events(spark, data_dir))


def bot_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten bots per window and the window's total bot count, for console output."""
    return verdicts.preview_flagged_windows(
        verdicts.get_flagged_runs(load_events(spark, data_dir))
    )


def clean_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs that were never flagged, with their peak window counts."""
    return (
        verdicts.compute_ip_verdicts(load_events(spark, data_dir))
        .filter(~col("is_bot"))
        .drop("is_bot")
    )


def trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing ten-minute totals and a bot flag for each IP and active second."""
    return windows.compute_trailing_totals(load_events(spark, data_dir)).withColumn(
        "is_bot", is_bot()
    )


def ip_totals_from_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partial counts per IP and second, then apply the rules to each IP's merged totals."""
    partials = windows.compute_partial_counts(
        load_events(spark, data_dir), "ip", "unix_time"
    )
    merged = windows.merge_counts(
        jobs.publish(partials, new_output_path(spark, "partials")), "ip"
    )
    return windows.with_category_count(merged).select(
        "ip",
        "clicks",
        "views",
        sort_and_join(col("categories")).alias("categories"),
        "n_categories",
        col("partials").alias("active_seconds"),
        is_bot().alias("is_bot"),
    )


def tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events, marking those that fall within a flagged window for their IP."""
    events = load_events(spark, data_dir)
    tagged = verdicts.with_bot_flag(events).drop("received_at", "clicks", "views")
    return jobs.publish(tagged, new_output_path(spark, "tagged-events"))


def rate_bursts(
    spark: SparkSession, data_dir: str, limit: RateLimit = RateLimit()
) -> DataFrame:
    """Return the IPs that exceed the request rate limit, with their largest burst."""
    return rates.summarize_bursts(load_requests(spark, data_dir), limit)


def window_click_rate_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate and category transition count per IP and sliding window."""
    return paths.compute_window_activity(load_events(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose category differs from that of the same IP's previous event."""
    return paths.get_category_transitions(load_events(spark, data_dir))


def site_log_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules per user to a sparse site log, using one-day windows that slide hourly."""
    events = parse_site_events(read_table(spark, data_dir, "events"))
    return verdicts.flagged_windows(events, Windowing(DAY_S, HOUR_S), key="user_id")


def batch_bot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as JSON Lines, backfill the detections table, then rerun the backfill."""
    table_path = new_output_path(spark, "detections")
    with get_shared_folder(spark).scratch() as scratch:
        archive_path = (scratch / "archive").path
        archive_messages(read_table(spark, data_dir, "topic_records"), archive_path)
        jobs.backfill_detections(spark, archive_path, table_path)
        return jobs.backfill_detections(spark, archive_path, table_path)


def late_data_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write window totals for on-time events, merge late events and return the updated windows."""
    events = load_events(spark, data_dir)
    is_late_event = is_late(col("unix_time"), col("received_at"), MAX_DELAY_S)
    store = jobs.WindowStore(spark, new_output_path(spark, "windows"))
    store.start_from(events.filter(~is_late_event))
    return store.correct(events.filter(is_late_event), delivery_no=1).select(
        "ip",
        "start_s",
        "late_events",
        "clicks",
        "views",
        "n_categories",
        "was_bot",
        "is_bot",
    )
