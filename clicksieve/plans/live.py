"""Streaming jobs, run over the archive tables until all available data is processed.

Order-independent jobs stream directly from their table. For jobs that depend on arrival order or
keep a time-based history, the table is replayed in batches, and the job stops and restarts from
its checkpoint between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_add, zeroifnull

from clicksieve.models.classifier import train_window_model
from clicksieve.plans.inputs import load_events
from clicksieve.sources.kafka import stream_topic_archive
from clicksieve.sources.replay import deliveries
from clicksieve.sources.tables import stream_table, read_table
from clicksieve.storage.folders import materialize, new_output_path
from clicksieve.storage.tables import BatchLog
from clicksieve.streaming.activity import (
    RecentActivity,
    TopTalkers,
    TrailingState,
    Sessionizer,
)
from clicksieve.streaming.alerts import EarlyAlerts
from clicksieve.streaming.blocking import BlockedTraffic, EventStore, FirewallFeed
from clicksieve.streaming.closed_windows import ClosedWindows
from clicksieve.streaming.detectors import (
    ArrivalTimeDetector,
    EventTimeDetector,
    HeartbeatDetector,
    compare_detectors,
    make_detectors,
)
from clicksieve.streaming.ingestion import EventDeduplicator, TopicAppender
from clicksieve.streaming.job import LiveJob
from clicksieve.streaming.matching import ClickViewMatcher
from clicksieve.streaming.scoring import ModelScorer
from clicksieve.streaming.serving import FEED_SCHEMA, TaggedEventFeed

_TOTALS_COLUMNS = ("clicks", "views", "n_categories")


def live_bot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event-time detector and return each flagged IP's window count and blocklist expiry."""
    detector = EventTimeDetector(
        spark, new_output_path(spark, "detector"), clock="event"
    )
    detector.catch_up(stream_topic_archive(spark, data_dir))
    end_s = col("start") + detector.windowing.size
    return (
        detector.flagged_windows()
        .groupBy("ip")
        .agg(
            count("*").alias("flagged_windows"),
            F.min(end_s).alias("first_end_s"),
            try_add(F.max(end_s), lit(detector.ttl_s)).alias("expires_s"),
        )
    )


def live_bot_detection_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-time detector's flagged windows, reading ``unix_time`` as milliseconds."""
    detector = EventTimeDetector(
        spark, new_output_path(spark, "detector"), time_unit="ms"
    )
    detector.catch_up(stream_topic_archive(spark, data_dir))
    return detector.flagged_windows().select(
        "ip", col("start").alias("start_ms"), *_TOTALS_COLUMNS
    )


def live_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active blocklist as of the detector's latest trigger, using wall-clock time.

    ``python -m clicksieve detect`` runs the same job continuously.
    """
    detector = EventTimeDetector(
        spark, new_output_path(spark, "detector"), clock="wall"
    )
    detector.catch_up(stream_topic_archive(spark, data_dir))
    return detector.living_bots()


def live_arrival_bot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arrival-time detector and return each bot table insert with its window totals."""
    detector = ArrivalTimeDetector(spark, new_output_path(spark, "arrival-detector"))
    detector.catch_up(stream_topic_archive(spark, data_dir))
    expires_s = (col("inserted_s") + detector.ttl_s).alias("expires_s")
    return detector.inserts.read().select(
        "ip", "inserted_s", expires_s, *_TOTALS_COLUMNS
    )


def live_detector_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival-time detector's per-minute metrics, including idle minutes."""
    detector = HeartbeatDetector(spark, new_output_path(spark, "arrival-detector"))
    detector.catch_up(stream_topic_archive(spark, data_dir))
    return detector.ticks.read()


def run_both_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors concurrently and report which of them detected each flagged IP."""
    output_dir = new_output_path(spark, "detectors")
    detectors = make_detectors(
        spark, f"{output_dir}/tables", f"{output_dir}/checkpoints", "both"
    )
    source = stream_topic_archive(spark, data_dir)
    for query in [
        detector.start(source, trigger_s=None) for detector in detectors.values()
    ]:
        query.awaitTermination()
    return compare_detectors(**detectors)


def detection_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the detector halfway through the topic's time range and resume with a new instance.

    Returns the flagged windows, each with the number of events counted before the restart.
    """
    output_dir = new_output_path(spark, "detector")
    records = read_table(spark, data_dir, "topic_records")
    for source, is_last in deliveries(records, "appended_at", count=2):
        detector = EventTimeDetector(spark, output_dir, clock="event")
        detector.catch_up(source)
        if not is_last:
            event_counts = detector.windows.read().selectExpr(
                "ip", "start", "clicks + views AS events"
            )
            counts_before_restart = materialize(event_counts, "windows-at-stop")
    return (
        detector.flagged_windows()
        .join(counts_before_restart, ["ip", "start"], "left")
        .select(
            "ip",
            col("start").alias("start_s"),
            *_TOTALS_COLUMNS,
            zeroifnull("events").alias("events_before_stop"),
        )
    )


def live_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows closed by a five-minute watermark, each with its final verdict."""
    job = ClosedWindows(spark, new_output_path(spark, "closed-windows"))
    _replay(
        job, read_table(spark, data_dir, "ad_events").drop("event_id"), "received_at"
    )
    return job.windows.read()


def live_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows that raised alerts while open, and whether later events cleared the flag."""
    job = EarlyAlerts(spark, new_output_path(spark, "alerts"))
    _replay(
        job, read_table(spark, data_dir, "ad_events").drop("event_id"), "received_at"
    )
    return job.alerted_windows()


def live_trailing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's latest verdict, based on the ten minutes up to its last on-time event."""
    job = TrailingState(spark, new_output_path(spark, "trailing"))
    _replay(
        job, read_table(spark, data_dir, "ad_events").drop("event_id"), "received_at"
    )
    return job.verdicts.read()


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each IP's open and closed sessions, using a ten-minute inactivity gap."""
    job = Sessionizer(spark, new_output_path(spark, "visits"))
    _replay(
        job, read_table(spark, data_dir, "ad_events").drop("event_id"), "received_at"
    )
    return job.visits()


def live_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's click rate and page transitions in the ten minutes up to its last request."""
    job = RecentActivity(spark, new_output_path(spark, "activity"))
    _replay(job, read_table(spark, data_dir, "banner_requests"), "received_at")
    return job.activity.read()


def live_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs by event count in each arrival-time sliding window."""
    job = TopTalkers(spark, new_output_path(spark, "top-talkers"))
    job.catch_up(stream_table(spark, data_dir, "ad_events"))
    return job.board.read()


def live_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay partner lines as text files and store each request with its rate limit flag."""
    job = EventStore(spark, new_output_path(spark, "event-store"))
    _replay(
        job,
        read_table(spark, data_dir, "partner_lines"),
        "landed_at",
        as_text="line_text",
    )
    return job.read()


def live_tagged_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagged requests sent to an external sink, including updates when a flag changes."""
    output_dir = new_output_path(spark, "tagged-feed")
    feed = BatchLog(spark, f"{output_dir}/sent", FEED_SCHEMA)
    job = TaggedEventFeed(spark, output_dir, writer=feed.append)
    _replay(job, read_table(spark, data_dir, "partner_lines"), "landed_at")
    return feed.read()


def live_block_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firewall feed of block and release events for IPs that exceed the rate limit."""
    job = FirewallFeed(spark, new_output_path(spark, "firewall"))
    _replay(job, read_table(spark, data_dir, "banner_requests"), "received_at")
    return job.feed.read()


def live_blocked_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events sent while their IP was blocklisted, each with the latest matching report."""
    job = BlockedTraffic(spark, new_output_path(spark, "blocked-traffic"))
    reports = stream_table(spark, data_dir, "bot_reports")
    for events, _ in deliveries(
        read_table(spark, data_dir, "ad_events"), "received_at"
    ):
        job.catch_up(job.combine(events, reports))
    return job.blocked.read()


def live_click_view_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each click to the latest view of the same page in the preceding ten minutes, if any."""
    job = ClickViewMatcher(spark, new_output_path(spark, "click-views"))
    _replay(job, read_table(spark, data_dir, "banner_requests"), "received_at")
    return job.matches()


def live_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered ad events and return the resulting table."""
    job = EventDeduplicator(spark, new_output_path(spark, "distinct-events"))
    _replay(job, read_table(spark, data_dir, "ad_events"), "received_at")
    return job.events.read()


def file_drop_to_topic(
    spark: SparkSession, data_dir: str, partitions: int = 3
) -> DataFrame:
    """Append partner lines to a partitioned log as they arrive, restarting between batches."""
    job = TopicAppender(spark, new_output_path(spark, "topic"), partitions=partitions)
    _replay(job, read_table(spark, data_dir, "partner_lines"), "landed_at")
    return job.log.read()


def live_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on ten-minute tumbling windows, then use it to score the stream."""
    output_dir = new_output_path(spark, "model-scoring")
    labels = read_table(spark, data_dir, "ip_labels")
    train_window_model(load_events(spark, data_dir), labels).save(
        spark, f"{output_dir}/model"
    )
    job = ModelScorer(spark, output_dir, f"{output_dir}/model")
    job.catch_up(stream_table(spark, data_dir, "ad_events"))
    return job.scores.read()


def _replay(
    job: LiveJob, rows: DataFrame, arrival: str, as_text: str | None = None
) -> None:
    for source, is_last in deliveries(rows, arrival, as_text=as_text):
        if is_last:
            job.finish(source)
        else:
            job.catch_up(source)
