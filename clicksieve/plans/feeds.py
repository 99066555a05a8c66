"""Raw feed decoding and feed health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from clicksieve import jobs
from clicksieve.operators import decoding, feed_health
from clicksieve.plans.inputs import load_events
from clicksieve.operators.joins import lookup
from clicksieve.sources.tables import read_table
from clicksieve.storage.folders import materialize, new_output_path

CANDIDATE_DELAYS_S = (0, 60, 300, 600, 1800, 3600)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid topic messages into typed events, keeping their partition and offset."""
    records = read_table(spark, data_dir, "topic_records")
    return decoding.get_valid_messages(
        records.select("partition_no", "offset_no", "msg_value")
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write topic records that fail to decode to a quarantine table, with the rejection reason."""
    rejected = decoding.get_invalid_messages(
        read_table(spark, data_dir, "topic_records")
    )
    columns = ["partition_no", "offset_no", "reason", "msg_value"]
    return jobs.publish(rejected.select(*columns), new_output_path(spark, "quarantine"))


def load_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load partner files into a table of typed requests and quarantine invalid lines."""
    loader = jobs.PartnerLoader(spark, new_output_path(spark, "partner-requests"))
    loader.load(read_table(spark, data_dir, "partner_lines"))
    return loader.requests()


def unified_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events from the topic and the partner files to a single table."""
    unified = decoding.unify_feeds(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "partner_lines"),
    )
    return jobs.publish(unified, new_output_path(spark, "event-log"))


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ad events as small files, run compaction twice, and count the files per hour."""
    archive = jobs.EventArchive(spark, new_output_path(spark, "event-archive"))
    archive.add(read_table(spark, data_dir, "ad_events"), delivery_no=0)
    archive.compact()
    archive.compact()
    file_counts = archive.files().groupBy("hour_s").agg(count("*").alias("hour_files"))
    materialized_counts = materialize(file_counts, "hour-files")
    return lookup(
        archive.events.scan().drop("file", "place"), materialized_counts, ["hour_s"]
    )


def partner_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid, duplicate, late and early lines in each partner file."""
    return feed_health.compute_file_quality(
        read_table(spark, data_dir, "partner_lines")
    )


def resent_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner files that exactly duplicate an earlier file under a different name."""
    return feed_health.resent_files(read_table(spark, data_dir, "partner_lines"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous offset ranges per topic partition; gaps indicate lost records."""
    return feed_health.find_offset_ranges(read_table(spark, data_dir, "topic_records"))


def load_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-minute input volume, including invalid rows, with the required capacity."""
    return feed_health.compute_load_per_minute(read_table(spark, data_dir, "ad_events"))


def sender_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose event timestamps are unset, in milliseconds or in the future."""
    return feed_health.find_clock_faults(load_events(spark, data_dir))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late events a streaming job would drop for each candidate watermark delay."""
    return feed_health.estimate_watermark_drops(
        load_events(spark, data_dir), CANDIDATE_DELAYS_S
    )
