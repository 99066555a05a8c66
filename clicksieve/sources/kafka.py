"""Kafka event source. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicksieve.sources.tables import stream_table


def read_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic with the ``topic_records`` schema.

    Offsets are stored in the query's checkpoint, not committed to a consumer group.
    ``options`` are passed to Spark's Kafka source, e.g. ``startingOffsets``,
    ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """
    kafka_options = {"kafka.bootstrap.servers": servers, "subscribe": topic} | options
    return to_topic_records(spark.readStream.load(format="kafka", **kafka_options))


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``topic_records`` table in place, using the same conversion as a Kafka topic."""
    kafka_df = stream_table(spark, data_dir, "topic_records").select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        col("partition_no").alias("partition"),
        col("offset_no").alias("offset"),
        col("appended_at").alias("timestamp"),
    )
    return to_topic_records(kafka_df)


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast Kafka source columns to the ``topic_records`` schema."""
    return kafka_df.select(
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
