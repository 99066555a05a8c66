"""Streaming jobs for exactly-once event ingestion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    row_number,
    unix_seconds,
    xxhash64,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.jobs import ARCHIVED_EVENT_SCHEMA
from clicksieve.operators.joins import lookup
from clicksieve.storage.hourly import HourlyTable, get_hour_ranges
from clicksieve.storage.tables import BatchLog, SnapshotTable
from clicksieve.streaming.job import LiveJob, cached


class LineCollector(LiveJob):
    """Appends each raw line of the tailed files to ``lines`` exactly once, as soon as it is complete.

    Reads from :func:`clicksieve.sources.growing_files.tail_lines`. The checkpoint stores each
    file's read offset, so a restart resumes from there.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str | None = None):
        super().__init__(spark, output, checkpoint)
        schema = "file_name string, byte_offset bigint, landed_at timestamp, line_text string"
        self.lines = BatchLog(spark, f"{output}/lines", schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return source

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.append(batch_df, batch_id)


class TopicAppender(LiveJob):
    """Appends raw partner lines to ``log``, a table laid out like a message topic.

    Reads ``file_name``, ``line_no`` and ``line_text``. Offsets are contiguous from 0 in each log
    partition, and ``ends`` stores each partition's next offset. Lines are numbered within many
    hash buckets (``lane``) per partition, so the low partition count doesn't limit parallelism.
    """

    LANES_PER_PARTITION = 4096

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        partitions: int = 3,
    ):
        super().__init__(spark, output, checkpoint)
        self.partitions = partitions
        self.log = BatchLog(
            spark,
            f"{output}/log",
            "file_name string, line_no bigint, partition_no bigint, offset_no bigint,"
            " msg_key string, msg_value string",
            partition_by=["partition_no"],
        )
        self.ends = SnapshotTable(
            spark, f"{output}/ends", "partition_no bigint, lines bigint"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        num_buckets = self.partitions * self.LANES_PER_PARTITION
        bucket = pmod(xxhash64("file_name", "line_no"), lit(num_buckets))
        return source.select(
            "file_name",
            "line_no",
            (bucket % self.partitions).alias("partition_no"),
            bucket.alias("lane"),
            lit(None).cast("string").alias("msg_key"),
            col("line_text").alias("msg_value"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        end_offsets = self.ends.read(before=batch_id).withColumn("lane", lit(-1))
        counts = batch_df.groupBy("partition_no", "lane").agg(count("*").alias("lines"))
        partition_window = Window.partitionBy("partition_no").orderBy("lane")
        bucket_window = Window.partitionBy("lane").orderBy("file_name", "line_no")
        first_offset = F.sum("lines").over(partition_window) - col("lines")
        offset = col("first_offset") + row_number().over(bucket_window) - 1
        with cached(
            counts.unionByName(end_offsets).withColumn("first_offset", first_offset)
        ) as buckets:
            # Safe to broadcast: one row per bucket, regardless of batch size.
            joined = batch_df.join(broadcast(buckets), ["partition_no", "lane"])
            self.log.append(joined.withColumn("offset_no", offset), batch_id)
            self.ends.replace(
                buckets.groupBy("partition_no").agg(*sum_columns("lines")), batch_id
            )

    def messages(self) -> DataFrame:
        """Stream the log's ``appended_at`` and ``msg_value`` as input for a detector."""
        reader = self.spark.readStream.schema("msg_value string")
        stream = reader.parquet(self.log.folder.path, recursiveFileLookup=True)
        return stream.selectExpr(
            "_metadata.file_modification_time AS appended_at", "msg_value"
        )


class EventDeduplicator(LiveJob):
    """Appends each ad event to ``events`` exactly once, despite duplicate or late delivery.

    Deduplicates against the table itself, so no streaming state grows with the input. Duplicates
    share a ``received_at``, so each batch is only checked against stored events in its time ranges.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str | None = None):
        super().__init__(spark, output, checkpoint)
        self.events = HourlyTable(
            spark, f"{output}/events", ARCHIVED_EVENT_SCHEMA, "received_s"
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return source.withColumn("received_s", unix_seconds("received_at")).drop(
            "received_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.events.hours():
            existing = self.events.read_spans(
                get_hour_ranges(batch_df, "received_s"), before=batch_id
            )
            batch_df = lookup(
                batch_df, existing.select("event_id"), ["event_id"], "left_anti"
            )
        self.events.append(batch_df.distinct(), batch_id)
