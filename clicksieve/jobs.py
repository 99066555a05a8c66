"""Batch jobs that maintain tables. Each is safe to rerun, including after a crash."""

from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)

from clicksieve.functions.times import floor_div
from clicksieve.operators.corrections import (
    WINDOW_TABLE_SCHEMA,
    merge_late_events,
    build_window_table,
)
from clicksieve.operators.decoding import validate_partner_lines, get_valid_messages
from clicksieve.operators.expiry import (
    BOT_TABLE_SCHEMA,
    merge_fixed_ttl,
    merge_sliding_ttl,
)
from clicksieve.operators.joins import lookup
from clicksieve.operators.verdicts import flagged_windows
from clicksieve.settings import HOUR_S, TTL_S, Thresholds, Windowing
from clicksieve.sources.files import lines_to_messages, read_lines
from clicksieve.storage.folders import materialize, working_space
from clicksieve.storage.hourly import HourlyTable
from clicksieve.storage.tables import BatchLog, KeyedTable, SnapshotTable

ARCHIVED_EVENT_SCHEMA = (
    "event_id bigint, unix_time bigint, category_id bigint, ip string, type_id string,"
    " received_s bigint"
)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = SnapshotTable(
        df.sparkSession, path, df.schema.simpleString(), kept_versions=1
    )
    table.replace(df)
    return table.read()


def backfill_detections(
    spark: SparkSession,
    archive: str,
    path: str,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Rebuild the detections table at ``path`` from a directory of JSON Lines files."""
    events = get_valid_messages(lines_to_messages(read_lines(spark, archive)))
    detections = flagged_windows(events, windowing, thresholds).select(
        "ip",
        "start_s",
        (col("start_s") + windowing.size).alias("end_s"),
        "clicks",
        "views",
        "n_categories",
    )
    return publish(detections, path)


class PartnerLoader:
    """Loads partner lines as typed requests and quarantines invalid lines with an error code.

    Valid and invalid rows go to separate partitions in a single write, so a crash can't commit
    one without the other. Lines are keyed by file name and line number and are never loaded twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lines = BatchLog(
            spark,
            path,
            "file_name string, line_no bigint, event_type string, ip string, event_s bigint,"
            " url string, lag_s bigint, fault string, line_text string, kind string",
            partition_by=["kind"],
        )

    def load(self, lines: DataFrame) -> None:
        new_lines = lines.join(self.lines.read(), ["file_name", "line_no"], "left_anti")
        is_valid = col("fault").isNull()
        derived_columns = {
            "lag_s": unix_seconds("landed_at") - col("event_s"),
            "line_text": when(~is_valid, col("line_text")),
            "kind": when(is_valid, "requests").otherwise("quarantine"),
        }
        self.lines.append(
            validate_partner_lines(new_lines).withColumns(derived_columns)
        )

    def requests(self) -> DataFrame:
        valid_df = self.lines.read().filter(col("kind") == "requests")
        return valid_df.drop("fault", "line_text", "kind")

    def quarantine(self) -> DataFrame:
        invalid_df = self.lines.read().filter(col("kind") == "quarantine")
        return invalid_df.select("file_name", "line_no", "fault", "line_text")


class EventArchive:
    """Archive of all raw ad events, valid or not, partitioned by arrival hour."""

    DROP_S = 300
    ROWS_PER_FILE = 500_000

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.events = HourlyTable(
            spark, path, ARCHIVED_EVENT_SCHEMA, "received_s", wraps=False
        )

    def add(self, ad_events: DataFrame, delivery_no: int) -> None:
        """Append a batch idempotently, with separate files per five-minute ``received_at`` bucket.

        A task writes one file per hour, so it only receives buckets with the same slot (offset
        within the hour). The buckets of each slot are concatenated and split into partitions of
        at most about ``ROWS_PER_FILE`` rows.
        """
        slots_per_hour = HOUR_S // self.DROP_S
        df = ad_events.withColumn("received_s", unix_seconds("received_at"))
        df = df.withColumn("drop_no", floor_div(col("received_s"), self.DROP_S))
        slot = pmod("drop_no", lit(slots_per_hour))
        bucket_size = col("drop_rows")
        end_offset = F.sum(bucket_size).over(
            Window.partitionBy(slot).orderBy("drop_no")
        )
        bucket_counts = df.groupBy("drop_no").agg(count("*").alias("drop_rows"))
        with working_space(self.spark):
            bucket_stats = materialize(
                bucket_counts.withColumn("drop_end", end_offset), "drop-sizes"
            )
            max_slot_rows = bucket_stats.agg(F.max("drop_end")).first()[0] or 1
            parallelism = self.spark.sparkContext.defaultParallelism
            partitions_per_slot = max(
                parallelism // slots_per_hour, ceil(max_slot_rows / self.ROWS_PER_FILE)
            )
            row_offset = col("drop_end") - 1 - pmod(xxhash64("event_id"), bucket_size)
            partition_id = slot * partitions_per_slot + floor_div(
                row_offset, ceil(max_slot_rows / partitions_per_slot)
            )
            assigned_df = lookup(df, bucket_stats, ["drop_no"]).withColumn(
                "task", partition_id.cast("int")
            )
            partitioned_df = assigned_df.repartitionById(
                slots_per_hour * partitions_per_slot, "task"
            )
            self.events.append(partitioned_df, delivery_no, as_dealt=True)

    def files(self) -> DataFrame:
        """Return each stored ``file`` with its ``hour_s`` and row ``count``."""
        return self.events.scan().groupBy("hour_s", "file").count()

    def compact(self, target_rows: int = ROWS_PER_FILE) -> list[int]:
        """Rewrite hourly partitions with too many or oversized files, and return those hours.

        An hour is skipped if no file exceeds twice ``target_rows`` and it has no more files than
        that target requires. An interrupted compaction is safe to rerun.
        """
        self.events.tidy(self.events.hours())
        hour_window = Window.partitionBy("hour_s")
        row_count = col("count")
        target_files = F.ceil(F.sum("count").over(hour_window) / target_rows)
        has_too_many_files = count("*").over(hour_window) > target_files
        file_stats = self.files().withColumns(
            {
                "rows_before": F.sum(row_count).over(hour_window.orderBy("file"))
                - row_count,
                "needed": target_files,
                "is_due": has_too_many_files
                | (F.max(row_count).over(hour_window) > 2 * target_rows),
            }
        )
        with working_space(self.spark):
            files_to_compact = materialize(file_stats.filter("is_due"), "due-files")
            target_files_by_hour = dict(
                sorted(files_to_compact.select("hour_s", "needed").distinct().collect())
            )
            if not target_files_by_hour:
                return []
            # Use one task per output file so that task size doesn't grow with the table.
            hours = list(target_files_by_hour)
            partition_offsets = [0, *accumulate(target_files_by_hour.values())]
            first_partition = get(
                lit(partition_offsets), array_position(lit(hours), col("hour_s")) - 1
            )
            file_offsets = files_to_compact.select(
                "file", "rows_before", first_partition.alias("first_task")
            )
            file_index = floor_div(col("rows_before") + col("place"), target_rows)
            partition_id = (col("first_task") + file_index).cast("int")
            assigned_df = lookup(
                self.events.scan(hours), file_offsets, ["file"]
            ).withColumn("task", partition_id)
            self.events.rewrite(
                assigned_df.repartitionById(partition_offsets[-1], "task"),
                hours,
                target_rows,
            )
        return hours


class SlidingTtlBotTable:
    """Persistent bot table in which every detection renews the TTL of its IP address."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{BOT_TABLE_SCHEMA}, outcome string"
        self.table = SnapshotTable(spark, path, schema, kept_versions=1)

    def start_from(self, initial_df: DataFrame) -> None:
        self.table.replace(initial_df.withColumn("outcome", lit("kept")))

    def merge(self, detections: DataFrame) -> DataFrame:
        """Merge the detections and return the table with this merge's outcome for each row."""
        self.table.replace(merge_sliding_ttl(self.table.read(), detections))
        return self.table.read()


class FixedTtlBotTable:
    """Persistent bot table in which an unexpired row is never overwritten."""

    def __init__(self, spark: SparkSession, path: str, ttl_s: int = TTL_S):
        schema = f"{BOT_TABLE_SCHEMA}, accepted bigint, refused bigint"
        self.table = SnapshotTable(spark, path, schema, kept_versions=1)
        self.ttl_s = ttl_s

    def start_from(self, initial_df: DataFrame) -> None:
        self.table.replace(
            initial_df.withColumns({"accepted": lit(0), "refused": lit(0)})
        )

    def merge(self, detections: DataFrame) -> DataFrame:
        """Merge the detections and return the table with this merge's outcome for each row."""
        self.table.replace(merge_fixed_ttl(self.table.read(), detections, self.ttl_s))
        return self.table.read()


class WindowStore:
    """Persistent window aggregates, updated with late events without rereading earlier events."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windowing: Windowing = Windowing(),
        thresholds: Thresholds = Thresholds(),
    ):
        self.table = KeyedTable(spark, path, WINDOW_TABLE_SCHEMA, ["ip", "start_s"])
        self.windowing = windowing
        self.thresholds = thresholds

    def start_from(self, events: DataFrame) -> None:
        self.table.upsert(
            build_window_table(events, self.windowing, self.thresholds), batch_id=0
        )

    def correct(self, late_events: DataFrame, delivery_no: int) -> DataFrame:
        """Merge a batch of late events idempotently and return the changed windows.

        Batches are numbered by ``delivery_no``, starting at 1, and merged in that order.
        """
        existing_windows = self.table.read(before=delivery_no)
        updated_windows = merge_late_events(
            existing_windows, late_events, self.windowing, self.thresholds
        )
        self.table.upsert(updated_windows, delivery_no)
        return self.table.changes.read_batches([delivery_no])
