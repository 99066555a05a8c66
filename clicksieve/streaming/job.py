"""Base classes and helpers for streaming jobs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clicksieve.session import live_defaults
from clicksieve.settings import TRIGGER_S
from clicksieve.storage.folders import Folder
from clicksieve.storage.hourly import HourlyTable
from clicksieve.storage.tables import BatchLog, KeyedTable, SnapshotTable

_MIN_TIMESTAMP_SENTINEL = -(2**62)


class LiveJob(ABC):
    """A streaming query whose micro-batches update the tables under ``output``.

    A job can be stopped or lose its executors at any time. When restarted with the same output
    and checkpoint, it resumes where it left off: Spark replays the unfinished batch with the same
    ID, and table writes are idempotent per batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str, checkpoint: str | None = None):
        self.spark = spark
        self.output = output
        self.checkpoint = checkpoint or f"{output}/checkpoint"
        self.endless = False

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed input."""

    def start(
        self,
        source: DataFrame,
        trigger_s: float | None = TRIGGER_S,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Run a batch every ``trigger_s`` seconds; with ``None``, process available input and stop.

        ``state_partitions`` can't change after the first start, so size it for the largest cluster
        the job will run on. It defaults to the session's number of shuffle partitions.
        """
        self.endless = trigger_s is not None
        self._prepare_tables()
        writer = (
            self._batches(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write_adaptively)
        )
        if trigger_s is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_s} seconds")
        with live_defaults(self.spark, self.output_mode, state_partitions):
            return writer.start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all input that has arrived since the last run, and stop."""
        self.start(source, trigger_s=None).awaitTermination()

    def finish(self, source: DataFrame) -> None:
        """Process the remaining input of a source that has ended, and flush all pending results."""
        self.catch_up(source)

    def _batches(self, source: DataFrame) -> DataFrame:
        return self.transform(source)

    def _write_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        """Call ``write_batch`` with the main session's adaptive query execution (AQE) setting.

        Spark disables AQE for stateful queries because their partitioning is fixed. Everything
        downstream of the state is ordinary batch work, which needs AQE to handle skewed joins.
        """
        key = "spark.sql.adaptive.enabled"
        conf = batch_df.sparkSession.conf
        original_value = conf.get(key)
        conf.set(key, self.spark.conf.get(key))
        try:
            self.write_batch(batch_df, batch_id)
        finally:
            conf.set(key, original_value)

    def _prepare_tables(self) -> None:
        table_types = (BatchLog, HourlyTable, KeyedTable, SnapshotTable)
        tables = [
            table for table in vars(self).values() if isinstance(table, table_types)
        ]
        has_checkpoint = Folder(self.spark, f"{self.checkpoint}/offsets").exists()
        for table in tables:
            # A new checkpoint restarts batch IDs at 0, so the tables would skip the new batches.
            if not has_checkpoint and table.batches():
                raise ValueError(f"{self.output} was written with another checkpoint")
            table.create()


class TimeDrivenJob(LiveJob):
    """A streaming job with work that is triggered by elapsed time.

    It runs a batch on every trigger, even without new input. ``horizons`` records each batch's
    high-water mark: the epoch second up to which that work is complete.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str | None = None):
        super().__init__(spark, output, checkpoint)
        self.horizons = SnapshotTable(
            spark, f"{output}/horizons", "done_s bigint, until_s bigint"
        )
        self.now: Callable[[], float] = time.time
        self.input_ended = False

    def finish(self, source: DataFrame) -> None:
        self.catch_up(source)
        self.input_ended = True
        try:
            self.catch_up(source)
        finally:
            self.input_ended = False

    def advance(self, until_s: int | None, batch_id: int) -> tuple[int, int]:
        """Advance the high-water mark to ``until_s`` if later, and return its old and new values.

        A replayed batch gets the same two values again, regardless of the current time.
        """
        latest = self.horizons.read().first()
        if batch_id in self.horizons.batches():
            return latest.done_s, latest.until_s
        done_s = latest.until_s if latest else _MIN_TIMESTAMP_SENTINEL
        until_s = done_s if until_s is None else max(done_s, until_s)
        columns = lit(done_s).alias("done_s"), lit(until_s).alias("until_s")
        self.horizons.replace(
            self.spark.range(1, numPartitions=1).select(*columns), batch_id
        )
        return done_s, until_s

    def _batches(self, source: DataFrame) -> DataFrame:
        # The rate source has a new offset on every trigger, forcing a batch. Its rows are dropped.
        reader = self.spark.readStream.format("rate-micro-batch")
        rate_stream = reader.load(rowsPerBatch=1, numPartitions=1)
        empty_stream = rate_stream.filter(col("value") < 0).select()
        return self.transform(source).unionByName(
            empty_stream, allowMissingColumns=True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across one batch's writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
