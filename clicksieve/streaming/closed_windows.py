"""Watermarked bot detection that emits only final verdicts and keeps state bounded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, unix_seconds, window

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.rules import is_bot
from clicksieve.operators.cleaning import filter_on_time, valid_events
from clicksieve.operators.windows import (
    COUNTERS,
    explode_runs_to_windows,
    compute_window_runs,
)
from clicksieve.settings import MAX_DELAY_S, Thresholds, Windowing
from clicksieve.storage.tables import BatchLog, SnapshotTable
from clicksieve.streaming.job import LiveJob, cached


class ClosedWindows(LiveJob):
    """Appends each window to ``windows`` once, when event time is ``max_delay_s`` past its end.

    Reads ad events in arrival order. Only on-time events are counted or advance the watermark.

    Spark's state store holds panes, not windows, so an event causes one update instead of ten.
    Panes finalized by the watermark are buffered in ``panes`` until their last window closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        max_delay_s: int = MAX_DELAY_S,
        windowing: Windowing = Windowing(),
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(spark, output, checkpoint)
        self.max_delay_s = max_delay_s
        self.windowing = windowing
        self.thresholds = thresholds
        self.windows = BatchLog(
            spark,
            f"{output}/windows",
            "ip string, start_s bigint, clicks bigint, views bigint, n_categories bigint,"
            " is_bot boolean",
        )
        self.panes = SnapshotTable(
            spark,
            f"{output}/panes",
            "ip string, unix_time bigint, category_id bigint, clicks bigint, views bigint",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        """Return the panes finalized by the watermark, plus a ``closed_s`` row per closed window."""
        events = (
            filter_on_time(valid_events(source), "unix_time", self.max_delay_s)
            .withColumn("happened_at", timestamp_seconds("unix_time"))
            .withWatermark("happened_at", f"{self.max_delay_s} seconds")
        )
        durations_s = (self.windowing.pane, self.windowing.size, self.windowing.slide)
        pane, size, slide = (f"{seconds} seconds" for seconds in durations_s)
        window_start = unix_seconds("window.start")
        panes = (
            events.groupBy(window("happened_at", pane), "ip", "category_id")
            .agg(*sum_columns(*COUNTERS))
            .select("ip", window_start.alias("unix_time"), "category_id", *COUNTERS)
        )
        closed_windows = events.groupBy(window("happened_at", size, slide)).count()
        return panes.unionByName(
            closed_windows.select(window_start.alias("closed_s")),
            allowMissingColumns=True,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            row_count, min_closed_s, max_closed_s = batch.agg(
                count("*"), F.min("closed_s"), F.max("closed_s")
            ).first()
            if row_count == 0:
                return
            finalized_panes = batch.filter(col("closed_s").isNull()).drop("closed_s")
            panes = finalized_panes.unionByName(self.panes.read(before=batch_id))
            if max_closed_s is not None:
                windows = explode_runs_to_windows(
                    compute_window_runs(panes, self.windowing), self.windowing
                )
                closed_windows = windows.filter(
                    col("start_s").between(min_closed_s, max_closed_s)
                )
                self.windows.append(
                    closed_windows.withColumn("is_bot", is_bot(self.thresholds)),
                    batch_id,
                )
                panes = panes.filter(
                    col("unix_time") >= max_closed_s + self.windowing.slide
                )
            self.panes.replace(panes, batch_id)
