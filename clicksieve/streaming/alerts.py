"""Early alerts for windows that are still open."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    max_by,
    row_number,
    unix_seconds,
    when,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.rules import is_bot, is_suspect
from clicksieve.functions.times import floor_div, floor_to, in_any_window, window_starts
from clicksieve.operators.cleaning import valid_events
from clicksieve.operators.frames import block_window_spec, in_own_block, assign_blocks
from clicksieve.operators.windows import COUNTERS, compute_cumulative_totals
from clicksieve.settings import TRIGGER_S, Thresholds, Windowing
from clicksieve.storage.hourly import HourlyTable
from clicksieve.storage.tables import KeyedTable
from clicksieve.streaming.history import read_history_in_range
from clicksieve.streaming.job import LiveJob, cached

WINDOW_CELLS_PER_TASK = 1_000_000
"""Target number of cells per task, counting each cell once per window that contains it."""


class EarlyAlerts(LiveJob):
    """Evaluates a window after each *tick* (arrival-time interval) in which it received an event.

    Reads ad events with no lateness limit. Ticks are derived from ``received_at``, not triggers,
    so a job catching up after downtime raises the same alerts as one that ran continuously.
    ``cells`` stores the counts per pane, category and tick needed to evaluate any tick.
    ``checks`` stores the verdicts for suspect windows; the flagged rows are the alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str | None = None,
        tick_s: int = TRIGGER_S,
        windowing: Windowing = Windowing(),
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(spark, output, checkpoint)
        self.tick_s = tick_s
        self.windowing = windowing
        self.thresholds = thresholds
        self.cells = HourlyTable(
            spark,
            f"{output}/cells",
            "ip string, pane_s bigint, category_id bigint, tick_s bigint, clicks bigint,"
            " views bigint",
            "pane_s",
        )
        self.checks = KeyedTable(
            spark,
            f"{output}/checks",
            "ip string, start_s bigint, tick_s bigint, is_alert boolean",
            ["ip", "start_s", "tick_s"],
        )

    def transform(self, source: DataFrame) -> DataFrame:
        event_time = col("unix_time")
        arrival_time = unix_seconds("received_at")
        return (
            valid_events(source)
            .filter(
                in_any_window(event_time, self.windowing.size, self.windowing.slide)
            )
            .select(
                "ip",
                floor_to(event_time, self.windowing.pane).alias("pane_s"),
                "category_id",
                (floor_to(arrival_time, self.tick_s) + self.tick_s).alias("tick_s"),
                *COUNTERS,
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = batch.groupBy("ip", "pane_s", "category_id", "tick_s").agg(
            *sum_columns(*COUNTERS)
        )
        max_offset_s = self.windowing.size - self.windowing.pane
        with cached(batch_counts) as new_cells:
            history = read_history_in_range(
                self.cells, new_cells, "pane_s", max_offset_s, max_offset_s, batch_id
            )
            with cached(history) as stored_cells:
                cells = new_cells.withColumn("new_cells", lit(1))
                cells = cells.unionByName(stored_cells, allowMissingColumns=True)
                self.checks.upsert(self._judge(cells), batch_id)
            self.cells.append(new_cells, batch_id)

    def _in_suspect_windows(self, cells: DataFrame) -> DataFrame:
        """Return one row per cell and window (``start_s``) that may have been flagged while open.

        Cells are shuffled once, by IP and time block, before being exploded into windows. A cell is
        pruned if the cells within one window length of it are not suspect in aggregate, or none is
        new. Suspect windows with a new cell are therefore complete; others may be incomplete.
        """
        size = self.windowing.size
        slide = self.windowing.slide
        pane = self.windowing.pane
        panes_per_window = self.windowing.panes
        num_tasks = ceil(cells.count() * ceil(size / slide) / WINDOW_CELLS_PER_TASK)
        panes = cells.withColumn("pane", floor_div(col("pane_s"), pane)).drop("pane_s")
        category_spec = Window.partitionBy("ip", "block", "category_id").orderBy("pane")
        range_spec = block_window_spec("ip", panes_per_window).rangeBetween(
            1 - panes_per_window, panes_per_window - 1
        )
        upper_bounds = {
            name: F.sum(name).over(range_spec) for name in (*COUNTERS, "new_cells")
        }
        block_category_count = count_if("is_first").over(
            Window.partitionBy("ip", "block")
        )
        return (
            assign_blocks(panes, "ip", panes_per_window, num_tasks)
            .withColumn("is_first", row_number().over(category_spec) == 1)
            .withColumns({f"own_{name}": col(name) for name in upper_bounds})
            .withColumns(upper_bounds)
            .withColumn(
                "n_categories",
                least(block_category_count, col("clicks") + col("views")),
            )
            .filter((col("new_cells") > 0) & is_suspect(self.thresholds))
            .withColumns({name: col(f"own_{name}") for name in upper_bounds})
            .withColumn(
                "start_s", explode(window_starts(col("pane") * pane, size, slide))
            )
            .filter(
                in_own_block(
                    floor_div(col("start_s"), pane) + (panes_per_window - 1),
                    panes_per_window,
                )
            )
        )

    def _judge(self, cells: DataFrame) -> DataFrame:
        """Return the verdict for each suspect window at every tick affected by the batch."""
        counter_cols = [*COUNTERS, "new_cells"]
        window_keys = ["ip", "block", "start_s"]
        totals = compute_cumulative_totals(
            self._in_suspect_windows(cells), "tick_s", counter_cols, window_keys
        )
        checks = totals.filter((col("new_cells") > 0) & is_suspect(self.thresholds))
        return checks.withColumn("is_alert", is_bot(self.thresholds))

    def alerted_windows(self) -> DataFrame:
        """Return each alerted window with its first alert time, alert count and latest flag."""
        return (
            self.checks.read()
            .groupBy("ip", "start_s")
            .agg(
                F.min(when(col("is_alert"), col("tick_s"))).alias("first_alert_s"),
                count_if("is_alert").alias("alerts"),
                max_by("is_alert", "tick_s").alias("still_flagged"),
            )
            .filter(col("alerts") > 0)
        )
