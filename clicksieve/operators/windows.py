"""Batch aggregation of clicks, views and categories per IP over sliding and trailing windows.

Events have the columns ``ip``, ``unix_time``, ``category_id``, ``clicks`` and ``views``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    try_add,
    when,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.times import (
    ceil_to,
    clamp,
    floor_div,
    floor_to,
    window_start_range,
)
from clicksieve.operators.frames import (
    to_runs,
    block_window_spec,
    assign_blocks,
    sweep_categories,
)
from clicksieve.settings import RECENT_S, Windowing

COUNTERS = ("clicks", "views")


def compute_partial_counts(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute mergeable aggregates per key: ``clicks``, ``views`` and the set of ``categories``."""
    return events.groupBy(*keys).agg(
        *sum_columns(*COUNTERS), collect_set("category_id").alias("categories")
    )


def merge_counts(partials: DataFrame, *keys: str) -> DataFrame:
    """Merge partial counts per key, recording the number merged in the ``partials`` column.

    The merge is commutative and associative. Category sets are exploded first, so that a hot key
    collects each category once instead of once per partial.
    """
    exploded = partials.select(
        "*", posexplode("categories").alias("position", "category_id")
    )
    is_first = col("position") == 0
    return exploded.groupBy(*keys).agg(
        *(F.sum(when(is_first, col(name))).alias(name) for name in COUNTERS),
        collect_set("category_id").alias("categories"),
        count_if(is_first).alias("partials"),
    )


def with_category_count(counts: DataFrame) -> DataFrame:
    return counts.withColumn("n_categories", size("categories").cast("long"))


def compute_window_runs(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    key: str = "ip",
    counters: Sequence[str] = COUNTERS,
) -> DataFrame:
    """Compute run-length encoded totals for all non-empty windows.

    A run represents ``windows`` consecutive windows with equal totals and start times from
    ``first_start`` to ``last_start``. Most reports filter or sum the runs directly; use
    :func:`explode_runs_to_windows` to get one row per window.
    """
    category_counts = (
        _with_pane(events, windowing.pane)
        .groupBy(key, "pane", "category_id")
        .agg(*sum_columns(*counters))
    )
    runs = sweep_categories(category_counts, key, windowing.panes, counters)
    return with_window_starts(runs, windowing)


def compute_window_set_runs(
    events: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Like :func:`compute_window_runs`, but with the set of ``categories`` instead of its size."""
    n_panes = windowing.panes
    pane_counts = compute_partial_counts(
        _with_pane(events, windowing.pane), "ip", "pane"
    )
    # Totals change when a pane enters or exits the frame; a row of null aggregates marks the exit.
    is_entry = col("shift") == 0
    change_points = (
        assign_blocks(pane_counts, "ip", n_panes)
        .withColumn("shift", explode(lit([0, n_panes])))
        .select(
            "ip",
            "block",
            try_add("pane", "shift").alias("pane"),
            *(
                when(is_entry, col(name)).alias(name)
                for name in (*COUNTERS, "categories")
            ),
        )
    )
    window_spec = block_window_spec("ip", n_panes)
    frame = window_spec.rangeBetween(1 - n_panes, 0)
    totals = change_points.withColumns(
        {
            "next_pane": lead("pane").over(window_spec),
            "categories": array_distinct(
                flatten(collect_list("categories").over(frame))
            ),
        }
        | {name: F.sum(name).over(frame) for name in COUNTERS}
    )
    return with_window_starts(
        to_runs(totals.filter(col("clicks").isNotNull()), n_panes), windowing
    )


def with_window_starts(runs: DataFrame, windowing: Windowing) -> DataFrame:
    """Convert frame runs to ranges of window start times, dropping runs that contain no window."""
    pane_offset = windowing.panes - 1
    start_bounds = window_start_range(windowing.size, windowing.slide)
    min_pane, max_pane = (
        start // windowing.pane + pane_offset for start in start_bounds
    )

    def to_start_time(pane_col: str) -> Column:
        return (clamp(col(pane_col), min_pane, max_pane) - pane_offset) * windowing.pane

    first_start = col("first_start")
    last_start = col("last_start")
    return (
        runs.filter((col("last") >= min_pane) & (col("first") <= max_pane))
        .withColumns(
            {
                "first_start": ceil_to(to_start_time("first"), windowing.slide),
                "last_start": floor_to(to_start_time("last"), windowing.slide),
            }
        )
        .filter(first_start <= last_start)
        .withColumn("windows", floor_div(last_start - first_start, windowing.slide) + 1)
        .drop("pane", "change", "first", "last")
    )


def explode_runs_to_windows(
    runs: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Explode each run into one row per window, with its ``start_s``."""
    starts = sequence("first_start", "last_start", lit(windowing.slide).cast("long"))
    windows = runs.withColumn("start_s", explode(starts))
    return windows.drop("first_start", "last_start", "windows")


def compute_trailing_totals(events: DataFrame, span_s: int = RECENT_S) -> DataFrame:
    """Compute totals over ``[t - span_s, t]`` for each second ``t`` in which an IP is active."""
    category_counts = (
        _with_pane(events, 1)
        .groupBy("ip", "pane", "category_id")
        .agg(*sum_columns(*COUNTERS))
    )
    runs = sweep_categories(category_counts, "ip", span_s + 1, COUNTERS)
    event_time_totals = runs.filter(
        (col("change") == 0) & (col("pane") == col("first"))
    )
    return event_time_totals.select(
        "ip", col("pane").alias("unix_time"), *COUNTERS, "n_categories"
    )


def compute_cumulative_totals(
    category_counts: DataFrame,
    order_col: str,
    counters: Sequence[str] = COUNTERS,
    window_keys: Sequence[str] = ("ip", "start_s"),
) -> DataFrame:
    """Compute running totals within each window, at each value of ``order_col``.

    ``category_counts`` holds counters by ``window_keys``, ``order_col`` and ``category_id``. Tasks
    process one window at a time and count each category at its first occurrence, so no sets are
    built. Input already partitioned by a subset of ``window_keys`` isn't shuffled again.
    """
    is_first = (
        row_number().over(
            Window.partitionBy(*window_keys, "category_id").orderBy(order_col)
        )
        == 1
    )
    cumulative_window = Window.partitionBy(*window_keys).orderBy(order_col)
    return (
        category_counts.withColumn("n_categories", is_first.cast("long"))
        .groupBy(*window_keys, order_col)
        .agg(*sum_columns(*counters, "n_categories"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in (*counters, "n_categories")
            }
        )
    )


def _with_pane(events: DataFrame, pane_size_s: int) -> DataFrame:
    return events.withColumn("pane", floor_div(col("unix_time"), pane_size_s))
