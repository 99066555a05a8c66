"""Sliding frames over each key's timeline, on which all batch windows are built.

Input rows are pre-aggregated by ``pane``, a numbered time bucket. The frame at position ``p``
covers the ``length`` panes up to and including ``p``.

Each timeline is split into blocks that are computed independently; the panes just before a block
are replicated into it. Even for a hot key, a task therefore processes one block of panes at a time.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_add,
    try_multiply,
    try_subtract,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.times import MIN_TIME, MAX_TIME, floor_div, saturating_add
from clicksieve.session import SMALL_TASK_CONF, TASK_BYTES, TASK_ROWS, defaults
from clicksieve.storage.folders import get_input_bytes, count_input_rows

FRAMES_PER_BLOCK = 12
"""Block size as a multiple of the frame length. One in this many panes is replicated."""

Change = tuple[Column, Mapping[str, Column]]
"""The position at which a row's change applies (null for never) and its delta for each total."""


def estimate_num_tasks(rows: DataFrame) -> int:
    """Estimate one task per ``TASK_BYTES`` or ``TASK_ROWS`` of input files, whichever gives more.

    Counting rows triggers a Spark job, so it is skipped if the files fit within ``TASK_BYTES``.
    """
    num_tasks = ceil(get_input_bytes(rows) / TASK_BYTES)
    return (
        max(num_tasks, ceil(count_input_rows(rows) / TASK_ROWS)) if num_tasks > 1 else 1
    )


def scaled_parallelism(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context that scales scan, aggregation and join parallelism to the size of ``rows``.

    Adaptive query execution (AQE) coalesces small partitions but never splits those of an
    aggregation, so a shuffle has to start with enough partitions.
    """
    spark = rows.sparkSession
    num_tasks = estimate_num_tasks(rows)
    conf = dict(SMALL_TASK_CONF)
    if num_tasks > spark.sparkContext.defaultParallelism:
        conf["spark.sql.files.minPartitionNum"] = str(num_tasks)
    if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(
            num_tasks
        )
    return defaults(spark, conf)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, using ``num_tasks`` partitions if that exceeds default parallelism.

    AQE sizes tasks by compressed input bytes, a poor predictor of memory use for a task that
    explodes and sorts its rows. ``num_tasks`` defaults to :func:`estimate_num_tasks`.
    """
    if num_tasks is None:
        num_tasks = estimate_num_tasks(rows)
    if num_tasks > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(num_tasks, *keys)
    return rows.repartition(*keys)


def assign_blocks(
    panes: DataFrame, key: str, length: int, num_tasks: int | None = None
) -> DataFrame:
    """Assign each pane to every ``block`` with a frame that contains it (one or two blocks)."""
    pane = col("pane")
    width = length * FRAMES_PER_BLOCK
    blocks = sequence(
        floor_div(pane, width), floor_div(saturating_add(pane, length - 1), width)
    )
    return repartition_by_keys(
        panes.withColumn("block", explode(blocks)), [key, "block"], num_tasks
    )


def in_own_block(position: Column, length: int) -> Column:
    """Return whether the frame at ``position`` is computed by the row's block."""
    return position.between(*_block_bounds(length))


def block_window_spec(key: str, length: int) -> WindowSpec:
    """Build a window per key and block, ordered by in-block offset so range bounds can't overflow."""
    offset = col("pane") - _block_bounds(length)[0]
    return Window.partitionBy(key, "block").orderBy(offset.asc_nulls_last())


def with_rolling_aggregate(
    panes: DataFrame,
    key: str,
    length: int,
    value_col: str,
    name: str,
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add an aggregate (sum by default) of ``value_col`` over the frame ending at each pane."""
    frame = block_window_spec(key, length).rangeBetween(1 - length, 0)
    return (
        assign_blocks(panes, key, length)
        .withColumn(name, aggregate(value_col).over(frame))
        .filter(col("pane") >= _block_bounds(length)[0])
        .drop("block")
    )


def sweep(
    blocks: DataFrame, key: str, length: int, changes: Sequence[Change]
) -> DataFrame:
    """Accumulate changes with a sweep line, returning runs of frames with equal totals.

    The cost is independent of frame length because a row is processed once on entry and once on
    exit, rather than once per frame. ``change`` is the index of the first item in ``changes`` that
    occurred at the run's position.
    """
    total_cols = list(changes[0][1])
    change_structs = (
        struct(
            position.alias("pane"),
            lit(index).alias("change"),
            *(deltas.get(name, lit(0)).cast("long").alias(name) for name in total_cols),
        )
        for index, (position, deltas) in enumerate(changes)
    )
    window = Window.partitionBy(key, "block").orderBy(
        asc_nulls_last("pane"), desc("change")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    totals = blocks.select(key, "block", inline(array(*change_structs))).withColumns(
        {"next_pane": lead("pane").over(window)}
        | {name: F.sum(name).over(running_window) for name in total_cols}
    )
    return to_runs(totals, length)


def sweep_categories(
    counts: DataFrame, key: str, length: int, counters: Sequence[str]
) -> DataFrame:
    """Return runs of non-empty frames with their summed ``counters`` and exact ``n_categories``.

    ``counts`` has one row per key, pane and ``category_id``. The distinct count builds no sets: a
    category is counted from when its first row enters the frame until its last row exits.
    """
    pane = col("pane")
    if length == 1:
        totals = counts.groupBy(key, pane).agg(
            *sum_columns(*counters), count("*").alias("n_categories")
        )
        return totals.withColumns({"change": lit(0), "first": pane, "last": pane})
    category_window = Window.partitionBy(key, "block", "category_id").orderBy("pane")
    blocks = assign_blocks(counts, key, length).withColumns(
        {
            "opens": coalesce(
                pane - lag(pane).over(category_window) > length, lit(True)
            ),
            "closes": coalesce(
                lead(pane).over(category_window) - pane > length, lit(True)
            ),
        }
    )
    entry_deltas = {name: col(name) for name in counters} | {
        "n_categories": col("opens")
    }
    exit_deltas = {name: -col(name) for name in counters}
    exit_deltas["n_categories"] = -col("closes").cast("long")
    runs = sweep(
        blocks,
        key,
        length,
        [(pane, entry_deltas), (try_add(pane, lit(length)), exit_deltas)],
    )
    return runs.filter(col("n_categories") > 0)


def to_runs(change_points: DataFrame, length: int) -> DataFrame:
    """Convert totals valid from ``pane`` until ``next_pane`` into runs from ``first`` to ``last``.

    Each run is clipped to its own block, so every frame comes from exactly one block.
    """
    block_first, block_last = _block_bounds(length)
    pane = col("pane")
    next_pane = col("next_pane")
    runs = change_points.filter(
        coalesce(next_pane > pane, pane.isNotNull())
    ).withColumns(
        {
            "first": greatest(pane, block_first),
            "last": least(try_subtract(next_pane, lit(1)), block_last),
        }
    )
    return runs.filter(col("first") <= col("last")).drop("block", "next_pane")


def _block_bounds(length: int) -> tuple[Column, Column]:
    """Return the first and last positions of a row's block."""
    block = col("block")
    width = lit(length * FRAMES_PER_BLOCK)
    first = try_multiply(block, width)
    last = try_multiply(block + 1, width) - 1
    return coalesce(first, lit(MIN_TIME)), coalesce(last, lit(MAX_TIME))
