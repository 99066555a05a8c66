"""Stateful sliding-window aggregations for the update output mode."""

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    current_timestamp,
    explode,
    inline,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    try_add,
    try_multiply,
    unix_seconds,
    when,
    window,
)

from clicksieve.functions.times import floor_div, floor_to, window_start_range
from clicksieve.settings import Windowing

MAX_WINDOWS_PER_BUCKET = 10

Measure = Callable[[Column], Column]
"""Maps an event's offset within a window to its contribution to the window's total."""


def compute_running_windows(
    events: DataFrame,
    time_col: Column,
    windowing: Windowing,
    measures: Mapping[str, Measure],
    count_categories: bool = False,
    lateness_s: int | None = None,
) -> DataFrame:
    """Emit the changed windows (``ip``, ``start``) and their running measures on each trigger.

    Without ``lateness_s``, late events are never dropped and the state grows without bound. With
    it, ``time_col`` must be in seconds and a watermark evicts old windows.

    One state row per window would shuffle every event, and update the state, ten times. Instead,
    each row holds a bucket of consecutive windows, and an event falls into at most two buckets.
    Events are partially aggregated before the shuffle, so a hot IP doesn't cause skew.
    """
    size, slide = windowing.size, windowing.slide
    bucket_size = min(MAX_WINDOWS_PER_BUCKET, ceil(size / slide))
    offset = col("offset")

    def aggregate_window(index: int) -> Column:
        event_offset = offset - index * slide
        in_window = event_offset.between(0, size - 1)
        return struct(
            lit(index).alias("number"),
            lit(index * slide).cast("long").alias("offset"),
            F.max(when(in_window, col("trigger"))).alias("updated_at"),
            *(
                F.sum(when(in_window, measure(event_offset))).alias(name)
                for name, measure in measures.items()
            ),
        )

    aggregates = [array(*map(aggregate_window, range(bucket_size))).alias("windows")]
    output_cols = [*measures]
    if count_categories:
        pane_category = struct(
            floor_to(offset, windowing.pane).alias("offset"), "category_id"
        )
        aggregates.append(collect_set(pane_category).alias("sightings"))
        categories = F.filter(
            "sightings", lambda x: (x["offset"] - offset).between(0, size - 1)
        )
        n_categories = F.size(array_distinct(categories["category_id"])).cast("long")
        output_cols.append(n_categories.alias("n_categories"))

    bucketed = _explode_to_buckets(
        events,
        time_col,
        bucket_size * slide,
        (bucket_size - 1) * slide + size,
        lateness_s,
    )
    window_no = try_add(try_multiply("bundle_no", lit(bucket_size)), "number")
    start = try_multiply(window_no, lit(slide))
    return (
        bucketed.withColumn("trigger", current_timestamp())
        .groupBy("ip", "bundle_no", *([] if lateness_s is None else ["bundle"]))
        .agg(*aggregates)
        .select("*", inline("windows"))
        .filter(col("updated_at") >= current_timestamp())
        .filter(start.between(*window_start_range(size, slide)))
        .select("ip", start.alias("start"), *output_cols)
    )


def compute_running_totals(
    events: DataFrame,
    time_col: Column,
    windowing: Windowing,
    lateness_s: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Compute the totals that the bot rules use: ``clicks``, ``views`` and ``n_categories``.

    See :func:`compute_running_windows`.
    """
    counters = {"clicks": lambda _: col("clicks"), "views": lambda _: col("views")}
    return compute_running_windows(
        events, time_col, windowing, counters | measures, True, lateness_s
    )


def _explode_to_buckets(
    events: DataFrame, time_col: Column, step: int, length: int, lateness_s: int | None
) -> DataFrame:
    """Return one row per event and bucket (``bundle_no``), with the event's ``offset`` in it.

    Buckets span ``length`` and start every ``step``.
    """
    if lateness_s is None:
        lag = col("back")
        bucket_cols = {
            "bundle_no": floor_div(time_col, step) - lag,
            "offset": pmod(time_col, lit(step)) + lag * step,
        }
        exploded = events.withColumn(
            "back", explode(lit(list(range(ceil(length / step)))))
        )
        return exploded.withColumns(bucket_cols).filter(col("offset") < length)
    return (
        events.withColumn("happened_at", timestamp_seconds(time_col))
        .withWatermark("happened_at", f"{lateness_s} seconds")
        .withColumn(
            "bundle", window("happened_at", f"{length} seconds", f"{step} seconds")
        )
        .withColumn("bundle_no", floor_div(unix_seconds("bundle.start"), step))
        .withColumn("offset", time_col - unix_seconds("bundle.start"))
    )
