"""Category transitions and timing between consecutive events of an IP address."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    sqrt,
    try_add,
    try_subtract,
    when,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.times import floor_div
from clicksieve.operators.frames import assign_blocks, sweep
from clicksieve.operators.joins import lookup
from clicksieve.operators.sequences import with_previous
from clicksieve.operators.windows import explode_runs_to_windows, with_window_starts
from clicksieve.settings import RECENT_S, Windowing


def steps(events: DataFrame) -> DataFrame:
    """Add lag columns from each IP's previous event, ordered by time and then ``event_id``.

    ``from_category``, ``previous_s`` and ``gap_s`` are null for an IP's first event. Events are
    deduplicated before the shuffle, and ``copies`` holds the number of deliveries.
    """
    order_cols = ["unix_time", "event_id", "category_id"]
    deduplicated = events.groupBy("ip", *order_cols, "clicks").agg(
        F.count("*").alias("copies")
    )
    lag_cols = {
        "from_category": col("previous.category_id"),
        "previous_s": col("previous.unix_time"),
        "gap_s": try_subtract("unix_time", "previous.unix_time"),
    }
    return (
        with_previous(deduplicated, ["ip"], order_cols)
        .withColumns(lag_cols)
        .drop("previous")
    )


def get_category_transitions(events: DataFrame) -> DataFrame:
    """Return events whose category differs from that of the IP's previous event."""
    transitions = steps(events).filter(col("category_id") != col("from_category"))
    return transitions.select(
        "event_id",
        "ip",
        "unix_time",
        "from_category",
        col("category_id").alias("to_category"),
        "gap_s",
    )


def build_transition_matrix(transitions: DataFrame, bots: DataFrame) -> DataFrame:
    """Compute transition probabilities separately for the IPs in ``bots`` and for all others."""
    per_ip = transitions.groupBy("ip", "from_category", "to_category").agg(
        F.count("*").alias("moves")
    )
    labelled = lookup(
        per_ip, bots.select("ip", lit(True).alias("is_bot")), ["ip"], "left"
    )
    origin_window = Window.partitionBy("is_bot", "from_category")
    return (
        labelled.fillna({"is_bot": False})
        .groupBy("is_bot", "from_category", "to_category")
        .agg(*sum_columns("moves"), F.count("*").alias("ips"))
        .withColumn("probability", col("moves") / F.sum("moves").over(origin_window))
    )


def compute_window_activity(
    events: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Compute ``events``, ``click_rate`` and category ``transitions`` per IP and window.

    A transition counts in the windows that contain both of its events. It enters the frame with
    the later event and leaves with the earlier one.
    """
    num_panes, pane = windowing.panes, col("pane")
    previous_pane = floor_div(col("previous_s"), windowing.pane)
    within_window = try_subtract(pane, previous_pane) < num_panes
    is_transition = (col("category_id") != col("from_category")) & within_window
    pane_counts = (
        steps(events)
        .withColumn("pane", floor_div(col("unix_time"), windowing.pane))
        .withColumn("change_from", when(is_transition, previous_pane).otherwise(pane))
        .groupBy("ip", "pane", "change_from")
        .agg(
            F.sum("copies").alias("events"),
            F.sum(col("copies") * col("clicks")).alias("clicks"),
            count_if(is_transition).alias("transitions"),
        )
    )
    deltas = [
        (pane, {name: col(name) for name in ("events", "clicks", "transitions")}),
        (
            try_add(pane, lit(num_panes)),
            {name: -col(name) for name in ("events", "clicks")},
        ),
        (try_add("change_from", lit(num_panes)), {"transitions": -col("transitions")}),
    ]
    runs = sweep(
        assign_blocks(pane_counts, "ip", num_panes), "ip", num_panes, deltas
    ).filter(col("events") > 0)
    return explode_runs_to_windows(
        with_window_starts(runs, windowing), windowing
    ).select(
        "ip",
        "start_s",
        "events",
        (col("clicks") / col("events")).alias("click_rate"),
        "transitions",
    )


def compute_gap_stats(
    events: DataFrame, max_gap_s: int = RECENT_S, min_gaps: int = 10
) -> DataFrame:
    """Compute inter-event gap statistics per IP, excluding gaps over ``max_gap_s`` as idle time.

    The statistics are exact and come from a histogram with at most ``max_gap_s + 1`` bins per IP.
    """
    gap, count = col("gap_s"), col("count")
    gaps = steps(events).filter(gap <= max_gap_s)
    histogram = gaps.groupBy("ip", "gap_s").count()
    cumulative_window = Window.partitionBy("ip").orderBy(gap)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = histogram.withColumns(
        {
            "n_gaps": F.sum(count).over(full_window),
            "mean_gap": F.sum(gap * count).over(full_window)
            / F.sum(count).over(full_window),
            "so_far": F.sum(count).over(cumulative_window),
        }
    )
    n_gaps = col("n_gaps")
    return (
        bins.filter(n_gaps >= min_gaps)
        .groupBy("ip", "n_gaps", "mean_gap")
        .agg(
            sqrt(F.sum(count * (gap - col("mean_gap")) ** 2) / n_gaps).alias(
                "stddev_gap"
            ),
            F.min(when(2 * col("so_far") >= n_gaps, gap)).alias("median_gap"),
            max_by(gap, count * (max_gap_s + 1) - gap).alias("usual_gap"),
            (F.max(count) / n_gaps).alias("usual_share"),
        )
    )
