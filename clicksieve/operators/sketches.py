"""Traffic statistics computed from mergeable sketches and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_seconds,
    xxhash64,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.functions.rules import rule_metrics
from clicksieve.functions.times import floor_to, in_any_window, window_starts
from clicksieve.operators.sequences import with_row_number
from clicksieve.operators.windows import compute_window_runs
from clicksieve.settings import HOUR_S, Windowing
from clicksieve.storage.folders import materialize

HLL_BITS = 13
"""A distinct count from ``2**13`` registers has a standard error of about 1.2%."""

THETA_BITS = 13
"""A sketch of ``2**13`` hashes takes 64 KB and has a standard error of about 1.1%."""


def estimate_category_reach(
    events: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Count events and estimate distinct IPs per category and window.

    Each event is added to one pane's HyperLogLog sketch. Pane sketches are then merged per window.
    """
    event_time = col("unix_time")
    pane = col("pane")
    # Hash IPs first because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("ip"), HLL_BITS)
    panes = (
        events.filter(in_any_window(event_time, windowing.size, windowing.slide))
        .groupBy("category_id", floor_to(event_time, windowing.pane).alias("pane"))
        .agg(count("*").alias("events"), sketch.alias("ips"))
    )
    starts = window_starts(pane, windowing.size, windowing.slide)
    return (
        panes.withColumn("start_s", explode(starts))
        .groupBy("category_id", "start_s")
        .agg(
            *sum_columns("events"),
            hll_sketch_estimate(hll_union_agg("ips")).alias("approx_ips")
        )
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all IPs with at least ``share`` of an arrival hour's events, and none with half or less.

    A frequent-items sketch with ``20 / share`` counters has an error below ``share / 5``, so
    thresholding its estimates at ``0.75 * share`` satisfies both guarantees.
    """
    top_ips = call_function(
        "approx_top_k", col("ip"), lit(int(2 / share)), lit(int(20 / share))
    )
    return (
        events.groupBy(floor_to(unix_seconds("received_at"), HOUR_S).alias("hour_s"))
        .agg(count("*").alias("hour_events"), top_ips.alias("busiest"))
        .select("hour_s", inline("busiest").alias("ip", "approx_events"), "hour_events")
        .filter(col("approx_events") >= 0.75 * share * col("hour_events"))
    )


def compute_metric_quantiles(
    events: DataFrame, per_milles: Sequence[int], windowing: Windowing = Windowing()
) -> DataFrame:
    """Compute quantiles of the three rule metrics across all IPs and windows.

    The quantiles are exact because they come from a histogram. It stays small: integer counts that
    sum to ``n`` have at most about ``sqrt(2 n)`` distinct values.
    """
    map_args = (
        arg for name, metric in rule_metrics().items() for arg in (lit(name), metric)
    )
    histogram = (
        compute_window_runs(events, windowing)
        .select(
            explode(create_map(*map_args)).alias("measure_name", "value"), "windows"
        )
        .groupBy("measure_name", "value")
        .agg(*sum_columns("windows"))
    )
    cumulative_window = Window.partitionBy("measure_name").orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("windows").over(cumulative_window),
                "n_windows": F.sum("windows").over(full_window),
            }
        )
        .withColumn("per_mille", explode(lit(list(per_milles)).cast("array<long>")))
        .filter(1000 * col("so_far") >= col("per_mille") * col("n_windows"))
        .groupBy("measure_name", "per_mille")
        .agg(
            F.min("value").alias("approx_value"), F.max("n_windows").alias("n_windows")
        )
    )


def build_audience_sketches(requests: DataFrame) -> DataFrame:
    """Build a Theta sketch of distinct IPs per partner and arrival hour."""
    return (
        requests.filter(col("ip").isNotNull())
        .groupBy(
            "partner", floor_to(unix_seconds("received_at"), HOUR_S).alias("hour_s")
        )
        .agg(theta_sketch_agg(xxhash64("ip"), THETA_BITS).alias("sketch"))
    )


def estimate_audience_overlap(audiences: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the IP sets of each pair of partners.

    Sketches are merged per partner first, so each output row only combines two sketches.
    """
    merged_sketch = theta_union_agg("sketch", THETA_BITS).alias("sketch")
    partner_sketches = materialize(
        audiences.groupBy("partner").agg(merged_sketch), "partner-sketches"
    )
    partners = with_row_number(partner_sketches, [], ["partner"], "number")
    other_partners = partners.filter(col("number") > 1).select(
        col("partner").alias("partner_b"),
        col("sketch").alias("sketch_b"),
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
    )
    union_sketch = theta_union("sketch", "sketch_b", THETA_BITS)
    return partners.join(other_partners, "number").select(
        col("partner").alias("partner_a"),
        "partner_b",
        theta_sketch_estimate(union_sketch).alias("approx_either"),
        theta_sketch_estimate(theta_intersection("sketch", "sketch_b")).alias(
            "approx_both"
        ),
    )
