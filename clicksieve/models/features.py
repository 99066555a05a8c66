"""Behavioural features for the bot models. None is derived from the IP string itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from clicksieve.functions.columns import sum_or_zero
from clicksieve.functions.times import floor_div
from clicksieve.operators.paths import steps
from clicksieve.settings import MINUTE_S, RECENT_S

BEHAVIOUR_FEATURES = [
    "log_events",
    "click_share",
    "log_categories",
    "log_minutes",
    "log_events_per_minute",
    "log_events_per_visit",
    "move_share",
    "mean_log_gap",
    "log_gap_spread",
]

_FIXED_POINT_SCALE = 100
"""Logarithms are summed as integer hundredths, so that sums don't depend on row order."""


def filter_training_labels(labels: DataFrame) -> DataFrame:
    """Return the non-null labels that are not in the holdout set."""
    return labels.filter(col("is_bot").isNotNull() & ~col("held_out")).select(
        "ip", "is_bot"
    )


def build_behaviour_features(events: DataFrame) -> DataFrame:
    """Return one row per IP with its ``events`` count and the ``BEHAVIOUR_FEATURES`` columns.

    Shares and gap statistics are smoothed with pseudo-counts of typical events, so that an IP
    with very few events doesn't become an outlier by chance.
    """
    in_session = col("gap_s") <= RECENT_S
    log_gap = when(in_session, (log1p("gap_s") * _FIXED_POINT_SCALE).cast("long"))
    minute = floor_div(col("unix_time"), MINUTE_S)
    previous_minute = floor_div(col("previous_s"), MINUTE_S)
    counts = (
        steps(events)
        .groupBy("ip")
        .agg(
            F.sum("copies").alias("events"),
            F.sum(col("copies") * col("clicks")).alias("clicks"),
            count_distinct("category_id").alias("categories"),
            count_if(~minute.eqNullSafe(previous_minute)).alias("minutes"),
            count_if(~coalesce(in_session, lit(False))).alias("visits"),
            count_if(in_session & (col("category_id") != col("from_category"))).alias(
                "moves"
            ),
            count(log_gap).alias("gaps"),
            (sum_or_zero(log_gap) / _FIXED_POINT_SCALE).alias("gap_sum"),
            (sum_or_zero(log_gap * log_gap) / _FIXED_POINT_SCALE**2).alias(
                "gap_squares"
            ),
        )
    )
    n_events = col("events")
    n_gaps = col("gaps")
    gap_sum = col("gap_sum")
    sum_sq_deviations = col("gap_squares") - gap_sum * gap_sum / greatest(
        n_gaps, lit(1)
    )
    return counts.select(
        "ip",
        "events",
        log(n_events).alias("log_events"),
        ((col("clicks") + 1) / (n_events + 4)).alias("click_share"),
        log("categories").alias("log_categories"),
        log("minutes").alias("log_minutes"),
        log(n_events / col("minutes")).alias("log_events_per_minute"),
        log(n_events / col("visits")).alias("log_events_per_visit"),
        ((col("moves") + 1) / (n_gaps + 4)).alias("move_share"),
        ((gap_sum + 2 * log1p(lit(15))) / (n_gaps + 2)).alias("mean_log_gap"),
        sqrt((sum_sq_deviations + 2) / (n_gaps + 2)).alias("log_gap_spread"),
    )


def window_features() -> dict[str, Column]:
    """Return per-window features derived only from ``clicks``, ``views`` and ``n_categories``."""
    clicks = col("clicks")
    views = col("views")
    categories = col("n_categories")
    return {
        "log_clicks": log1p(clicks),
        "log_views": log1p(views),
        "log_categories": log(categories),
        "click_share": (clicks + 1) / (clicks + views + 2),
        "categories_per_event": categories / (clicks + views),
    }
