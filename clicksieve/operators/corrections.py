"""Update stored window aggregates with late-arriving events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    lit,
    struct,
    zeroifnull,
)

from clicksieve.functions.rules import is_bot
from clicksieve.operators.windows import (
    explode_runs_to_windows,
    compute_window_set_runs,
    with_category_count,
)
from clicksieve.settings import Thresholds, Windowing

WINDOW_TABLE_SCHEMA = (
    "ip string, start_s bigint, clicks bigint, views bigint, categories array<bigint>,"
    " n_categories bigint, is_bot boolean, late_events bigint, was_bot boolean"
)


def build_window_table(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Aggregate and classify windows, retaining category sets so late events can be merged in."""
    runs = with_category_count(compute_window_set_runs(events, windowing))
    defaults = {"late_events": lit(0), "was_bot": lit(None).cast("boolean")}
    return explode_runs_to_windows(
        runs.withColumns({"is_bot": is_bot(thresholds)} | defaults), windowing
    )


def merge_late_events(
    stored: DataFrame,
    late_events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return updated rows for the windows affected by the late events.

    The ``late_events`` column counts the events added by this correction. ``was_bot`` is the
    previous classification, or null for a new window.
    """
    deltas = explode_runs_to_windows(
        compute_window_set_runs(late_events, windowing), windowing
    )
    existing = stored.select(
        "ip", "start_s", struct("clicks", "views", "categories", "is_bot").alias("old")
    )
    merged = deltas.join(existing, ["ip", "start_s"], "left").withColumns(
        {
            "late_events": col("clicks") + col("views"),
            "was_bot": col("old.is_bot"),
            "clicks": col("clicks") + zeroifnull("old.clicks"),
            "views": col("views") + zeroifnull("old.views"),
            "categories": array_union(
                "categories", coalesce("old.categories", array())
            ),
        }
    )
    return with_category_count(merged.drop("old")).withColumn(
        "is_bot", is_bot(thresholds)
    )
