"""Batch detection: apply the three rules to flag windows, IPs and events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from clicksieve.functions.rules import is_bot, evaluate_rules
from clicksieve.operators.intervals import mark_covered
from clicksieve.operators.sequences import get_top_k_per_key
from clicksieve.operators.windows import explode_runs_to_windows, compute_window_runs
from clicksieve.settings import Thresholds, Windowing
from clicksieve.storage.folders import materialize


def get_flagged_runs(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
    key: str = "ip",
) -> DataFrame:
    """Return the window runs in which at least one rule fires."""
    return compute_window_runs(events, windowing, key).filter(is_bot(thresholds))


def flagged_windows(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
    key: str = "ip",
) -> DataFrame:
    """Return one row per key and flagged window, with the window's totals."""
    windows = explode_runs_to_windows(
        get_flagged_runs(events, windowing, thresholds, key), windowing
    )
    return windows.select(key, "start_s", "clicks", "views", "n_categories")


def with_rule_hits(
    totals: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add ``by_volume``, ``by_ratio`` and ``by_categories``."""
    return totals.withColumns(
        {
            f"by_{name}": condition
            for name, condition in evaluate_rules(thresholds).items()
        }
    )


def get_flagged_ips(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each flagged IP with its flagged window count and first and last window end times."""
    return (
        get_flagged_runs(events, windowing, thresholds)
        .groupBy("ip")
        .agg(
            F.sum("windows").alias("flagged_windows"),
            (F.min("first_start") + windowing.size).alias("first_end_s"),
            (F.max("last_start") + windowing.size).alias("last_end_s"),
        )
    )


def compute_ip_verdicts(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each IP's traffic stats, peak window counts and whether any window was flagged."""
    traffic_stats = events.groupBy("ip").agg(
        count("*").alias("events"),
        F.min("unix_time").alias("first_s"),
        F.max("unix_time").alias("last_s"),
    )
    window_peaks = (
        compute_window_runs(events, windowing)
        .groupBy("ip")
        .agg(
            F.max(col("clicks") + col("views")).alias("peak_events"),
            F.max("n_categories").alias("peak_categories"),
            bool_or(is_bot(thresholds)).alias("is_bot"),
        )
    )
    defaults = {"peak_events": 0, "peak_categories": 0, "is_bot": False}
    return traffic_stats.join(window_peaks, "ip", "left").fillna(defaults)


def with_bot_flag(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add ``is_bot``: whether the event falls within a flagged window for its IP."""
    flagged_intervals = get_flagged_runs(events, windowing, thresholds).select(
        "ip",
        col("first_start").alias("from_s"),
        (col("last_start") + windowing.size).alias("to_s"),
    )
    return mark_covered(
        events,
        "unix_time",
        materialize(flagged_intervals, "flagged-spans"),
        windowing.size,
    )


def preview_flagged_windows(
    runs: DataFrame, windowing: Windowing = Windowing(), max_ips: int = 10
) -> DataFrame:
    """Return the first ``max_ips`` flagged IPs per window, with the window's total bot count."""
    materialized_runs = materialize(
        runs.select("ip", "first_start", "last_start"), "flagged-runs"
    )
    windows = explode_runs_to_windows(materialized_runs, windowing)
    bot_counts = windows.groupBy("start_s").agg(count("*").alias("bots_in_window"))
    top_ips = get_top_k_per_key(windows, ["start_s"], [col("ip")], max_ips)
    return top_ips.join(bot_counts, "start_s").select(
        "start_s", "place", "ip", "bots_in_window"
    )
