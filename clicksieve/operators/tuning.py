"""Detector evaluation: rule quality metrics and parameter sweeps.

``labels`` has one row per ``ip``, with the label in ``is_bot`` (null if unknown).
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    try_subtract,
    when,
)

from clicksieve.functions.columns import sum_columns, sum_or_zero
from clicksieve.functions.rules import is_bot, rule_metrics, evaluate_rules
from clicksieve.functions.times import floor_div, saturating_add
from clicksieve.operators.frames import repartition_by_keys, scaled_parallelism
from clicksieve.operators.intervals import merge_intervals
from clicksieve.operators.joins import lookup
from clicksieve.operators.rates import count_requests_per_second, trips
from clicksieve.operators.sequences import get_top_k_per_key
from clicksieve.operators.verdicts import flagged_windows
from clicksieve.operators.windows import (
    explode_runs_to_windows,
    compute_cumulative_totals,
    compute_trailing_totals,
    compute_window_runs,
)
from clicksieve.settings import RECENT_S, RateLimit, Thresholds, Windowing
from clicksieve.storage.folders import materialize, storing_only_its_result


def rule_scores(
    events: DataFrame,
    labels: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per rule and overall (``any``)."""
    rules = evaluate_rules(thresholds) | {"any": is_bot(thresholds)}
    predictions = (
        compute_window_runs(events, windowing)
        .groupBy("ip")
        .agg(*(bool_or(condition).alias(name) for name, condition in rules.items()))
    )
    label = col("is_bot")
    confusion_counts = (
        struct(
            lit(name).alias("rule_name"),
            count_if(col(name) & label).alias("true_pos"),
            count_if(col(name) & ~label).alias("false_pos"),
            count_if(~col(name) & label).alias("false_neg"),
            count_if(~col(name) & ~label).alias("true_neg"),
        )
        for name in rules
    )
    labelled_predictions = predictions.join(labels.filter(label.isNotNull()), "ip")
    true_pos = col("true_pos")
    return _aggregate_to_rows(labelled_predictions, list(confusion_counts)).withColumns(
        {
            "precision_rate": try_divide(true_pos, true_pos + col("false_pos")),
            "recall_rate": try_divide(true_pos, true_pos + col("false_neg")),
        }
    )


@storing_only_its_result
def compare_with_rate_limit(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
    limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Return the IPs flagged by the window rules or the rate limit, with first detection times.

    Both use the timestamp of the triggering event, so a rule detection occurs while its window is
    still open. ``rate_lead_s`` is how many seconds earlier the rate limit fires.
    """
    windows_s = col("windows_s")
    rate_s = col("rate_s")
    request_counts = count_requests_per_second(
        events.withColumnRenamed("unix_time", "event_s")
    )
    rate_detections = (
        trips(request_counts, limit)
        .groupBy("ip")
        .agg(F.min("detected_s").alias("rate_s"))
    )
    detected_by = when(rate_s.isNull(), "windows").when(windows_s.isNull(), "rate")
    with scaled_parallelism(events):
        rate_detections = materialize(rate_detections, "first-trips")
        rule_detections = materialize(
            _get_first_detections(events, windowing, thresholds), "first-firings"
        )
    return rule_detections.join(rate_detections, "ip", "full").select(
        "ip",
        detected_by.otherwise("both").alias("caught_by"),
        windows_s,
        rate_s,
        try_subtract(windows_s, rate_s).alias("rate_lead_s"),
    )


def _get_first_detections(
    events: DataFrame, windowing: Windowing, thresholds: Thresholds
) -> DataFrame:
    """Return the earliest event time at which a window rule fires for each IP.

    An IP's first flagged window fires before it ends, so later events can be ignored, and only
    overlapping flagged windows can fire earlier. Events are joined to that window on IP and time
    bucket to avoid skew from high-volume IPs.
    """
    event_time = col("unix_time")
    window_start = col("start_s")
    flagged = flagged_windows(events, windowing, thresholds)
    earliest_windows = get_top_k_per_key(
        flagged, ["ip"], [window_start], -(-windowing.size // windowing.slide)
    )
    starts_by_ip = earliest_windows.groupBy("ip").agg(
        F.min(window_start).alias("first_s"), collect_list(window_start).alias("starts")
    )
    starts_by_ip = materialize(starts_by_ip, "first-windows")
    first_s = col("first_s")
    last_s = col("first_s") + (windowing.size - 1)
    bucket_ids = sequence(
        floor_div(first_s, windowing.size), floor_div(last_s, windowing.size)
    )
    time_buckets = starts_by_ip.select(
        "ip", first_s, explode(bucket_ids).alias("_slot")
    )
    per_second_counts = (
        lookup(
            events.withColumn("_slot", floor_div(event_time, windowing.size)),
            time_buckets,
            ["ip", "_slot"],
        )
        .filter(event_time.between(first_s, last_s))
        .groupBy("ip", event_time, "category_id")
        .agg(*sum_columns("clicks", "views"))
    )
    category_counts = (
        lookup(per_second_counts, starts_by_ip.drop("first_s"), ["ip"])
        .withColumn("start_s", explode("starts"))
        .filter(window_start <= event_time)
    )
    totals = compute_cumulative_totals(
        repartition_by_keys(category_counts, ["ip", "start_s"]), "unix_time"
    )
    return (
        totals.filter(is_bot(thresholds))
        .groupBy("ip")
        .agg(F.min(event_time).alias("windows_s"))
    )


def sweep_thresholds(
    events: DataFrame,
    labels: DataFrame,
    settings: Sequence[Thresholds],
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Count flagged windows and IPs per threshold setting, computing the windows only once.

    Each metric is first bucketized to the highest threshold it exceeds, plus one. This preserves
    every verdict and leaves only a few distinct metric combinations to evaluate per IP.
    """
    threshold_fields = {
        "total": "max_total",
        "ratio": "max_ratio",
        "categories": "max_categories",
    }
    param_grid = [asdict(setting) for setting in dict.fromkeys(settings)]
    exploded_settings = inline(
        arrays_zip(
            *(
                lit([row[k] for row in param_grid]).cast("array<long>").alias(k)
                for k in threshold_fields.values()
            )
        )
    )

    def bucketize(name: str, metric: Column) -> Column:
        limits_desc = sorted(
            {row[threshold_fields[name]] for row in param_grid}, reverse=True
        )
        return coalesce(
            *(when(metric > limit, limit + 1) for limit in limits_desc)
        ).alias(name)

    bucketed_metrics = (
        compute_window_runs(events, windowing)
        .select(
            "ip",
            "windows",
            *(bucketize(name, metric) for name, metric in rule_metrics().items()),
        )
        .filter(coalesce(*threshold_fields).isNotNull())
        .groupBy("ip", *threshold_fields)
        .agg(*sum_columns("windows"))
        .join(labels.select("ip", "is_bot"), "ip", "left")
    )
    flagged = (
        bucketed_metrics.select("*", exploded_settings)
        .filter(
            greatest(
                *(col(name) > col(field) for name, field in threshold_fields.items())
            )
        )
        .groupBy("ip", "is_bot", *threshold_fields.values())
        .agg(*sum_columns("windows"))
    )
    all_settings = events.sparkSession.range(1).select(exploded_settings)
    return (
        flagged.unionByName(all_settings, allowMissingColumns=True)
        .groupBy(*threshold_fields.values())
        .agg(
            sum_or_zero("windows").alias("flagged_windows"),
            count("ip").alias("flagged_ips"),
            count_if("is_bot").alias("labelled_bots"),
            count_if(~col("is_bot")).alias("labelled_people"),
        )
    )


def sweep_windowings(
    events: DataFrame,
    windowings: Sequence[Windowing],
    baseline: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count flagged windows and IPs per windowing, and IPs gained or missed versus ``baseline``."""
    configs = list(dict.fromkeys([baseline, *windowings]))
    runs = reduce(
        DataFrame.unionByName,
        (
            compute_window_runs(events, windowing).select(
                "ip",
                "windows",
                is_bot(thresholds).alias("is_bot"),
                lit(index).alias("number"),
            )
            for index, windowing in enumerate(configs)
        ),
    )
    agg_exprs = []
    for index in range(len(configs)):
        matches_config = col("number") == index
        window_count = col("windows")
        agg_exprs.append(
            sum_or_zero(when(matches_config, window_count)).alias(f"all_{index}")
        )
        agg_exprs.append(
            sum_or_zero(when(matches_config & col("is_bot"), window_count)).alias(
                f"flagged_{index}"
            )
        )

    def build_summary(windowing: Windowing) -> Column:
        index = configs.index(windowing)
        is_flagged = col(f"flagged_{index}") > 0
        in_baseline = col("flagged_0") > 0
        return struct(
            lit(windowing.size).cast("long").alias("size_s"),
            lit(windowing.slide).cast("long").alias("slide_s"),
            sum_or_zero(f"all_{index}").alias("n_windows"),
            sum_or_zero(f"flagged_{index}").alias("flagged_windows"),
            count_if(is_flagged).alias("flagged_ips"),
            count_if(is_flagged & ~in_baseline).alias("gained_ips"),
            count_if(~is_flagged & in_baseline).alias("missed_ips"),
        )

    return _aggregate_to_rows(
        runs.groupBy("ip").agg(*agg_exprs),
        [build_summary(config) for config in windowings],
    )


def compute_time_to_detection(
    events: DataFrame, span_s: int = RECENT_S, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return when trailing totals first flag each IP, and the latency from that session's start."""
    event_time = col("unix_time")
    first_detections = (
        compute_trailing_totals(events, span_s)
        .filter(is_bot(thresholds))
        .groupBy("ip")
        .agg(F.min(event_time).alias("caught_s"))
    )
    # Events in the same span_s bucket always share a session, so pre-aggregate by bucket.
    time_buckets = (
        lookup(events, materialize(first_detections, "caught"), ["ip"])
        .groupBy("ip", floor_div(event_time, span_s))
        .agg(
            F.min(event_time).alias("from_s"),
            saturating_add(F.max(event_time), span_s).alias("to_s"),
            F.max(when(event_time == col("caught_s"), event_time)).alias("caught_s"),
            sum_or_zero(when(event_time <= col("caught_s"), col("clicks"))).alias(
                "clicks_before"
            ),
            sum_or_zero(when(event_time > col("caught_s"), col("clicks"))).alias(
                "clicks_after"
            ),
        )
    )
    sessions = merge_intervals(
        time_buckets, *sum_columns("caught_s", "clicks_before", "clicks_after")
    )
    return sessions.filter(col("caught_s").isNotNull()).select(
        "ip",
        "caught_s",
        col("from_s").alias("visit_start_s"),
        (col("caught_s") - col("from_s")).alias("latency_s"),
        "clicks_before",
        "clicks_after",
    )


def get_verdicts_changed_by_duplicates(
    events: DataFrame,
    windowing: Windowing = Windowing(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the windows whose verdict changes when events are deduplicated by ``event_id``."""
    distinct_events = events.groupBy("event_id", "ip", "unix_time", "category_id").agg(
        *(F.sum(name).alias(f"raw_{name}") for name in ("clicks", "views")),
        *(F.max(name).alias(f"once_{name}") for name in ("clicks", "views")),
    )
    counters = ["raw_clicks", "raw_views", "once_clicks", "once_views"]
    flags = {
        "raw_flag": is_bot(thresholds, "raw_clicks", "raw_views"),
        "once_flag": is_bot(thresholds, "once_clicks", "once_views"),
    }
    runs = compute_window_runs(
        distinct_events, windowing, counters=counters
    ).withColumns(flags)
    return explode_runs_to_windows(
        runs.filter(col("raw_flag") != col("once_flag")), windowing
    ).select("ip", "start_s", *counters[:2], "raw_flag", *counters[2:], "once_flag")


def _aggregate_to_rows(rows: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Return one row per struct of aggregates, even if the input is empty."""
    return rows.agg(array(*agg_structs).alias("summaries")).select(inline("summaries"))
