"""Reports for tuning the detector's rules, thresholds and windows."""

from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import sampling, tuning, verdicts
from clicksieve.plans.inputs import load_events
from clicksieve.settings import Thresholds, Windowing
from clicksieve.sources.tables import read_table

CANDIDATE_THRESHOLDS = list(
    starmap(Thresholds, product((250, 500, 1000, 2000), (2, 3, 5, 8), (3, 5, 8, 12)))
)
CANDIDATE_WINDOWINGS = list(
    starmap(Windowing, [(60, 20), (300, 60), (600, 60), (600, 600), (3600, 300)])
)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall on the labelled IPs, per rule and for all three combined."""
    labels = read_table(spark, data_dir, "ip_labels")
    return tuning.rule_scores(load_events(spark, data_dir), labels)


def rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the IPs flagged by the window rules and the rate limit, and which fires first."""
    return tuning.compare_with_rate_limit(load_events(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled bots and humans flagged by each of the 64 threshold combinations."""
    labels = read_table(spark, data_dir, "ip_labels")
    return tuning.sweep_thresholds(
        load_events(spark, data_dir), labels, CANDIDATE_THRESHOLDS
    )


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flagged IPs gained or missed against the baseline, per window size and slide."""
    return tuning.sweep_windowings(load_events(spark, data_dir), CANDIDATE_WINDOWINGS)


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bot's active time and click count before its earliest possible detection."""
    return tuning.compute_time_to_detection(load_events(spark, data_dir))


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows whose verdict changes when redelivered events are deduplicated."""
    return tuning.get_verdicts_changed_by_duplicates(load_events(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample twenty IPs per stratum (verdict and traffic volume) for manual review."""
    return sampling.stratified_sample(
        verdicts.compute_ip_verdicts(load_events(spark, data_dir)), seed=seed
    )
