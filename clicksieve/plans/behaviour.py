"""Behavioural profiling and modelling to detect bots that stay below every rule threshold."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.models import anomalies, classifier, clusters, markov
from clicksieve.operators import paths, verdicts
from clicksieve.plans.inputs import load_events
from clicksieve.sources.tables import read_table


def cadence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-event time statistics per IP. Bots have more regular timing than humans."""
    return paths.compute_gap_stats(load_events(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transition counts and probabilities for flagged and unflagged IPs."""
    events = load_events(spark, data_dir)
    return paths.build_transition_matrix(
        paths.get_category_transitions(events), verdicts.get_flagged_ips(events)
    )


def transition_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP's category sequence under the bot and human Markov models."""
    labels = read_table(spark, data_dir, "ip_labels")
    return markov.score_paths(load_events(spark, data_dir), labels)


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled IPs and predict each IP's bot probability."""
    labels = read_table(spark, data_dir, "ip_labels")
    return classifier.classify_ips(load_events(spark, data_dir), labels)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all IPs by anomaly score. No labels are required."""
    return anomalies.rank_anomalies(load_events(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each IP to one of six behavioural clusters."""
    return clusters.cluster_ips(load_events(spark, data_dir))
