"""Botnet detection: find coordinated IPs from their click patterns."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.models.features import filter_training_labels
from clicksieve.operators import botnets, campaigns, graphs
from clicksieve.plans.inputs import load_requests
from clicksieve.sources.tables import read_table


def lockstep_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs that clicked the same URL in the same second at least three times."""
    return botnets.lockstep(load_requests(spark, data_dir))


def botnet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the lockstep graph, with one row per member IP."""
    return botnets.lockstep_networks(load_requests(spark, data_dir))


def botnet_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link hourly components into campaigns across membership changes, splits and merges."""
    return campaigns.track_campaigns(load_requests(spark, data_dir))


def similar_ip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs whose clicked URL sets have high Jaccard similarity, regardless of timing."""
    return botnets.similar_clickers(load_requests(spark, data_dir))


def dense_click_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dense core of the IP-URL click graph by iteratively pruning low-degree nodes."""
    return botnets.click_farm_core(load_requests(spark, data_dir))


def suspicion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP in the click graph using personalised PageRank seeded with confirmed bots."""
    confirmed_bots = filter_training_labels(
        read_table(spark, data_dir, "ip_labels")
    ).filter("is_bot")
    edges = botnets.build_click_edges(load_requests(spark, data_dir))
    return graphs.personalised_pagerank(edges, confirmed_bots, passes=10, damping=0.85)
