"""Approximate queries using sketches, histograms and a Bloom filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from clicksieve import jobs
from clicksieve.operators import bloom, sketches
from clicksieve.operators.cleaning import drop_nulls
from clicksieve.plans.inputs import load_events
from clicksieve.sources.tables import read_table
from clicksieve.storage.folders import new_output_path


def approx_window_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IPs per category and sliding window."""
    return sketches.estimate_category_reach(load_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs that sent approximately 1% or more of an hour's events."""
    return sketches.find_heavy_hitters(load_events(spark, data_dir))


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of the rule metrics, for threshold tuning."""
    return sketches.compute_metric_quantiles(
        load_events(spark, data_dir), [500, 900, 990, 999]
    )


def approx_partner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per partner and hour, then estimate the IP overlap between partner pairs."""
    audience_sketches = sketches.build_audience_sketches(
        read_table(spark, data_dir, "banner_requests")
    )
    return sketches.estimate_audience_overlap(
        jobs.publish(audience_sketches, new_output_path(spark, "audiences"))
    )


def blocklist_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both bot tables as one Bloom filter and probe it for every IP with traffic."""
    blocklist = read_table(spark, data_dir, "bot_table_renewed").unionByName(
        read_table(spark, data_dir, "bot_table_fixed")
    )
    bloom_filter = jobs.publish(
        bloom.build_filter(blocklist), new_output_path(spark, "blocklist-filter")
    )
    traffic = drop_nulls(read_table(spark, data_dir, "ad_events"), "ip")
    return bloom.probe_filter(
        traffic.groupBy("ip").agg(count("*").alias("events")), bloom_filter
    )
