"""Sampling of IP addresses for manual audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when, xxhash64

from clicksieve.operators.sequences import get_top_k_per_key
from clicksieve.storage.folders import materialize


def stratified_sample(
    verdicts: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` IPs per bot flag and traffic band (small, medium or large).

    Selects the smallest hashes of seed and IP. Sampling is uniform within a stratum and
    deterministic regardless of row order or task retries.
    """
    event_count = col("events")
    size_band = (
        when(event_count < 10, "small")
        .when(event_count < 100, "medium")
        .otherwise("large")
    )
    stratum_cols = ["is_bot", "size_band"]
    stratified = verdicts.select(
        "ip", "is_bot", size_band.alias("size_band"), event_count
    )
    population = materialize(stratified, "strata")
    sample = get_top_k_per_key(
        population, stratum_cols, [xxhash64(lit(seed), "ip"), col("ip")], per_stratum
    )
    sizes = population.groupBy(*stratum_cols).agg(count("*").alias("stratum_ips"))
    return sample.join(sizes, stratum_cols).select(
        "ip", *stratum_cols, "events", "stratum_ips"
    )
