"""Detect coordinated IPs from the URLs and timing of their clicks.

Requests have the columns ``ip``, ``url``, ``event_s`` and ``clicks``. A *hit* is a click on a
given URL in a given second.

Bots running the same commands produce the same clicks. Only one representative (``leader``) of
each group of equivalent IPs is compared, and the result is expanded to the others at the end.

IPs are compared by 64-bit hashes of their hits or URLs. A pair can only be miscounted by a hash
collision within that pair's own clicks, which is negligibly unlikely at any input size.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
    zeroifnull,
)

from clicksieve.functions.columns import sum_columns
from clicksieve.operators.cleaning import filter_clicks
from clicksieve.operators.graphs import find_dense_core
from clicksieve.operators.joins import lookup
from clicksieve.operators.overlap import (
    overlap_at_least,
    expand_representative_pairs,
    group_equivalent_members,
    jaccard_at_least,
    overlap_networks,
    overlapping_pairs,
    get_representative_sets,
    get_shared_tokens,
)
from clicksieve.storage.folders import materialize, storing_only_its_result

MIN_SHARED_HITS = 3


def build_click_edges(requests: DataFrame) -> DataFrame:
    """Return the distinct ``(ip, url)`` pairs with at least one click."""
    return filter_clicks(requests).select("ip", "url").distinct()


def build_hit_sets(requests: DataFrame, member: Column) -> DataFrame:
    """Materialize the distinct hits per ``member``, with each hit's hash as ``token``."""
    hits = (
        filter_clicks(requests)
        .select(member.alias("member"), "url", "event_s")
        .distinct()
    )
    return materialize(hits.withColumn("token", xxhash64("url", "event_s")), "hits")


@storing_only_its_result
def lockstep(requests: DataFrame, min_hits: int = MIN_SHARED_HITS) -> DataFrame:
    """Return the IP pairs that share at least ``min_hits`` hits, with overlap statistics."""
    hits = build_hit_sets(requests, col("ip"))
    groups = group_equivalent_members(hits, min_hits)
    inter_group = overlapping_pairs(
        get_representative_sets(hits, groups), overlap_at_least(min_hits), min_hits
    )
    # Pairing the representative with any one other member gives the overlap within a group.
    other_members = groups.filter(col("member") != col("leader")).groupBy("leader")
    intra_group = other_members.agg(F.min("member"), col("leader")).toDF(
        "small", "large", "large_leader"
    )
    pairs = inter_group.selectExpr("small", "large", "large AS large_leader").union(
        intra_group
    )
    pair_stats = (
        get_shared_tokens(pairs, hits)
        .groupBy("small", col("large_leader").alias("large"))
        .agg(
            count("*").alias("shared_hits"),
            count_distinct("url").alias("shared_urls"),
            F.min("event_s").alias("first_s"),
            F.max("event_s").alias("last_s"),
        )
    )
    return expand_representative_pairs(pair_stats, groups).select(
        *_ordered_pair(), *pair_stats.columns[2:]
    )


def find_botnets(hits: DataFrame, min_hits: int = MIN_SHARED_HITS) -> DataFrame:
    """Return each ``member`` in lockstep with others, with its degree ``n_links`` and ``network``.

    A network is a connected component of the lockstep graph, identified by its smallest member.
    Edges within equivalence groups and large cliques are counted without being enumerated.
    """
    groups = group_equivalent_members(hits, min_hits)
    weights = groups.filter("member = leader").selectExpr(
        "member", "headcount AS weight"
    )
    representative_hits = get_representative_sets(
        hits.select("member", "token"), groups
    )
    networks = overlap_networks(
        representative_hits, weights, min_hits
    ).withColumnRenamed("member", "leader")
    members = lookup(groups, networks, ["leader"], "left").select(
        "member",
        coalesce("network", "leader").alias("network"),
        (col("headcount") - 1 + zeroifnull("neighbours")).alias("n_links"),
    )
    return materialize(members.filter(col("n_links") > 0), "networks")


@storing_only_its_result
def lockstep_networks(
    requests: DataFrame, min_hits: int = MIN_SHARED_HITS
) -> DataFrame:
    """Return each IP that is in lockstep with another, with the ``botnet`` it belongs to."""
    members = find_botnets(build_hit_sets(requests, col("ip")), min_hits).toDF(
        "ip", "botnet", "n_links"
    )
    sizes = members.groupBy("botnet").agg(count("*").alias("botnet_size"))
    return lookup(members, sizes, ["botnet"]).select(
        "ip", "botnet", "botnet_size", "n_links"
    )


@storing_only_its_result
def similar_clickers(
    requests: DataFrame, min_similarity: Fraction = Fraction(3, 5), min_urls: int = 5
) -> DataFrame:
    """Return the IP pairs whose clicked URL sets have Jaccard similarity >= ``min_similarity``."""
    url_tokens = (
        filter_clicks(requests).select("ip", xxhash64("url")).toDF("member", "token")
    )
    url_sets = materialize(url_tokens.distinct(), "clicked-urls")
    min_overlap = jaccard_at_least(min_similarity)
    shared = col("shared")
    size = col("size")
    groups = group_equivalent_members(
        url_sets, ceil(min_similarity * min_urls), same_size=True
    )
    groups = groups.filter((size >= min_urls) & (shared >= min_overlap.with_any(size)))
    inter_group = overlapping_pairs(
        get_representative_sets(url_sets, groups), min_overlap, min_urls
    )
    intra_group = (
        groups.filter("member = leader AND headcount > 1")
        .filter(shared >= min_overlap.of_pair(size, size))
        .select("leader", "leader", size, size, shared)
    )
    return expand_representative_pairs(inter_group.union(intra_group), groups).select(
        *_ordered_pair(),
        shared.alias("shared_urls"),
        (shared / (col("small_size") + col("large_size") - shared)).alias("similarity"),
    )


@storing_only_its_result
def click_farm_core(
    requests: DataFrame, min_urls: int = 5, min_ips: int = 3
) -> DataFrame:
    """Return the IPs and URLs in the click graph's dense core, with in-core and total degrees."""
    edges = materialize(build_click_edges(requests), "click-links")
    core = find_dense_core(edges, min_urls, min_ips)
    nodes = create_map(lit("ip"), "ip", lit("url"), "url")
    endpoints = explode(nodes).alias("node_kind", "node")
    return (
        core.select(endpoints, lit(1).alias("core_links"))
        .unionByName(
            edges.select(endpoints, lit(1).alias("all_links")), allowMissingColumns=True
        )
        .groupBy("node_kind", "node")
        .agg(*sum_columns("core_links", "all_links"))
        .filter(col("core_links") > 0)
    )


def _ordered_pair() -> list[Column]:
    return [
        least("small", "large").alias("ip_a"),
        greatest("small", "large").alias("ip_b"),
    ]
