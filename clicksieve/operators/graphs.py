"""Iterative graph algorithms. Passes are materialized in the shared folder to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    stack,
    when,
)

from clicksieve.operators.joins import lookup
from clicksieve.storage.folders import materialize, get_shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(a, b)`` with the minimum of its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten
    long chains geometrically. A node's neighbours are aggregated to their minimum and never
    collected, so high-degree nodes are not a bottleneck.
    """
    high, low = col("high"), col("low")
    ordered_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    ordered_edges = ordered_edges.filter(high != low)
    with get_shared_folder(edges.sparkSession).scratch() as scratch:
        while True:
            ordered_edges = materialize(
                _small_star(_large_star(ordered_edges)), "links", scratch
            )
            if _is_forest_of_stars(ordered_edges):
                break
        members = ordered_edges.select(
            explode(array(high, low)).alias("node"), low.alias("component")
        )
        return materialize(members.distinct(), "components")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def find_dense_core(edges: DataFrame, min_urls: int, min_ips: int) -> DataFrame:
    """Return the bipartite core of the distinct edges ``(ip, url)``: the largest subgraph in which
    every IP has at least ``min_urls`` edges and every URL has at least ``min_ips``.

    Low-degree nodes are pruned until none remain. Degrees are computed once; each pass only
    subtracts the edges of the nodes it removes. The edges are materialized again whenever the node
    count has halved.
    """
    ip, url = (
        expr(f"struct('{side}' AS side, {side} AS name)") for side in ("ip", "url")
    )
    directed_edges = stack(lit(2), ip, url, url, ip).alias("node", "neighbour")
    is_low_degree = col("degree") < when(col("node.side") == "ip", min_urls).otherwise(
        min_ips
    )

    def filter_edges(nodes: DataFrame, subgraph: DataFrame) -> DataFrame:
        for side in ("ip", "url"):
            names = nodes.filter(col("node.side") == side).select(
                col("node.name").alias(side)
            )
            subgraph = lookup(subgraph, names, [side], "left_semi")
        return subgraph

    with get_shared_folder(edges.sparkSession).scratch() as scratch:
        degrees = (
            edges.select(directed_edges).groupBy("node").agg(count("*").alias("degree"))
        )
        num_nodes_at_checkpoint = None
        while True:
            degrees = materialize(
                degrees.withColumn("is_weak", is_low_degree), "degrees", scratch
            )
            num_nodes, num_low_degree = degrees.agg(
                count("*"), count_if("is_weak")
            ).first()
            if not num_low_degree:
                return materialize(filter_edges(degrees, edges), "core-links")
            num_nodes_at_checkpoint = num_nodes_at_checkpoint or num_nodes
            if 2 * num_nodes <= num_nodes_at_checkpoint:
                edges, num_nodes_at_checkpoint = (
                    materialize(filter_edges(degrees, edges), "links", scratch),
                    num_nodes,
                )
            frontier = materialize(
                degrees.filter("is_weak").select("node"), "frontier", scratch
            )
            pruned_edges = lookup(
                edges.select(directed_edges), frontier, ["node"], "left_semi"
            )
            decrements = pruned_edges.groupBy(col("neighbour").alias("node")).count()
            remaining_nodes = degrees.filter(~col("is_weak")).join(
                decrements, "node", "left"
            )
            degrees = remaining_nodes.selectExpr(
                "node", "degree - zeroifnull(count) AS degree"
            )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Run personalised PageRank over distinct edges ``(ip, url)``, starting from ``seeds``.

    In each pass, a URL's score is the mean score of its IPs. An IP's score is then ``damping``
    times the mean score of its URLs, plus ``1 - damping`` if it is a seed.
    """
    seed_flags = seeds.select("ip", lit(True).alias("is_known"))
    prior = col("is_known").cast("double")
    ip_score = least((1 - damping) * prior + damping * avg("score"), lit(1.0)).alias(
        "score"
    )
    with get_shared_folder(edges.sparkSession).scratch() as scratch:
        flagged_edges = lookup(edges, seed_flags, ["ip"], "left").fillna(
            {"is_known": False}
        )
        flagged_edges = materialize(flagged_edges, "links", scratch)
        scores = (
            flagged_edges.select("ip", "is_known").distinct().withColumn("score", prior)
        )
        for iteration in range(passes):
            if iteration % 3 == 2:
                scores = materialize(scores, "scores", scratch)
            url_scores = (
                lookup(flagged_edges, scores.select("ip", "score"), ["ip"])
                .groupBy("url")
                .agg(avg("score").alias("score"))
            )
            scores = (
                lookup(flagged_edges, url_scores, ["url"])
                .groupBy("ip", "is_known")
                .agg(ip_score)
            )
        return materialize(scores, "spread-scores")
