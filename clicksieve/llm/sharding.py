"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a hash of the document
id and the child's name, and the highest score is selected (CRUSH straw buckets, Weil et al. 2006).
A score is independent of the child's siblings, so documents move only into, out of or within a
subtree whose weight has changed.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    get,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from clicksieve.llm.frames import nested_literal, columns_except

PIECES = 1 << 16
"""Total number of hash buckets for slot numbering across all shards, with at least one per shard."""


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    count: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions sequentially.

    If all regions are full, adding a shard creates a new region and documents move only to that
    shard.
    """
    racks = [
        divmod(number // shards_per_rack, racks_per_region) for number in range(count)
    ]
    return [
        Shard(n, f"region-{region}", f"rack-{rack}")
        for n, (region, rack) in enumerate(racks)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key, which may be null. Zero-weight shards receive no keys."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    if any(shard.weight < 0 for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError("weights must not be negative, and one must be positive")

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, child["name"]), 12) + 0.5) / 2.0**52
        return struct(log(uniform) / child["weight"], child["id"].alias("id"))

    node_id = lit(0)
    for level in _build_tree_levels(layout):
        children = nested_literal(
            level, "array<array<struct<id: int, name: string, weight: double>>>"
        )
        node_id = array_max(transform(get(children, node_id), score_child))["id"]
    return node_id


def assign_shards(docs: DataFrame, layout: Sequence[Shard]) -> DataFrame:
    """Add ``shard``, keyed only on ``doc_id``, and ``slot``, a contiguous zero-based index within it.

    Slots are ordered by a hash of the id, giving each shard a reproducible pseudorandom order. Rows
    with the same id, including null, share a shard and get adjacent slots. To avoid sorting a whole
    shard in one task, rows are numbered within hash buckets (see ``PIECES``) and then offset using
    a broadcast table with one row per bucket.
    """
    bucketed_docs = docs.select(
        struct("*").alias("row"),
        shard_for_key(col("doc_id"), layout).alias("shard"),
        xxhash64("doc_id").alias("draw"),
    ).withColumn("piece", pmod("draw", lit(max(1, PIECES // len(layout)))))
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("piece"))
    bucket_counts = bucketed_docs.groupBy("shard", "piece").count()
    offsets = bucket_counts.select(
        "shard", "piece", (cumulative_count - col("count")).alias("offset")
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", "piece").orderBy("draw")) - 1
    )
    return (
        bucketed_docs.withColumn("place", index_in_bucket)
        .join(broadcast(offsets), ["shard", "piece"], "left")
        .select(
            *columns_except(docs, ["shard", "slot"], inside="row"),
            "shard",
            (col("offset") + col("place")).alias("slot"),
        )
    )


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet files of consecutive slots."""
    partitioned_docs = sharded_docs.repartition(
        "shard", floor(col("slot") / rows_per_file)
    )
    writer = partitioned_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _build_tree_levels(layout: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes of each tree level, grouped by parent. A leaf's id is its shard number."""
    leaf_weights = {(s.region, s.rack, s.number): s.weight for s in layout if s.weight}
    levels, parents = [], [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for path, weight in leaf_weights.items():
            weights[path[:depth]] += weight
        children = {parent: [] for parent in parents}
        for index, (path, weight) in enumerate(weights.items()):
            child = {"name": "/".join(map(str, path)), "weight": weight}
            children[path[:-1]].append(
                child | {"id": path[-1] if depth == 3 else index}
            )
        levels.append(list(children.values()))
        parents = list(weights)
    return levels
