"""Near-duplicate documents by MinHash with tensored banding.

Plain banding computes fresh minhashes for every table. Here a document gets a small collection of
half keys, and every pair of them is the key of one table (Andoni and Indyk 2006). The 28 halves of
4 minhashes make 378 tables from 112 minhashes instead of 3,024. Two documents are candidates if two
of their halves agree, which a pair at a similarity of 0.8 misses once in 120,000 times, and a pair
at 0.85 once in 30 million. Candidates are confirmed on their full sets.

No bucket is ever paired up or gathered in a task. Equal sets count once. Each document is first
compared with its *anchor*, the most central document that it shares a bucket with, which settles a
crowd of close copies in linear time. What remains is compared block against block, in tiles of
bounded size that return only the links that connect something new.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clicksieve.llm.frames import columns_except, with_struct_fields
from clicksieve.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    lower_case_word_hashes,
    mix64,
    ngram_hashes,
    iter_batches,
    run_bounds,
)
from clicksieve.operators.graphs import connected_components
from clicksieve.operators.joins import lookup
from clicksieve.storage.folders import (
    Folder,
    materialize,
    get_shared_folder,
    storing_only_its_result,
)

_SHINGLES_PER_ROW = 256
"""What a document adds to the size of a block besides its shingles."""


@dataclass(frozen=True)
class SimilarityConfig:
    """When documents are linked, and how their candidates are found."""

    shingle_words: int = 5
    min_percent: int = 80
    halves: int = 28
    hashes_per_half: int = 4
    block_shingles: int = 1 << 19
    """The size of a block. It decides only where the work is done."""


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, and nothing else.

    A document's set holds its distinct shingles, with A to Z in lower case; fewer words than a
    shingle make one. Documents are linked if their Jaccard similarity is ``min_percent`` or more.
    ``component_id`` is the smallest id that links lead to, and that document is ``kept``.

    A text that is null or has no word is linked with nothing. Neither is a row without an id: it is
    kept, with a null component. Rows with the same id are one document, linked by any of its texts.
    """
    texts = docs.select("doc_id", "text")
    sketches = materialize(
        with_struct_fields(texts, _minhash_sketch(similarity)).drop("text"), "sketches"
    )
    linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    with get_shared_folder(docs.sparkSession).scratch() as scratch:
        originals = linkable.groupBy("digest").agg(F.min("doc_id").alias("original"))
        known = materialize(lookup(linkable, originals, ["digest"]), "known", scratch)
        is_original = col("doc_id") == col("original")
        copies = known.filter(~is_original).select("doc_id", "original").toDF("a", "b")
        links = _find_duplicate_edges(
            texts, known.filter(is_original), similarity, scratch
        )
        components = connected_components(
            materialize(links.union(copies), "links", scratch)
        )
    labelled = lookup(
        sketches, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    component = coalesce("component", "doc_id")
    kept = component.eqNullSafe(col("doc_id")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows that :func:`near_duplicate_groups` keeps, with all their columns.

    Of several rows with one id, the one with the greatest text stays. Rows without an id all stay.
    """
    surplus = surplus_ids(docs, similarity)
    rows = docs.select("doc_id", struct("*").alias("row"))
    single = lookup(rows, surplus.select("doc_id"), ["doc_id"], "left_anti")
    repeated = lookup(
        rows, surplus.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    one_each = repeated.groupBy("doc_id").agg(
        max_by("row", struct("row.text")).alias("row")
    )
    return single.union(one_each).select(*columns_except(docs, [], inside="row"))


@storing_only_its_result
def surplus_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """The ids that aren't ``kept``, and those that several rows have."""
    groups = find_near_duplicate_groups(docs, similarity).filter(
        col("doc_id").isNotNull()
    )
    return (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )


def _find_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Confirmed links ``(a, b)`` that connect all that the confirmed candidates connect."""
    buckets = materialize(_find_candidate_buckets(sketches), "buckets", scratch)
    anchors = buckets.groupBy("doc_id").agg(F.max("centre")["doc_id"].alias("anchor"))
    candidates = texts.join(anchors, "doc_id").distinct()
    sets = with_struct_fields(
        candidates, _minhash_sketch(similarity, with_sets=True)
    ).drop("text", "digest")
    sets = materialize(sets, "sets", scratch)
    placed = materialize(_compare_with_anchors(sets, similarity), "placed", scratch)
    tiles = _assign_tiles(buckets, placed, similarity.block_shingles, scratch)

    def confirm(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity.min_percent)

    settled = placed.filter("settled").select("doc_id", "anchor").toDF("a", "b")
    filled = tiles.join(sets.select("doc_id", "halves", "shingles"), "doc_id")
    return settled.union(
        filled.groupBy("low", "high").applyInArrow(confirm, settled.schema)
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """``(doc_id, bucket, centre)`` for the buckets of all tables that hold two documents or more.

    Only halves that another document has too can make such a bucket. The ``centre`` is the member
    whose halves are the most common, which in a crowd of copies is the least altered one.
    """
    halves = sketches.select("doc_id", explode("halves").alias("half"))
    common = halves.groupBy("half").count().filter(col("count") > 1)
    shared = (
        lookup(halves, common, ["half"])
        .groupBy("doc_id")
        .agg(collect_set("half").alias("halves"), F.sum("count").alias("popularity"))
    )
    later = F.slice("halves", col("place") + 2, F.size("halves"))
    entries = (
        shared.select("*", posexplode("halves").alias("place", "first"))
        .withColumn("second", explode(later))
        .select(
            "doc_id",
            "popularity",
            col("first").bitwiseXOR(col("second")).alias("bucket"),
        )
    )
    centres = (
        entries.groupBy("bucket")
        .agg(
            F.max(struct("popularity", "doc_id")).alias("centre"),
            F.count("*").alias("members"),
        )
        .filter(col("members") > 1)
    )
    return lookup(entries, centres, ["bucket"]).select("doc_id", "bucket", "centre")


def _compare_with_anchors(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """``(doc_id, anchor, settled, size)``; a settled document is linked with its anchor."""
    anchors = sets.select(
        col("doc_id").alias("anchor"), col("shingles").alias("others")
    )
    shared = F.size(array_intersect("shingles", "others")).cast("long")
    linked = _is_similar(
        shared, col("n_shingles") + F.size("others"), similarity.min_percent
    )
    size = F.sum(col("n_shingles") + _SHINGLES_PER_ROW)
    pairs = lookup(sets, anchors, ["anchor"]).groupBy("doc_id", "anchor")
    return pairs.agg(F.max(linked).alias("settled"), size.alias("size"))


def _assign_tiles(
    buckets: DataFrame, placed: DataFrame, block_size: int, scratch: Folder
) -> DataFrame:
    """Send each document to the tile ``(low, high)`` of its block and each block that it meets.

    A block holds settled or unsettled documents of one anchor. Settled documents of the same anchor
    are connected already and need not meet.
    """
    kind = ["anchor", "settled"]
    pieces = placed.groupBy(*kind).agg(ceil(F.sum("size") / block_size).alias("pieces"))
    block = struct(*kind, pmod(xxhash64("doc_id"), col("pieces")).alias("piece"))
    blocks = lookup(placed, pieces, kind).select("doc_id", block.alias("block"))
    members = materialize(
        buckets.drop("centre").join(blocks, "doc_id"), "members", scratch
    )
    present = members.groupBy("bucket").agg(
        sort_array(collect_set("block")).alias("present")
    )
    own = col("block")
    open_blocks = F.filter(
        "present",
        lambda other: ~(own.settled & other.settled & (own.anchor == other.anchor)),
    )
    met = array_distinct(flatten(collect_set(open_blocks)))
    return (
        lookup(members, present, ["bucket"])
        .groupBy("doc_id", "block")
        .agg(met.alias("met"))
        .withColumn("other", explode("met"))
        .select(
            "doc_id",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            (own <= col("other")).alias("in_low"),
            (own >= col("other")).alias("in_high"),
            when(own.settled, own.anchor).otherwise(col("doc_id")).alias("component"),
        )
    )


def _is_similar(shared, sum_of_sizes, min_percent: int):
    """100 * intersection >= min_percent * union, for columns and arrays alike."""
    return shared * (100 + min_percent) >= sum_of_sizes * min_percent


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Confirm the candidates between the two blocks of a tile, skipping those already connected."""
    shingles = tile["shingles"].combine_chunks()
    distinct, numbers = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    sets = RaggedArray(numbers, sizes_to_bounds(sizes)).lists()
    halves = tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    components = np.unique(tile["component"].to_numpy(), return_inverse=True)[1]
    waiting = tile["in_high"].to_numpy().copy()
    is_member = np.zeros(len(distinct), bool)
    links = []
    for one in np.flatnonzero(tile["in_low"].to_numpy()):
        waiting[one] = False
        others = np.flatnonzero(waiting & (components != components[one]))
        others = others[(halves[others] == halves[one]).sum(axis=1) >= 2]
        if not len(others):
            continue
        is_member[sets[one]] = True
        hits = is_member[np.concatenate([sets[other] for other in others.tolist()])]
        is_member[sets[one]] = False
        shared = np.add.reduceat(
            hits, sizes_to_bounds(sizes[others])[:-1], dtype=np.int64
        )
        similar = others[_is_similar(shared, sizes[others] + sizes[one], min_percent)]
        reached, firsts = np.unique(components[similar], return_index=True)
        components[np.isin(components, reached)] = components[one]
        links += [(one, other) for other in similar[firsts]]
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table(
        {"a": tile["doc_id"].take(ends[:, 0]), "b": tile["doc_id"].take(ends[:, 1])}
    )


def _minhash_sketch(similarity: SimilarityConfig, with_sets: bool = False) -> Column:
    """The size, 128-bit digest and half keys of the set of ``text``, and on request the set."""

    def describe(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, similarity.shingle_words)
        halves = compute_half_keys(sets, similarity).view(np.int64)
        fields = {
            "n_shingles": sets.sizes(),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets.lists()), pa.binary()),
            "halves": pa.array(list(halves), pa.list_(pa.int64())),
        }
        if with_sets:
            fields["shingles"] = pa.ListArray.from_arrays(
                sets.bounds, sets.values.view(np.int64)
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([describe(some) for some in iter_batches(texts)])

    fields = "n_shingles long, digest binary, halves array<long>"
    return arrow_udf(
        sketch, f"{fields}, shingles array<long>" if with_sets else fields
    )("text")


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    words = lower_case_word_hashes(texts)
    sets = []
    for endings in RaggedArray(
        ngram_hashes(words, shingle_words), words.bounds
    ).lists():
        shingles = np.sort(endings[min(shingle_words, len(endings)) - 1 :])
        sets.append(shingles[run_bounds(shingles)[:-1]])
    return RaggedArray(
        np.concatenate(sets), sizes_to_bounds([len(each) for each in sets])
    )


def compute_half_keys(sets: RaggedArray, similarity: SimilarityConfig) -> np.ndarray:
    """A row for each set, with one hash of ``hashes_per_half`` minhashes for each half."""
    count = similarity.halves * similarity.hashes_per_half
    factors = mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
    filled = sets.sizes() > 0
    firsts = sets.bounds[:-1][filled]
    shingles = sets.values.astype(np.uint32) | 1
    minhashes = np.array(
        [np.minimum.reduceat(shingles * factor, firsts) for factor in factors]
    )
    keys = np.arange(1, similarity.halves + 1, dtype=np.uint64)[:, None] << 32
    for layer in np.split(minhashes, similarity.hashes_per_half):
        keys = mix64(keys + layer)
    halves = np.zeros((len(filled), similarity.halves), np.uint64)
    halves[filled] = keys.T
    return halves
