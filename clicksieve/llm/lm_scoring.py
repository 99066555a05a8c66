"""Stupid backoff (Brants et al. 2007), as joins of n-grams to hash-partitioned count tables.

Documents are dealt into blocks. A block is exploded into its n-grams, which are counted and sent to
the partition of their hash. There they are added up to the count table, or joined to it; the counts
found go back to the block, where they are summed per document.

A block sends each of its n-grams once, so the commonest word weighs on a partition no more than any
other. The n-grams that go from one block to one partition share a row, at five or six bytes each.
An n-gram is known by its partition and 47 more bits of its hash, so it is mistaken for another once
in a hundred million times. From a terabyte of text on, the 64 bits of the hash are the limit.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from clicksieve.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    lower_case_word_hashes,
    ngram_hashes,
    raw_bytes,
    run_bounds,
)

BACKOFF = 0.4

BLOCK_BYTES = 8 << 20
"""The text in a block. For each length of n-gram there are as many partitions as blocks."""

_NUM_FINGERPRINTS = 2**47
_ROW_BYTES = 16


@dataclass(frozen=True)
class NgramCountTable:
    """The counts of all n-grams up to ``order``, in so many ``partitions`` for each length.

    ``rows`` has one row for each partition. The n-gram of no words counts all words.
    """

    rows: DataFrame
    order: int
    partitions: int


def count_ngrams(
    corpus: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NgramCountTable:
    """Count the n-grams of all texts, with A to Z in lower case. None is pruned."""
    blocks, partitions = _assign_blocks(corpus, block_bytes)
    ngrams = _explode_ngrams(blocks, order, partitions).repartition(
        partitions, "partition"
    )
    return _build_count_table(ngrams, order, partitions)


def score_documents(
    docs: DataFrame, table: NgramCountTable, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score texts by the counts of another corpus. The result is that of :func:`score_corpus`.

    If there is more text than the table was made from, its partitions are copied to share the work.
    """
    blocks, n_blocks = _assign_blocks(docs, block_bytes)
    copies = math.ceil(n_blocks / table.partitions)
    first = col("partition") * copies
    ngrams = _explode_ngrams(blocks, table.order, table.partitions)
    asked = ngrams.withColumn("partition", first + col("source") % copies)
    rows = table.rows.withColumn(
        "partition", F.explode(sequence(first, first + (copies - 1)))
    )
    return _score_blocks(
        blocks, n_blocks, asked, replace(table, rows=rows), counted=False
    )


def score_corpus(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each text by the counts of all the other rows; by its own, it would never back off.

    A word scores the count of the longest n-gram that ends with it and has been seen, divided by
    the count of that n-gram without the word, times ``BACKOFF`` for each word of context given up.
    Without context it scores ``max(count, 1) / (all words + 1)``.

    For each row, also one with a null or repeated id, this returns only ``doc_id``, ``n_words``,
    ``n_backoffs`` (words that gave up context), ``n_unseen`` (words never seen), ``log10_score``
    (the sum over the words) and ``perplexity``. A text that is null or has no word gets zeros and
    a null perplexity.
    """
    blocks, partitions = _assign_blocks(docs, block_bytes)
    ngrams = _explode_ngrams(blocks, order, partitions).repartition(
        partitions, "partition"
    )
    return _score_blocks(
        blocks,
        partitions,
        ngrams,
        _build_count_table(ngrams, order, partitions),
        counted=True,
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """``(block, doc_id, compressed)`` and the number of blocks.

    Texts are compressed here because a shuffle's own codec, made for speed, does little for prose.
    """

    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor(1).compress, raw_bytes(texts).lists())
        )

    size = F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)
    blocks = math.ceil((docs.agg(size).first()[0] or 1) / block_bytes)
    block = pmod(xxhash64("doc_id", "text"), lit(blocks)).cast("int")
    compressed = arrow_udf(compress, "binary")("text").alias("compressed")
    dealt = docs.select(block.alias("block"), col("doc_id").cast("long"), compressed)
    return dealt.repartition(blocks, "block"), blocks


def _explode_ngrams(blocks: DataFrame, order: int, partitions: int) -> DataFrame:
    """``(partition, source, ngrams)``: the counted n-grams of a source block in a partition."""

    def of_length(words: RaggedArray, n: int) -> pa.Table:
        keys, counts = np.unique(_ngram_keys(words, n, partitions), return_counts=True)
        targets, fingerprints = np.divmod(keys, _keys_per_partition(partitions))
        cuts = run_bounds(targets)
        numbers = n * partitions + targets[cuts[:-1]].astype(np.int32)
        return pa.table(
            {"partition": numbers, "ngrams": _pack(fingerprints, counts, cuts)}
        )

    def explode(block: pa.Table) -> pa.Table:
        words = _hash_block_words(block)
        rows = pa.concat_tables(of_length(words, n) for n in range(order + 1))
        return rows.append_column("source", pa.repeat(block["block"][0], len(rows)))

    schema = "partition int, ngrams struct<gaps: binary, counts: binary>, source int"
    return blocks.groupBy("block").applyInArrow(explode, schema)


def _build_count_table(
    ngrams: DataFrame, order: int, partitions: int
) -> NgramCountTable:
    def add_up(sources: pa.Array, packed: pa.Array) -> pa.Scalar:
        keys, counts = _unpack(packed)
        by_key = np.argsort(keys.values)
        keys = keys.values[by_key]
        firsts = run_bounds(keys)[:-1]
        totals = np.add.reduceat(counts[by_key], firsts)
        return _pack(keys[firsts], totals, np.array([0, len(firsts)]))[0]

    # With all columns in use, this reads the same shuffle as a join of the same n-grams.
    total = arrow_udf(add_up, ngrams.schema["ngrams"].dataType)
    rows = ngrams.groupBy("partition").agg(total("source", "ngrams").alias("ngrams"))
    return NgramCountTable(rows, order, partitions)


def _score_blocks(
    blocks: DataFrame,
    n_blocks: int,
    ngrams: DataFrame,
    table: NgramCountTable,
    counted: bool,
) -> DataFrame:
    """If the texts are ``counted`` in the table, each text's own share is taken off."""
    order, partitions = table.order, table.partitions

    def sum_up(block: pa.Table, found: pa.Table) -> pa.Table:
        words = _hash_block_words(block)
        totals = _from_varints(found.sort_by("partition")["totals"]).values.view(
            np.int64
        )
        counts = []
        for n in range(order + 1):
            whole = words.places() >= n - 1
            distinct, ngrams = np.unique(
                _ngram_keys(words, n, partitions), return_inverse=True
            )
            own = _count_within_text(ngrams, words.owners()[whole]) if counted else 0
            counts.append(np.zeros(len(whole), np.int64))
            counts[n][whole] = totals[ngrams] - own
            totals = totals[len(distinct) :]
        return pa.table(
            {"doc_id": block["doc_id"], **_compute_backoff_scores(words, counts)}
        )

    joined = ngrams.groupBy("partition").cogroup(table.rows.groupBy("partition"))
    found = joined.applyInArrow(
        _lookup_counts, "source int, partition int, totals binary"
    )
    found = found.repartition(n_blocks, "source")
    schema = (
        "doc_id long, n_words long, n_backoffs long, n_unseen long, log10_score double"
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(found.groupBy("source"))
        .applyInArrow(sum_up, schema)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _lookup_counts(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Left-join the n-grams of a partition to its counts. Their order stands for their keys."""
    wanted, _ = _unpack(asked["ngrams"])
    known, counts = _unpack(table["ngrams"])
    at = np.searchsorted(known.values, wanted.values)
    totals = np.pad(counts, (0, 1))[at] * (
        np.pad(known.values, (0, 1))[at] == wanted.values
    )
    answers = _to_varints(RaggedArray(totals, wanted.bounds))
    return asked.select(["source", "partition"]).append_column("totals", answers)


def _hash_block_words(block: pa.Table) -> RaggedArray:
    texts = map(
        zstandard.ZstdDecompressor().decompress, raw_bytes(block["compressed"]).lists()
    )
    return lower_case_word_hashes(pa.array(texts, pa.large_binary()))


def _keys_per_partition(partitions: int) -> int:
    return min(_NUM_FINGERPRINTS, (2**64 - 1) // partitions)


def _ngram_keys(words: RaggedArray, n: int, partitions: int) -> np.ndarray:
    """Partition and fingerprint of each whole n-gram of the texts, in order."""
    if not n:
        return np.zeros_like(words.values)
    hashes = ngram_hashes(words, n)[words.places() >= n - 1]
    return hashes % (partitions * _keys_per_partition(partitions))


def _count_within_text(ngrams: np.ndarray, owners: np.ndarray) -> np.ndarray:
    entries = np.sort(ngrams << 32 | np.arange(len(ngrams)))
    positions = entries & 0xFFFFFFFF
    sizes = np.diff(run_bounds(entries - positions + owners[positions]))
    times = np.empty(len(ngrams), np.int64)
    times[positions] = np.repeat(sizes, sizes)
    return times


def _compute_backoff_scores(
    words: RaggedArray, counts: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """``counts[n]`` holds the count of the n-gram that ends with each word, or 0 if none does."""
    owners, places = words.owners(), words.places()
    scores = np.maximum(counts[1], 1) / (counts[0] + 1)
    backed_off = np.zeros(len(owners), bool)
    for n in range(2, len(counts)):
        seen = counts[n] > 0
        missed = ~seen & (places >= n - 1)
        scores[missed] *= BACKOFF
        np.divide(
            counts[n], np.roll(counts[n - 1], 1).clip(counts[n]), out=scores, where=seen
        )
        backed_off |= missed

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owners, values, len(words.sizes())).astype(np.float64)

    return {
        "n_words": words.sizes(),
        "n_backoffs": per_text(backed_off).astype(np.int64),
        "n_unseen": per_text(counts[1] == 0).astype(np.int64),
        "log10_score": per_text(np.log10(scores)),
    }


def _pack(
    fingerprints: np.ndarray, counts: np.ndarray, cuts: np.ndarray
) -> pa.StructArray:
    """A row between each two cuts: the gaps between its rising fingerprints, and their counts."""
    gaps = np.diff(fingerprints, prepend=np.uint64(0))
    gaps[cuts[:-1]] = fingerprints[cuts[:-1]]
    fields = [_to_varints(RaggedArray(values, cuts)) for values in (gaps, counts)]
    return pa.StructArray.from_arrays(fields, ["gaps", "counts"])


def _unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[RaggedArray, np.ndarray]:
    gaps, counts = map(_from_varints, packed.flatten())
    sums = np.cumsum(np.pad(gaps.values, (1, 0)))
    fingerprints = sums[1:] - np.repeat(sums[gaps.bounds[:-1]], gaps.sizes())
    return RaggedArray(fingerprints, gaps.bounds), counts.values


def _to_varints(numbers: RaggedArray) -> pa.BinaryArray:
    """Each list as bytes of seven bits, lowest first. The eighth bit says that more follow."""
    digits = [numbers.values.astype(np.uint8) & 0x7F]
    used = [np.ones(len(numbers.values), bool)]
    rest = numbers.values >> 7
    while (goes_on := rest > 0).any():
        digits[-1] |= goes_on.view(np.uint8) << 7
        digits.append(rest.astype(np.uint8) & 0x7F)
        used.append(goes_on)
        rest >>= 7
    data = np.stack(digits, axis=1)[np.stack(used, axis=1)]
    offsets = sizes_to_bounds(np.sum(used, axis=0, dtype=np.uint8))[
        numbers.bounds
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_varints(packed: pa.Array | pa.ChunkedArray) -> RaggedArray:
    data, bounds = raw_bytes(packed)
    lasts = np.flatnonzero(data < 0x80)
    sizes = np.diff(lasts, prepend=-1)
    numbers = data[lasts].astype(np.uint64)
    for back in range(1, sizes.max(initial=0)):
        lower = data.take(lasts - back, mode="clip") & 0x7F
        numbers = np.where(sizes > back, numbers << 7 | lower, numbers)
    return RaggedArray(numbers, np.searchsorted(lasts, bounds))
