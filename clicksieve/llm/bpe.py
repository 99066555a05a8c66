"""Byte-level BPE tokenization with Spark higher-order functions.

Each word starts as an array of single bytes. A fold then repeatedly merges the adjacent pair with
the lowest rank in a literal map. Only distinct words are encoded: frequent words once per corpus,
and rare words once per document. Texts are never shuffled and words are never used as a join key,
so common words don't cause data skew.

The fold is quadratic in word length. Words longer than ``MAX_FOLD_WORD_BYTES`` fall back to a
heap-based implementation that produces the same merges.
"""

import base64
import heapq
import os
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    floor,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from clicksieve.llm.frames import nested_literal, text_or_empty, with_struct_fields
from clicksieve.llm.memory import release_buffers
from clicksieve.llm.words import RaggedArray, sizes_to_bounds, iter_batches, raw_bytes
from clicksieve.storage.folders import materialize, get_shared_folder

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
"""Pre-tokenization regex for the vocabularies with 50,256 ranks."""

FREQUENT_WORD_BYTES = 16 << 20
"""Size limit for the broadcast table of frequent words. It doesn't affect the token ids."""

MAX_FOLD_WORD_BYTES = 1024

_ENTRY_BYTES = 8
_BATCH_BYTES = 16 << 20
_RANK_BUCKETS = 1 << 15
_NO_MERGE = (2**31 - 1) << 32

# Lookup table: 1 for bytes that never start a UTF-8 whitespace character.
_NON_SPACE_LEAD_BYTES = bytes(
    byte not in (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which also serve as token ids, and the regex that splits text into words.

    Like the standard patterns, the regex must match every character, and must start a new word at
    each space that is followed by a non-whitespace character.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Vocabulary":
        """Load one Base64 token and rank per line. ``directory`` defaults to ``TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without special tokens.

    Null or empty text yields no tokens. Ties between merges of equal rank go to the leftmost pair.
    Each row's ids depend only on its own text.
    """
    text = make_valid_utf8(text_or_empty()).alias("text")
    pattern = vocabulary.pattern
    rank_map = _build_rank_map(vocabulary)
    frequent_words = _encode_frequent_words(
        _count_words(docs.select(text), pattern), rank_map, frequent_word_bytes
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (frequent_words, dict(vocabulary.ranks))
    )

    def encode_known_words(texts: pa.Array) -> pa.Array:
        word_batches = (
            split_words(batch, pattern) for batch in iter_batches(texts, _BATCH_BYTES)
        )
        partial_encodings = pa.concat_arrays(
            [_lookup_token_ids(*words, *lookup_bc.value) for words in word_batches]
        )
        release_buffers()
        return partial_encodings

    def encode_rare_words(partial_encoding: Column) -> Column:
        def fill_gaps(rare_ids: Column) -> Column:
            gap_ids = transform(
                partial_encoding["gaps"], lambda idx: get(rare_ids, idx)
            )
            pairs = zip_with(
                partial_encoding["runs"], gap_ids, lambda run, gap: array(run, gap)
            )
            return array_compact(flatten(pairs))

        return _let(
            transform(
                partial_encoding["rare"], lambda word: _encode_word(word, rank_map)
            ),
            fill_gaps,
        )

    schema = "runs array<array<int>>, gaps array<int>, rare array<string>"
    id_segments = _let(arrow_udf(encode_known_words, schema)(text), encode_rare_words)
    # Flatten outside lambdas and generators so codegen copies the ids in bulk, not one by one.
    return with_struct_fields(
        docs.withColumn("ids", flatten(id_segments)), struct("ids")
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null input returns null, and unknown ids decode to U+FFFD."""
    tokens_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    token_table = nested_literal(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        "array<binary>",
    )
    # Only strings can be concatenated in one pass. The casts preserve bytes, even invalid UTF-8.
    tokens = transform(ids, lambda rank: get(token_table, rank)).cast("array<string>")
    return array_join(tokens, "", "�").cast("binary")


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a literal that maps hex-encoded tokens to their ranks.

    Spark map lookups are linear scans, so keys are hash-bucketed into an array of small maps.
    """
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in vocabulary.ranks.items():
        token_hex = token.hex().upper()
        buckets[zlib.crc32(token_hex.encode()) % _RANK_BUCKETS][token_hex] = rank
    return nested_literal(buckets, "array<map<string, long>>").cast(
        "array<map<binary, long>>"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once via the finish step of an empty aggregate.

    Using ``transform`` on a single-element array would copy each result and recompute its data
    type, which adds significant overhead in the innermost loop.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Call SQL ``if``, which unlike ``when`` doesn't iterate over branches on each lambda call."""
    return call_function("if", condition, then, otherwise)


def _encode_word(word: Column, rank_map: Column) -> Column:
    """Encode a word, binding the rank map once so each use doesn't copy it into plan and tasks."""
    return _let(rank_map, lambda bound_map: _encode_with_fold(word, bound_map))


def _encode_with_fold(word: Column, rank_map: Column) -> Column:
    """Return the token ids of one word by applying BPE merges in a fold.

    The state packs each token into one long: the rank of merging it with the next token in the
    upper 32 bits, and its start offset in the lower 32. The minimum entry is therefore the leftmost
    merge with the lowest rank.
    """

    def lookup_rank(token: Column) -> Column:
        bucket = get(rank_map, crc32(token).bitwiseAND(_RANK_BUCKETS - 1).cast("int"))
        return coalesce(shiftleft(bucket[token], 32), lit(_NO_MERGE))

    def unpack_offset(entry: Column) -> Column:
        return entry.bitwiseAND(0xFFFFFFFF).cast("int")

    def unpack_id(entry: Column) -> Column:
        return shiftright(entry, 32).cast("int")

    def apply_merges(word_hex: Column) -> Column:
        def rank_at(start: Column, n_digits: Column | int) -> Column:
            return _let(substring(word_hex, start, n_digits), lookup_rank)

        def pack_entry(start: Column, end: Column) -> Column:
            return rank_at(start, end - start) + start

        def merge_pair(state: Column, prev_idx: Column) -> Column:
            """Merge the two tokens after ``prev_idx`` and recompute the two affected ranks."""

            def update_entry(entry: Column, idx: Column) -> Column:
                is_affected = shiftright(idx - prev_idx, 1) == 0
                return _if(
                    is_affected,
                    pack_entry(
                        unpack_offset(entry), unpack_offset(get(state, idx + 3))
                    ),
                    entry,
                )

            return transform(
                array_remove(state, get(state, prev_idx + 2)), update_entry
            )

        def merge_step(state: Column, _: Column) -> Column:
            def apply_best_merge(best: Column) -> Column:
                prev_idx = array_position(state, best).cast("int") - 2
                return _if(
                    best < _NO_MERGE, _let(prev_idx, partial(merge_pair, state)), state
                )

            return _let(array_min(state), apply_best_merge)

        def to_token_ids(state: Column) -> Column:
            entries, next_entries = (
                F.slice(state, start, size(state) - 3) for start in (2, 3)
            )
            return zip_with(
                entries,
                next_entries,
                lambda a, b: unpack_id(rank_at(unpack_offset(a), unpack_offset(b - a))),
            )

        offsets = sequence(lit(1), length(word_hex) + 1, lit(2))
        initial_state = transform(offsets, lambda start: rank_at(start, 4) + start)
        # The whole word is not in the vocabulary, so at least two tokens remain.
        steps = array_repeat(lit(0), octet_length(word) - 2)
        return aggregate(steps, initial_state, merge_step, to_token_ids)

    def lookup_or_merge(word_rank: Column) -> Column:
        # The parentheses are sentinels: they never merge, and give every byte two neighbours.
        padded_hex = concat(lit("(("), F.hex(word), lit("))")).cast("binary")
        return when(word_rank < _NO_MERGE, array(unpack_id(word_rank))).otherwise(
            _let(padded_hex, apply_merges)
        )

    # A word in the vocabulary is a single token, even if no sequence of merges produces it.
    return _let(_let(F.hex(word).cast("binary"), lookup_rank), lookup_or_merge)


def split_words(texts: pa.Array, pattern: str) -> tuple[pa.Array, RaggedArray]:
    """Pre-tokenize texts, returning the distinct words and each text's indices into them.

    Texts are first split at spaces that are guaranteed word boundaries, so the regex only has to
    scan the deduplicated segments.
    """

    def build_boundary_mask(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(data) + 1, bool)
        is_non_space = np.frombuffer(
            data.tobytes().translate(_NON_SPACE_LEAD_BYTES), bool
        )
        np.logical_and(data[:-1] == ord(" "), is_non_space[1:], out=mask[:-2])
        mask[bounds - 1] = False
        return mask

    def split_at(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )

    data, text_bounds = raw_bytes(texts)
    is_boundary = build_boundary_mask(data, text_bounds)
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    segments = split_at(data, offsets).dictionary_encode()

    data, bounds = raw_bytes(segments.dictionary)
    chunks = split_at(
        data, np.union1d(0, bounds[~build_boundary_mask(data, bounds)[bounds]])
    ).to_pylist()
    words = pa.array(
        list(chain(*map(regex.compile(pattern).findall, chunks))), pa.string()
    )
    segment_bounds = np.searchsorted(raw_bytes(words).bounds, bounds)
    words = words.dictionary_encode()

    word_indices = pa.ListArray.from_arrays(segment_bounds, words.indices).take(
        segments.indices
    )
    word_bounds = word_indices.offsets.to_numpy()[np.searchsorted(offsets, text_bounds)]
    return words.dictionary, RaggedArray(word_indices.flatten().to_numpy(), word_bounds)


def _count_words(texts: DataFrame, pattern: str) -> DataFrame:
    """Return per-batch ``(word, times)`` counts for words of up to ``MAX_FOLD_WORD_BYTES``."""

    def count_batch(batch: pa.Array) -> pa.RecordBatch:
        words, word_indices = split_words(batch, pattern)
        return pa.record_batch(
            {"word": words, "times": np.bincount(word_indices.values)}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(count_batch, iter_batches(batch[0], _BATCH_BYTES))
        release_buffers()

    counts_df = texts.mapInArrow(count_partition, "word string, times long")
    return counts_df.filter(octet_length("word") <= MAX_FOLD_WORD_BYTES)


def _encode_frequent_words(
    counts_df: DataFrame, rank_map: Column, max_bytes: int
) -> pa.Table:
    """Return ``(word, ids)`` for as many of the top frequency buckets as fit in ``max_bytes``."""
    with get_shared_folder(counts_df.sparkSession).scratch() as scratch:
        frequency_bucket = floor(4 * log2(F.sum("times"))).alias("frequency")
        frequency_df = (
            counts_df.groupBy("word").agg(frequency_bucket).filter(col("frequency") > 0)
        )
        frequency_df = materialize(frequency_df, "words", scratch)
        sizes_df = frequency_df.groupBy("frequency").agg(
            F.sum(octet_length("word") + _ENTRY_BYTES)
        )
        buckets = np.array(sorted(sizes_df.collect(), reverse=True), np.int64).reshape(
            -1, 2
        )
        top_buckets = buckets[np.cumsum(buckets[:, 1]) <= max_bytes, 0]
        frequent_df = frequency_df.filter(col("frequency").isin(top_buckets.tolist()))
        repartitioned_df = frequent_df.repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism
        )
        # Materialize first: AQE re-plans queries with shuffles, copying the rank map each time.
        materialized_df = materialize(repartitioned_df, "frequent", scratch)
        return materialized_df.select(
            "word", _encode_word(col("word"), rank_map).alias("ids")
        ).toArrow()


def _encode_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word with a min-heap of merges, keying tokens by offset and skipping stale ones."""
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_merge(middle: int) -> None:
        if middle in start_by_end and middle in end_by_start:
            start = start_by_end[middle]
            end = end_by_start[middle]
            if word[start:end] in ranks:
                heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for position in range(len(word)):
        push_merge(position)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if (start_by_end.get(middle), end_by_start.get(middle)) == (start, end):
            del start_by_end[middle], end_by_start[middle]
            start_by_end[end], end_by_start[start] = start, end
            push_merge(start)
            push_merge(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _lookup_token_ids(
    words: pa.Array,
    word_indices: RaggedArray,
    frequent_words: pa.Table,
    ranks: Mapping[bytes, int],
) -> pa.StructArray:
    """Look up the token ids of each text's words, leaving gaps for rare words.

    Each text yields ``runs`` of known ids separated by gaps, its distinct ``rare`` words, and
    ``gaps``, which holds the index into ``rare`` for each gap.
    """
    bounds = word_indices.bounds
    long_words = words.filter(
        pc.greater(pc.binary_length(words), MAX_FOLD_WORD_BYTES)
    ).unique()
    long_word_ids = [
        _encode_with_heap(word.encode(), ranks) for word in long_words.to_pylist()
    ]
    lookup = pa.concat_tables(
        [
            frequent_words,
            pa.table([long_words, long_word_ids], schema=frequent_words.schema),
        ]
    )
    ids = (
        lookup["ids"]
        .combine_chunks()
        .take(pc.index_in(words, lookup["word"]))
        .take(word_indices.values)
    )
    missing_indices = np.flatnonzero(ids.is_null())
    gap_bounds = np.searchsorted(missing_indices, bounds)
    id_bounds = sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
    run_starts = np.sort(np.concatenate([bounds, missing_indices]))
    runs = pa.ListArray.from_arrays(id_bounds[run_starts], ids.flatten())

    missing_words = words.take(word_indices.values[missing_indices]).to_pylist()
    gaps, rare_words = [], []
    for start, end in zip(gap_bounds, gap_bounds[1:]):
        index_by_word = {}
        gaps.append(
            [
                index_by_word.setdefault(word, len(index_by_word))
                for word in missing_words[start:end]
            ]
        )
        rare_words.append(list(index_by_word))
    fields = [
        pa.ListArray.from_arrays(gap_bounds + np.arange(len(bounds)), runs),
        pa.array(gaps, pa.list_(pa.int32())),
        pa.array(rare_words, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(fields, ["runs", "gaps", "rare"])
