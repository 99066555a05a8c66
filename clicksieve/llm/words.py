"""Words and n-grams of a batch of texts as arrays of 64-bit hashes, for use inside tasks.

A word is a run of characters other than the space and the controls U+0009 to U+000D.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 1 << 19
"""Text handled at once. The arrays made from this much stay in the processor's cache."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class RaggedArray(NamedTuple):
    """Lists laid end to end: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.sizes())

    def places(self) -> np.ndarray:
        """For each value, its place in its list."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes())

    def lists(self) -> list[np.ndarray]:
        bounds = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return np.flatnonzero(changes)


def raw_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The bytes of strings or binary values. A null has none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def iter_batches(
    texts: pa.Array | pa.ChunkedArray, size: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes. No text is cut."""
    starts = sizes_to_bounds(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[:-1]
    cuts = run_bounds(starts // size).tolist()
    return (texts[start:end] for start, end in zip(cuts, cuts[1:]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
) -> RaggedArray:
    """The words of each text. ``translation`` first maps bytes, as in ``bytes.translate``."""
    raw = raw_bytes(texts)
    joined = b" ".join([b"", *raw.lists(), b" " * 8]).translate(translation)
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    sizes = edges[1::2] - edges[::2]

    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", joined, strides=1)
    hashes = eight_bytes_at[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix64(hashes + sizes.view(np.uint64) * _HASH_MULTIPLIER)
    longer = np.flatnonzero(sizes > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = sizes[longer] - done
        more = eight_bytes_at[starts[longer] + done] & _LOW_BYTE_MASKS.take(
            left, mode="clip"
        )
        hashes[longer] = mix64(hashes[longer] + more)
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            joined[starts[word] : starts[word] + sizes[word]]
        )
    return RaggedArray(
        hashes, np.searchsorted(starts, raw.bounds + np.arange(len(raw.bounds)))
    )


def lower_case_word_hashes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The words of each text, with A to Z in lower case."""
    return word_hashes(texts, bytes(range(256)).lower())


def ngram_hashes(words: RaggedArray, n: int) -> np.ndarray:
    """For each word, the hash of the ``n`` words that end with it.

    The first ``n - 1`` words of a text get the hash of as many words as there are.
    """
    hashes = words.values
    firsts = words.bounds[:-1][words.sizes() > 0]
    for _ in range(n - 1):
        hashes = np.roll(hashes, 1)
        hashes[firsts] = 0
        hashes *= _HASH_MULTIPLIER
        hashes += words.values
    return mix64(hashes)
