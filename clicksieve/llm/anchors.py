"""Exact-match search for all windows of a text that contain enough of an item's anchors.

An anchor is the 64-bit hash of a word or word n-gram. A window starts at every word.
"""

from collections.abc import Iterator

import numpy as np

from clicksieve.llm.words import RaggedArray, sizes_to_bounds, run_bounds

_HASH_SLOTS = 1 << 20
_HITS_AT_ONCE = 1 << 18


class AnchorIndex:
    """Index of item anchors for sliding-window matching.

    Item ``i`` matches when at least ``needed[i]`` of its ``anchors`` occur within
    ``window_sizes[i]`` words.
    """

    def __init__(
        self, anchors: RaggedArray, needed: np.ndarray, window_sizes: np.ndarray
    ):
        self._anchors = anchors
        self._needed = needed
        self._widths = window_sizes
        self._items = anchors.owners()
        self._taken = np.zeros(_HASH_SLOTS, bool)
        self._taken[_hash_to_slots(anchors.values)] = True

    def windows(self, texts: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_id, item_id, start, end)`` for matching windows starting in ``[start, end)``.

        ``texts`` holds one hash per word. Each anchor counts once per window, regardless of how
        often it occurs.
        """
        positions = np.flatnonzero(self._taken.take(_hash_to_slots(texts.values)))
        positions = positions[np.argsort(texts.values[positions], kind="stable")]
        hashes = texts.values[positions]
        # Pad each text by one position so that window ranges never merge across texts.
        text_offsets = texts.bounds + np.arange(len(texts.bounds))
        candidate_text_ids = np.searchsorted(texts.bounds, positions, "right") - 1
        positions += candidate_text_ids
        min_starts = text_offsets[candidate_text_ids]
        duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        min_starts[duplicate_indices] = np.maximum(
            min_starts[duplicate_indices], positions[duplicate_indices - 1] + 1
        )

        hit_offsets = np.searchsorted(hashes, self._anchors.values)
        hit_counts = (
            np.searchsorted(hashes, self._anchors.values, "right") - hit_offsets
        )
        item_bounds = self._anchors.bounds
        batch_bounds = item_bounds[
            run_bounds(sizes_to_bounds(hit_counts)[item_bounds[:-1]] // _HITS_AT_ONCE)
        ].tolist()
        for batch in map(slice, batch_bounds, batch_bounds[1:]):
            hits = RaggedArray(
                np.repeat(hit_offsets[batch], hit_counts[batch]),
                sizes_to_bounds(hit_counts[batch]),
            )
            hit_indices = hits.values + hits.places()
            item_ids = np.repeat(self._items[batch].astype(np.int64), hit_counts[batch])
            ends = positions[hit_indices] + 1
            starts = np.maximum(min_starts[hit_indices], ends - self._widths[item_ids])
            item_ids, starts, ends = self._covered(
                item_ids, starts, ends, text_offsets[-1] + 1
            )
            text_ids = np.searchsorted(text_offsets, starts, "right") - 1
            columns = (
                text_ids,
                item_ids,
                starts - text_offsets[text_ids],
                ends - text_offsets[text_ids],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _covered(
        self, item_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the intervals where at least the required number of an item's ranges overlap.

        Uses a sweep line over the range endpoints. All ranges must end below ``stride``.
        """
        endpoints = np.concatenate(
            [2 * (item_ids * stride + starts), 2 * (item_ids * stride + ends) + 1]
        )
        endpoints.sort()
        item_ids, positions = np.divmod(endpoints >> 1, stride)
        meets_threshold = np.cumsum(1 - 2 * (endpoints & 1)) >= self._needed[item_ids]
        run_starts, run_ends = (
            np.flatnonzero(np.diff(meets_threshold, prepend=False)).reshape(-1, 2).T
        )
        is_nonempty = positions[run_starts] < positions[run_ends]
        return (
            item_ids[run_starts[is_nonempty]],
            positions[run_starts[is_nonempty]],
            positions[run_ends[is_nonempty]],
        )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_HASH_SLOTS - 1)
