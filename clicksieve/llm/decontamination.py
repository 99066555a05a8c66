"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Document passages are compared with benchmark passages by cosine similarity in a latent semantic
space, which ignores word order and is robust to word substitutions. Each candidate is then verified
against the full item using the word-level longest common subsequence (LCS). Paraphrases have a
short LCS, so they are verified by checking that the item's answer is also present.

A fixed-rank space loses resolution on a large benchmark, and an item shorter than a passage is
diluted by its context. Each item's rarest words and n-grams are therefore also looked up exactly at
every word position. These anchors are chosen to find every window that could pass verification.
"""

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clicksieve.llm.anchors import AnchorIndex
from clicksieve.llm.frames import columns_except, text_or_empty, with_struct_fields
from clicksieve.llm.latent_space import (
    PASSAGE_WORDS,
    STEP_WORDS,
    LatentSpace,
    fit_latent_space,
    to_padded_rows,
    hash_normalized_words,
    to_term_ids,
    normalize_rows,
)
from clicksieve.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    ngram_hashes,
    iter_batches,
)
from clicksieve.storage.folders import materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, lcs_share: double, has_answer: boolean, cosine: double>>"
_COSINE_BATCH_SIZE = 1 << 19
_ITEM_BYTES = 64
_MIN_RARE_WORDS = 5
"""Higher values mean more words to look up and fewer windows to verify, with the same results."""


@dataclass(frozen=True)
class MatchConfig:
    """Candidate generation settings and match thresholds."""

    rank: int = 64
    min_cosine: float = 0.65
    copy_share: float = 0.7
    """Minimum fraction of the item's words that must appear in order to count as a copy."""
    quote_words: int = 13
    """Minimum number of consecutive item words that counts as a quote."""
    paraphrase_share: float = 0.55
    """Minimum fraction of distinct item words, in any order, for a paraphrase with the answer."""
    answer_words: int = 4
    """Number of trailing words used as the answer when an item has no explicit answer."""
    block_bytes: int = 4 << 20
    """Approximate text size of each broadcast benchmark block. Each block takes one pass."""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``matches``, with ``(item_id, lcs_share, has_answer, cosine)`` for each matched item.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer`` column. Case and punctuation
    are ignored. Null or empty text on either side never matches, and an empty benchmark yields no
    matches. Ids aren't used for matching, so they may be null or duplicated. If an item occurs
    more than once in a text, the occurrence with the longest LCS is reported.
    """
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        col("item_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        make_valid_utf8(answer.cast("string")).alias("answer"),
    ).distinct()
    space = fit_latent_space(docs, items_df, config.rank)
    total_bytes = F.sum(octet_length(concat_ws(" ", "text", "answer")) + _ITEM_BYTES)
    n_blocks = math.ceil(
        (items_df.agg(total_bytes).first()[0] or 1) / config.block_bytes
    )

    result_df = with_struct_fields(
        docs, struct(array().cast(_MATCHES_SCHEMA).alias("matches"))
    )
    for block_idx in range(n_blocks):
        if block_idx:
            result_df = materialize(result_df, "matches")
        block_df = items_df.filter(
            pmod(xxhash64(*items_df.columns), lit(n_blocks)) == block_idx
        )
        matches = concat(
            "matches", _find_matches(_Index(block_df.toArrow(), space, config))
        )
        result_df = with_struct_fields(
            result_df, struct(sort_array(matches).alias("matches"))
        )
    return result_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    nested_df = docs.select("text", struct("*").alias("row"))
    clean_df = find_contamination(nested_df, benchmark, config).filter(
        size("matches") == 0
    )
    return clean_df.select(*columns_except(docs, [], inside="row"))


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        if matched := row & position_masks.get(word, 0):
            row = ((row + matched) | (row - matched)) & full_mask
    return len(left) - row.bit_count()


def _find_matches(index: "_Index") -> Column:
    def search(texts: pa.Array) -> pa.Array:
        fields = [
            ("item_id", "i8"),
            ("lcs_share", "f8"),
            ("has_answer", "bool"),
            ("cosine", "f8"),
        ]
        results = [
            matches for batch in iter_batches(texts) for matches in index.matches(batch)
        ]
        return pa.array(results, pa.list_(pa.struct(fields)))

    return arrow_udf(search, _MATCHES_SCHEMA)(make_valid_utf8(text_or_empty()))


class _Passages:
    """Sliding-window passage embeddings with a stride of ``STEP_WORDS`` words and 50% overlap."""

    def __init__(self, words: RaggedArray, space: LatentSpace):
        self._steps = to_padded_rows(words, STEP_WORDS, least=2)
        self._firsts = np.delete(
            np.arange(len(self._steps.values)), self._steps.bounds[1:] - 1
        )
        step_vectors = space.embed(self._steps.values)
        self.vectors = normalize_rows(
            (step_vectors[:-1] + step_vectors[1:]).take(self._firsts, axis=0)
        )
        self.owners = self._steps.owners()[self._firsts]
        self.starts = self._steps.places()[self._firsts] * STEP_WORDS

    def terms(self, passage_indices: np.ndarray) -> np.ndarray:
        first_steps = self._firsts[passage_indices]
        return np.hstack(
            [self._steps.values[first_steps], self._steps.values[first_steps + 1]]
        )

    def vectors_of(self, text_idx: int, start: int, end: int) -> np.ndarray:
        """Return the vectors of a text's passages that overlap the word range ``[start, end)``."""
        text_slice = slice(*np.searchsorted(self.owners, [text_idx, text_idx + 1]))
        passage_starts = self.starts[text_slice]
        return self.vectors[text_slice][
            (passage_starts < end) & (passage_starts + PASSAGE_WORDS > start)
        ]


class _Index:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, config: MatchConfig):
        self.space, self.matching = space, config
        self.ids = items["item_id"].to_pylist()
        self.words = hash_normalized_words(items["text"])
        self.answers = hash_normalized_words(items["answer"])
        self.passages = _Passages(self.words, space)
        item_sizes = self.words.sizes()
        explicit_sizes = self.answers.sizes()
        answer_sizes = np.where(
            explicit_sizes > 0,
            explicit_sizes,
            np.minimum(item_sizes, config.answer_words),
        )
        self.margins = np.maximum(PASSAGE_WORDS, item_sizes // 2) + answer_sizes
        self.widths = item_sizes + 2 * self.margins
        self.rare_words, self.quotes = self._rare_words(), self._quotes()

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = hash_normalized_words(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        ngrams = RaggedArray(
            ngram_hashes(words, self.matching.quote_words), words.bounds
        )
        anchor_hits = [*self.rare_words.windows(words), *self.quotes.windows(ngrams)]
        # Texts without anchor hits can't match, so skip embedding their words.
        has_hit = np.isin(
            np.arange(len(texts)), [doc_idx for doc_idx, *_ in anchor_hits]
        )
        candidate_words = words.values[np.repeat(has_hit, words.sizes())]
        passages = _Passages(
            RaggedArray(candidate_words, sizes_to_bounds(words.sizes() * has_hit)),
            self.space,
        )
        for doc_idx, item_idx, item_start, cosine in self._candidates(passages):
            if score := self._check(_list(words, doc_idx), item_idx, item_start):
                best_matches[doc_idx][item_idx] = max(
                    (*score, cosine), best_matches[doc_idx].get(item_idx, ())
                )
        for doc_idx, item_idx, start, end in anchor_hits:
            best_score = best_matches[doc_idx].get(item_idx, ())[:2]
            if better_window := self._best_window(
                _list(words, doc_idx), item_idx, start, end, best_score
            ):
                score, window_start = better_window
                doc_vectors = passages.vectors_of(
                    doc_idx, window_start, window_start + self.widths[item_idx]
                )
                item_vectors = self.passages.vectors_of(
                    item_idx, 0, self.widths[item_idx]
                )
                best_matches[doc_idx][item_idx] = (
                    *score,
                    float((doc_vectors @ item_vectors.T).max()),
                )
        return [
            [(self.ids[item_idx], *metrics) for item_idx, metrics in by_item.items()]
            for by_item in best_matches
        ]

    def _rare_words(self) -> AnchorIndex:
        """Index each item's rarest words.

        A copy or paraphrase lacks at most ``max_missing`` of the item's distinct words, so it must
        contain at least n of any ``max_missing + n`` of them.
        """
        config = self.matching
        anchors, min_hits = [], []
        for item_idx in range(len(self.ids)):
            item_words, answer = self._item(item_idx)
            counts = Counter(item_words)
            cumulative_counts = accumulate(sorted(counts.values(), reverse=True))
            min_copy_words = 1 + sum(
                n / len(item_words) < config.copy_share for n in cumulative_counts
            )
            min_paraphrase_words = max(
                1
                + sum(
                    n / len(counts) < config.paraphrase_share
                    for n in range(1, len(counts))
                ),
                len(counts.keys() & answer),
            )
            min_overlap = min(min_copy_words, min_paraphrase_words)
            max_missing = len(counts) - min_overlap
            distinct_words = np.array(list(counts), np.uint64)
            rarest_words = distinct_words[
                np.argsort(-self.space.idf[to_term_ids(distinct_words)])
            ]
            min_hits.append(min(min_overlap, _MIN_RARE_WORDS))
            anchors.append(rarest_words[: max_missing + min_hits[-1]])
        values = np.concatenate([np.empty(0, np.uint64), *anchors])
        bounds = sizes_to_bounds([len(item_anchors) for item_anchors in anchors])
        return AnchorIndex(
            RaggedArray(values, bounds), np.array(min_hits, np.int64), self.widths
        )

    def _quotes(self) -> AnchorIndex:
        ngram_size = self.matching.quote_words
        ngrams = ngram_hashes(self.words, ngram_size)[
            self.words.places() >= ngram_size - 1
        ]
        bounds = sizes_to_bounds((self.words.sizes() - ngram_size + 1).clip(0))
        return AnchorIndex(
            RaggedArray(ngrams, bounds), np.ones(len(self.ids), np.int64), self.widths
        )

    def _candidates(
        self, doc_passages: _Passages
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(doc_idx, item_idx, item_start, cosine)``, with the start estimated in words."""
        item_passages = self.passages
        batch_size = max(64, _COSINE_BATCH_SIZE // max(1, len(item_passages.vectors)))
        for offset in range(0, len(doc_passages.vectors), batch_size):
            cosines = (
                doc_passages.vectors[offset : offset + batch_size]
                @ item_passages.vectors.T
            )
            similar_pairs = np.flatnonzero(cosines >= self.matching.min_cosine)
            doc_rows, item_rows = np.divmod(
                similar_pairs, max(1, len(item_passages.vectors))
            )
            doc_rows += offset
            # Filter by term overlap, since most false positives share almost no words.
            item_terms = item_passages.terms(item_rows)
            is_present = (item_terms == doc_passages.terms(doc_rows).T[:, :, None]).any(
                axis=0
            ) & (item_terms > 0)
            has_overlap = 3 * is_present.sum(axis=1) >= (item_terms > 0).sum(axis=1)
            doc_rows = doc_rows[has_overlap]
            item_rows = item_rows[has_overlap]
            yield from zip(
                doc_passages.owners[doc_rows].tolist(),
                item_passages.owners[item_rows].tolist(),
                (
                    doc_passages.starts[doc_rows] - item_passages.starts[item_rows]
                ).tolist(),
                cosines.take(similar_pairs[has_overlap]).tolist(),
            )

    def _best_window(
        self,
        doc_words: np.ndarray,
        item_idx: int,
        start: int,
        end: int,
        best_score: tuple,
    ) -> tuple[tuple[float, bool], int] | None:
        """Return the score and offset of the best window starting in ``[start, end)``.

        Returns None if no window beats ``best_score``. Uses branch and bound: the score of a whole
        range is an upper bound for its windows, so the best range is bisected until it is a single
        window.
        """
        queue, subranges = [], [(start, end)]
        while True:
            for start, end in subranges:
                score = self._judge(
                    doc_words[start : end - 1 + self.widths[item_idx]].tolist(),
                    item_idx,
                )
                if score and score > best_score:
                    insort(queue, (score, start - end, start, end))
            if not queue:
                return None
            score, _, start, end = queue.pop()
            if end - start == 1:
                return score, start
            middle = (start + end) // 2
            subranges = [(start, middle), (middle, end)]

    def _item(self, item_idx: int) -> tuple[list[int], list[int]]:
        """Return the word hashes of an item and of its answer."""
        item_words = _list(self.words, item_idx).tolist()
        return (
            item_words,
            _list(self.answers, item_idx).tolist()
            or item_words[-self.matching.answer_words :],
        )

    def _check(
        self, doc_words: np.ndarray, item_idx: int, item_start: int
    ) -> tuple[float, bool] | None:
        """Return ``(lcs_share, has_answer)`` if the item occurs near ``item_start``."""
        window_start = item_start - self.margins[item_idx]
        return self._judge(
            doc_words[
                max(0, window_start) : window_start + self.widths[item_idx]
            ].tolist(),
            item_idx,
        )

    def _judge(self, window: list[int], item_idx: int) -> tuple[float, bool] | None:
        """Return ``(lcs_share, has_answer)`` if the window contains a copy, paraphrase or quote."""
        config = self.matching
        item_words, answer = self._item(item_idx)
        window_set = set(window)
        presence_mask = bytes(map(window_set.__contains__, item_words))
        # Set membership rules out most candidates before the order-sensitive checks.
        may_be_copy = sum(presence_mask) / len(item_words) >= config.copy_share
        if not (
            may_be_copy
            or window_set.issuperset(answer)
            or b"\1" * config.quote_words in presence_mask
        ):
            return None
        lcs_share = longest_common_subsequence(item_words, window) / len(item_words)
        has_answer = _has_common_ngram(answer, window, len(answer))
        overlap = len(window_set.intersection(item_words)) / len(set(item_words))
        is_match = (
            lcs_share >= config.copy_share
            or (has_answer and overlap >= config.paraphrase_share)
            or _has_common_ngram(item_words, window, config.quote_words)
        )
        return (lcs_share, has_answer) if is_match else None


def _list(ragged: RaggedArray, idx: int) -> np.ndarray:
    return ragged.values[ragged.bounds[idx] : ragged.bounds[idx + 1]]


def _has_common_ngram(left: list[int], right: list[int], ngram_size: int) -> bool:
    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(ngram_size)))

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))
