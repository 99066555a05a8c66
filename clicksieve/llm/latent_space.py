"""Latent semantic analysis of short passages using a randomised SVD (Halko et al. 2011).

Each row of the matrix ``A`` is a passage's TF-IDF vector over hashed terms. Given a random matrix
``W``, each task computes a partial sum of ``A'AW``, and the partial sums are tree-aggregated. This
sketch is enough to derive an orthonormal basis ``Q`` of ``AW`` and the small matrix ``Q'A``, whose
SVD approximates that of ``A``. The size of all collected or broadcast data depends only on
``NUM_TERMS`` and the rank.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, make_valid_utf8, spark_partition_id

from clicksieve.llm.frames import text_or_empty
from clicksieve.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    iter_batches,
    raw_bytes,
    run_bounds,
    word_hashes,
)

NUM_TERMS = 1 << 15
STEP_WORDS = 8
PASSAGE_WORDS = 2 * STEP_WORDS

_PADDING_TERM = 0
_FEW_PASSAGES = 1000
_NUM_SLICES = 256
_TASKS_PER_BRANCH = 1024
_FIT_BATCH_BYTES = 2 << 20
_ROW_BATCH_SIZE = 1024
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. ``vectors`` holds each term's latent coordinates, scaled by its ``idf``."""

    vectors: np.ndarray
    idf: np.ndarray

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Embed rows of term ids. Concatenating two rows sums their embeddings."""
        return _sparse_matmul(self.vectors, passages)


def fit_latent_space(
    docs: DataFrame, queries: DataFrame, rank: int, seed: int = 0
) -> LatentSpace:
    """Fit the model on all passages of both tables' ``text``, in two passes without shuffling text.

    Each table is weighted by the inverse of its passage count, so the space separates the
    ``queries`` regardless of corpus size. Coordinates are divided by their singular values;
    otherwise the top components, which mostly encode language, would dominate cosine similarity.
    """
    tables = (docs, queries)
    frequencies = [
        _tree_aggregate(table, _add_passage_frequencies, (NUM_TERMS,), np.int64)
        for table in tables
    ]
    passage_counts = [int(counts[_PADDING_TERM]) for counts in frequencies]
    idf = np.log((2 + sum(passage_counts)) / (1 + sum(frequencies))).astype(np.float32)[
        :, None
    ]
    idf[_PADDING_TERM] = 0
    projection = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, rank + rank // 8), np.float32
    )
    weighted_projection = docs.sparkSession.sparkContext.broadcast(idf * projection)

    def update_sketch(total: np.ndarray, rows: np.ndarray) -> None:
        add_sketch(total, rows, weighted_projection.value)

    sketch = np.zeros_like(projection)
    for table, count in zip(tables, passage_counts):
        weight = idf / max(count, _FEW_PASSAGES)
        sketch += weight * _tree_aggregate(
            table, update_sketch, projection.shape, np.float32
        )
    weighted_projection.destroy()
    singular_values, vectors = svd_from_sketch(sketch, projection)
    vectors *= idf
    return LatentSpace(
        vectors[:, :rank] / singular_values[:rank].astype(np.float32), idf[:, 0]
    )


def add_sketch(total: np.ndarray, rows: np.ndarray, projection: np.ndarray) -> None:
    """Add ``A'AW`` to ``total`` in place, where ``A`` is the term-count matrix of ``rows``."""
    _add_by_term(total, rows, _sparse_matmul(projection, rows))


def svd_from_sketch(
    sketch: np.ndarray, projection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate ``A``'s descending singular values and right vectors from ``A'AW`` and ``W``."""

    def multiply_by_sketch(left: np.ndarray) -> np.ndarray:
        """Compute ``left.T @ sketch`` in float64, slice by slice to avoid copying large arrays."""
        slices = zip(
            np.array_split(left, _NUM_SLICES), np.array_split(sketch, _NUM_SLICES)
        )
        return sum(
            left_slice.T.astype(np.float64) @ sketch_slice
            for left_slice, sketch_slice in slices
        )

    def decompose_gram(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Derive a matrix's singular values and orthonormalising transform from its Gram matrix."""
        eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
        significant = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[
            ::-1
        ]
        return np.sqrt(eigenvalues[significant]), eigenvectors[
            :, significant
        ] / np.sqrt(eigenvalues[significant])

    _, basis = decompose_gram(multiply_by_sketch(projection))
    singular_values, rotation = decompose_gram(
        basis.T @ multiply_by_sketch(sketch) @ basis
    )
    return singular_values, sketch @ (basis @ rotation).astype(sketch.dtype)


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash the lowercased words of valid UTF-8 texts, treating ASCII punctuation as whitespace."""
    return word_hashes(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)


def to_term_ids(words: np.ndarray) -> np.ndarray:
    return (words.astype(np.uint16) & (NUM_TERMS - 1)).clip(_PADDING_TERM + 1)


def to_padded_rows(words: RaggedArray, width: int, least: int = 0) -> RaggedArray:
    """Split each text into ``least`` or more padded rows of term ids, masking adjacent repeats."""
    bounds = sizes_to_bounds(np.maximum(-(-words.sizes() // width), least))
    term_ids = np.full(bounds[-1] * width, _PADDING_TERM, np.uint16)
    offsets = np.repeat(bounds[:-1] * width - words.bounds[:-1], words.sizes())
    term_ids[np.arange(len(offsets)) + offsets] = to_term_ids(words.values)
    rows = term_ids.reshape(-1, width)
    rows[:, 1:] *= rows[:, 1:] != rows[:, :-1]
    return RaggedArray(rows, bounds)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    )


def _add_passage_frequencies(total: np.ndarray, rows: np.ndarray) -> None:
    """Add each term's passage frequency to ``total``. The padding index counts all passages."""
    terms = np.sort(rows.astype(np.int32), axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    counts = np.bincount(terms.ravel(), minlength=NUM_TERMS)
    counts[_PADDING_TERM] = len(rows)
    total += counts


def _sparse_matmul(dense: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Multiply a sparse matrix, given as ``rows`` of column indices, by ``dense``."""
    product = np.empty((len(rows), dense.shape[1]), dense.dtype)
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        batch = rows[start : start + _ROW_BATCH_SIZE].T
        total = product[start : start + _ROW_BATCH_SIZE]
        total[:] = dense.take(batch[0], axis=0)
        for column in batch[1:]:
            total += dense.take(column, axis=0)
    return product


def _add_by_term(total: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each row's vector to its terms: the transpose of :func:`_sparse_matmul`."""
    entries = np.sort(
        rows.astype(np.int64) << 32 | np.arange(len(rows))[:, None], axis=None
    )
    terms = entries >> 32
    row_indices = entries & 0xFFFFFFFF
    postings = RaggedArray(row_indices, run_bounds(terms))
    terms = terms[postings.bounds[:-1]]
    # Posting list lengths are highly skewed, so use a tree reduction with a fan-in of eight.
    while len(terms):
        n_groups = -(-postings.sizes() // 8)
        bounds = sizes_to_bounds(n_groups)
        grouped = np.full(bounds[-1] * 8, len(vectors))
        grouped[postings.places() + np.repeat(bounds[:-1] * 8, postings.sizes())] = (
            postings.values
        )
        vectors = _sparse_matmul(
            np.pad(vectors, ((0, 1), (0, 0))), grouped.reshape(-1, 8)
        )
        is_reduced = n_groups == 1
        total[terms[is_reduced]] += vectors[bounds[:-1][is_reduced]]
        postings = RaggedArray(
            np.flatnonzero(np.repeat(~is_reduced, n_groups)),
            sizes_to_bounds(n_groups[~is_reduced]),
        )
        terms = terms[~is_reduced]


def _tree_aggregate(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, np.ndarray], None],
    shape: tuple,
    dtype: type,
) -> np.ndarray:
    """Accumulate each partition's passages into an array, then sum by slice in two stages."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for texts in iter_batches(batch["text"], _FIT_BATCH_BYTES):
                accumulate(
                    total,
                    to_padded_rows(hash_normalized_words(texts), PASSAGE_WORDS).values,
                )
        if total.any():
            values = [part.tobytes() for part in np.split(total, _NUM_SLICES)]
            yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "values": values})

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = (
            raw_bytes(partials["values"])
            .values.view(dtype)
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return pa.table({"slice": partials["slice"][:1], "values": [total.tobytes()]})

    schema = "slice long, values binary"
    slices = (
        docs.select(make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(aggregate_partition, schema)
        .withColumn("branch", floor(spark_partition_id() / _TASKS_PER_BRANCH))
        .groupBy("slice", "branch")
        .applyInArrow(merge_partials, schema)
        .groupBy("slice")
        .applyInArrow(merge_partials, schema)
    )
    total = np.zeros(shape, dtype)
    for slice_id, values in slices.collect():
        total.reshape(_NUM_SLICES, -1)[slice_id] = np.frombuffer(values, dtype)
    return total
