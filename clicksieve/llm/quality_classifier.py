"""A byte-level convolutional network that predicts the probability that a text is high quality.

Each text is split into overlapping chunks, and each filter's activations are max-pooled per chunk.
Across chunks, max pooling captures whether a pattern occurs anywhere, and mean pooling captures
how much of the text contains it. One hidden layer maps both to a probability.

The filters cannot detect that a byte sequence repeats recent content, so repeated bytes are
encoded as a dedicated repeat token, ``_ECHO``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    length,
    lit,
    struct,
    xxhash64,
)

from clicksieve.llm.frames import text_or_empty, with_struct_fields
from clicksieve.llm.words import RaggedArray, sizes_to_bounds, iter_batches, raw_bytes

CHUNK_BYTES = 256
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 16

_STRIDE = CHUNK_BYTES - 2 * FILTER_BYTES
_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_PADDING, _ECHO, _SYMBOLS = 256, 257, 258
_REPEAT_LOOKBACK = 24
_CHUNK_BATCH_SIZE = 8

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for :func:`fit_classifier`. The sample is at most ``max_rows * max_text_bytes`` bytes."""

    max_rows: int = 3000
    max_text_bytes: int = 16_384
    """Longer texts are excluded from training but are still scored in full."""
    steps: int = 600
    batch_rows: int = 32
    learning_rate: float = 0.01
    seed: int = 0


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Weights:
    """Train on a bounded sample of the documents that appear in ``labels`` ``(doc_id, label)``.

    Documents are sampled by id hash. Null ids and labels other than 0 and 1 are ignored, and
    multiple labels for the same id are averaged. With no training examples, every score is 0.5.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(config.seed)), "doc_id")
        .limit(config.max_rows)
    )
    sample = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .filter(length("text") <= config.max_text_bytes)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), config)


def score_quality(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full text.

    A null or empty text is scored as one chunk of padding. The weights are a fixed 140 KB or so.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predict(weights, batch) for batch in iter_batches(texts)])
        )

    return with_struct_fields(
        docs, struct(arrow_udf(score, "double")("text").alias("score"))
    )


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    chunks = _chunk_texts(texts)
    chunk_maxima = np.concatenate(
        [activations.max(axis=0) for activations in _convolve(weights, chunks.values)]
    )
    return _forward_head(weights, _pool(RaggedArray(chunk_maxima, chunks.bounds)))[1]


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Weights:
    """Minimise cross-entropy loss with Adam, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(config.seed)
    weights = init_weights(rng)
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(config.steps if len(texts) else 0):
        batch_indices = rng.choice(
            len(texts), min(config.batch_rows, len(texts)), replace=False
        )
        learning_rate = config.learning_rate * (1 - step / config.steps)
        learning_rate *= (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        for name, grad in compute_gradients(
            weights, texts.take(batch_indices), labels[batch_indices]
        ).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            weights[name] -= (
                learning_rate
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights


def init_weights(rng: np.random.Generator) -> Weights:
    return {
        "filters": rng.normal(0, 0.1, (FILTER_BYTES, _SYMBOLS, FILTERS)).astype(
            np.float32
        ),
        "hidden": rng.normal(0, FILTERS**-0.5, (2 * FILTERS, HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }


def compute_gradients(weights: Weights, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Return the gradient of the mean cross-entropy loss with respect to each weight."""
    chunks = _chunk_texts(texts)
    pooled_batches = [
        (batch.max(axis=0), batch.argmax(axis=0))
        for batch in _convolve(weights, chunks.values)
    ]
    chunk_maxima, max_positions = map(np.concatenate, zip(*pooled_batches))
    features = _pool(RaggedArray(chunk_maxima, chunks.bounds))
    hidden, probabilities = _forward_head(weights, features)

    grad_logits = (probabilities - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
    grad_max, grad_mean = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
    doc_indices = chunks.owners()
    is_maximum = chunk_maxima == features[doc_indices, :FILTERS]
    grad_max /= np.add.reduceat(is_maximum, chunks.bounds[:-1])
    grad_chunk_maxima = (
        is_maximum * grad_max[doc_indices]
        + (grad_mean / chunks.sizes()[:, None])[doc_indices]
    )
    grad_filters = np.zeros(weights["filters"].shape)
    for offset, grad in enumerate(grad_filters):
        symbols = np.take_along_axis(chunks.values, max_positions + offset, axis=1)
        np.add.at(grad, (symbols, np.arange(FILTERS)), grad_chunk_maxima)
    return {
        "filters": grad_filters,
        "hidden": features.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _chunk_texts(texts: pa.Array) -> RaggedArray:
    """Split texts into ``CHUNK_BYTES``-symbol rows, end-aligning the last and padding short texts."""
    text_bytes = raw_bytes(texts)
    last_starts = np.maximum(text_bytes.sizes() - CHUNK_BYTES, 0)
    bounds = sizes_to_bounds(-(-last_starts // _STRIDE) + 1)
    layout = RaggedArray(np.empty(bounds[-1]), bounds)
    doc_indices = layout.owners()
    starts = text_bytes.bounds[doc_indices] + np.minimum(
        layout.places() * _STRIDE, last_starts[doc_indices]
    )
    symbols = np.pad(_encode_symbols(text_bytes), (0, CHUNK_BYTES))
    chunks = np.lib.stride_tricks.sliding_window_view(symbols, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= text_bytes.sizes()[doc_indices, None]] = _PADDING
    return RaggedArray(chunks, bounds)


def _encode_symbols(text_bytes: RaggedArray) -> np.ndarray:
    """Replace a byte with ``_ECHO`` if the 8-byte window ending at it occurred recently in its text."""
    padded = np.pad(text_bytes.values, (7, 0))
    windows = np.ndarray(len(text_bytes.values), "<u8", padded, strides=1).copy()
    is_repeat = np.zeros(len(windows), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag:] |= windows[lag:] == windows[:-lag]
    for start in text_bytes.bounds[:-1].tolist():
        is_repeat[start : start + _REPEAT_LOOKBACK + 7] = False
    return np.where(is_repeat, np.int16(_ECHO), text_bytes.values)


def _convolve(weights: Weights, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield ``(position, chunk, filter)`` activations. One-hot input reduces this to summed lookups."""
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        symbols = np.ascontiguousarray(
            chunks[start : start + _CHUNK_BATCH_SIZE].T, np.intp
        )
        activations = weights["filters"][0].take(symbols[:_POSITIONS], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += weights["filters"][offset].take(
                symbols[offset : offset + _POSITIONS], axis=0
            )
        yield activations


def _pool(chunk_maxima: RaggedArray) -> np.ndarray:
    starts = chunk_maxima.bounds[:-1]
    means = (
        np.add.reduceat(chunk_maxima.values, starts, dtype=np.float64)
        / chunk_maxima.sizes()[:, None]
    )
    return np.hstack([np.maximum.reduceat(chunk_maxima.values, starts), means])


def _forward_head(
    weights: Weights, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
    logits = hidden @ weights["output"] + weights["output_bias"]
    return hidden, (1 + np.tanh(logits / 2)) / 2
