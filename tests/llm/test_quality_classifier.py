import numpy as np
import pyarrow as pa
import pytest

from clicksieve.llm import quality_classifier as network
from clicksieve.llm.quality_classifier import (
    TrainingConfig,
    fit_classifier,
    score_quality,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_docs, generate_text
from tests.support import rows

LABELS_SCHEMA = "doc_id long, label int"


def with_spam(text: str, offset: int) -> str:
    """Insert a synthetic spam marker into the text at the given offset."""
    return f"{text[:offset]}$$$$$${text[offset:]}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in network.init_weights(rng).items()}
    weights["output"] = rng.normal(size=network.HIDDEN_UNITS)
    texts = pa.array([generate_text(1, 150), "", generate_text(2, 5)])
    labels = np.array([1.0, 0.0, 0.5])

    def compute_loss(weight_overrides: dict) -> float:
        p = network.predict(weights | weight_overrides, texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in network.compute_gradients(weights, texts, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_detects_learned_pattern_at_any_offset_in_unseen_texts(spark):
    examples = [(n, generate_text(n, 20 + n)) for n in range(300)]
    examples = [(n, text if n % 2 else with_spam(text, 3 * n)) for n, text in examples]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (1, 1),
        (3, 7),
        (901, 1),
        (906, 1),
        (907, 1),
        (5555, 0),
    ]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(300)] + edge_case_labels, LABELS_SCHEMA
    )
    weights = fit_classifier(
        make_docs(spark, examples + EDGE_CASE_ROWS), labels, TrainingConfig(steps=250)
    )

    text = generate_text(1000, 150)
    offsets = [0, *range(240, 260), len(text)]
    unseen_spam = [(0, with_spam(text, offset)) for offset in offsets] + [
        (0, LONG_TEXT + "$$$$$$")
    ]
    scored = score_quality(
        make_docs(spark, [(1, text), *unseen_spam, *EDGE_CASE_ROWS]), weights
    )
    scores = rows(scored, "doc_id", "score")
    assert len(scores) == 1 + len(unseen_spam) + len(EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(score < 0.3 for doc_id, score in scores if doc_id == 0)
    assert all(score > 0.7 for doc_id, score in scores if doc_id in (1, 906, 907))
    assert dict(scores)[901] == pytest.approx(dict(scores)[902])


def test_scores_are_neutral_without_training_labels(spark):
    docs = make_docs(spark, EDGE_CASE_ROWS)
    weights = fit_classifier(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert set(rows(score_quality(docs, weights), "score")) == {(0.5,)}
