import math
from collections import Counter

import pytest

from clicksieve.llm.lm_scoring import count_ngrams, score_corpus, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_records,
    lower_words_of,
    make_docs,
    generate_text,
)
from tests.support import rows

COLUMNS = ("doc_id", "n_words", "n_backoffs", "n_unseen", "log10_score")

RECORDS = [
    *((n, f"{generate_text(0, 12)} {generate_text(n, n)}") for n in range(60)),
    (60, replace_random_words(generate_text(59, 59), 1, 5).upper()),
    (61, "la " * 300),
    *EDGE_CASE_ROWS,
]


def ngram_counts(texts: list[str | None], order: int) -> Counter:
    counts = Counter()
    for words in map(lower_words_of, texts):
        for end in range(1, len(words) + 1):
            counts.update(
                tuple(words[end - n : end]) for n in range(min(order, end) + 1)
            )
    return counts


def reference_score(
    text: str | None, counts: Counter, order: int, held_out_counts: Counter
) -> tuple:
    def get_count(ngram: tuple) -> int:
        return counts[ngram] - held_out_counts[ngram]

    def score_ngram(ngram: tuple) -> float:
        if len(ngram) == 1:
            return max(get_count(ngram), 1) / (get_count(()) + 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score_ngram(ngram[1:])
        )

    words = lower_words_of(text)
    ngrams = [
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    ]
    num_backoffs = sum(len(ngram) > 1 and not get_count(ngram) for ngram in ngrams)
    num_unseen = sum(not get_count(ngram[-1:]) for ngram in ngrams)
    return (
        len(words),
        num_backoffs,
        num_unseen,
        sum(math.log10(score_ngram(ngram)) for ngram in ngrams),
    )


def assert_close(result: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in result] == [row[:-1] for row in expected]
    assert [row[-1] for row in result] == pytest.approx([row[-1] for row in expected])


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 1 << 23), (3, 60_000), (5, 1 << 23)]
)
def test_score_corpus_uses_leave_one_out_counts(spark, order, block_bytes):
    counts = ngram_counts([text for _, text in RECORDS], order)
    expected = [
        (n, *reference_score(t, counts, order, ngram_counts([t], order)))
        for n, t in RECORDS
    ]
    result = score_corpus(make_docs(spark, RECORDS), order, block_bytes)
    assert_close(rows(result, *COLUMNS), sort_records(expected))


@pytest.mark.parametrize("corpus", [RECORDS[:30], []], ids=["some", "empty"])
def test_score_documents_uses_reference_corpus_counts(spark, corpus):
    counts = ngram_counts([text for _, text in corpus], 3)
    expected = [
        (n, *reference_score(text, counts, 3, Counter())) for n, text in RECORDS
    ]
    ngram_table = count_ngrams(make_docs(spark, corpus), block_bytes=1000)
    result = score_documents(
        make_docs(spark, RECORDS), ngram_table, block_bytes=200_000
    )
    assert_close(rows(result, *COLUMNS), sort_records(expected))


def test_texts_without_words_have_null_perplexity(spark):
    result = score_corpus(make_docs(spark, [(1, None), (2, " ")]))
    assert rows(result) == [(1, 0, 0, 0, 0.0, None), (2, 0, 0, 0, 0.0, None)]
