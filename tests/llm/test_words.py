from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from clicksieve.llm.spans import find_spans, replace_spans, running_totals
from clicksieve.llm.words import ngram_hashes, iter_batches, word_hashes
from tests.llm.corpus import split_on_whitespace

_PIECES = st.sampled_from(
    ["a", "b", "é", "\0", " ", "\n", "\x1c", "abcdefgh", "x" * 31]
)
TEXTS = st.lists(st.none() | st.lists(_PIECES).map("".join), min_size=1)


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None, database=None)
def test_hashes_match_iff_ngrams_match(texts, n):
    hashed_words = word_hashes(pa.array([None, *texts], pa.string())[1:])
    word_lists = [split_on_whitespace(text) for text in texts]
    ngrams = [
        tuple(words[max(0, end - n) : end])
        for words in word_lists
        for end in range(1, len(words) + 1)
    ]
    hashes = ngram_hashes(hashed_words, n).tolist()
    assert hashed_words.sizes().tolist() == [len(words) for words in word_lists]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_batches_contain_each_text_exactly_once(texts):
    batches = iter_batches(pa.array(texts, pa.string()), size=20)
    assert [text for batch in batches for text in batch.to_pylist()] == texts


def test_running_totals_accumulate_across_blocks(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    df = spark.createDataFrame([(values,) for values in arrays], "numbers array<int>")
    totals = df.select(running_totals(col("numbers"))).collect()
    assert [row[0] for row in totals] == [list(accumulate(values)) for values in arrays]


def test_span_offsets_use_code_points(spark):
    texts = ["", "1", "😀12é\n3", "none", "7 " * 30_000]
    spans = find_spans(col("text"), r"\d+")
    edits = transform(spans, lambda span: span.withField("replacement", lit("#")))
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = df.select(spans, replace_spans(col("text"), edits)).collect()
    assert [tuple(span) for span in actual[2][0]] == [(1, 3, "12"), (5, 6, "3")]
    assert [row[1] for row in actual] == ["", "#", "😀#é\n#", "none", "# " * 30_000]
