import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from clicksieve.llm import bpe
from clicksieve.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import EDGE_CASE_ROWS, sort_records, make_docs
from tests.support import rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def assert_matches_tiktoken(spark, vocabulary, records, frequent_word_bytes):
    encoded = bpe.encode(make_docs(spark, records), vocabulary, frequent_word_bytes)
    decoded = bpe.decode(col("ids"), vocabulary).cast("string")
    encoding = make_tiktoken_encoding(vocabulary)
    expected = [
        (n, encoding.encode_ordinary(text or ""), text or "") for n, text in records
    ]
    assert rows(encoded.select("doc_id", "ids", decoded)) == sort_records(expected)


@given(st.lists(st.text(" \n\x1c\x85\xa0\u1680\u2003\u3000's1é日—."), min_size=1))
@settings(deadline=None, database=None, max_examples=300)
def test_split_words_matches_regex_on_full_text(texts):
    words, word_indices = bpe.split_words(
        pa.array(texts, pa.string()), bpe.SPLIT_PATTERN
    )
    actual = [words.take(indices).to_pylist() for indices in word_indices.lists()]
    assert actual == [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]


def test_token_ids_match_tiktoken_and_round_trip(spark):
    fragments = [*" \n\t\r\x0b\x1c\x85  ​'.é٣Ⅷ½日😀́", "'s", "'LL", "  ", "the", "42"]
    fragments += ["<|endoftext|>", " Straße", "привет", "\U0001e290", "\U00011f50", "ࡰ"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += ["a" * 301, " " * 200 + "x", "=" * 1000, "日本語" * 100, "x" * 100_000]
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    assert_matches_tiktoken(
        spark, vocabulary, [*enumerate(texts), *EDGE_CASE_ROWS], 20_000
    )


@pytest.mark.parametrize("frequent_word_bytes", [0, 1 << 20])
def test_merge_ties_and_unusual_ranks_match_tiktoken(spark, frequent_word_bytes):
    tokens = [b"aaa", b"bc", b"aa", b"ab", b"abc", b"cab", b"aaaa", b"cccc"]
    vocabulary = bpe.Vocabulary(
        SINGLE_BYTE_RANKS | {token: 256 + n for n, token in enumerate(tokens)}
    )
    rng = random.Random(3)
    texts = ["cccc", *("".join(rng.choices("aaabc ", k=40)) for _ in range(100))]
    texts += [
        "".join(rng.choices("aaabc", k=bpe.MAX_FOLD_WORD_BYTES + n))
        for n in (0, 1, 900)
    ]
    assert_matches_tiktoken(
        spark, vocabulary, list(enumerate(texts)), frequent_word_bytes
    )


def test_encode_word_binds_values_without_array_wrappers(spark, capsys):
    vocabulary = bpe.Vocabulary(SINGLE_BYTE_RANKS | {b"ab": 256, b"abc": 257})
    words = spark.createDataFrame([("a",), ("abca",), ("abd",), ("ba",)], "word string")
    encoded = words.select(
        "word", bpe._encode_word(col("word"), bpe._build_rank_map(vocabulary))
    )
    assert rows(encoded) == [
        ("a", [97]),
        ("abca", [257, 97]),
        ("abd", [256, 100]),
        ("ba", [98, 97]),
    ]
    encoded.explain()
    assert "transform(array(" not in capsys.readouterr().out


def test_merge_step_avoids_slice_and_concat(spark, capsys):
    vocabulary = bpe.Vocabulary(
        SINGLE_BYTE_RANKS | {b"aa": 256, b"bc": 257, b"aabc": 258}
    )
    expected = [("aaa", [256, 97]), ("bcaa", [257, 256]), ("xaabcx", [120, 258, 120])]
    words = spark.createDataFrame([(word,) for word, _ in expected], "word string")
    encoded = words.select(
        "word", bpe._encode_word(col("word"), bpe._build_rank_map(vocabulary))
    )
    assert rows(encoded) == expected
    encoded.explain()
    assert "concat(slice(" not in capsys.readouterr().out


def test_decode_handles_unknown_ids_and_partial_utf8(spark):
    ids = spark.createDataFrame(
        [([0xC3],), ([97, 999, -1],), ([],), (None,)], "ids array<int>"
    )
    decoded = ids.select(
        bpe.decode(col("ids"), bpe.Vocabulary(SINGLE_BYTE_RANKS))
    ).collect()
    assert [row[0] for row in decoded] == [b"\xc3", "a��".encode(), b"", None]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
