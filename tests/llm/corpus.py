"""Synthetic test texts and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ren tu sha vel dor é ñu ßi qua pe zo bri".split()
_WORDS = [
    a + b + c for c in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for a in _SYLLABLES
]
_FREQUENCIES = [1 / rank for rank in range(3, len(_WORDS) + 3)]

# Names of the operators' output and intermediate columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row row_no block kind start end value count piece word anchor KEPT score ids matches "
    "secrets slot a.b x`y"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ten-word sentences of synthetic words with a Zipf-like distribution."""
    words = random.Random(seed).choices(_WORDS, _FREQUENCIES, k=num_words)
    return " ".join(" ".join(words[i : i + 10]) + "." for i in range(0, num_words, 10))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_on_whitespace(text)]


LONG_TEXT = "\n".join(generate_text(seed, 200) for seed in range(5000, 5400))

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\r\n\x0b\x0c"),
    (904, "word"),
    (905, "naïve 😀 日本語 text with\x00odd\x1ccharacters\x85"),
    (906, LONG_TEXT),
    (907, generate_text(907, 40)),
    (907, generate_text(907, 40)),
    (None, generate_text(908, 40)),
    (None, None),
]


def make_docs(
    spark: SparkSession, records: Iterable[tuple], text: str = "text"
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)``, adding a null ``lang`` and conflicting columns."""
    docs = spark.createDataFrame(list(records), f"doc_id long, {text} string").coalesce(
        2
    )
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return docs.select("*", lit(None).cast("string").alias("lang"), *extra_columns)


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort records with nulls first, matching the order of :func:`tests.support.rows`."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )
