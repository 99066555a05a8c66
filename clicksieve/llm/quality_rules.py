"""Line-level text cleaning: drop lines that fail quality rules, then evaluate each document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from clicksieve.functions.columns import let
from clicksieve.llm.frames import text_or_empty, with_struct_fields
from clicksieve.llm.words import (
    mix64,
    ngram_hashes,
    iter_batches,
    run_bounds,
    word_hashes,
)

RULES = ("navigation", "boilerplate", "punctuation")

# In Spark regexes, \s matches the space and U+0009 to U+000D.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?!\S)|[。！？]"""
_MARK_RUN = r"[!?#*$%&<>^~=_]{2,}"
_MENU_SEPARATOR = r"\||\s[>»›·•/]\s"
_DOUBLED_WORD = r"(?<!\S)(\S++)\s++(?=\1(?!\S))"

# Link and button labels that make up an entire line.
_MENU_LABEL = (
    r"(?i)^\W*+(home|menu|search|next|previous|back to top|read more|click here|share this|"
    r"skip to (main )?content|log ?(in|out)|sign (in|up)|contact us|about us)\W*+$"
)
# Phrases from site-wide boilerplate notices.
_NOTICE = (
    r"(?i)all rights reserved|privacy policy|cookie policy|uses? cookies|accept (all )?cookies|"
    r"terms of (use|service)|enable javascript|to our newsletter|lorem ipsum"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document-level and line-level quality rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5
    """A document is rejected if cleaning removes more than this fraction of its line characters."""
    max_words_per_menu_item: int = 3
    max_notice_chars: int = 200
    """Longer lines that mention cookies or rights are treated as content rather than notices."""
    max_mark_runs_per_word: float = 0.25
    max_doubled_word_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add the columns of :func:`with_text_metrics` and :func:`clean_lines`, plus quality flags.

    ``base_failed`` is true if the original text is too short (including null or empty) or too
    repetitive. ``kept`` is true if the text passes those checks and line cleaning accepts it.
    """
    word_count = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    base_failed = (word_count < thresholds.min_words) | is_repetitive
    flags = struct(
        base_failed.alias("base_failed"), (~base_failed & col("accepted")).alias("kept")
    )
    return with_struct_fields(clean_lines(with_text_metrics(docs), thresholds), flags)


def clean_lines(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove non-prose lines and mark documents that lose too much text as rejected.

    A line fails ``navigation`` if it is a menu label or a delimited list of short items;
    ``boilerplate`` if it is a short notice, mostly doubled words, or a duplicate of an earlier
    line; and ``punctuation`` if it has no sentence terminator or too many symbol runs such as
    ``!!`` and ``###``. Blank lines are preserved.

    Adds ``clean_text``, ``lost_share``, ``accepted`` and ``n_<rule>_lines`` for each rule. Null or
    blank text is rejected with a ``lost_share`` of 0. Rows are evaluated independently, regardless
    of id or length, and without a shuffle.
    """

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("line"), _first_failed_rule(line, thresholds).alias("rule")
        )

    def build_summary(lines: Column, results: Column) -> Column:
        valid_lines = F.filter(results, lambda result: result["rule"].isNull())["line"]
        lost_share = 1 - try_divide(_count_chars(valid_lines), _count_chars(lines))
        failure_counts = {
            rule: size(F.filter(results, lambda result: result["rule"] == rule))
            for rule in RULES
        }
        failure_counts["boilerplate"] += size(lines) - size(results)
        return let(
            lost_share,
            lambda share: struct(
                array_join(valid_lines, "\n").alias("clean_text"),
                coalesce(share, lit(0.0)).alias("lost_share"),
                coalesce(share <= thresholds.max_lost_share, lit(False)).alias(
                    "accepted"
                ),
                *(
                    count.cast("long").alias(f"n_{rule}_lines")
                    for rule, count in failure_counts.items()
                ),
            ),
        )

    def apply_line_rules(lines: Column) -> Column:
        return let(
            transform(_deduplicate_lines(lines), classify_line),
            lambda results: build_summary(lines, results),
        )

    return with_struct_fields(docs, let(split(text_or_empty(), "\n"), apply_line_rules))


def with_text_metrics(docs: DataFrame, ngram_size: int = 8) -> DataFrame:
    """Add document-level text metrics. All are 0 for null or empty text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by an n-gram of ``ngram_size`` words that repeats in the text).
    """

    def compute_word_counts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_count_words(batch, ngram_size) for batch in iter_batches(texts)]
        )

    text = text_or_empty()
    word_counts = arrow_udf(compute_word_counts, "n_words long, n_repeat_words long")(
        text
    )
    metrics = {
        "n_words": word_counts["n_words"],
        "word_chars": length(text) - regexp_count(text, lit(r"\s")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            F.filter(split(text, "\n"), _has_word),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": word_counts["n_repeat_words"],
    }
    return with_struct_fields(
        docs, struct(*(v.cast("long").alias(k) for k, v in metrics.items()))
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _count_chars(lines: Column) -> Column:
    return aggregate(
        F.filter(lines, _has_word), lit(0), lambda acc, line: acc + length(line)
    )


def _deduplicate_lines(lines: Column) -> Column:
    # Suffix blank lines with a newline and their index so array_distinct preserves them.
    # The suffix is safe to strip because no line contains a newline.
    tagged_lines = transform(
        lines,
        lambda line, i: when(_has_word(line), line).otherwise(concat_ws("\n", line, i)),
    )
    return transform(
        array_distinct(tagged_lines), lambda line: substring_index(line, "\n", 1)
    )


def _first_failed_rule(line: Column, thresholds: QualityThresholds) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def evaluate_rules(word_count: Column) -> Column:
        is_menu = let(
            count_matches(_MENU_SEPARATOR),
            lambda n: (n >= 2)
            & (word_count - n <= (n + 1) * thresholds.max_words_per_menu_item),
        )
        is_notice = (length(line) <= thresholds.max_notice_chars) & line.rlike(_NOTICE)
        is_repetitive = (
            count_matches(_DOUBLED_WORD)
            > word_count * thresholds.max_doubled_word_share
        )
        has_excess_symbols = (
            count_matches(_MARK_RUN) > word_count * thresholds.max_mark_runs_per_word
        )
        return (
            when(is_menu | line.rlike(_MENU_LABEL), "navigation")
            .when(is_notice | is_repetitive, "boilerplate")
            .when(has_excess_symbols | ~line.rlike(_SENTENCE_END), "punctuation")
        )

    return when(_has_word(line), let(count_matches(r"\S+"), evaluate_rules))


def _count_words(texts: pa.Array, ngram_size: int) -> pa.StructArray:
    words = word_hashes(texts)
    doc_indices = words.owners()
    ngram_ends = np.flatnonzero(words.places() >= ngram_size - 1)
    ngram_keys = (
        ngram_hashes(words, ngram_size) + mix64(doc_indices.astype(np.uint64))
    )[ngram_ends]
    sort_order = np.argsort(ngram_keys)
    frequencies = np.diff(run_bounds(ngram_keys[sort_order]))
    repeated_ends = ngram_ends[sort_order[np.repeat(frequencies > 1, frequencies)]]
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(ngram_size):
        is_repeated[repeated_ends - offset] = True
    counts = [
        words.sizes(),
        np.bincount(doc_indices[is_repeated], minlength=len(texts)),
    ]
    return pa.StructArray.from_arrays(counts, ["n_words", "n_repeat_words"])
