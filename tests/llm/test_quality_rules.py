from collections import Counter

from clicksieve.llm.quality_rules import clean_lines, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_records,
    make_docs,
    generate_text,
    split_on_whitespace,
)
from tests.support import rows

BODY = generate_text(1, 60)

# Synthetic low-quality lines, each mapped to the rule that must remove it.
FAILING_LINES = {
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "Read more...": "navigation",
    "© 2025 Example. All rights reserved.": "boilerplate",
    "buy buy buy buy now now now now.": "boilerplate",
    "a line in which no sentence ends": "punctuation",
    "WIN!! FREE!! PRIZES!!": "punctuation",
    "cheap### pills$$$ here.": "punctuation",
}


def reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_each_rule_removes_only_matching_lines(spark):
    docs = make_docs(spark, enumerate(f"{line}\n{BODY}" for line in FAILING_LINES))
    count_columns = ("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines")
    assert rows(
        clean_lines(docs), "doc_id", "clean_text", "accepted", *count_columns
    ) == [
        (doc_id, BODY, True, *(int(rule in column) for column in count_columns))
        for doc_id, rule in enumerate(FAILING_LINES.values())
    ]


def test_clean_lines_preserves_prose(spark):
    texts = [
        f"{BODY}\n\nShort.\n \n\n“Is it?” she asked\n",
        "これは文です。次の文",
        f"The privacy policy was the subject of the talk. {BODY}",
    ]
    cleaned = clean_lines(make_docs(spark, enumerate(texts)))
    assert rows(cleaned, "clean_text", "lost_share") == [
        (text, 0) for text in sorted(texts)
    ]


def test_rejects_document_when_more_than_half_is_removed(spark):
    texts = ["Kept.\nKept.", "Kept.\nlonger", "Same.\nSame.\nSame."]
    cleaned = clean_lines(make_docs(spark, enumerate(texts)))
    expected = [(0, "Kept.", True), (1, "Kept.", False), (2, "Same.", False)]
    assert rows(cleaned, "doc_id", "clean_text", "accepted") == expected


def test_metrics_match_reference_including_edge_cases(spark):
    passage = generate_text(2, 15)
    texts = [
        f"{passage} {generate_text(3, 70)} {passage}",
        f"{passage} {generate_text(3, 69)} {passage}",
        "la " * 9,
        "la " * 8,
        "<a> & b\n\n\n<a> & b\n<a> & b\r\n100% #1 *|$",
        generate_text(4, 19),
        generate_text(4, 20),
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    evaluated = evaluate_quality(make_docs(spark, records))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result = rows(evaluated, "doc_id", *metric_columns, "kept", "`a.b`")
    assert [row[:-2] for row in result] == sort_records(
        (id_, *reference_metrics(t)) for id_, t in records
    )
    assert [row[0] for row in result if row[-2]] == [None, 0, 6, 906, 907, 907]
    assert {row[-1] for row in result} == {"extra"}
