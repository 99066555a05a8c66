"""Tests for the built-in queries and pipeline on the sample corpus, edge cases and empty input."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clicksieve.llm import bpe, queries, queries_sql
from clicksieve.storage.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_docs,
    generate_text,
)
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_quality_rules import reference_metrics
from tests.llm.test_secret_scan import HEX, reference_secret_spans
from tests.support import rows

QUERIES = [
    queries.duplicate_groups,
    queries.quality_scores,
    queries.token_round_trip,
    queries.pseudonymized_texts,
    queries.benchmark_contamination,
    queries.quality_verdicts,
    queries.backoff_scores,
    queries.secret_spans,
    queries.shard_placement,
    queries.page_texts,
]

PLAN_SQL_PAIRS = [
    (queries.backoff_scores, queries_sql.BACKOFF_SCORES_SQL),
    (queries.duplicate_groups, queries_sql.DUPLICATE_GROUPS_SQL),
]


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return sorted(zip(*arrow_table.to_pydict().values()))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_plans_concurrently(spark, data_dir: str, plans: list) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(plans, pool.map(lambda plan: rows(plan(spark, data_dir)), plans))
        )


@pytest.fixture(scope="module")
def results(spark, medium_data) -> dict:
    return run_plans_concurrently(spark, medium_data, QUERIES)


@pytest.fixture(scope="module")
def documents(medium_data) -> list[tuple]:
    return table(medium_data, "documents", "doc_id", "text")


def test_quality_verdicts_match_reference_metrics_and_labels(
    results, documents, medium_data
):
    verdicts = results[queries.quality_verdicts]
    assert [row[:7] for row in verdicts] == [
        (n, *reference_metrics(text)) for n, text in documents
    ]
    labels = dict(table(medium_data, "labels", "doc_id", "quality"))
    matches = [
        row[7] == labels[row[0]]
        for row in verdicts
        if row[0] in labels and row[1] >= 20
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_classifier_recall_on_holdout_set(results, documents, medium_data):
    scores = results[queries.quality_scores]
    expected_split = [(n, zlib.crc32(str(n).encode()) % 5 == 0) for n, _ in documents]
    assert [row[:2] for row in scores] == expected_split
    labels = dict(table(medium_data, "labels", "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            pred
            for n, is_holdout, _, pred in scores
            if is_holdout and labels.get(n) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0


def test_flags_documents_with_benchmark_ngram_overlap(results, documents, medium_data):
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    benchmark_ngrams = {
        ngram
        for (text,) in table(medium_data, "benchmark", "text")
        for ngram in extract_ngrams(text)
    }
    expected = [
        (n, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for n, text in documents
    ]
    assert [row[:2] for row in results[queries.benchmark_contamination]] == expected


@pytest.mark.parametrize(
    "query, sql", PLAN_SQL_PAIRS, ids=[query.__name__ for query, _ in PLAN_SQL_PAIRS]
)
def test_query_matches_reference_sql(results, medium_data, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'"
        )
        expected = sorted(connection.execute(sql).fetchall())
    assert results[query] == [pytest.approx(row, rel=1e-9) for row in expected]


def test_secret_counts_and_digests_match_reference(results, documents):
    def summarize_secrets(text: str) -> tuple:
        spans = reference_secret_spans(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, digest(",".join(":".join(map(str, span)) for span in spans))

    expected = [(n, *summarize_secrets(text)) for n, text in documents]
    assert [row[:5] for row in results[queries.secret_spans]] == expected


def test_token_counts_and_digests_match_tiktoken(results, documents):
    encode = make_tiktoken_encoding(
        bpe.Vocabulary.load(queries.VOCABULARY_FILE)
    ).encode_ordinary
    assert results[queries.token_round_trip] == [
        (
            n,
            len(token_ids := encode(text)),
            digest(",".join(map(str, token_ids))),
            digest(text),
        )
        for n, text in documents
    ]


def test_assigns_every_document_to_one_of_sixteen_shards(results, documents):
    assignments = results[queries.shard_placement]
    expected = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode()), "key") for n, t in documents
    ]
    assert [row[:4] for row in assignments] == expected
    assert {row[4] for row in assignments} == set(range(16))
    assert {
        new_shard for *_, shard, _, new_shard in assignments if new_shard != shard
    } == {16}


def test_extracts_article_text_from_pages(results, medium_data):
    def extract_article(page: str) -> tuple[str, int]:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        return text, len(text)

    pages = table(medium_data, "pages", "page_id", "url", "html")
    assert results[queries.page_texts] == [
        (n, url, *extract_article(page)) for n, url, page in pages
    ]


def test_pseudonymization_replaces_pii_and_preserves_other_text(results, documents):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\d{16}|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    pseudonymized = results[queries.pseudonymized_texts]
    for (_, old_text), (_, new_text, count) in zip(
        documents, pseudonymized, strict=True
    ):
        assert pii_pattern.sub("", new_text) == pii_pattern.sub("", old_text)
        assert count == len(pii_pattern.findall(old_text))
        assert not any(entity in new_text for entity in pii_pattern.findall(old_text))


def test_empty_tables_produce_empty_results(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(Path(small_data, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert not any(
        run_plans_concurrently(
            spark, str(tmp_path), [corpus_pipeline.run, *QUERIES]
        ).values()
    )


def test_pipeline_stages_filter_and_transform_documents(spark, tmp_path):
    benchmark_text = generate_text(1, 30)
    original = generate_text(2, 300)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    # The low-quality text and the credential are synthetic test data.
    records = [
        (1, f"Home | News | Shop\n{original}"),
        (2, generate_text(3, 50).replace(" ", "!! ")),
        (3, replace_random_words(original, 1, 2)),
        (4, f"{generate_text(4, 50)} {benchmark_text}"),
        (5, f"{generate_text(5, 50)} token={HEX} was set."),
    ]
    docs, ids_by_stage = (
        make_docs(spark, records + EDGE_CASE_ROWS).selectExpr("*", "-1L AS n_chars"),
        [],
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert ids_by_stage == [
        [None, 1, 3, 4, 5, 906, 907, 907],
        [None, 1, 4, 5, 906, 907],
        [None, 1, 5, 906, 907],
        [None, 1, 5, 906, 907],
    ]
    texts = rows(docs, "doc_id", "text", "n_chars")
    assert [row[1] for row in texts[1:3]] == [
        original,
        f"{generate_text(5, 50)} [REDACTED] was set.",
    ]
    assert all(len(text) == n_chars for _, text, n_chars in texts)
    encode = make_tiktoken_encoding(
        bpe.Vocabulary.load(queries.VOCABULARY_FILE)
    ).encode_ordinary
    tokens = rows(corpus_pipeline.tokenize(spark, docs, str(tmp_path)))
    assert tokens == [
        (n, encode(text), len(encode(text)), True) for n, text, _ in texts
    ]
