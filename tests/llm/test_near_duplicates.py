from itertools import combinations

import pyarrow as pa
import pytest

from clicksieve.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    compute_half_keys,
    find_near_duplicate_groups,
    build_shingle_sets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_records,
    lower_words_of,
    make_docs,
    generate_text,
)
from tests.support import rows


def shingles(text: str | None, size: int) -> set[tuple]:
    words = lower_words_of(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_duplicate_groups(records: list[tuple], size: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in records]
    component = {doc_id: doc_id for doc_id, _ in records}
    candidates = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_shingles and doc_id is not None
    ]
    for (a, x), (b, y) in combinations(candidates, 2):
        if component[a] != component[b] and 180 * len(x & y) >= 80 * (len(x) + len(y)):
            low, high = sorted([component[a], component[b]])
            component = {
                node: low if label == high else label
                for node, label in component.items()
            }
    return sort_records(
        (n, len(doc_shingles), component[n], component[n] == n)
        for n, doc_shingles in shingle_sets
    )


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_half_key_collision_rate_follows_jaccard_similarity():
    word_ranges = [
        (1000 * n + shift, 1000 * n + shift + 90)
        for n in range(400)
        for shift in (0, 10)
    ]
    shingle_sets = build_shingle_sets(
        pa.array([numbered_words(*bounds) for bounds in word_ranges]), 1
    )
    half_keys = compute_half_keys(shingle_sets, SimilarityConfig())
    collision_counts = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(28 * 0.8**4, rel=0.04)
    assert collision_counts.var() == pytest.approx(28 * 0.8**4 * (1 - 0.8**4), rel=0.25)


@pytest.mark.parametrize("size, block_shingles", [(2, 4000), (5, 1 << 19)])
def test_groups_match_brute_force_pairwise_comparison(spark, size, block_shingles):
    cluster = [
        replace_random_words(generate_text(1, 150), n, n % 18) for n in range(120)
    ]
    variants = [
        replace_random_words(text, 1000 + n, 2) for n, text in enumerate(cluster[:40])
    ]
    chain = [numbered_words(8 * n, 8 * n + 100) for n in range(25)]
    threshold_cases = [
        numbered_words(5000, 4999 + size + count) for count in (100, 80, 63)
    ]
    shared_passage = [
        f"{generate_text(2, 80)} {generate_text(n, 30)}" for n in range(10, 40)
    ]
    edge_cases = [
        "Two WORDS",
        "two\twords",
        "É",
        "é",
        "words two",
        replace_random_words(LONG_TEXT, 1, 500),
    ]
    texts = [
        *variants,
        *cluster,
        *chain[::2],
        *chain[1::2],
        *threshold_cases,
        *shared_passage,
        *edge_cases,
    ]
    records = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (950, None),
        (951, ""),
        (952, generate_text(908, 40)),
    ]
    config = SimilarityConfig(shingle_words=size, block_shingles=block_shingles)
    groups = find_near_duplicate_groups(make_docs(spark, records), config)
    assert rows(groups) == brute_force_duplicate_groups(records, size)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicates = [
        (n, replace_random_words(generate_text(1, 300), n, n % 2))
        for n in range(5, 400)
    ]
    docs = make_docs(spark, duplicates + EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == sort_records(
        {duplicates[0], *EDGE_CASE_ROWS}
    )
