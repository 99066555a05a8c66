import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm import anchors, decontamination, latent_space
from clicksieve.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    longest_common_subsequence,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_records,
    make_docs,
    generate_text,
)
from tests.support import rows

BENCHMARK_SCHEMA = "item_id long, text string, answer string"

# A synthetic benchmark question, with a paraphrase and the answer.
QUESTION = "Which ferry links the harbour of Velmora with the northern island during winter storms?"
REWORDED = "During winter storms the northern island is linked with Velmora harbour by one ferry:"
ANSWER = "Grey Petrel"


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
@settings(deadline=None, database=None)
def test_lcs_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for i, b in enumerate(second):
            row.append(prev_row[i] + 1 if a == b else max(prev_row[i + 1], row[-1]))
    assert longest_common_subsequence(first, second) == row[-1]


def test_sketch_recovers_svd_of_low_rank_matrix():
    rng = np.random.default_rng(0)
    passages = rng.integers(0, 40, (6, 16))[rng.integers(0, 6, 900)]
    matrix = np.array([np.bincount(terms, minlength=40) for terms in passages])
    probes = rng.normal(size=(40, 10))
    sketch = np.zeros((40, 10))
    latent_space.add_sketch(sketch, passages, probes)
    values, vectors = latent_space.svd_from_sketch(sketch, probes)
    _, expected_values, expected_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert values == pytest.approx(expected_values[:6])
    assert abs(expected_vectors[:6] @ vectors) == pytest.approx(np.eye(6), abs=1e-6)


@pytest.mark.parametrize("block_bytes", [MatchConfig.block_bytes, 8000])
def test_finds_copies_quotes_and_paraphrases_without_false_positives(
    spark, block_bytes
):
    items = [generate_text(2000 + n, 14 + n) for n in range(40)]
    edge_case_items = [
        (50, None, None),
        (51, "", None),
        (0, items[0], None),
        (99, QUESTION, ANSWER),
    ]
    benchmark = spark.createDataFrame(
        [(*i, None) for i in enumerate(items)] + edge_case_items, BENCHMARK_SCHEMA
    )

    def pad_with_filler(seed: int, passage: str) -> str:
        return f"{generate_text(seed, seed % 37)} {passage} {generate_text(seed + 500, 60)}"

    cases = {
        **{n: (pad_with_filler(n, item), [n]) for n, item in enumerate(items)},
        **{
            100
            + n: (pad_with_filler(n, replace_random_words(items[n], n, n // 4)), [n])
            for n in range(40)
        },
        200: (items[3].upper().replace("SS", "ß").replace(".", " ;\n"), [3]),
        201: (f"{items[5]} {LONG_TEXT} {items[6]}", [5, 6]),
        202: (pad_with_filler(202, " ".join(items[39].split()[10:34])), [39]),
        203: (pad_with_filler(203, f"{REWORDED} the {ANSWER}."), [99]),
        204: (pad_with_filler(204, f"{REWORDED} nobody knows its name."), []),
        **{n: (generate_text(n, 300), []) for n in range(300, 500)},
    }
    docs = make_docs(
        spark, [(n, text) for n, (text, _) in cases.items()] + EDGE_CASE_ROWS
    )
    result = find_contamination(docs, benchmark, MatchConfig(block_bytes=block_bytes))
    expected = [(n, ids) for n, (_, ids) in cases.items()] + [
        (n, []) for n, _ in EDGE_CASE_ROWS
    ]
    assert rows(result, "doc_id", "matches.item_id") == sort_records(expected)


def test_finds_quotes_copies_and_paraphrases_in_large_benchmark(spark):
    items = [generate_text(10_000 + n, 40) for n in range(5000)]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")

    def make_contaminated_passage(n: int) -> str:
        words = items[n].split()
        quote = words[n % 20 :][:13]
        paraphrase = words[35:7:-1] + words[-4:]
        return (
            " ".join(quote),
            replace_random_words(items[n], n, 12),
            " ".join(paraphrase),
        )[n % 3]

    texts = [
        f"{generate_text(n, n % 37)} {make_contaminated_passage(n)} {generate_text(n + 1000, 30)}"
        for n in range(600)
    ]
    result = find_contamination(make_docs(spark, enumerate(texts)), benchmark)
    assert rows(result, "doc_id", "matches.item_id") == [(n, [n]) for n in range(600)]


@pytest.mark.parametrize("seed", range(6))
def test_index_lookup_matches_brute_force_scan(seed, monkeypatch):
    monkeypatch.setattr(anchors, "_HITS_AT_ONCE", 200)
    rng = np.random.default_rng(seed)

    def sample_words(max_words: int) -> list[str]:
        return [f"w{n % 300}" for n in rng.zipf(1.2, rng.integers(max_words + 1))]

    def perturb_words(words: list[str]) -> list[str]:
        edit_rate = rng.choice([0, 0.2, 0.4])
        fragments = (
            sample_words(6) if rng.random() < edit_rate else [word] for word in words
        )
        return [word for fragment in fragments for word in fragment][rng.integers(8) :]

    items = [sample_words(40) + ["end"] for _ in range(12)]
    texts = [
        sample_words(30)
        + perturb_words(item)
        + sample_words(60)
        + perturb_words(item)[:15]
        for item in items
    ]
    texts = pa.array([" ".join(words) for words in [*texts, [], ["end"]]])
    answers = [" ".join(sample_words(2)) for _ in items]
    table = pa.table(
        {"item_id": range(12), "text": list(map(" ".join, items)), "answer": answers}
    )
    num_terms = latent_space.NUM_TERMS
    zero_space = latent_space.LatentSpace(
        np.zeros((num_terms, 2), np.float32), rng.random(num_terms)
    )
    index = decontamination._Index(table, zero_space, MatchConfig())

    def find_best_match(words: np.ndarray, item: int) -> tuple | None:
        starts = range(-len(items[item]), len(words) + index.margins[item])
        return max(
            filter(None, (index._check(words, item, start) for start in starts)),
            default=None,
        )

    expected = [
        {
            item: best_match
            for item in range(12)
            if (best_match := find_best_match(words, item))
        }
        for words in latent_space.hash_normalized_words(texts).lists()
    ]
    assert any(expected)
    assert [
        {match[0]: match[1:3] for match in matches} for matches in index.matches(texts)
    ] == expected


def test_finds_short_items_at_every_offset_in_large_benchmark(spark):
    items = [generate_text(10_000 + n, 5 + n % 12) for n in range(10_000)]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    records = [
        (
            n,
            f"{generate_text(8 * n + offset, 16 + offset)} {items[n]} {generate_text(n + 1000, 20)}",
        )
        for n in range(60)
        for offset in range(latent_space.STEP_WORDS)
    ]
    result = find_contamination(make_docs(spark, records), benchmark)
    match_rows = rows(result, "doc_id", "matches.item_id", "matches.lcs_share")
    assert [dict(zip(ids, lcs_shares)).get(n) for n, ids, lcs_shares in match_rows] == [
        1.0
    ] * len(records)


def test_finds_item_with_high_document_frequency(spark):
    item = generate_text(2000, 25)
    texts = [
        f"{generate_text(n, n % 23)} {item}" if n % 3 == 0 else generate_text(n, 50)
        for n in range(600)
    ]
    docs = make_docs(spark, enumerate(texts))
    benchmark = spark.createDataFrame([(None, item)], "item_id long, text string")
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert rows(clean_docs, "doc_id") == [(n,) for n in range(600) if n % 3]


def test_empty_benchmark_matches_nothing(spark):
    clean_docs = drop_contaminated(
        make_docs(spark, EDGE_CASE_ROWS), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert clean_docs.count() == len(EDGE_CASE_ROWS)
