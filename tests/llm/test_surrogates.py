"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import re

import pytest

from clicksieve.llm.personal_names import GIVEN_NAMES
from clicksieve.llm.surrogates import replace_personal_data
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, sort_records, make_docs
from tests.support import rows

ENTITIES = {
    "Ada.Lo7@mail.example.com": "email",
    "ada.lo7@mail.example.com": "email",
    "почта@пример.рф": "email",
    "+1 (284) 555-0150": "phone",
    "284.555.0150": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "2669109448945250": "card",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
}
TEXTS = {
    1: "😀 " + ", ".join(ENTITIES) + ".",
    2: "Anna Weber met Dr. Okafor. Later Ms. Weber and Anna left. Then Paul came.",
    3: "Ольга Петрова и Иван Петров. Ελένη Παππά",
    4: f"{LONG_TEXT} Mr Okafor wrote from 192.0.2.17",
    5: "Version 1.2.3.4.5 of 2024-01-15 cost 1,299.00 at 12:30:45; see std::vector. The End",
    6: "+1 (284) 555-0150 2669109448945250 192.0.2.17 +44 20 7946 0958 192.0.2.17",
}


def shape(text: str) -> str:
    for char_range in ("0-9", "a-z", "A-Z", "а-я"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


@pytest.fixture(scope="module")
def replaced(spark) -> list[tuple]:
    docs = make_docs(spark, [*TEXTS.items(), (2, TEXTS[2]), *EDGE_CASE_ROWS])
    return rows(
        replace_personal_data(docs, b"test key"),
        "doc_id",
        "text",
        "replacements",
        "kind",
    )


def get_replacements(records: list[tuple], doc_id: int) -> list[tuple]:
    edits = next(row[2] for row in records if row[0] == doc_id)
    return [
        (TEXTS[doc_id][edit.start : edit.end], edit.kind, edit.replacement)
        for edit in edits
    ]


def test_surrogates_preserve_entity_type_and_format(replaced):
    replacements = get_replacements(replaced, 1)
    assert [edit[:2] for edit in replacements] == list(ENTITIES.items())
    assert "😀 " + ", ".join(new for _, _, new in replacements) + "." in [
        row[1] for row in replaced
    ]
    for old, kind, new in replacements:
        assert new != old and len(new) == len(old)
        assert kind == "ipv6" or shape(new) == shape(old)
        if kind == "card":
            digits = [int(digit) for digit in reversed(new.replace(" ", ""))]
            assert (
                sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
            ) % 10 == 0
        if kind == "ipv4":
            assert all(int(octet) <= 255 for octet in new.split("."))


def test_detects_adjacent_numeric_entities_separately(replaced):
    assert [kind for _, kind, _ in get_replacements(replaced, 6)] == [
        "phone",
        "card",
        "ipv4",
        "phone",
        "ipv4",
    ]


def test_same_entity_maps_to_same_surrogate(replaced):
    mapping = {
        old: surrogate
        for doc_id in (1, 2)
        for old, _, surrogate in get_replacements(replaced, doc_id)
    }
    assert (
        mapping["Ada.Lo7@mail.example.com"].lower()
        == mapping["ada.lo7@mail.example.com"]
    )
    assert (
        mapping["4111 1111 1111 1111"].replace(" ", "") == mapping["4111111111111111"]
    )
    assert re.sub(r"\D", "", mapping["+1 (284) 555-0150"]) == "1" + mapping[
        "284.555.0150"
    ].replace(".", "")
    assert [edit[2] for edit in get_replacements(replaced, 4)] == [
        mapping["Okafor"],
        mapping["192.0.2.17"],
    ]
    expected_text = re.sub(
        "Anna|Weber|Okafor", lambda match: mapping[match[0]], TEXTS[2]
    )
    assert [row[1] for row in replaced if row[0] == 2] == [expected_text] * 2


def test_name_surrogates_preserve_gender_and_script(replaced):
    mapping = {
        old: surrogate
        for doc_id in (2, 3)
        for old, _, surrogate in get_replacements(replaced, doc_id)
    }
    assert all(old != surrogate for old, surrogate in mapping.items())
    assert mapping["Anna"] in GIVEN_NAMES["latin", "female"]
    assert mapping["Ольга"] in GIVEN_NAMES["cyrillic", "female"]
    assert mapping["Иван"] in GIVEN_NAMES["cyrillic", "male"]
    assert mapping["Ελένη"] in GIVEN_NAMES["greek", "female"]
    assert re.fullmatch(
        "[А-Я][а-я]{3}ова [А-Я][а-я]{3}ов", f"{mapping['Петрова']} {mapping['Петров']}"
    )
    assert re.fullmatch("[Α-Ω][α-ω]{4}", mapping["Παππά"])


def test_preserves_extra_columns_and_rows_without_pii(replaced):
    unchanged_rows = [
        (n, text, [], "extra") for n, text in [(5, TEXTS[5]), *EDGE_CASE_ROWS]
    ]
    assert [row for row in replaced if not row[2]] == sort_records(unchanged_rows)
    assert {row[3] for row in replaced} == {"extra"}


def test_surrogates_avoid_collisions_in_small_domain_and_depend_on_key(spark, replaced):
    """The input uses 45 of the 85 possible consonant-vowel names, so some fall back to a tag."""
    names = [consonant + vowel for consonant in "BCDFGHKLN" for vowel in "aeiou"]
    docs = make_docs(spark, enumerate(f"Mr {name}" for name in [*names, "Okafor"]))
    texts = rows(replace_personal_data(docs, b"another key"), "doc_id", "text")
    *short_surrogates, long_surrogate = [text.removeprefix("Mr ") for _, text in texts]
    assert len(set(short_surrogates) - set(names)) == len(names)
    assert 5 <= sum(name.startswith("[surname ") for name in short_surrogates) < 20
    assert long_surrogate != get_replacements(replaced, 4)[0][2]
