"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
import re

from clicksieve.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, sort_records, make_docs
from tests.support import rows

AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
TOKEN = "MadeUp0Token1For2The3Test4Only5xyz"
HEX = "0123456789abcdef" * 2

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text: str | None) -> list[tuple]:
    text = text or ""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_findings_match_regex_reference(spark):
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        "abc12",
        "😀",
        "\n",
        " ",
    ]
    fragments += [HEX[:12], HEX[:23], "AKIA", AWS_ACCESS_KEY[:-1], AWS_ACCESS_KEY]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += ["token=token: abcdefg", f"{LONG_TEXT} secret='{HEX}'", f"{HEX} " * 5000]
    records = [*enumerate(texts), (7, texts[7]), (None, texts[8]), *EDGE_CASE_ROWS]
    findings = rows(find_secrets(make_docs(spark, records)), "doc_id", "secrets")
    high_confidence = [
        (n, [tuple(s) for s in spans if "linked" not in s.kind])
        for n, spans in findings
    ]
    assert sort_records(high_confidence) == sort_records(
        (n, reference_secret_spans(text)) for n, text in records
    )


def test_low_confidence_findings_require_complementary_match_in_scope(spark):
    cases = {
        f"commit {TOKEN}": [],
        "user=ada host=db.example.com": [],
        "pwd=hunter2": [],
        f"pwd=hunter2 {TOKEN}": [],
        f"see https://example.com/watch?v={TOKEN}": [],
        f"{AWS_ACCESS_KEY}\n{TOKEN}": ["access", "linked_token"],
        "user=ada\npwd=hunter2": ["linked_identifier", "linked_secret"],
        "user=ada\n\npwd=hunter2": [],
        "[one]\nuser=ada\n[two]\npwd=hunter2\nhost=db": [
            "linked_secret",
            "linked_endpoint",
        ],
        f"user=ada{' ' * 200}pwd=hunter2": ["linked_identifier", "linked_secret"],
        f"user=ada{' ' * 201}pwd=hunter2": ["linked_identifier", "linked_secret"],
        f"https://api.example.com {HEX}": ["linked_endpoint", "hex"],
        "mysql://ada:hunter2@db/app": [
            "linked_endpoint",
            "linked_secret",
            "linked_identifier",
        ],
    }
    findings = find_secrets(make_docs(spark, enumerate(cases)))
    assert dict(rows(findings, "text", "secrets.kind")) == cases


def test_links_credential_parts_within_long_section_but_not_across_sections(spark):
    options = "retries = 3\n" * 500
    cases = {
        f"[db]\nhost=db\n{options}pwd=hunter2": f"[db]\n#\n{options}#",
        f"[db]\npwd=hunter2\n{options}user=ada": f"[db]\n#\n{options}#",
    }
    separate_sections = f"[db]\nhost=db\n{options}[other]\npwd=hunter2"
    docs = make_docs(spark, enumerate([*cases, separate_sections]))
    assert rows(find_secrets(docs), "doc_id", "secrets.kind") == [
        (0, ["linked_endpoint", "linked_secret"]),
        (1, ["linked_secret", "linked_identifier"]),
        (2, []),
    ]
    redacted = redact_secrets(docs, marker="#")
    assert rows(redacted, "doc_id", "text") == list(
        enumerate([*cases.values(), separate_sections])
    )


def test_redacts_overlapping_findings_with_single_marker(spark):
    secret = f'é token = "{HEX}" and {AWS_ACCESS_KEY}, {TOKEN}.'
    redacted = redact_secrets(
        make_docs(spark, [(1, secret), (1, secret), *EDGE_CASE_ROWS]), marker="#"
    )
    expected = [(1, 'é #" and #, #.')] * 2 + EDGE_CASE_ROWS
    assert rows(redacted, "doc_id", "text", "row") == sort_records(
        (*row, "extra") for row in expected
    )
