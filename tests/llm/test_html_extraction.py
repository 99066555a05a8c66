from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicksieve.llm.html_extraction import (
    extract_main_text,
    html_to_main_text,
    minimum_cut,
)
from tests.llm.corpus import sort_records, make_docs, generate_text
from tests.support import rows

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
OTHER = generate_text(3, 40)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
BODY = f"<h1>Title</h1><p>{FIRST}<p>Yes<p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} Yes {SECOND}"

# Synthetic pages that wrap the same article in different layouts.
PAGES = {
    "marked": f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{}}</style>
        <script>var t = "</p><p>{OTHER}";</script></head><body><header><h1>Site</h1></header>
        <nav><ul>{LINKS}</ul></nav><!-- {OTHER} --><div>{OTHER}</div><article>{BODY}</article>
        <aside><p>{OTHER}</p></aside><footer>{OTHER}""",
    "classes": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{OTHER}</p></div>
        <div class="layout with-sidebar"><div class="post-body">{BODY}</div>
        <div class="sidebar"><div class="content"><p>{OTHER}</p></div></div></div>""",
    "unmarked": f"""<div><ul>{LINKS}<li>Welcome to our site.{LINKS}</ul></div>
        <div>{BODY}</div><div><a href="/a">Imprint</a> <a href="/b">Contact</a></div>""",
    "interrupted": f"""<main><article><header><h1>Title</h1><p>By somebody</p></header>
        <p>{FIRST}</p><div class="ad-slot">{OTHER}</div><p>Yes</p>
        <form><p>{OTHER}</p><button>Send</button></form><p hidden>{OTHER}</p><p>{SECOND}</p>
        <section id="comments"><h2>Replies</h2><article><p>{OTHER}</p></article></section>""",
    "wrapped": f"""<form><div class="menu">{OTHER}</div><article>{BODY}</article></form>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>© Site</table>""",
}

NODES = st.integers(0, 6)


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(st.tuples(NODES, NODES, st.integers(0, 6))),
)
@settings(deadline=None, database=None)
def test_minimum_cut_finds_lowest_cost_labelling(terminal_weights, edges):
    def compute_cost(labels) -> int:
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert compute_cost(minimum_cut(terminal_weights, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    assert html_to_main_text(PAGES[layout]) == ARTICLE


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &lt;c&gt; &#233;&#x1F600;\n\t o<b>n</b>e<br>line &amp;amp; 1 < 2"
    assert html_to_main_text(page) == "a&b <c> é😀 one line &amp; 1 < 2"


def test_handles_edge_case_pages(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "</p></div><![bad <", ""),
        (4, f"{FIRST}&#{'9' * 5000};", f"{FIRST}\ufffd"),
        (5, "<div>" * 20_000 + BODY, ARTICLE),
        (6, "<article>" + "<p>Yes.</p>" * 20_000, " ".join(["Yes."] * 20_000)),
        *[(None, PAGES["marked"], ARTICLE)] * 2,
    ]
    pages = make_docs(spark, [case[:2] for case in cases], text="html")
    result = extract_main_text(pages.withColumnRenamed("lang", "text"))
    assert rows(result, "doc_id", "html", "text") == sort_records(cases)
