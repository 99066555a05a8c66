"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each page is modelled as a graph of text blocks. A linear classifier gives each block its log-odds
of being content, which becomes the capacity of its edge from the source or, if negative, to the
sink. Consecutive and sibling blocks are connected by edges whose weight decays with DOM distance.
The minimum cut is then the lowest-cost labelling of the whole page: a one-word line in an article
is kept, while a well-formed sentence surrounded by links is dropped.
"""

import math
import re
from collections import Counter, deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from clicksieve.llm.frames import text_or_empty, with_struct_fields

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
_IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "td", "th", "tr"}

# Keywords in tag names, roles, ids and classes that identify an element's page zone.
_ASIDE_WORDS = set(
    "aside nav footer dialog navigation complementary contentinfo comment comments replies reply "
    "disqus related recommended".split()
)
_FRAME_WORDS = set(
    "header masthead topbar navbar menu breadcrumb breadcrumbs pagination sidebar widget form "
    "search login subscribe newsletter signup share sharing social ad ads advert advertisement "
    "adverts banner promo sponsor sponsored cookie cookies consent gdpr notice alert popup modal "
    "copyright disclaimer".split()
)
_MAIN_WORDS = set("article articlebody main content post entry story".split())

ZONE_LOG_ODDS = {
    "main": 4.0,
    "plain": 0.0,
    "outside": -4.0,
    "frame": -12.0,
    "aside": -12.0,
}
"""Log-odds of content by zone. ``outside`` replaces ``plain`` on pages that have a main zone."""

FEATURE_WEIGHTS = {
    "bias": -3.5,
    "log_length": 0.7,
    "prose_tag": 1.0,
    "sentence": 1.0,
    "links": -5.0,
}

SMOOTHNESS = 2.0
"""Penalty for assigning different labels to adjacent siblings."""

CROSS_ZONE_FACTOR = 0.1
"""Multiplier applied to ``SMOOTHNESS`` when two blocks are in different zones."""

_LENGTH_CAP_CHARS = 400
_MAX_TREE_DISTANCE = 8
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the content blocks of ``html`` in page order, joined by single spaces.

    Character references are decoded and whitespace is collapsed. The text is empty if the page is
    null or has no content. Malformed HTML is parsed on a best-effort basis. Rows are processed
    independently, regardless of id, length or nesting depth, and without a shuffle.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page.as_py()) for page in pages], pa.string()
        )

    text = arrow_udf(extract, "string")(make_valid_utf8(text_or_empty("html")))
    return with_struct_fields(pages, struct(text.alias("text")))


def html_to_main_text(html: str) -> str:
    blocks = _BlockParser().read(html)
    has_main = any(block.element.zone == "main" for block in blocks)
    labels = minimum_cut(
        [_log_odds(block, has_main) for block in blocks], _build_edges(blocks)
    )
    return " ".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def minimum_cut(
    terminal_weights: list[float], edges: list[tuple[int, int, float]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    ``terminal_weights`` are capacities from the source, or to the sink if negative; ``edges`` are
    undirected. Flow is pushed along shortest augmenting paths. Nodes visited by a failed BFS can
    never reach the sink again, so they are labelled immediately and skipped in later searches.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, float]] = [{} for _ in terminal_weights]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0.0) + capacity
    on_source_side = [False] * len(terminal_weights)
    for start in range(len(terminal_weights)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, queue = {start: start}, deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity > 0
                        and neighbour not in parents
                        and not on_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if queue:
                _augment(excess, residual, parents, queue[0])
            else:
                for node in parents:
                    on_source_side[node] = True
    return on_source_side


def _augment(
    excess: list[float],
    residual: list[dict[int, float]],
    parents: dict[int, int],
    end: int,
) -> None:
    path, node = [], end
    while parents[node] != node:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[node], -excess[end], *(residual[a][b] for a, b in path))
    excess[node] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    zone: str = "plain"
    in_link: bool = False
    unseen: bool = False
    is_block: bool = True


@dataclass
class _Block:
    text: str
    link_share: float
    element: _Element


class _BlockParser(HTMLParser):
    """Splits a page into blocks of visible text at block-level tags."""

    def __init__(self):
        super().__init__()
        self.current = _Element("")
        self.containers = [self.current]
        self.open_tags = Counter()
        self.blocks: list[_Block] = []
        self.pieces: list[str] = []
        self.link_chars = 0

    def read(self, html: str) -> list[_Block]:
        # Sanitize input that HTMLParser rejects: "<![", which browsers treat as a comment, and
        # oversized character references, which they render as a replacement character.
        self.feed(_OVERSIZED_CHAR_REF.sub("&#0", html.replace("<![", "<! [")))
        self.close()
        self._end_block()
        return self.blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_inline = tag in _INLINE_TAGS or tag in _IGNORED_TAGS
        if not is_inline and self.containers[-1].tag == "p":
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self.current.tag,
            self.containers[-1].tag,
        ):
            self.handle_endtag(tag)
        parent = self.current
        attributes = {name: value or "" for name, value in attrs}
        zone = _classify_zone(tag, attributes, parent)
        is_hidden = parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        is_block = not is_inline or (zone != parent.zone and zone != "main")
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.current = _Element(
            tag, parent, parent.depth + 1, zone, in_link, is_hidden, is_block
        )
        self.open_tags[tag] += 1
        if is_block:
            self._end_block()
            self.containers.append(self.current)

    def handle_endtag(self, tag: str) -> None:
        while self.open_tags[tag]:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.is_block:
                self._end_block()
                self.containers.pop()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.current.unseen:
            self.pieces.append(data)
            if self.current.in_link:
                self.link_chars += len(data.strip())

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_density = min(1.0, self.link_chars / len(text))
                self.blocks.append(_Block(text, link_density, self.containers[-1]))
            self.pieces, self.link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))


def _classify_zone(tag: str, attributes: dict[str, str], parent: _Element) -> str:
    """Return the page zone of an element.

    Descendants always inherit ``aside``, but can override ``frame``, since a frame element such as
    a form may wrap the article.
    """
    keywords = {tag}
    if attributes:
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("id", "class", "role", "itemprop")
        )
        keywords.update(
            map(str.lower, _NAME_WORD.findall(_LAYOUT_CLASS.sub("", attribute_text)))
        )
    if tag in _HEADING_TAGS:
        # An article's title may be inside its header, and heading ids can contain arbitrary words.
        in_article_header = parent.tag == "header" and parent.parent.zone == "main"
        return "main" if in_article_header else parent.zone
    if parent.zone == "aside" or keywords & _ASIDE_WORDS:
        return "aside"
    if tag == "main" or attributes.get("role") == "main":
        return "main"
    if keywords & _FRAME_WORDS:
        return "frame"
    if tag == "article" or (parent.zone == "plain" and keywords & _MAIN_WORDS):
        return "main"
    return parent.zone


def _log_odds(block: _Block, page_has_main: bool) -> float:
    zone = block.element.zone
    return (
        ZONE_LOG_ODDS["outside" if page_has_main and zone == "plain" else zone]
        + FEATURE_WEIGHTS["bias"]
        + FEATURE_WEIGHTS["log_length"]
        * math.log(min(len(block.text), _LENGTH_CAP_CHARS))
        + FEATURE_WEIGHTS["prose_tag"] * (block.element.tag in _PROSE_TAGS)
        + FEATURE_WEIGHTS["sentence"] * (block.text[-1] in '.!?…。！？"”')
        + FEATURE_WEIGHTS["links"] * block.link_share
    )


def _build_edges(blocks: list[_Block]) -> list[tuple[int, int, float]]:
    """Connect each block to the previous block and to its previous sibling."""
    elements = [block.element for block in blocks]
    edges = []
    last_idx_by_parent = {}
    for idx, element in enumerate(elements):
        if idx:
            edges.append((idx - 1, idx, _tree_proximity(elements[idx - 1], element)))
        sibling_idx = last_idx_by_parent.get(element.parent, idx)
        if sibling_idx < idx - 1:
            edges.append(
                (sibling_idx, idx, _tree_proximity(elements[sibling_idx], element) / 2)
            )
        last_idx_by_parent[element.parent] = idx
    return edges


def _tree_proximity(a: _Element, b: _Element) -> float:
    """Return an edge weight that halves with each DOM hop beyond the two between siblings."""
    base_weight = SMOOTHNESS if a.zone == b.zone else SMOOTHNESS * CROSS_ZONE_FACTOR
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return base_weight / 2 ** max(0, distance - 2)
