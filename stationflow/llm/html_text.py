"""Main text of web pages, separated from boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The attributes of a tag. Quotes enclose a value only right after its equals sign;
#: anywhere else, as in ``title=Don't``, they are ordinary characters.
_ATTRIBUTES = r"(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
#: A comment, an element whose content is no text, or a tag. Each goes on to the end of
#: the page if nothing closes it, and nothing is ever read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|template|noscript|svg|iframe|textarea|select|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({_ATTRIBUTES})(?:>|\Z)",
    re.S | re.I,
)
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the key ends where one of these begins.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre"
        " section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}
#: What an element around a text says for content (above 0) or boilerplate.
ELEMENT_COSTS = {
    "article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "button": -12.0,
    "menu": -12.0, "dialog": -12.0, "header": -3.0,
}
#: The same for an element's class names, id or role. A name counts if all of its words
#: are listed: ``site-footer`` does, ``has-sidebar`` doesn't.
_FURNITURE = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|newsletter|subscribe|subscription|popup|"
    r"modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|footer|masthead|toolbar|comments?|disqus|respond|"
    r"replies|related|recommended|share|sharing|social|login|signup|search|pagination|pager|copyright|legal|skip)"
)
_PLACE = (
    r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|posts|article|articles|entry|content|body|"
    r"text|title|box|bar|block|container|wrapper|wrap|inner|outer|list|items?|section|area|region|links?|buttons?|"
    r"icons?|panel|form|to|us|\d+)"
)
BOILERPLATE_NAME = re.compile(rf"(?:{_PLACE} )*{_FURNITURE}(?: (?:{_FURNITURE}|{_PLACE}))*")
CONTENT_NAMES = re.compile(r"\b(article|content|post|entry|story|body|main|text)\b")
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
UNSEEN = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)


@dataclass
class Element:
    """``unnamed`` is the cost without what boilerplate names add to it."""

    tag: str
    parent: "Element | None"
    depth: int
    cost: float
    unnamed: float


@dataclass
class Block:
    element: Element
    text: str
    linked: int = 0


def _element(tag: str, attributes: str, parent: Element) -> Element:
    cost = ELEMENT_COSTS.get(tag, 0.0)
    if tag == "header" and parent.cost > 0:
        cost = 0.0  # an article's own heading
    named = 0.0
    if attributes:
        values: dict[str, str] = {}
        for name, value in ATTRIBUTE.findall(attributes):
            values.setdefault(name.lower(), value.strip("\"'"))
        names = [
            " ".join(re.sub(r"[_-]|(?<=[a-z])(?=[A-Z])", " ", name).lower().split())
            for key in ("class", "id", "role")
            for name in values.get(key, "").split()
        ]
        if tag not in ("html", "body") and any(map(BOILERPLATE_NAME.fullmatch, names)):
            named = -12.0
        elif CONTENT_NAMES.search(" ".join(names)):
            cost += 2.0
        if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or UNSEEN.search(values.get("style", "")):
            cost -= 12.0
    total, unnamed = (max(-24.0, min(6.0, x)) for x in (parent.cost + cost + named, parent.unnamed + cost))
    return Element(tag, parent, parent.depth + 1, total, unnamed)


def text_blocks(html: str) -> list[Block]:
    """The page's texts between the borders of block elements, in page order, with
    character references decoded and white space made single blanks.

    What surrounds the first article or main element is no boilerplate, whatever its
    names say; later ones can be reader comments or teasers, where names count."""
    at, blocks = Element("html", None, 0, 0.0, 0.0), []
    topics = {"article", "main"}
    parts: list[str] = []
    linked, links, end = 0, 0, 0

    def close_block() -> None:
        nonlocal parts, linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            blocks.append(Block(at, text, linked))
        parts, linked = [], 0

    for m in MARKUP.finditer(html):
        if m.start() > end:
            parts.append(html[end : m.start()])
            linked += links and m.start() - end
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            if m[1]:
                parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links = not m[2]
        else:
            close_block()
            links = 0
            if m[2]:
                node = at
                while node.parent and node.tag != tag:
                    node = node.parent
                at = node.parent or at
            elif tag not in VOID:
                while at.parent and tag in CLOSED_BY.get(at.tag, ()):
                    at = at.parent
                if tag in topics:
                    topics.remove(tag)
                    around = at
                    while around:
                        around.cost = around.unnamed
                        around = around.parent
                at = _element(tag, m[4], at)
    if end < len(html):
        parts.append(html[end:])
    close_block()
    return blocks


def content_cost(block: Block) -> float:
    """How much more it costs to call a block boilerplate than to call it content."""
    length, linked = len(block.text), min(1.0, block.linked / max(1, len(block.text)))
    return block.element.cost + (1.5 if length > 80 else -0.5) + (1.0 if block.text[-1] in ".!?\"”»" else 0.0) - 4.0 * linked


def _distance(a: Element, b: Element) -> int:
    """Steps between two elements of a page's tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Label nodes content (True) or boilerplate at the least total cost.

    A node pays ``costs`` (if positive) for being boilerplate or their negative
    (if negative) for being content; two joined nodes with different labels pay
    their edge. Found by the largest flow from content to boilerplate along
    shortest paths; what the source still reaches is content.
    """
    source, sink = len(costs), len(costs) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(costs) + 2)]
    for (a, b), weight in edges.items():
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    for i, cost in enumerate(costs):
        a, b = (source, i) if cost > 0 else (i, sink)
        room[a][b] = abs(cost)
        room[b][a] = 0.0
    while True:
        came = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return [i in came for i in range(len(costs))]
        path = [sink]
        while path[-1] != source:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(html: str | None) -> str:
    """The main text of one page.

    Consecutive blocks of equal surroundings share a label and form one node.
    Neighbouring nodes are joined, and so is each node with the previous one
    under the same parent, more strongly the closer they lie in the page's tree.
    """
    blocks = text_blocks(html or "")
    nodes: list[list[Block]] = []
    for block in blocks:
        last = nodes[-1][-1] if nodes else None
        if last and last.element.cost == block.element.cost and (
            last.element.parent is block.element.parent
            or last.element.tag == block.element.tag == "li"
        ):
            nodes[-1].append(block)
        else:
            nodes.append([block])
    if not nodes:
        return ""
    costs = [max(-30.0, min(30.0, sum(map(content_cost, node)))) for node in nodes]
    edges: dict[tuple[int, int], float] = {}
    under: dict[int, int] = {}
    for i, node in enumerate(nodes):
        element = node[0].element
        near = {i - 1} if i else set()
        if id(element.parent) in under:
            near.add(under[id(element.parent)])
        for j in near:
            edges[j, i] = 3.0 / (1 + _distance(nodes[j][-1].element, element))
        under[id(element.parent)] = i
    content = minimum_cut(costs, edges)
    return " ".join(block.text for node, kept in zip(nodes, content) if kept for block in node)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of every page's whole ``html``: no menus,
    headers, footers, sidebars, notices, adverts, forms, scripts or reader
    comments. It is empty for a null page or one without content. A column named
    ``text`` is replaced."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn("text", extract("html"))
