"""Main text of web pages: blocks labelled by a minimum cut.

A page is a sequence of text blocks in a tree of elements.  A small classifier
turns each block's place and wording into a cost for calling it content and a
cost for calling it boilerplate; these are the capacities of its edges to the
source and the sink.  Neighbouring blocks, and blocks that share their nearest
container, are joined by smoothness edges.  The minimum cut then gives the
labels with the least total cost, so a short paragraph between long ones stays
with them.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    r"""|<svg(?=[\s/])(?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|button|title|object|annotation-xml|annotation)(?=[\s/>])[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/<>]*+)(?P<attributes>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+(?=>)|[^>]*+)>|<""",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr "
    # Formulas are part of their sentence.
    "math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same kind, or of a block, closes.
_CLOSED_BY_NEXT = {"p": None, "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
_OUTSIDE = frozenset("nav footer aside form menu dialog".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
_PLAIN = r"ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|side-?bar|foot\w*|masthead|cookies?|popup|modal|newsletter|" \
    r"subscribe|share|sharing|comments?|disqus|widget|pagination|pager|login|signup"
_PART = r"area|banner|bar|block|bottom|box|buttons?|consent|container|form|group|inner|items?|left|links?|lists?|notice|page|post|" \
    r"primary|right|secondary|section|site|slot|social|top|unit|wrap|wrapper"
#: A class that says nothing but that the element is boilerplate.
_BOILERPLATE_CLASS = re.compile(rf"(?:^|\s)(?:(?:{_PART})[_-]+)*(?:{_PLAIN})(?:[_-]+(?:{_PLAIN}|{_PART}))*(?=$|\s)", re.I)
#: A class or id with a word that may also be the subject of a text, or the state of a layout.
_DOUBTFUL_NAME = re.compile(
    rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:{_PLAIN}|banner|consent|notices?|alert|social|related|recommend\w*|replies|"
    r"respond|legal|copyright|search)(?=$|[\s_-])",
    re.I,
)
_CONTENT_NAME = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body|text)(?=$|[\s_-])", re.I)
_NAMED = re.compile(r"""(?<![\w-])(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_ROLE = re.compile(r"""\brole\s*=\s*["']?([\w-]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)

#: Log-odds of the classifier; positive speaks for content.
BIAS, IN_ARTICLE, IN_BOILERPLATE, CONTENT_NAME, LINKED, LONG, HEADING, SENTENCE = -0.5, 4.0, -9.0, 1.5, -4.0, 1.0, 0.5, 1.0
#: For names of boilerplate: a class that says nothing else, and a name that length, few links or an article outweigh.
BOILERPLATE_CLASS, DOUBTFUL_NAME = -8.0, -2.4
NEIGHBOUR, SAME_CONTAINER = 0.6, 0.4


class _Block:
    __slots__ = ("parts", "linked", "container", "inside", "outside", "named", "doubts", "heading", "doubt")

    def __init__(self, place: tuple):
        self.parts, self.linked = [], 0
        self.container, self.inside, self.outside, self.named, self.doubts, self.heading = place
        self.doubt = 0.0


def _blocks(html: str) -> list[tuple[str, _Block]]:
    """The text blocks of a page in page order, white space inside made one space."""
    # An open element: name, number, number of the outermost article around it or 0, in boilerplate, in an element named like
    # content, the elements around it that are named like boilerplate (number and cost), heading.
    stack = [("", 0, 0, False, False, (), False)]
    found: list[_Block] = []
    current: _Block | None = None
    links = elements = last = 0

    def text(piece: str) -> None:
        nonlocal current
        if not piece:
            return
        if current is None:
            if piece.isspace():
                return
            current = _Block(stack[-1][1:])
            found.append(current)
        current.parts.append(piece)
        if links:
            current.linked += len(piece)

    for match in _TOKEN.finditer(html, 0, html.rfind(">") + 1):
        text(unescape(html[last : match.start()]))
        last = match.end()
        name = (match["name"] or "").lower()
        if not name:
            if match[0] == "<":
                text("<")
            continue
        if name == "a":
            links = max(0, links - 1) if match["close"] else links + 1
        if name in _INLINE:
            if name == "br":
                text(" ")
            continue
        current = None
        if match["close"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if at:
                del stack[at:]
            continue
        while _CLOSED_BY_NEXT.get(stack[-1][0], "") in (None, _CLOSED_BY_NEXT.get(name, name)):
            stack.pop()
        if name in _VOID or match["attributes"].endswith("/") and name in ("hr",):
            continue
        elements += 1
        links = 0
        _, _, inside, outside, named, doubts, _ = stack[-1]
        attributes = match["attributes"]
        heading = name in ("h1", "h2", "h3", "h4", "h5", "h6")
        given = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMED.findall(attributes)] if "=" in attributes else []
        names = " ".join(value for _, value in given)
        classes = " ".join(value for kind, value in given if kind == "class")
        role = _ROLE.search(attributes) if "role" in attributes else None
        outside = (
            outside
            or name in _OUTSIDE
            or (name == "header" and not inside)
            or bool(role and role[1].lower() in _ROLES)
            or bool(attributes and _HIDDEN.search(attributes))
        )
        if names and name not in ("body", "html", "article", "main"):
            if _BOILERPLATE_CLASS.search(classes):
                doubts = (*doubts, (elements, BOILERPLATE_CLASS))
            elif _DOUBTFUL_NAME.search(classes if heading else names):  # a heading's id repeats its words
                doubts = (*doubts, (elements, DOUBTFUL_NAME))
        inside = inside or (elements if name in ("article", "main") else 0)
        named = named or bool(names and _CONTENT_NAME.search(names))
        stack.append((name, elements, inside, outside, named, doubts, heading))
    text(unescape(html[last:]))
    texts = (" ".join("".join(block.parts).split()) for block in found)
    blocks = [(text, block) for text, block in zip(texts, found) if text]
    _weigh_names(blocks)
    return blocks


def _weigh_names(blocks: list[tuple[str, _Block]]) -> None:
    """Set each block's ``doubt``, the cost of the names around it, without those of elements that contain the page's article.

    That is the article with the most text, if no more text lies outside of
    articles and of elements named like boilerplate; the articles of a list of
    comments or teasers don't speak for the list.
    """
    if not any(block.doubts for _, block in blocks):
        return
    lengths, around = {0: 0}, {}
    for text, block in blocks:
        if not block.outside and (block.inside or not block.doubts):
            lengths[block.inside] = lengths.get(block.inside, 0) + max(0, len(text) - block.linked)
            around.setdefault(block.inside, {number for number, _ in block.doubts if number < block.inside})
    article = max(lengths, key=lengths.get)
    wrappers = around.get(article, set())
    for _, block in blocks:
        block.doubt = min((cost for number, cost in block.doubts if number not in wrappers), default=0.0)


def _score(text: str, block: _Block) -> float:
    """The classifier's log-odds that a block is content."""
    return (
        BIAS
        + IN_ARTICLE * (block.inside > 0)
        + IN_BOILERPLATE * block.outside
        + block.doubt
        + CONTENT_NAME * block.named
        + LINKED * min(1.0, block.linked / len(text))
        + LONG * min(2.0, len(text) / 100)
        + HEADING * block.heading
        + SENTENCE * (text[-1] in ".!?…\"”»")
    )


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels with the least cost: ``abs(score)`` for each one against its score's sign, an edge's weight where it is cut.

    Flow is pushed from the nodes that want True to those that want False along
    shortest paths with room left.  Where a node with excess reaches no such
    node any more, all that it does reach is True: no later flow can pass
    there, so these nodes are never searched again.
    """
    excess = list(scores)
    around: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        around[a][b] = around[a].get(b, 0.0) + weight
        around[b][a] = around[b].get(a, 0.0) + weight

    labels = [False] * len(scores)

    def reached(source: int) -> tuple[dict[int, int], int]:
        before, queue = {source: -1}, deque([source])
        while queue:
            node = queue.popleft()
            for other, room in around[node].items():
                if room > 1e-9 and other not in before and not labels[other]:
                    before[other] = node
                    if excess[other] < -1e-9:
                        return before, other
                    queue.append(other)
        return before, -1

    for source in range(len(scores)):
        while excess[source] > 1e-9 and not labels[source]:
            before, end = reached(source)
            if end < 0:
                for node in before:
                    labels[node] = True
                break
            path, node = [], end
            while before[node] >= 0:
                path.append((before[node], node))
                node = before[node]
            flow = min(excess[source], -excess[end], min(around[a][b] for a, b in path))
            for a, b in path:
                around[a][b] -= flow
                around[b][a] += flow
            excess[source] -= flow
            excess[end] += flow
    return labels


def main_text(html: str | None) -> str:
    """A page's content blocks in page order, joined by empty lines; empty for null or a page without any."""
    blocks = _blocks(html or "")
    scores = [_score(text, block) for text, block in blocks]
    if all(score > 0 for score in scores) or all(score <= 0 for score in scores):
        labels = [score > 0 for score in scores]
    else:
        edges, last = [], {}
        for i, (_, block) in enumerate(blocks):
            # Smoothness ends at the border of an element that is boilerplate as a whole.
            if i and (blocks[i - 1][1].outside, blocks[i - 1][1].doubt) == (block.outside, block.doubt):
                edges.append((i - 1, i, NEIGHBOUR))
            if block.container in last:
                edges.append((last[block.container], i, SAME_CONTAINER))
            last[block.container] = i
        labels = minimum_cut(scores, edges)
    return "\n\n".join(text for (text, _), content in zip(blocks, labels) if content)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, with ``n_chars``, its length.

    A null or empty page gives an empty text.  Repeated rows give equal
    results; an empty table an empty one; other columns are ignored.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield html.map(main_text, na_action=None).astype(object)

    text = F.pandas_udf(extract, "string")(F.coalesce("html", F.lit("")))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
