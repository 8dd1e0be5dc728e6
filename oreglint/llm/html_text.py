"""Main text of web pages by the distribution of text over lines.

Markup is stripped first: every block element starts a new line, and each line
remembers the containers it lies in.  Lines inside menus, footers, forms, adverts,
notices or reader comments, by element name or by a word of their class, id or role,
carry no weight.  Such a word on a wrapper around the article says how the page is laid
out; it doesn't count there.  The text lengths of the others are summed over a sliding window.
The text surges where the sum first passes a share of its median and dives where it
falls back; the heaviest stretch between both marks the article.  Its edges are then
moved to those of the container that holds it, so that short headings and closing
lines stay.  Stretches in containers beside that one, under the same parent, belong to
the article too.

Null, empty and text-free pages give an empty text.  Unclosed elements, broken
references and cut-off pages are read as far as they go; nothing is capped.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines whose text lengths are summed together.
WINDOW = 3
#: Share of the median of non-empty window sums, which no single long line moves, at which the article begins and ends.
SURGE = 0.2

#: Elements that never hold article text.
ASIDE = frozenset("nav footer aside form button select textarea menu dialog noscript template iframe "
                  "svg canvas object video audio head title".split())
#: Elements whose content isn't markup.
RAW = "script|style|textarea|title|noscript|template|svg|iframe"
#: Elements within a line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that group lines; others end with the line.
CONTAINER = ASIDE | frozenset("html body div section article main header table tbody tr td th ul ol dl blockquote "
                              "figure details center".split())
#: Words of a class, id or role that mark text beside the article.
BESIDE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside related recommended "
    "header masthead footer copyright cookie cookies consent gdpr notice notices notification alert popup modal overlay "
    "comment comments commentlist reply replies respond disqus share sharing social newsletter subscribe subscription "
    "signup login search pagination pager tags toolbar widget complementary contentinfo".split())

#: Those of them that never name the layout around an article.
EXTRA = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion related recommended "
    "cookie cookies consent gdpr comment comments commentlist reply replies respond disqus "
    "newsletter subscribe subscription copyright".split())
#: First words of class names that tell what a page has or lacks, as in "has-sidebar".
STATES = frozenset("has no with without hide show".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<[a-z/][^<>]*\Z"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.I | re.S)
_MARK = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Node:
    __slots__ = ("name", "parent", "mark", "beside", "depth", "core", "weight")

    def __init__(self, name: str, parent: _Node | None, mark: int, core: bool = False):
        self.name, self.parent, self.mark, self.core = name, parent, mark, core
        #: The strongest mark that holds here; settled once the whole page is read.
        self.beside = max(mark, parent.beside) if parent else mark
        self.depth, self.weight = parent.depth + 1 if parent else 0, 0


#: Marks of text beside the article: by a word of the layout, by another word, by the element.
_LAYOUT, _EXTRA, _ELEMENT = 1, 2, 3


def _mark(name: str, attributes: str, parent: _Node) -> int:
    if name in ASIDE or name == "header" and not parent.core:
        return _ELEMENT
    if name in ("html", "body"):
        return 0
    mark = 0
    for found in _MARK.findall(attributes):
        for label in "".join(found).split():
            words = [word.lower() for word in _WORD.findall(label)]
            if words and words[0] not in STATES and not BESIDE.isdisjoint(words):
                mark = max(mark, _LAYOUT if EXTRA.isdisjoint(words) else _EXTRA)
    return mark


def _settle(nodes: list[_Node], lines: list[tuple[str, _Node, int]]) -> None:
    """Lift the marks of wrappers that hold the article; ``nodes`` has parents before children."""
    free = False
    for _, node, length in lines:
        if node.beside < _ELEMENT:
            node.weight += length
            free |= node.core and not node.beside and length > 0
    for node in reversed(nodes[1:]):
        node.parent.weight += node.weight
    for node in nodes[1:]:
        above, most = node.parent.beside, 2 * node.weight > nodes[0].weight
        if node.name in ("article", "main"):
            # Comments and teasers can be articles too, so the page's only ones or its main element count.
            lifts = not node.parent.core and above < _ELEMENT and (node.name == "main" or not free and not node.mark and (above < _EXTRA or most))
            node.beside = 0 if lifts else above
        else:
            wraps = node.mark == _LAYOUT and most and not free and not node.core
            node.beside = above if wraps else max(above, node.mark)


def text_lines(page: str) -> list[tuple[str, _Node, int]]:
    """(text, container, length outside links) of every non-empty line of a page."""
    root = node = _Node("", None, 0)
    nodes = [root]
    lines: list[tuple[str, _Node, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_line() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                lines.append((text, node, max(0, len(text) - linked)))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * in_link

    for token in _TOKEN.finditer(page):
        add(page[at: token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not token["close"]
        if name in INLINE:
            continue
        end_line()
        if name not in CONTAINER or name in VOID:
            continue
        if not token["close"]:
            core = node.core or name in ("article", "main")
            mark = _mark(name, token["attributes"], node)
            node = _Node(name, node, mark, core)
            if name in ("article", "main"):
                node.beside = node.parent.beside
            nodes.append(node)
        else:
            up = node
            while up is not root and up.name != name:
                up = up.parent
            if up is not root:
                node = up.parent
    add(page[at:])
    end_line()
    _settle(nodes, lines)
    return lines


def _above(node: _Node, depth: int) -> _Node:
    while node.depth > depth:
        node = node.parent
    return node


def _within(node: _Node, outer: _Node) -> bool:
    return _above(node, outer.depth) is outer


def _common(lines: list[tuple[str, _Node, int]], outer: _Node) -> _Node:
    """The innermost container from ``outer`` upwards that holds all lines."""
    for _, node, _ in lines:
        while not _within(node, outer) and outer.parent is not None:
            outer = outer.parent
    return outer


def main_text(page: str | None) -> str:
    """The article's text with single spaces; empty if there is none."""
    lines = [x for x in text_lines(page or "") if not x[1].beside]
    weight = np.array([x[2] for x in lines])
    if not weight.any():
        return ""
    sums = np.convolve(weight, np.ones(WINDOW))[WINDOW // 2:][: len(weight)]
    inside = sums >= SURGE * np.median(sums[sums > 0])
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    stretches = []
    for surge, dive in zip(edge[::2], edge[1::2]):
        held = surge + np.flatnonzero(weight[surge:dive])
        if len(held):
            stretches.append((held[0], held[-1] + 1))
    surge, dive = max(stretches, key=lambda x: (weight[x[0]: x[1]].sum(), -x[0]))
    # The article lies in the container of its heaviest line, or in a wider one of the same stretch.
    outer = lines[surge + int(weight[surge:dive].argmax())][1]
    named = outer
    while named is not None and named.name not in ("article", "main"):
        named = named.parent
    if named is not None:
        outer = named
        while outer.parent is not None and outer.parent.core and outer.parent.name == "article":
            outer = outer.parent
        return " ".join(text for text, node, _ in lines if _within(node, outer))
    outer = _common(lines[surge:dive], outer)
    parts = {outer}
    for first, end in stretches:
        other = _common(lines[first:end], lines[first][1])
        if other.parent is outer.parent:
            parts.add(other)
    held = [i for i, (_, node, _) in enumerate(lines) if _above(node, outer.depth) in parts]
    # Headings between the parts lie in their parent.
    return " ".join(text for text, _, _ in lines[held[0]: held[-1] + 1])


@F.pandas_udf(StringType())
def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column function from whole HTML pages to their main texts."""
    for batch in pages:
        yield pd.Series([main_text(page) for page in batch], dtype=object)
