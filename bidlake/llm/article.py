"""Extract the main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered the more
of them stand in links.  The densities of an element's children are summed; the
element with the largest sum holds the article.  An <article> around it belongs to
it as a whole.  Its parts may also be spread over neighbours, so on the way up to the
body every neighbour that is at least as dense as the thinnest element on that way
belongs to the article too.  A page without links has no such measure: all its text counts.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are
recognised by element, role or class name.  They thin out what is around them, but
are never part of the article.  A form or a class name may also wrap the whole page;
such an element is no furniture.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset(
    "head title script style noscript template button select textarea iframe object svg canvas dialog audio video".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
FURNITURE_TAGS = frozenset("nav footer aside".split())
FURNITURE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu menubar".split())
COMMENTS = re.compile(r"comments?|disqus", re.IGNORECASE)
# A class or id is page furniture if it consists of such words and of qualifiers.
FURNITURE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscri\w+|sidebar|comments?|disqus"
    r"|related|share|sharing|social|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|popup|modal|login|signup"
    r"|pagination|skip", re.IGNORECASE,
)
QUALIFIERS = frozenset(
    "area article articles bar block blog bottom box btn button buttons column container desktop entry fixed form global "
    "group header icons inner item items left link links list main media mobile module outer overlay page panel post "
    "posts primary reader right secondary section site slot sticky stories story text title toggle top unit user widget "
    "widgets wrap wrapper".split()
)
# What holds more of a page's text than this is a wrapper.
WRAPPER_SHARE = 0.75
# An opening tag ends an open element of these kinds, up to the nearest container.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}
_CONTAINERS = frozenset("body article section main div table ul ol dl blockquote td th header".split())


class _Element:
    __slots__ = (
        "tag", "parent", "children", "unseen", "mark", "ignored", "chars", "tags", "link_chars", "link_tags", "density", "above",
    )

    def __init__(self, tag: str, parent: _Element | None, unseen: bool = False, mark: int = 0) -> None:
        self.tag, self.parent, self.unseen, self.mark = tag, parent, unseen, mark
        self.ignored = unseen
        self.children: list[_Element | str] = []


# Marks of elements: page furniture, unless it turns out to wrap the article, or in any case.
LIKELY, SURE = 1, 2


def _name_mark(names: str) -> int:
    """The mark that a class or id attribute gives."""
    mark = 0
    for name in names.split():
        parts = [p for p in re.split(r"[-_]+", name) if p and not p.isdigit()]
        found = [p for p in parts if FURNITURE.fullmatch(p)]
        if found and all(p in found or p.lower() in QUALIFIERS for p in parts):
            mark = max(mark, SURE if any(COMMENTS.fullmatch(p) for p in found) else LIKELY)
    return mark


class _Page(HTMLParser):
    """Builds the element tree of one page, mending missing end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("body", None)
        # How many elements of each kind are open, in all and since each open container began.
        self.open, self.nearby = Counter(), [Counter()]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.at.children.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end(("p",) + _ENDS.get(tag, ()), self.nearby[-1])
        named = dict(attrs)
        unseen = self.at.unseen or tag in UNSEEN or "hidden" in named
        self.at = _Element(tag, self.at, unseen, 0 if unseen else self._mark(tag, named))
        self.at.parent.children.append(self.at)
        if tag in _CONTAINERS:
            self.nearby.append(Counter())
        self.open[tag] += 1
        self.nearby[-1][tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end((tag,), self.open)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _end(self, tags: tuple[str, ...], counts: Counter) -> None:
        """Leave the nearest open element of these kinds, if `counts` has any, and all inside it."""
        left = not any(counts[tag] for tag in tags)
        while not left:
            left = self.at.tag in tags
            self.open[self.at.tag] -= 1
            self.nearby[-1][self.at.tag] -= 1
            if self.at.tag in _CONTAINERS:
                self.nearby.pop()
            self.at = self.at.parent

    def _mark(self, tag: str, attrs: dict) -> int:
        if tag in FURNITURE_TAGS or (attrs.get("role") or "").lower() in FURNITURE_ROLES:
            return SURE
        if tag == "header" and not self.open["article"] and not self.open["main"]:
            return SURE
        named = max(_name_mark(attrs.get(name) or "") for name in ("class", "id"))
        return max(named, LIKELY if tag == "form" or (attrs.get("role") or "").lower() == "form" else 0)


def _in_order(root: _Element) -> list[_Element]:
    """Every element that can be seen, parents first."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [c for c in node.children if isinstance(c, _Element) and not c.unseen]
    return found


def _marked_around(node: _Element) -> list[_Element]:
    found = []
    while node.above is not None:
        node = node.above
        found.append(node)
    return found


def _ignore_furniture(nodes: list[_Element]) -> None:
    """Ignore marked elements and all inside them, except those that wrap the article."""
    for node in nodes:
        outer = node.parent
        node.above = outer if outer is None or outer.mark else outer.above
    around = [(n, _marked_around(n)) for n in nodes if n.tag in ("article", "main") and not n.mark]
    for node, marked in around:
        if node.tag == "main":
            for wrapper in marked:
                wrapper.mark = 0
    if not any(all(not m.mark for m in marked) for _, marked in around):
        free = nodes[0].chars - sum(n.chars for n in nodes if n.mark and n.above is None)
        for node, marked in around:
            if node.chars > free and all(m.mark != SURE for m in marked):
                for wrapper in marked:
                    wrapper.mark = 0
        for node in nodes:
            if node.mark == LIKELY and node.chars > WRAPPER_SHARE * nodes[0].chars:
                node.mark = 0
    for node in nodes:
        node.ignored = node.mark > 0 or (node.parent is not None and node.parent.ignored)


def _measure(nodes: list[_Element]) -> None:
    """Composite text density of every element, from the leaves up."""
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.unseen:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = nodes[0]
    body_share = body.link_chars / max(1, body.chars)
    for node in nodes:
        chars, tags = node.chars, max(1, node.tags)
        base = math.log(chars * node.link_chars / max(1, chars - node.link_chars) + body_share * chars + math.e)
        ratio = chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
        # On a page without links every base is 1 and the density is not scaled.
        node.density = chars / tags * math.log(max(1.0, ratio)) / (math.log(base) or 1.0)


def _article_parts(nodes: list[_Element]) -> set[int]:
    """The densest subtree and its equally dense neighbours on the way to the body."""
    total = lambda n: sum(c.density for c in n.children if isinstance(c, _Element) and not c.ignored)
    best = max((n for n in nodes if not n.ignored), key=total)
    way = [best]
    while way[-1].parent is not None:
        way.append(way[-1].parent)
    least = min(n.density for n in way) if way[-1].link_tags else 0.0
    chosen = {id(best)} | {id(n) for n in way if n.tag == "article"}
    for inner, outer in zip(way, way[1:]):
        chosen |= {
            id(c) for c in outer.children
            if isinstance(c, _Element) and c is not inner and not c.ignored and c.chars and c.density >= least
        }
    return chosen


def _blocks(root: _Element, chosen: set[int]) -> list[str]:
    """The text of every block inside the chosen elements, in page order."""
    blocks, current = [], []

    def close() -> None:
        text = " ".join("".join(current).split())
        current.clear()
        if text:
            blocks.append(text)

    # (item, whether a chosen element holds it); None ends a block.
    waiting: list[tuple[_Element | str | None, bool]] = [(root, False)]
    while waiting:
        item, inside = waiting.pop()
        if item is None:
            close()
        elif isinstance(item, str):
            if inside:
                current.append(item)
        elif not item.ignored:
            inside = inside or id(item) in chosen
            if item.tag not in INLINE:
                close()
                waiting.append((None, inside))
            waiting += [(child, inside) for child in reversed(item.children)]
    close()
    return blocks


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by an empty line.

    Character references are decoded and white space inside a block is one
    space.  A null or empty page, or one without text, gives ''.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    nodes = _in_order(page.root)
    _measure(nodes)
    _ignore_furniture(nodes)
    return "\n\n".join(_blocks(page.root, _article_parts(nodes)))


def extracted(html: Column) -> Column:
    """The main text of an html column."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return of(html)
