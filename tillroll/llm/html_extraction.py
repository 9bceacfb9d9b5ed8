"""The main text of web pages, found by scoring the tree of the page.

Every paragraph passes points to the elements around it, for its length and its
commas: all to the nearest container, half to the next, less further out. An
element's points are discounted by the share of its text that is links. The best
container is kept with those of its siblings that belong to the text. Menus,
adverts, forms, comments and the like are left out wherever they stand, told by
their element, role or class.

Kept blocks are returned whole and in page order, one line each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split())
#: Blocks that hold a paragraph's text themselves, so that its points go to the element around them.
PARAGRAPHS = frozenset("p pre li dt dd td th h1 h2 h3 h4 h5 h6 figcaption summary blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are never part of the text.
DROPPED = frozenset(
    "script style noscript template title iframe object svg canvas audio video nav footer aside form "
    "button select textarea datalist dialog menu".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu "
                          "menubar toolbar form".split())
#: Words in a class or id that mark something beside the text.
DROPPED_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice popup modal overlay newsletter subscribe paywall signup login "
    "menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar sidebar aside footer "
    "masthead comment comments commentlist respond disqus reply replies share sharing social related "
    "recommended widget hidden".split())
#: Elements that name the text outright, and the points they start with.
NAMED, NAMED_POINTS = frozenset(["article", "main"]), 25.0
#: What an opened element closes if it is still open, and where the search for it ends.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
FENCES = frozenset("ul ol menu dl table".split())

#: Containers that a paragraph passes points to, and the least part of the best score a sibling needs.
REACH = 5
SIBLING_SHARE = 0.2
#: A paragraph beside the best container is kept if it is this long and mostly not links.
LONE_CHARS, LONE_LINKS = 80, 0.25
#: A list of this many links and nothing else, short ones, is a menu.
MENU_LINKS, MENU_CHARS = 3, 40

WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMAS = re.compile("[,،、，]")


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    dropped: bool
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0

    @property
    def link_share(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_share)


def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes mark it as something beside the text."""
    if not attrs or tag in ("html", "body", "main"):
        return False
    given = dict(attrs)
    names = f"{given.get('class') or ''} {given.get('id') or ''}"
    return ("hidden" in given or given.get("aria-hidden") == "true"
            or "display:none" in (given.get("style") or "").replace(" ", "").lower()
            or (given.get("role") or "").lower() in DROPPED_ROLES
            or any(word.lower() in DROPPED_WORDS for word in WORDS.findall(names)))


class Page(HTMLParser):
    """The elements of a page and its blocks of text, each with the element that holds it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", 0, False)]
        self.open = [0]
        self.count: Counter[str] = Counter()
        #: Open elements within a block whose text doesn't count, such as scripts and buttons.
        self.muted = 0
        self.blocks: list[tuple[int, str, int]] = []
        self.pieces: list[str] = []
        self.in_links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            # the innermost block around the text; bold or linked text may still be open
            at = next(i for i in reversed(self.open) if self.elements[i].tag in BLOCKS)
            self.blocks.append((at, text, min(self.in_links, len(text))))
        self.pieces, self.in_links = [], 0

    def _close_to(self, tags: tuple[str, ...], fenced: bool) -> None:
        if not any(self.count[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags:
                for i in self.open[depth:]:
                    self.count[self.elements[i].tag] -= 1
                    self.muted -= self.elements[i].dropped and self.elements[i].tag not in BLOCKS
                del self.open[depth:]
                return
            if fenced and tag in FENCES:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._close_to(("p",), False)
            if tag in CLOSES:
                self._close_to(CLOSES[tag], True)
        if tag in VOID:
            self.pieces.append(" " if tag in ("br", "img") else "")
            return
        if tag in ("html", "head"):
            return
        dropped = tag in DROPPED or _marked(tag, attrs)
        if tag in NAMED and not dropped:
            # a wrapper such as "page with-sidebar" is not the sidebar
            for i in self.open:
                self.elements[i].dropped &= self.elements[i].tag in DROPPED or self.elements[i].tag not in BLOCKS
        self.open.append(len(self.elements))
        self.elements.append(Element(tag, self.open[-2], dropped))
        self.count[tag] += 1
        self.muted += dropped and tag not in BLOCKS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if tag not in ("html", "body"):
            self._close_to((tag,), False)

    def handle_data(self, data: str) -> None:
        if self.muted:
            return
        self.pieces.append(data)
        if self.count["a"]:
            self.in_links += len(data.strip())


def main_blocks(html: str | None) -> list[str]:
    """The blocks of a page's main text in order; none for a null or empty page."""
    page = Page(html or "")
    elements = page.elements
    for element in elements[1:]:
        element.dropped |= elements[element.parent].dropped
        # a page's header is beside the text, an article's own is part of it
        if element.tag == "header" and not _within(elements, element.parent, NAMED):
            element.dropped = True
    blocks = [block for block in page.blocks if not elements[block[0]].dropped]
    if not blocks:
        return []
    for at, text, linked in blocks:
        element = elements[at]
        element.chars += len(text)
        element.link_chars += linked
        element.links += linked > 0
        if element.tag not in HEADINGS:
            points = 1 + len(COMMAS.findall(text)) + len(text) / 100
            at = element.parent if element.tag in PARAGRAPHS else at
            for distance in range(REACH):
                elements[at].points += points / (1 if not distance else 2 if distance == 1 else 3 * distance)
                if not at:
                    break
                at = elements[at].parent
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links
    for element in elements:
        element.points += NAMED_POINTS * (element.tag in NAMED and element.points > 0)

    best = max(range(len(elements)), key=lambda i: (elements[i].score, -i))
    named = _within(elements, best, NAMED)
    kept = _siblings(elements, named or best, bool(named))
    menus = set() if named else {
        i for i, e in enumerate(elements) if e.tag in ("ul", "ol") and e.links >= MENU_LINKS
        and e.link_share > 0.9 and e.chars <= MENU_CHARS * e.links}
    inside = [False] * len(elements)
    for i, element in enumerate(elements):
        inside[i] = (i in kept or i > 0 and inside[element.parent]) and i not in menus
    return [text for at, text, _ in blocks if inside[at]]


def _within(elements: list[Element], at: int, tags: frozenset[str]) -> int:
    """The nearest of ``tags`` that is the element or holds it, or 0."""
    while at and elements[at].tag not in tags:
        at = elements[at].parent
    return at


def _siblings(elements: list[Element], best: int, named: bool) -> set[int]:
    """The best container and those of its siblings that belong to the text."""
    least, kept = SIBLING_SHARE * elements[best].score, {best}
    for i, element in enumerate(elements):
        if not best or i == best or not i or element.parent != elements[best].parent or not element.chars:
            continue
        title = element.tag in HEADINGS and i < best
        lone = element.tag == "p" and element.chars >= LONE_CHARS and element.link_share < LONE_LINKS
        if title or element.score >= least > 0 or lone and not named:
            kept.add(i)
    return kept


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every row of ``pages``.

    The whole ``html`` is read; character references are decoded, and white space
    inside a block becomes one space. A null or empty page, and one without any
    text, gives an empty text. Repeated rows are returned each; other columns are
    not read.
    """
    @F.pandas_udf("string")
    def text_of(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in pages:
            yield html.map(lambda page: "\n".join(main_blocks(page)), na_action=None)

    return pages.select("page_id", "url", text_of("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
