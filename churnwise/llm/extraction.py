"""Main text of HTML pages by the distribution of text over their lines.

Markup is stripped to lines, one for each block of text, and menus, adverts and the like
are left out.  All blocks of a marked article belong to it.  On other pages text lengths
are summed over a sliding window of lines: a part of the text starts where the sum surges
from nothing and ends where it dives back to nothing.  Parts that lie in the same element
as most of the text belong to the article, and so do others that hold prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
PROSE = 80  # characters outside links in one block that mark a part as running text
STORY = 200  # characters before reader comments that show that the article isn't among them

# A quote only starts a value right after an equals sign.
_ATTRIBUTES = r"(?:[^>=]|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|math|iframe|object|select|button|canvas|audio|video)\b"
    + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)(" + _ATTRIBUTES + r")>"
    r"|<[!?/][^>]*>", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NEVER = frozenset("nav footer aside dialog menu head header".split())
_ENDS_ITSELF = frozenset("p li dt dd td th tr".split())
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
# Words in an element's class, id or role that mark it as something other than the article.
_OTHER = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disqus dropdown feedback footer gdpr login menu menubar modal nav navbar "
    "navigation newsletter notice notices notification overlay pager pagination paywall popup promo promoted "
    "promotion recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription tags toolbar widget widgets".split())
# Words that may stand beside them in a name without changing what it says.
_PLACES = frozenset(
    "area articles bar block blocks bottom box button buttons card cards container content footer form group inline inner "
    "item items left link links list main outer panel post posts right row section site slot stories story text title "
    "top unit wrap wrapper".split())
_TOP = frozenset("header masthead topbar".split())
_REPLIES = frozenset("comment comments disqus replies".split())


class _Element:
    """An element with its place among the lines; ``other`` if its tag or names say that it isn't the article."""

    def __init__(self, tag: str, parent: _Element | None, other: bool, replies: bool, line: int, in_link: bool):
        self.tag, self.parent, self.other, self.replies = tag, parent, other, replies
        self.line, self.in_link = line, in_link
        self.never = other and tag in _NEVER or parent is not None and parent.never
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.size = self.own = 0  # characters outside links: all, and those in no article further inside
        self.blocks = False  # whether it has elements with text
        self.gone = False


class _Page:
    """The lines of a page, each with its text, length outside links and element, and all elements in order."""

    def __init__(self, html: str):
        self.root = self.at = _Element("html", None, False, False, 0, False)
        self.elements = [self.root]
        self.open = [Counter()]  # open elements by tag, for each article around the current place
        self.lines: list[tuple[str, int, _Element]] = []
        self.text: list[str] = []
        self.linked = 0
        self.in_link = False
        self._read(html)
        self._remove_others()

    def _end_line(self) -> None:
        joined = " ".join("".join(self.text).split())
        if joined:
            self.lines.append((joined, max(len(joined) - self.linked, 0), self.at))
        self.text.clear()
        self.linked = 0

    def _add(self, chunk: str) -> None:
        chunk = unescape(chunk)
        self.text.append(chunk)
        if self.in_link:
            self.linked += len(chunk.strip())

    def _start(self, tag: str, other: bool, replies: bool) -> None:
        self.at = _Element(tag, self.at, other, replies, len(self.lines), self.in_link)
        self.elements.append(self.at)
        if tag in ("article", "main"):
            self.open.append(Counter())
        self.open[-1][tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element of that tag and all in it; only an article's end closes an article."""
        ends_article = tag in ("article", "main")
        if not (any(c[tag] for c in self.open) if ends_article else self.open[-1][tag]):
            return
        closed = ""
        while closed != tag:
            closed, self.in_link = self.at.tag, self.at.in_link
            self.open[-1][closed] -= 1
            if closed in ("article", "main"):
                self.open.pop()
            self.at = self.at.parent

    def _kind(self, tag: str, attributes: str) -> tuple[bool, bool]:
        """Whether an element seems to hold something other than the article, and whether that is reader comments."""
        if tag in ("html", "body", "main"):
            return False, False
        values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in reversed([*_ATTRIBUTE.finditer(attributes)])}
        hidden = ("hidden" in values or values.get("aria-hidden") == "true"
                  or re.search(r"display\s*:\s*none", values.get("style", "")))
        split = lambda name: {word for word in re.split(r"[^a-z]+", name) if word}
        classes = [split(name) for name in f"{values.get('class', '')} {values.get('role', '')}".split()]
        # An id may just name a topic, and so may a class inside the article: there each word has to fit.
        strict = [split(values.get("id", "")), *(classes if self.at.article else [])]
        names = set().union(*(words for words in strict if words <= _OTHER | _TOP | _PLACES),
                            *([] if self.at.article else classes))
        top = not self.at.article and (tag == "header" or names & _TOP)
        other = tag in _NEVER - {"header"} or tag == "form" or top or names & _OTHER or hidden
        return bool(other), bool(names & _REPLIES)

    def _read(self, html: str) -> None:
        at = 0
        for found in _MARKUP.finditer(html):
            self._add(html[at:found.start()])
            at, tag, closes = found.end(), (found[3] or "").lower(), bool(found[2])
            if not tag:
                continue
            if tag == "br":
                self.text.append(" ")
                continue
            other, replies = (False, False) if closes or tag in _VOID else self._kind(tag, found[4])
            # Inline elements only matter if they hold something else, and those in them to find their end.
            if tag not in _INLINE or other or self.open[-1][tag]:
                self._end_line()
                if closes:
                    self._end(tag)
                elif tag not in _VOID:
                    if self.at.tag == "p" and tag not in _INLINE or self.at.tag == tag and tag in _ENDS_ITSELF:
                        self._end(self.at.tag)
                    if tag in ("article", "main"):  # a menu that isn't closed ends where the article starts
                        for menu in ("nav", "header", "menu"):
                            while self.open[-1][menu]:
                                self._end(menu)
                    self._start(tag, other, replies)
            if tag == "a":
                self.in_link = not closes
        self._add(html[at:])
        self._end_line()

    def _remove_others(self) -> None:
        """Mark what isn't the article as gone, but no element that holds the article or most of the text."""
        for _, plain, element in self.lines:
            if not element.never:
                element.size += plain
                (element.article or self.root).own += plain
        for element in reversed(self.elements[1:]):
            element.parent.size += element.size
            element.parent.blocks |= element.size > 0
        for element in self.elements[1:]:
            element.gone = element.parent.gone or element.other
        outside = sum(plain for _, plain, element in self.lines if plain >= PROSE and not element.gone)
        longest = max((e for e in self.elements if e.article is e and not e.never), key=lambda e: e.own, default=None)
        around = set()
        while longest is not None and (longest.own >= outside or around):
            around.add(longest)
            longest = longest.parent
        for element in self.elements[1:]:
            holds = not element.never and (element in around or 2 * element.size > self.root.size)
            if element.other and holds and element.replies:
                before = [(plain, e.article) for _, plain, e in self.lines[:element.line] if not e.gone]
                holds = sum(plain for plain, _ in before) < STORY and all(
                    article in (None, element.parent.article) for _, article in before)
            element.gone = element.parent.gone or element.other and not holds


def _parts(page: _Page) -> Iterator[list[tuple[str, int, _Element]]]:
    """The parts of a page without a marked article, each a list of lines."""
    part, before = [], [0] * (WINDOW - 1)
    removed = None
    for text, plain, element in page.lines:
        if element.gone:
            removed = element
            continue
        if removed is not None:
            before, removed = [0] * (WINDOW - 1), None
        length = plain if 2 * plain > len(text) else 0
        if length and not any(before):  # the sum surges
            if part:
                yield part
            part = []
        if length or any(before):  # until it dives
            part.append((text, length, element))
        before = [*before[1:], length]
    if part:
        yield part


def _common_parent(page: _Page) -> _Element:
    """The smallest element around several blocks that holds most of the text left on the page."""
    sizes: Counter[_Element] = Counter()
    for _, plain, element in page.lines:
        if not element.gone:
            sizes[element] += plain
    for element in reversed(page.elements[1:]):
        sizes[element.parent] += sizes[element]
    found = next((e for e in reversed(page.elements) if 2 * sizes[e] > sizes[page.root]), page.root)
    return found if found.blocks or found.parent is None else found.parent


def _teasers(page: _Page) -> set[_Element]:
    """Short articles under a linked headline beside the page's main article."""
    articles = [e for e in page.elements if e.tag == "article" and not e.gone]
    longest = max(articles, key=lambda e: e.size, default=None)
    inside, linked = set(), {}
    for element in page.elements:
        if element is longest or element.parent in inside:
            inside.add(element)
    for _, plain, element in page.lines:
        linked.setdefault(element.article, plain == 0)
    return {e for e in articles if e not in inside and linked.get(e) and 5 * e.size < longest.size}


def main_text(html: str | None) -> str:
    """The article's blocks of text, each with single blanks, joined by blank lines; empty if there is none."""
    if not isinstance(html, str):
        return ""
    page = _Page(html)
    teasers = _teasers(page)
    marked = [(text, plain) for text, plain, element in page.lines
              if element.article and not element.gone and element.article not in teasers]
    if any(plain for _, plain in marked):
        return "\n\n".join(text for text, _ in marked)
    parent = _common_parent(page)
    # In the element around the whole page, only blocks that lie directly in it are the article's neighbours.
    whole_page, beside = parent.tag in ("html", "body"), {parent}
    for element in page.elements:
        if element.parent is parent if whole_page else element.parent in beside:
            if not whole_page or not element.blocks and element.tag != "div":
                beside.add(element)

    return "\n\n".join(text for part in _parts(page)
                       if any(length >= PROSE or length and element in beside for _, length, element in part)
                       for text, _, _ in part)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text (the article, or an empty string) and n_chars of each page.

    Scripts, styles, comments in the markup, menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments are left out.  Character references are decoded,
    white space within a block becomes one blank, and blocks are parted by an empty line.
    A null page gives an empty text; repeated rows are each extracted.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(h) for h in batch["html"]])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return (pages.select("page_id", "url", "html")
            .mapInPandas(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
