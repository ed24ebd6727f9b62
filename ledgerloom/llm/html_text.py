"""Main text of web pages by text-to-tag ratio.

A page is read as a stream of parser events and cut into lines at block tags. Each line has a
ratio of text to tags; smoothed with a Gaussian along the page, the lines above one standard
deviation are content, and so is every line of an article. The smallest element that holds all
content lines is the region, and every line of it is returned in page order, short paragraphs
between long ones included. Menus, page headers, footers, sidebars,
notices, adverts, forms, scripts and reader comments are left out wherever they stand, by tag,
role or class name. A name alone never costs the article: an element that holds it is kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame

from .rows import replace_column

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that can hold a page's main text as a whole.
REGIONS = frozenset("html body main article section div td center".split())
#: Elements that never belong to the main text.
LEFT_OUT = frozenset(
    "script style noscript template head title nav footer aside button select textarea iframe svg object "
    "dialog menu".split()
)
#: Elements that can stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
#: Class names and ids (or their last word) of the same kinds of elements.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice notices notification alert sidebar aside comment comments respond replies disqus nav "
    "navbar navigation menu breadcrumb breadcrumbs footer related recommended share sharing social newsletter "
    "subscribe signup popup modal overlay widget widgets pagination pager toolbar masthead login search".split()
)
#: First words of class names that tell a page's topic or layout, not what an element is.
TOPICS = frozenset("category tag type format status layout page template theme body site postid".split())
_STATES = frozenset("with has no without".split())
_WORD = re.compile(r"[a-z]+")
#: Elements that a tag of the same group closes if its end tag is missing.
CLOSED_BY = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for t in g}
#: Weights of a line's neighbours under the Gaussian: one and two lines away.
NEXT, SECOND = math.exp(-1 / 2), math.exp(-2)


def _named(attributes: dict[str, str | None], inside_article: bool) -> bool:
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
        words = _WORD.findall(name)
        if words and _STATES.isdisjoint(words) and (len(words) == 1 or words[0] not in TOPICS):
            if words[-1] in NAMES or words[0] in ("cookie", "comment", "comments", "sidebar", "advert", "ad"):
                return True
            if words[-1] == "header" and not inside_article:
                return True
    return (attributes.get("role") or "").lower() in ROLES or "hidden" in attributes


class Element(NamedTuple):
    """An open tag. ``parent`` is the number of the element around it; numbers follow the page."""

    tag: str
    parent: int
    left_out: bool  # whatever it holds
    doubtful: bool  # by its name or as a form: not if it turns out to hold the article


class LineParser(HTMLParser):
    """Collects ``(text, tags, element)`` lines; ``element`` is the innermost open one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.elements = [Element("", 0, False, False)]  # the page itself
        self.in_article = [False]  # per element: inside an article or main element
        self.holders: set[int] = {0}  # elements around an article; forms also around page parts
        self.path = [0]
        self.open: Counter[str] = Counter()
        self.tags = 0
        self.text: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def cut(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.path[-1]))
            self.tags = 0
        self.text.clear()

    def close_to(self, length: int) -> None:
        self.open.subtract(self.elements[e].tag for e in self.path[length:])
        del self.path[length:]

    def end_head(self) -> None:
        """Close a head whose end tag is missing."""
        if self.elements[self.path[-1]].tag == "head":
            self.close_to(len(self.path) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        self.tags += 1
        if tag not in INLINE:
            self.cut()
        if tag in VOID:
            return
        if any(self.open[t] for t in CLOSED_BY.get(tag, ())):
            for at in range(len(self.path) - 1, 0, -1):
                over = self.elements[self.path[at]].tag
                if over in CLOSED_BY[tag]:
                    self.close_to(at)
                    break
                if over not in INLINE:
                    break
        around = self.path[-1]
        inside = self.in_article[around]
        doubtful = tag == "form" or (tag == "header" and not inside)
        if attrs and tag not in ("html", "body", "main"):
            doubtful = doubtful or _named(dict(attrs), inside)
        number = len(self.elements)
        self.elements.append(Element(tag, around, tag in LEFT_OUT, doubtful))
        self.in_article.append(inside or (tag in ("article", "main") and not doubtful))
        if tag in ("article", "main") or (tag in ("nav", "header", "footer") and self.open["form"]):
            at = number if tag in ("article", "main") else around
            while at not in self.holders:
                if tag in ("article", "main") or self.elements[at].tag == "form":
                    self.holders.add(at)
                at = self.elements[at].parent
        self.path.append(number)
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.cut()
        if self.open[tag]:
            at = len(self.path) - 1
            while self.elements[self.path[at]].tag != tag:
                at -= 1
            self.close_to(at)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        self.text.append(data)


def _near(values: list[float]) -> Iterator[tuple[float, ...]]:
    return zip(values, values[1:], values[2:], values[3:], values[4:], strict=False)


def _blur(v: tuple[float, ...]) -> float:
    return v[2] + NEXT * (v[1] + v[3]) + SECOND * (v[0] + v[4])


def _kept(page: LineParser, trusted: set[int]) -> list[bool]:
    """Per element whether its text may belong to the article; doubtful ones in ``trusted`` may."""
    kept = [True]
    for number, (_, parent, left_out, doubtful) in enumerate(page.elements[1:], 1):
        kept.append(kept[parent] and not left_out and (not doubtful or number in trusted))
    return kept


def _article_lines(page: LineParser) -> list[tuple[str, int, int]]:
    """Lines outside everything that is no article.

    If no article is left, but a doubtful element around one holds most of the text, that element is
    the page's own frame and stays.
    """

    def lines(trusted: set[int]) -> list[tuple[str, int, int]]:
        kept = _kept(page, trusted)
        return [line for line in page.lines if kept[line[2]]]

    found = lines(set())
    if not any(page.in_article[e] for _, _, e in found):
        framed = lines(page.holders)
        if sum(len(t) for t, _, _ in framed) > 2 * sum(len(t) for t, _, _ in found):
            return framed
    return found


def content_region(page: LineParser, lines: list[tuple[str, int, int]]) -> tuple[int, int]:
    """First and last number of the smallest element that holds all content lines."""
    ratios = [len(text) / max(tags, 1) for text, tags, _ in lines]
    padded, ones = [0.0, 0.0, *ratios, 0.0, 0.0], [0, 0, *[1] * len(ratios), 0, 0]
    smooth = [_blur(r) / _blur(n) for r, n in zip(_near(padded), _near(ones), strict=True)]
    mean = sum(smooth) / len(smooth)
    limit = min(math.sqrt(sum((s - mean) ** 2 for s in smooth) / len(smooth)), max(smooth))
    content = [e for (_, _, e), s in zip(lines, smooth, strict=True) if s >= limit or page.in_article[e]]
    # Lines and the last element below each one, added up from the inside out.
    count = len(page.elements)
    held, last = [0] * count, list(range(count))
    for _, _, element in lines:
        held[element] += 1
    for number in range(count - 1, 0, -1):
        parent = page.elements[number].parent
        held[parent] += held[number]
        last[parent] = max(last[parent], last[number])
    # Numbers follow the page, so what holds the first and the last element holds all.
    region, end = min(content), max(content)
    while region and (
        last[region] < end
        or page.elements[region].tag not in REGIONS
        # An element around a single line is a paragraph, not a region.
        or (held[region] < 2 and page.elements[region].tag != "article")
    ):
        region = page.elements[region].parent
    return region, last[region]


def main_text(html: str | None) -> str:
    """The page's main text; empty for NULL, empty or textless pages."""
    page = LineParser()
    page.feed(html or "")
    page.close()
    page.cut()
    lines = _article_lines(page)
    if not lines:
        return ""
    first, last = content_region(page, lines)
    return " ".join(text for text, _, element in lines if first <= element <= last)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; nothing is dropped or cut.

    ``n_chars`` counts code points. A NULL page has an empty text. Repeated rows are extracted each
    time, an empty table gives an empty result, and time and memory grow with a page's length, however
    deep its elements are nested.
    """

    def extract(html: str | None) -> tuple[str, int]:
        text = main_text(html)
        return text, len(text)

    return replace_column(pages.select("page_id", "url", "html"), "html", extract, "text string, n_chars long")
