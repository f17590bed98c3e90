"""Main text of web pages by text-to-tag ratio.

A page is parsed as a stream of events into lines, one per block element. Each
line's ratio of text to tags is smoothed over its neighbours with a Gaussian, and
lines above a threshold cluster into content. The smallest element that holds
nearly all of that content is the article, or the ``article`` or ``main`` element
around it; it grows while what stands beside it is content too. Its lines are returned
whole, short ones included, since a one-word paragraph belongs to it as well.
Navigation, page headers and footers, sidebars, notices, adverts, forms, scripts,
styles and reader comments never count as lines: they are known by their element
or by words of their class, id and role. A ``main`` or ``article`` element inside a wrapper
that is known only by such words is text again, unless the wrapper holds comments or teasers.

Defined cases: null, empty and text-free pages have an empty text; broken markup is
read as far as the parser gets meaning from it; white space inside a line becomes
one space; repeated rows are read one by one; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexiweight.sources.tables import table_path

PAGE_SCHEMA = "page_id bigint, url string, text string, n_chars bigint"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold article text.
OUTSIDE = frozenset(
    "head title script style template noscript nav aside footer form button select textarea iframe object svg math "
    "canvas audio video dialog menu".split()
)
ARTICLE = frozenset(["article", "main"])
# Words of class, id and role that mark the surroundings of an article.
SURROUNDINGS = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar "
    "sidenav menu nav navbar navigation navigationbar breadcrumb breadcrumbs pagination pager footer header masthead "
    "topbar toolbar comment comments commentlist disqus replies respond related recommended share sharing social "
    "widget search contentinfo complementary dialog".split()
)
# Wrappers of these hold articles that are not the page's own.
OTHER_ARTICLES = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion comment comments "
    "commentlist disqus replies respond related recommended widget".split()
)
# A start tag that closes an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div body main".split())

SMOOTHING = 1.0
SHARE_OF_CONTENT = 0.9


class _Lines(HTMLParser):
    """Collects ``(text, tags, element)`` per line; ``parents`` has the element around each, 0 being the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.tags = self.open_articles = 0
        self.parents = [0]
        self.articles: set[int] = set()
        self.outside: int | None = None  # depth of the outermost element that is not article text
        self.reopens = False  # whether an article within that element is text again
        self.wrappers: list[tuple[int, int]] = []  # depths of reopening articles and of the wrappers around them

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self._block()))
        self.parts, self.tags = [], 0

    def _block(self) -> int:
        """The innermost open element that is not inline."""
        return next((number for _, number in reversed(self.open) if number), 0)

    def _pop(self, depth: int) -> None:
        self.open_articles -= sum(name in ARTICLE for name, _ in self.open[depth:])
        del self.open[depth:]
        if self.outside is not None and depth <= self.outside:
            self.outside = None
        while self.wrappers and depth <= self.wrappers[-1][0]:
            _, wrapper = self.wrappers.pop()
            if wrapper < depth:
                self.outside, self.reopens = wrapper, True

    def _surrounds(self, tag: str, attributes: list) -> bool:
        self.reopens = False
        if tag in OUTSIDE or (tag == "header" and not self.open_articles):
            return True
        if tag in ("html", "body") or tag in ARTICLE:
            return False
        if any(name == "hidden" for name, _ in attributes):
            return True
        marks = self._marks(attributes)
        self.reopens = not marks & OTHER_ARTICLES
        # An article's own heading is often called its header.
        return bool(marks & SURROUNDINGS - ({"header"} if self.open_articles else set()))

    @staticmethod
    def _marks(attributes: list) -> set[str]:
        found = set()
        for name, value in attributes:
            if name in ("class", "id", "role") and value:
                found.update(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()))
        return found

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self.tags += 1
        if tag in INLINE and tag != "br":
            if self.outside is None and self._surrounds(tag, attributes):
                self.outside = len(self.open)
            if tag not in VOID:
                self.open.append((tag, 0))
            return
        if tag == "br":
            self.parts.append(" ")
            return
        if self.outside is None:
            self._end_line()
        closed = CLOSES.get(tag, set()) | {"p"}
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name in closed:
                self._pop(depth)
                break
            if name in SCOPES or name in OUTSIDE:
                break
        if tag in VOID:
            return
        if self.outside is None:
            if self._surrounds(tag, attributes):
                self.outside = len(self.open)
        elif self.reopens and tag in ARTICLE and not self._marks(attributes) & OTHER_ARTICLES:
            self.wrappers.append((len(self.open), self.outside))
            self.outside, self.parts, self.tags = None, [], 1
        self.parents.append(self._block())
        number = len(self.parents) - 1
        if tag in ARTICLE:
            self.articles.add(number)
            self.open_articles += 1
        self.open.append((tag, number))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                if tag not in INLINE and self.outside is None:
                    self._end_line()
                self._pop(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return  # an inline end tag closes nothing beyond its block

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind of section is skipped like a comment
            return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if self.outside is None:
            self.parts.append(data)

    def finish(self) -> list[tuple[str, int, int]]:
        self.close()
        if self.outside is None:
            self._end_line()
        return self.lines


def smoothed(ratios: list[float], width: float = SMOOTHING) -> list[float]:
    """``ratios`` averaged over neighbours within two ``width`` with Gaussian weights."""
    reach = math.ceil(2 * width)
    weights = [math.exp(-(k * k) / (2 * width * width)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(ratios)):
        near = [(weights[k + reach], ratios[i + k]) for k in range(-reach, reach + 1) if 0 <= i + k < len(ratios)]
        out.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    return out


def main_text(html: str | None) -> str:
    """The article of a page, one line per block."""
    parser = _Lines()
    parser.feed(html or "")
    lines = parser.finish()
    if not lines:
        return ""
    ratios = smoothed([len(text) / max(tags, 1) for text, tags, _ in lines])
    threshold = sum(ratios) / len(ratios) / 2
    parents = parser.parents
    # Characters of all lines and of content within each element; an element's number is above its parent's.
    everything, content = [0] * len(parents), [0] * len(parents)
    for (text, _, element), ratio in zip(lines, ratios):
        everything[element] += len(text)
        content[element] += len(text) if ratio >= threshold else 0
    for element in range(len(parents) - 1, 0, -1):
        everything[parents[element]] += everything[element]
        content[parents[element]] += content[element]
    article = max(element for element, size in enumerate(content) if size >= SHARE_OF_CONTENT * content[0])
    around = [article]
    while around[-1]:
        around.append(parents[around[-1]])
    if marked := [element for element in around if element in parser.articles]:
        article = marked[-1]
    else:
        for outer in around[1:]:
            beside, good = everything[outer] - everything[article], content[outer] - content[article]
            if 2 * good < beside:
                break
            article = outer
    within = [article == 0] * len(parents)
    for element in range(1, len(parents)):
        within[element] = element == article or within[parents[element]]
    return "\n".join(text for text, _, element in lines if within[element])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        sizes = pa.array([len(text) for text in texts], pa.int64())
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes]
        yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``."""
    return pages.selectExpr("cast(page_id as bigint)", "url", "html").mapInArrow(_texts, PAGE_SCHEMA)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages of a table folder."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")))
