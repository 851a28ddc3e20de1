"""Extract the main text of web pages.

Parser events cut a page into lines, one for each block of text. The ratio of text outside links
to tags of each line, smoothed by a Gaussian along the page, separates text-rich lines from the
rest. They choose the article-like element that holds most of the rich text, and all its lines
are returned, so short paragraphs stay. On a page without such an element, each box (a ``div``, a list,
a table) is returned if it has a text-rich line. Menus, adverts and the like, known by their elements,
roles and class names, are left out, but not a box that holds the page's article under such a name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
_SKIPPED = frozenset(
    "head title script style noscript template nav footer aside button select textarea input svg"
    " canvas iframe object menu dialog".split()
)
_CONTAINERS = frozenset("html body main article section div table tbody tr td th ul ol dl blockquote".split())
_BOXES = frozenset("main article section div form table ul ol dl blockquote".split())
_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_OWN_KIND = frozenset("li dt dd tr td th option".split())
_SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Whole parts of class names and ids, as separated by white space, hyphens and underscores.
_SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|adsense|sponsored|sponsor|promo|banner|cookies?|consent"
    r"|notice|notices|alert|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|replies"
    r"|respond|share|sharing|social|related|recommended|newsletter|subscribe|popup|modal|widget|pagination)(?:$|[\s_-])",
    re.IGNORECASE,
)

# Parts that make a name tell how a box is laid out, not what it is: has-sidebar, comments-open.
_LAYOUT = re.compile(r"(?:^|[_-])(?:has|no|with|without|open|closed|enabled|disabled|on|off)(?:$|[_-])", re.IGNORECASE)

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
WRAPPER_SHARE = 0.75  # of the page's rich text, in a box that is kept in spite of its name

_COMMENT_END = re.compile("--!?>")


@lru_cache(maxsize=1000)
def _named_for_skipping(names: str) -> bool:
    """Whether a class or id says that an element is not part of an article."""
    return any(_SKIPPED_NAMES.search(name) and not _LAYOUT.search(name) for name in names.split())


@lru_cache(maxsize=1000)
def _kinds(tag: str) -> tuple[str, ...]:
    """The groups in which an open element is looked up; capitals can't be tags."""
    kinds = [tag]
    if tag in _CONTAINERS:
        kinds.append("CONTAINER")
    if tag in _CLOSED_BY_BLOCK:
        kinds.append("CLOSED")
    elif tag not in _INLINE and tag not in _CLOSED_BY_OWN_KIND:
        kinds.append("BARRIER")
    return tuple(kinds)


@dataclass
class _Element:
    tag: str
    skipped: bool  # itself or around it
    in_link: bool
    region: int  # number of the innermost region around its text, 0 for the page


@dataclass
class _Region:
    around: int
    is_article: bool = False
    is_doubtful: bool = False  # its name says that it isn't part of an article
    has_anchor: bool = False  # it is an article-like element, or a main heading stands in it


@dataclass
class _Line:
    region: int
    text: str
    unlinked: int  # characters outside links
    tags: int


class PageLines(HTMLParser):
    """Collects the lines of one page in page order, in time that grows with the page's length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", False, False, 0)]
        self.lines: list[_Line] = []
        self.regions = [_Region(-1)]
        self._places: dict[str, list[int]] = defaultdict(lambda: [0])  # of open elements, by kind
        self._parts: list[str] = []
        self._unlinked = 0
        self._tags = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def parse_comment(self, i: int, report: int = 1) -> int:
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(_Line(self.open[-1].region, text, self._unlinked, self._tags))
            self._tags = 0
        self._parts.clear()
        self._unlinked = 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "br" and not self.open[-1].skipped:
            self._parts.append(" ")
        if tag not in _INLINE:
            self.end_line()
            self._close_implied(tag)
        if tag in _VOID:
            return
        around = self.open[-1]
        values = {name: value or "" for name, value in attributes}
        in_article = self.regions[around.region].is_article or any(
            len(self._places[name]) > 1 for name in ("article", "main")
        )
        is_named = tag not in ("html", "body", "main") and (
            _named_for_skipping(values.get("class", "")) or _named_for_skipping(values.get("id", ""))
        )
        skipped = (
            around.skipped
            or tag in _SKIPPED
            or (tag == "header" and not in_article)
            or "hidden" in values
            or values.get("role", "").lower() in _SKIPPED_ROLES
            or (is_named and tag not in _BOXES)
        )
        region = around.region
        is_article = tag in ("article", "main") or values.get("role") == "main"
        if not skipped and (tag in _BOXES or is_article):
            is_doubtful = is_named or tag == "form"
            self.regions.append(_Region(region, is_article, is_doubtful, is_article))
            region = len(self.regions) - 1
        elif tag == "h1" and not skipped:
            self.regions[region].has_anchor = True
        for kind in _kinds(tag):
            self._places[kind].append(len(self.open))
        self.open.append(_Element(tag, skipped, around.in_link or tag == "a", region))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in _INLINE:
            self.end_line()
        place = self._places[tag][-1]
        crosses = tag not in _CONTAINERS | _SKIPPED | {"header", "form"} and self._places["CONTAINER"][-1] > place
        if place and not crosses:  # else an end without a start
            if self.open[place].skipped and not self.open[place - 1].skipped:
                self._parts.append(" ")
            self._close(place)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self._parts.append(data)
            if not self.open[-1].in_link:
                self._unlinked += len(data.strip())

    def _close(self, place: int) -> None:
        """Close an open element and all inside it."""
        for element in self.open[place:]:
            for kind in _kinds(element.tag):
                self._places[kind].pop()
        del self.open[place:]

    def _close_implied(self, tag: str) -> None:
        """Elements that a new block ends although their end tag is missing."""
        barrier = self._places["BARRIER"][-1]
        own_kind = self._places[tag][-1] if tag in _CLOSED_BY_OWN_KIND else 0
        place = own_kind if own_kind > barrier else self._places["CLOSED"][-1]
        if place > barrier:
            self._close(place)


def text_rich(lines: list[_Line]) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio of at least the page's standard deviation.

    Lines that are links alone never are, unless the page has no others.
    """
    unlinked = np.array([line.unlinked for line in lines])
    ratios = unlinked / np.maximum([line.tags for line in lines], 1)
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    # at the ends of the page the weights inside it count alone
    smooth = np.convolve(ratios, weights)[reach:-reach] / np.convolve(np.ones(len(ratios)), weights)[reach:-reach]
    return (smooth >= min(smooth.std(), smooth.max())) & ((unlinked > 0) | ~unlinked.any())


def _kept_regions(regions: list[_Region], region_of: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Which regions belong to the main text, by the rich text (``weights``) of each line."""
    n = len(regions)
    own = np.bincount(region_of, weights, n)
    held, anchored = own.copy(), [r.has_anchor and not (r.is_article and r.is_doubtful) for r in regions]
    for k in range(n - 1, 0, -1):  # a region comes after the one around it
        held[regions[k].around] += held[k]
        anchored[regions[k].around] |= anchored[k]
    doubted = [False] * n
    for k in range(1, n):
        doubted[k] = doubted[regions[k].around] or regions[k].is_doubtful
    nothing_else = not own[~np.array(doubted)].any()
    kept = np.ones(n, bool)
    for k, region in enumerate(regions[1:], 1):
        is_wrapper = held[k] >= WRAPPER_SHARE * held[0] and (anchored[k] or region.is_article or nothing_else)
        kept[k] = kept[region.around] and (is_wrapper or not region.is_doubtful)
    held = np.where(kept, own, 0)
    for k in range(n - 1, 0, -1):
        held[regions[k].around] += held[k]
    # the innermost article-like element with most of the rich text
    chosen = max((k for k in range(1, n) if kept[k] and regions[k].is_article and 2 * held[k] > held[0]), default=0)
    if not chosen:
        return kept & ((own > 0) | np.array([r.has_anchor for r in regions]))
    inside = np.zeros(n, bool)
    inside[chosen] = True
    for k in range(chosen + 1, n):
        inside[k] = inside[regions[k].around]
    return kept & inside


def main_text(html: str) -> str:
    """The main text of a page, one line for each block; empty if it has none."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    weights = np.array([len(line.text) for line in page.lines]) * text_rich(page.lines)
    kept = _kept_regions(page.regions, np.array([line.region for line in page.lines]), weights)
    return "\n".join(line.text for line in page.lines if kept[line.region])


def extract(pages: DataFrame) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) as page_id, url, text.

    A null or empty html has no text; repeated rows are extracted one by one.
    """

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract_partition, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
