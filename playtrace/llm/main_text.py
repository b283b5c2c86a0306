"""The main text of web pages, by text-to-tag ratio.

Parser events cut a page into lines, one per block of text, each with the tags it took.  Content lines have much text per
tag.  The ratios are smoothed along the page, so that a short paragraph between long ones counts as content and a long
line in a menu doesn't, and a threshold parts them in two clusters.  Lines mostly of links aren't content.  The text is
everything in the element that holds all content lines, except parts whose element or name marks them as something else.
A name counts only if it is a whole class, such as "site-footer" but not "has-footer", and not on what holds the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that aren't part of the main text.
OTHER = frozenset("head nav footer aside script style noscript template iframe object svg canvas audio video button select "
                  "textarea dialog menu".split())
#: Elements that hold the main text if there are any.
MAIN = frozenset(("article", "main"))
#: Elements that don't end a line.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may lack one, and end with their parent.
OPEN_ENDED = frozenset("p li dt dd tr td th thead tbody tfoot option colgroup caption".split())
#: What also ends where such an element starts.
ENDED_BY = {"tr": frozenset(("td", "th", "tr")), "td": frozenset(("td", "th")), "th": frozenset(("td", "th")), "dt": frozenset(("dt", "dd")),
            "dd": frozenset(("dt", "dd"))} | dict.fromkeys(("tbody", "tfoot"), frozenset("td th tr thead tbody".split()))
#: Names, as class, id or role, of parts that aren't main text.  A template may also give them to what is around the text.
LAYOUT = frozenset("banner breadcrumb breadcrumbs complementary contentinfo footer masthead menu modal nav navbar navigation notice notices popup "
                   "share sharing sidebar signup social toolbar widget".split())
#: Names of parts that may be longer than the main text.
ADDED = frozenset("ad ads advert adverts advertisement advertising cookie cookies consent newsletter promo promoted promotion related sponsor "
                  "sponsored subscribe".split())
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
#: Words that may stand beside those in a name without changing what it means.
PLAIN = frozenset("area articles bar block bottom box buttons container footer form global header icons inner item items left links list main "
                  "media page post posts primary right secondary section site slot text thread top unit widgets wrap wrapper".split())
#: Spread of the smoothing, in lines.
SPREAD = 1.5


def named_part(names: str) -> frozenset[str] | None:
    """COMMENTS, ADDED or LAYOUT if one of the names, parted by white space, is made of their words and plain ones only."""
    for name in names.split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        if words <= LAYOUT | ADDED | COMMENTS | PLAIN:
            for kind in (COMMENTS, ADDED, LAYOUT):
                if not words.isdisjoint(kind):
                    return kind
    return None


class _Lines(HTMLParser):
    """Collects lines as (text, tags, elements open around it, whether links are most of it); text in other parts is left out
    but its tags count."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...], bool]] = []
        self.main: set[int] = set()
        self.named: dict[int, frozenset[str]] = {}
        self._holders: dict[str, set[int]] = {tag: set() for tag in MAIN}  # those elements and all around them
        self._open: list[tuple[str, int, bool]] = []  # name, number, whether it is another part
        self._number = self._tags = self._linked = 0
        self._in_link = False
        self._text: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            other = bool(self._open) and self._open[-1][2]
            self.lines.append(("" if other else text, self._tags, tuple(x[1] for x in self._open), 2 * self._linked > len(text)))
            self._tags = 0
        self._linked = 0

    def _is_other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in OTHER or tag == "header" and not any(x[0] in MAIN for x in self._open):
            return True
        return tag not in ("html", "body") and any(k == "hidden" for k, _ in attrs)

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag in INLINE:
            if tag == "br":
                self._text.append(" ")
            elif tag == "a":
                self._in_link = any(k == "href" for k, _ in attrs)
            return
        self.end_line()
        if tag in VOID:
            return
        self._number += 1
        while tag in OPEN_ENDED and self._open and self._open[-1][0] in ENDED_BY.get(tag, (tag,)):
            self._open.pop()
        other = self._open[-1][2] if self._open else False
        self._open.append((tag, self._number, other or self._is_other(tag, attrs)))
        if self._open[-1][2]:
            return
        if tag in MAIN:
            self.main.add(self._number)
            self._holders[tag].update(x[1] for x in self._open)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        # A form is like a part with a name: some sites put the whole page in one.
        if tag not in ("html", "body") and (kind := named_part(names) or (LAYOUT if tag == "form" else None)):
            self.named[self._number] = kind

    def handle_endtag(self, tag):
        self._tags += 1
        if tag == "a":
            self._in_link = False
        if tag in INLINE or tag in VOID:
            return
        self.end_line()
        self._in_link = False  # for links without an end tag
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break
            if self._open[i][0] not in OPEN_ENDED and tag in OPEN_ENDED:
                break

    def leave_out_named(self) -> None:
        """Empty the lines in parts with a name of something else.

        Such a name doesn't count on <main> and what is around it, nor on an element with most of the text, unless that is
        comments, or something added to the page that holds no <article>.  If nothing else is there, no name counts.
        """
        named = {x: kind for x, kind in self.named.items() if x not in self._holders["main"]}
        if not named:
            return
        out = {x for x, kind in named.items() if kind is COMMENTS or kind is ADDED and x not in self._holders["article"]}
        size: Counter[int] = Counter()
        for text, _, around, _ in self.lines:
            if out.isdisjoint(around):
                size.update(dict.fromkeys((0, *around), len(text)))
        if size[0]:
            out |= {x for x in named if 2 * size[x] <= size[0]}
            self.lines = [(text if out.isdisjoint(around) else "", tags, around, links) for text, tags, around, links in self.lines]

    def handle_data(self, data):
        self._text.append(data)
        if self._in_link:
            self._linked += len(data.strip())


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """True for lines whose smoothed ratio is above the threshold: one standard deviation of the page's ratios, but not
    above their mean."""
    reach = int(3 * SPREAD)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    there = np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)]
    smooth = np.convolve(ratios, weights)[reach:reach + len(ratios)] / there
    return smooth >= min(smooth.std(), smooth.mean())


def main_text(html: str) -> str:
    """Blocks of the main text, joined by an empty line; empty if there is none."""
    page = _Lines()
    page.feed(html)
    page.close()
    page.end_line()
    page.leave_out_named()
    lengths = np.array([len(text) for text, _, _, _ in page.lines])
    if not lengths.any():
        return ""
    own = np.where([links for _, _, _, links in page.lines], 0, lengths)
    content = np.where(content_lines(own / np.maximum(1, [tags for _, tags, _, _ in page.lines])), own, 0)
    if not content.any():
        content = lengths
    inside: dict[int, int] = {}
    for length, (_, _, around, _) in zip(content.tolist(), page.lines):
        for element in around:
            inside[element] = inside.get(element, 0) + length
    region = {x for x in page.main if inside.get(x)}
    if 2 * sum(n for n, (_, _, around, _) in zip(content.tolist(), page.lines) if not region.isdisjoint(around)) < content.sum():
        # The innermost element with all content; elements are numbered from the outside in.
        region = {max((x for x, n in inside.items() if n == content.sum()), default=0)}
    return "\n\n".join(text for text, _, around, _ in page.lines if text and (region == {0} or not region.isdisjoint(around)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            texts = [main_text(html) if html else "" for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    Takes page_id, url and html, ignoring other columns; a NULL page is empty.  Returns a row per input row: page_id, url,
    text and n_chars, its code points.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_rows, f"page_id {kind}, url string, text string, n_chars long")


def main_text_of_folder(spark, folder: str) -> DataFrame:
    """Main text of the `pages` table of a folder."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
