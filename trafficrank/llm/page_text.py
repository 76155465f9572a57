"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block becomes a line; lines of menus, notices and other parts
around the article count as empty, and link texts don't count. A class, an id or a role only hints at
such a part: if it holds the longest article element or most of the page's text, it is kept. Text lengths are summed over a
sliding window of lines. A region of text starts where the sum surges, or at the headline before that,
and ends where it dives to nothing; all lines between are kept. An article element is a region of its
own, however short. Its text counts for more than other text when the longest region decides whether
the page's article is in such elements or outside them.

Null and empty pages have an empty text. Repeated rows are treated alike. Other columns are
ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficrank.llm.words import slices

#: Lines in a window, and the characters in it from which the text surges.
WINDOW, SURGE = 3, 80
#: How many times its length a text in an article element counts.
HINT = 4

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead title tr ul".split()
)
#: Elements that never hold main text.
OUTSIDE = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea title video".split()
)
#: Words in a class, an id or a role, or tags, that mark an element which rarely holds main text.
MARKS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus"
    " footer form masthead menu modal nav navbar navigation newsletter notice notification popup promo related respond search share sharing"
    " sidebar social sponsor sponsored subscribe toolbar widget".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset(["td", "th"])
ROWS = frozenset(["tbody", "tfoot", "thead"])
#: What a start tag closes if it is still open, and the elements beyond which it closes nothing.
CLOSES = {
    "body": ({"head"}, ()),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(CELLS, (CELLS, {"table", "tr"})),
    **dict.fromkeys(ROWS, (ROWS, {"table"})),
}
CLOSES_P = ({"p"}, {"button", "caption", "table", "td", "th"})


class Element(NamedTuple):
    """An open element, with what holds for the text in it."""

    tag: str
    outside: bool = False
    link: bool = False
    #: The number of the outermost article element around the text, or 0.
    main: int = 0
    #: The numbers of the marked elements around the text.
    marks: tuple[int, ...] = ()
    heading: bool = False


class Lines(HTMLParser):
    """A page's lines, each with the elements around its pieces of text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list[tuple[str, Element]]] = [[]]
        self.open = [Element("")]
        self.n_main = self.n_marks = 0
        #: The marked elements around each article element.
        self.around: dict[int, tuple[int, ...]] = {}

    def end_line(self) -> None:
        if self.lines[-1]:
            self.lines.append([])

    def close_open(self, tags: Collection[str], beyond: Collection[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                del self.open[k:]
                return
            if self.open[k].tag in beyond:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.close_open(*CLOSES_P)
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        around = self.open[-1]
        if not around.outside:
            if tag in BLOCKS:
                self.end_line()
            elif tag == "br" or tag in CELLS:
                self.lines[-1].append((" ", around))
        if tag in EMPTY:
            return
        _, outside, link, main, marks, heading = around
        if not outside:
            outside = tag in OUTSIDE or tag == "header" and not main
            marked = tag == "form" or tag not in MAIN and tag not in ("html", "body") and any(
                not MARKS.isdisjoint(re.split(r"[^a-z]+", (value or "").lower())) for name, value in attrs if name in ("class", "id", "role")
            )
            if marked:
                self.n_marks += 1
                marks = (*marks, self.n_marks)
            if tag in MAIN and not main:
                self.n_main = main = self.n_main + 1
                self.around[main] = marks
        self.open.append(Element(tag, outside, link or tag == "a", main, marks, heading or tag in HEADINGS))
        if outside and not around.outside:
            self.lines[-1].append(("", self.open[-1]))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        block = tag in BLOCKS or tag in CELLS or tag in OUTSIDE
        self.close_open((tag,), () if block else BLOCKS | CELLS)
        if tag in BLOCKS and not self.open[-1].outside:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].outside:
            self.lines[-1].append((data, self.open[-1]))


def page_lines(html: str) -> list[tuple[str, int, int, bool]]:
    """Each line's text, its characters outside links, the number of its article element or 0, and whether it's a heading."""
    page = Lines()
    page.feed(html)
    page.close()
    total, by_main, by_mark = 0, Counter(), Counter()
    for data, at in chain.from_iterable(page.lines):
        size = 0 if at.link else len(data.strip())
        total += size
        by_main[at.main] += size
        for mark in at.marks:
            by_mark[mark] += size
    longest = max(page.around, key=by_main.__getitem__, default=0)
    kept = {mark for mark, size in by_mark.items() if 2 * size > total} | set(page.around.get(longest, ()))
    lines = []
    for line in page.lines:
        pieces = [(data, at) for data, at in line if kept.issuperset(at.marks)]
        text = " ".join("".join(data for data, _ in pieces).split())
        if text:
            size = sum(len(data.strip()) for data, at in pieces if not at.link)
            lines.append((text, size, max(at.main for _, at in pieces), any(at.heading for _, at in pieces)))
        elif any(at.outside or not kept.issuperset(at.marks) for _, at in line) and lines and lines[-1][0]:
            # However long a part around the article is, it is one gap in the text.
            lines.append(("", 0, 0, False))
    return lines


def dense_regions(lines: list[tuple[str, int, int, bool]], surge: int) -> list[list[int]]:
    """Places of the lines of each region where the text in a window reaches ``surge``."""
    sizes = [size for _, size, *_ in lines]
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]
    regions, inside, headline = [], False, None
    for i, size in enumerate(sizes):
        if not sums[i]:
            inside, headline = False, None
        elif not inside and size and sums[i] >= surge:
            inside = True
            regions.append([*range(i if headline is None else headline, i)])
        elif not inside and lines[i][3] and headline is None:
            headline = i
        if inside and (size or any(sizes[i + 1 : i + WINDOW])):
            regions[-1].append(i)
    return regions


def main_text(html: str) -> str:
    """The blocks of the article in ``html``, joined by line ends."""
    lines = page_lines(html)
    articles: dict[int, list[int]] = {}
    for i, (_, _, main, _) in enumerate(lines):
        if main:
            articles.setdefault(main, []).append(i)
    # Text in article elements leaves a gap in the text around them.
    around = [("", 0, 0, False) if line[2] else line for line in lines]
    sums = [sum(size for _, size, *_ in around[i : i + WINDOW]) for i in range(len(around))]
    others = dense_regions(around, max(1, min(SURGE, max(sums, default=0))))

    def longest(regions: Iterable[list[int]]) -> int:
        return max((sum(lines[i][1] for i in region) for region in regions), default=0)

    if articles and HINT * longest(articles.values()) >= longest(others):
        return "\n".join(lines[i][0] for region in articles.values() for i in region)
    return "\n".join(around[i][0] for region in others for i in region if around[i][0])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [main_text(h or "") for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages, with its length."""
    pages = extract_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
