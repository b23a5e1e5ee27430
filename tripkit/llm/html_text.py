"""The main text of web pages, found by scoring the page's tree.

Each paragraph passes points for its length and its commas to the elements
around it, the nearer the more.  An element's points are discounted by the share
of its text that sits in links.  The best element is the core of the article.
An article may be spread over several sections, so its container is the highest
element around the core that holds article text in more than one branch.  Of the
container's siblings those are kept that look like parts of the same article.

Elements named or used like page furniture are left out before the scoring, but never
one that holds nearly all of the page's paragraphs: whole pages stand in a form or in a
box of class `has-sidebar`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.llm.common import batch

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold article text.
SKIPPED = set("head script style noscript template nav header footer aside button select textarea "
              "iframe object svg canvas audio video dialog menu".split())
# Words in class or id that mark what readers wrote, however much of it there is.
REMARKS = set("comment comments disqus replies".split())
# Words in class or id that mark page furniture.
FURNITURE = set("ad ads advert adverts advertisement sponsor sponsored promo banner sidebar menu nav navbar "
                "navigation breadcrumb breadcrumbs header footer cookie "
                "cookies consent notice popup modal overlay newsletter subscribe signup login social share "
                "sharing related recommended pagination pager toolbar widget form".split())
ROLES = set("navigation banner contentinfo complementary search dialog alert menu".split())
MOST = 0.8  # a share of the page's paragraphs that no furniture holds
WHOLE = {"html", "body", "main", "article"}  # never dropped for their class
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr br img".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOXES = WHOLE | {"div", "section", "#root"}
# A new element of this kind ends an open one of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    __slots__ = ("tag", "parent", "depth", "skipped", "furniture", "linked", "points", "prose", "length", "link_length",
                 "fork", "branch")

    def __init__(self, tag: str, parent: Element | None, skipped: bool):
        self.tag, self.parent, self.skipped, self.furniture = tag, parent, skipped, False
        self.depth = parent.depth + 1 if parent else 0
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.points, self.prose, self.length, self.link_length = 0.0, 0.0, 0, 0

    def judge(self, attrs: list[tuple[str, str | None]]) -> None:
        """Set `skipped` for what is never article text, `furniture` for what seems not to be."""
        given = dict(attrs)
        names = set()
        if self.tag not in WHOLE:
            names = {p.lower() for p in NAME_PARTS.findall(f"{given.get('class') or ''} {given.get('id') or ''}")}
        self.skipped = (self.skipped or self.tag in SKIPPED or "hidden" in given or given.get("role") in ROLES
                        or bool(names & REMARKS) or bool(re.search(r"display\s*:\s*none", given.get("style") or "")))
        self.furniture = self.tag == "form" or given.get("role") == "form" or bool(names & FURNITURE)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_length / self.length) if self.length else 0.0


class PageReader(HTMLParser):
    """Collects the page's text blocks, each with the block element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("#root", None, False)]
        self.elements = self.open[:]  # all of them, holders before what they hold
        self.tags = Counter()  # of the open elements
        self.blocks: list[tuple[Element, str, int]] = []  # element, text, characters in links
        self.parts: list[str] = []
        self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            holder = self.open[-1]
            while holder.tag in INLINE:
                holder = holder.parent
            self.blocks.append((holder, text, min(self.links, len(text))))
        self.parts, self.links = [], 0

    def drop_from(self, place: int) -> None:
        self.tags.subtract(e.tag for e in self.open[place:])
        del self.open[place:]

    def leave(self, tags: set[str], scopes: set[str]) -> None:
        """Close the innermost open element of `tags`, unless one of `scopes` is nearer."""
        if not any(self.tags[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.end_block()
                self.drop_from(i)
                return
            if self.open[i].tag in scopes:
                return

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.leave({"p"}, SCOPES | WHOLE | {"div", "td"})
            self.end_block()
        if tag in ENDS:
            self.leave(ENDS[tag], SCOPES)
        element = Element(tag, self.open[-1], self.open[-1].skipped)
        element.judge(attrs)
        self.open.append(element)
        self.elements.append(element)
        self.tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # browsers ignore the closing slash

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.leave({tag}, {"table"} if tag in ("p", "li", "div") else set())
            return
        for i in range(len(self.open) - 1, 0, -1):  # text goes on in the same block
            if self.open[i].tag == tag:
                self.tags[tag] -= 1
                del self.open[i]
                for element in self.open[i:]:
                    element.linked = element.linked and tag != "a"
                return
            if self.open[i].tag not in INLINE:
                return

    def handle_data(self, data):
        if not self.open[-1].skipped:
            self.parts.append(data)
            if self.open[-1].linked:
                self.links += len(data.strip())


def around(element: Element | None) -> Iterator[Element]:
    """The element itself and all that hold it, from the inside out."""
    while element:
        yield element
        element = element.parent


def container_of(core: Element) -> Element:
    """The highest element around `core` that holds article text in several branches.

    An `article` element is one article as a whole.  Outside an `article` or
    `main` the text beside must amount to a fifth of what is found already; where
    the page marks neither, any paragraph counts.
    """
    top = next((e for e in around(core) if e.tag == "article"), core)
    marked = next((e for e in around(top) if e.tag in ("article", "main")), None)
    outside, below = top is marked, top
    for element in around(top.parent):
        if element.prose - below.prose > (0.2 * below.prose if outside else 1e-9):
            top = element
        outside, below = outside or element is marked, element
    return top


def is_prose(holder: Element, text: str, links: int) -> bool:
    """Whether a block is a paragraph; short text in a box by itself is a label."""
    return links < 0.25 * len(text) and holder.tag not in HEADINGS and (holder.tag not in BOXES or len(text) >= 100)


def without_furniture(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks outside furniture that does not hold `MOST` of the paragraphs."""
    if not any(e.furniture for e in elements):
        return blocks
    held = Counter()
    for holder, text, links in blocks:
        held[id(holder)] += len(text) if is_prose(holder, text, links) else 0
    for element in reversed(elements[1:]):
        held[id(element.parent)] += held[id(element)]
    most = MOST * held[id(elements[0])]
    dropped = set()
    for element in elements[1:]:
        if id(element.parent) in dropped or element.furniture and held[id(element)] <= most:
            dropped.add(id(element))
    return [block for block in blocks if id(block[0]) not in dropped]


def main_text(html: str) -> str:
    """The article's blocks, joined by line breaks; empty when the page has none."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    blocks = without_furniture(reader.elements, reader.blocks)
    touched: dict[int, Element] = {}
    for holder, text, links in blocks:
        # A block of links only has nothing to give.
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        element = holder if holder.tag in BOXES else holder.parent
        distance = 1
        while element and distance < 1 << 40:  # nothing worth counting gets further
            element.points += points / distance
            touched[id(element)] = element
            element, distance = element.parent, distance * 2
        holder.length += len(text)
        holder.link_length += links
        holder.prose += points if is_prose(holder, text, links) else 0
    if not touched:
        return ""
    for element in reversed(reader.elements[1:]):
        element.parent.length += element.length
        element.parent.link_length += element.link_length
        element.parent.prose += element.prose
    best = max(touched.values(), key=lambda e: (e.score, -e.depth))

    top, path = container_of(best), list(around(best))
    article = next((e for e in path if e.tag == "article"), best)
    whole, inside, on_path = set(path[:path.index(article) + 1]), set(path[:path.index(top) + 1]), set(path)
    for element in reader.elements:  # where each branch leaves the path to the best element
        if element in on_path:
            element.fork = element.branch = element
        elif element.parent in on_path:
            element.fork, element.branch = element.parent, element
        else:
            element.fork, element.branch = element.parent.fork, element.parent.branch

    def belongs(holder: Element, text: str, links: int) -> bool:
        fork, branch = holder.fork, holder.branch
        if fork in whole:
            return True
        if fork not in inside and fork is not top.parent:
            return False
        if branch.tag in HEADINGS or branch.score >= 0.2 * best.score:
            return True
        if fork in inside:
            return branch.link_length <= 0.5 * branch.length  # not a mere list of links
        return branch.tag == "p" and links < 0.25 * len(text)

    return "\n".join(text for holder, text, links in blocks if belongs(holder, text, links))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; a null or empty page has an empty text."""

    def extract(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, 256):
                few = part.slice(start, 256)
                yield batch(page_id=few["page_id"], url=few["url"],
                            text=pa.array([main_text(h or "") for h in few["html"].to_pylist()], pa.string()))

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every landed page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))
