"""Main text of web pages from text density.

The standard library's HTML parser streams events into lines: one for each
block of text, with the number of tags met in it.  The ratio of text to tags,
smoothed over neighbouring lines with a Gaussian kernel, is high in articles
and low in menus and boilerplate; lines above a threshold form the content.
Scripts and the like are left out beforehand, and so are elements whose tag or
name marks them as surroundings of an article, unless nearly all text of the
page lies in them: wrappers carry such names too, and an end tag may be missing.
Where most of the
content lies in elements that the page marks as articles, those with content
are taken whole, short lines included, and what surrounds them is left out;
where most of it lies elsewhere, the marks are those of teasers or comments.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
SKIPPED = frozenset("script style noscript template head button select textarea iframe object svg canvas audio "
                    "video dialog".split())
SURROUNDING = frozenset("nav footer aside form menu".split())
IN_HEAD = frozenset("title meta link script style base noscript template".split())
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                            "header hr main nav ol p pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"])}
# Words in class, id or role that mark what surrounds an article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|"
    r"cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|share|social|related|recommend\w*|comments?|"
    r"disqus|replies|login|signup|search|pagination|widget|hidden)(?:$|[\s_-])", re.I)
SPACE = re.compile(r"\s+")
WRAPPER = 10  # times the text outside that a surrounding element must hold to be taken for a wrapper


class _Lines(HTMLParser):
    """Lines of text: [pieces, tags, number of the article or 0].

    A piece is (text, whether it is in a link, numbers of the surrounding
    elements it lies in).
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.open: list[tuple[str, bool, tuple]] = []  # element, whether it is skipped, surroundings outside it
        self.around: tuple = ()
        self.skipped = self.links = self.articles = self.begun = self.marked = 0
        self.new_line()

    def new_line(self):
        self.line = [[], 1, self.begun if self.articles else 0]
        self.lines.append(self.line)

    def handle_starttag(self, tag, attrs):
        if self.open and (tag in CLOSED_BY.get(self.open[-1][0], ()) or self.open[-1][0] == "head" and tag not in IN_HEAD):
            self.end_element()
        if tag not in INLINE:
            self.new_line()
        self.line[1] += 1
        if tag in VOID:
            return
        around = tag in SURROUNDING or tag == "header" and not self.articles
        if not around and tag not in ("html", "body", "article", "main"):
            around = any(name in ("class", "id", "role") and value and BOILERPLATE.search(value) or name == "hidden"
                         for name, value in attrs)
        self.open.append((tag, tag in SKIPPED, self.around))
        if around:
            self.marked += 1
            self.around += (self.marked,)
        self.skipped += tag in SKIPPED
        self.links += tag == "a"
        if tag in ("article", "main"):
            self.begun += not self.articles
            self.articles += 1
            self.new_line()

    def end_element(self):
        tag, skipped, self.around = self.open.pop()
        self.skipped -= skipped
        self.links -= tag == "a"
        self.articles -= tag in ("article", "main")

    def handle_endtag(self, tag):
        self.line[1] += 1
        if any(t == tag for t, *_ in self.open):
            while self.open[-1][0] != tag:
                self.end_element()
            self.end_element()
        if tag not in INLINE:
            self.new_line()

    def handle_data(self, data):
        if not self.skipped:
            self.line[0].append((data, self.links > 0, self.around))


def wrappers(lines: list[list]) -> set[int]:
    """Surrounding elements that hold nearly all text, from the outside in.

    None holds the article once an element marked as one has text outside them.
    """
    size, articles = Counter(), set()
    for pieces, _, article in lines:
        for text, _, around in pieces:
            size[around] += len(text.strip())
            if article and text.strip():
                articles.add(around)
    found: set[int] = set()
    while not any(found.issuperset(around) for around in articles):
        held = Counter()  # text that lies in no other surrounding element
        for around, n in size.items():
            left = [x for x in around if x not in found]
            if len(left) < 2:
                held[left[0] if left else 0] += n
        largest = max(held, key=lambda x: (held[x], -x), default=0)
        if not largest or held[largest] <= WRAPPER * held[0]:
            break
        found.add(largest)
    return found


def smooth(values: np.ndarray, radius: int = 2) -> np.ndarray:
    """Gaussian smoothing over `radius` lines to each side."""
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(radius / 2, 1)) ** 2)
    return (np.convolve(values, kernel, "same") / np.convolve(np.ones(len(values)), kernel, "same")
            if len(values) > 2 * radius else values)


def main_text(html: str | None) -> str:
    """The article of one page; blocks in page order, parted by empty lines."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    wraps = wrappers(parser.lines)
    lines = []
    for pieces, tags, article in parser.lines:
        pieces = [(text, link) for text, link, around in pieces if wraps.issuperset(around)]
        if text := SPACE.sub(" ", "".join(t for t, _ in pieces)).strip():
            lines.append((text, tags, sum(len(t) for t, link in pieces if link), article))
    ratio = smooth(np.array([max(0, len(t) - links) / tags for t, tags, links, _ in lines]))
    least = min(ratio.std(), ratio.max()) if len(ratio) else 0
    content = [x for x, r in zip(lines, ratio) if r >= least and x[2] * 2 <= len(x[0])]
    marked = {x[3] for x in content if x[3]}
    inside = sum(len(x[0]) for x in content if x[3])
    outside = sum(len(x[0]) for x in content if not x[3])
    if marked:
        content = [x for x in lines if x[3] in marked] if inside >= outside else [x for x in content if not x[3]]
    return "\n\n".join(x[0] for x in content)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add `text`, the main text of each page, in place of the HTML.

    A null or empty page gives an empty text; rows are independent, so
    repeated rows and an empty table need no rule.  A column named `text` is
    replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    pages = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{html_col}`").alias("text"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[main_text(h) for h in batch["text"]])

    return pages.mapInPandas(extract, pages.schema)


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages, with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
