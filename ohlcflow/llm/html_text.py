"""Main text of web pages by tag-path ratios.

The text of a page is cut into blocks, each with the path of tags from the root
to it.  Content paths hold long, punctuated blocks: text length and punctuation
are averaged per path, smoothed over neighbouring blocks, fused and compared with
a threshold.  The element that holds the blocks above it is the main content.
Inside it, paths below the threshold are left out if they end in several links,
as those of menus do; headings and other short blocks stay.  Elements that the page
itself marks as navigation, advert, form and the like never count.  Class names
and ids mark less surely: "has-sidebar" may name the wrapper of the article.  A
name that would set the main content aside is ignored on that page.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.shipping import ship_package

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements that never hold main text.
ASIDE = frozenset("head script style noscript template nav footer aside form button select textarea iframe object svg dialog menu".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words in class names and ids of elements that aren't main text.
ASIDE_NAMES = frozenset(("ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs "
                         "sidebar footer masthead cookie cookies consent notice notices popup modal newsletter subscribe share sharing social related "
                         "widget comment comments reply replies disqus respond").split())
#: Articles in elements with these names are readers' comments or teasers of other pages.
OTHER_ARTICLES = frozenset("related comment comments reply replies disqus respond".split())
#: A start tag of these closes an open element of the same kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Elements beyond which an end tag or an implied end has no effect.
SCOPES = frozenset("html body article main section table ul ol dl div blockquote".split())
MAIN = frozenset(("article", "main"))
#: The path of a block ends in a link if this share of its text is linked.
LINKED = 0.8
#: Blocks count as content from this share of the page's highest fused ratio.
THRESHOLD = 0.3

_PUNCTUATION = re.compile("[.,;:!?]")
_NAME = re.compile("[a-z]+")


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with their tag paths."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.known = [0], [""], {}  # of each distinct path
        self.open = [("", 0, False, frozenset())]  # tag, path, whether it is set aside, names that would set it aside
        self.blocks: list[tuple[int, str, frozenset[str]]] = []
        self.links: Counter[int] = Counter()  # of each path that ends in a link
        self.mains: list[tuple[str, frozenset[str]]] = []  # tag of each article and main element of the page's own, names around it
        self.text: list[str] = []
        self.linked: list[str] = []
        self.new_links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.open[-1][2]:
            path = next(path for tag, path, *_ in reversed(self.open) if tag not in INLINE)
            if self.linked and len(" ".join("".join(self.linked).split())) >= LINKED * len(text):
                path = self._path(path, "a")
                self.links[path] += self.new_links
            self.blocks.append((path, text, self.open[-1][3]))
        self.text, self.linked, self.new_links = [], [], 0

    def _path(self, parent: int, tag: str) -> int:
        if (parent, tag) not in self.known:
            self.known[parent, tag] = len(self.tags)
            self.parents.append(parent)
            self.tags.append(tag)
        return self.known[parent, tag]

    def _close(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in scopes:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        is_aside, names = self._is_aside(tag, attrs), self._aside_names(tag, attrs)
        if tag not in INLINE or is_aside or names:
            self.flush()
        if tag not in INLINE:
            self._close(("p",), SCOPES | {"button"})
            self._close(CLOSES.get(tag, ()), SCOPES)
        if tag == "body":
            self._close(("head",), frozenset())
        if tag != "hr":
            parent = self.open[-1]
            is_aside = parent[2] or is_aside
            if tag in MAIN and not is_aside and not names and OTHER_ARTICLES.isdisjoint(_NAME.findall(" ".join(parent[3]))):
                self.mains.append((tag, parent[3]))
            self.new_links += tag == "a"
            self.open.append((tag, self._path(parent[1], tag), is_aside, parent[3] | names if names else parent[3]))

    def _is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE or tag == "header" and not any(t in MAIN for t, *_ in self.open):
            return True
        if tag in ("html", "body", "main") and not any(k == "role" for k, _ in attrs):
            return False
        return any(v in ASIDE_ROLES if k == "role" else k == "hidden" for k, v in attrs)

    @staticmethod
    def _aside_names(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """The class names and ids with a word of ``ASIDE_NAMES``."""
        if tag in ("html", "body", "main") and not any(k == "role" for k, _ in attrs):
            return frozenset()
        return frozenset(name for k, v in attrs if k in ("class", "id") for name in (v or "").lower().split()
                         if not ASIDE_NAMES.isdisjoint(_NAME.findall(name)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if not at or tag in INLINE and any(t in SCOPES for t, *_ in self.open[at:]):
            return
        if tag not in INLINE or self.open[at][2] or self.open[at][3] != self.open[at - 1][3]:
            self.flush()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        for tag, *_ in reversed(self.open):
            if tag == "a":
                self.linked.append(data)
            if tag not in INLINE or tag == "a":
                break


def path_ratios(paths: list[int], texts: list[str]) -> np.ndarray:
    """The fused ratio of each block: text length times punctuation, averaged per path and smoothed."""
    _, path = np.unique(paths, return_inverse=True)
    nodes = np.bincount(path)
    fused = np.ones(len(paths))
    for values in ([len(text) for text in texts], [1 + len(_PUNCTUATION.findall(text)) for text in texts]):
        ratio = (np.bincount(path, values) / nodes)[path]
        padded = np.pad(ratio, 1, mode="edge")
        fused *= (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    return np.sqrt(fused)


def _content_names(page: _Blocks) -> set[str]:
    """Names that would set the main content of the page aside.

    They stand around every article or every main element, or around the block
    with the highest ratio when no other block comes near it.  If the page has
    articles or main elements of its own, only blocks in such elements are compared.
    """
    names: set[str] = set()
    for tag in MAIN:
        around = [outer for t, outer in page.mains if t == tag]
        if all(around):
            names.update(*around)
    in_main = [False]
    for parent, tag in zip(page.parents[1:], page.tags[1:]):
        in_main.append(in_main[parent] or tag in MAIN)
    ratios = path_ratios([path for path, *_ in page.blocks], [text for _, text, _ in page.blocks])
    if page.mains and any(in_main[path] for path, *_ in page.blocks):
        ratios = np.where([in_main[path] for path, *_ in page.blocks], ratios, 0)
    best = int(np.argmax(ratios))
    plain = max((ratio for ratio, block in zip(ratios, page.blocks) if block[2] <= names), default=0)
    return names | page.blocks[best][2] if plain < THRESHOLD * ratios[best] else names


def main_text(html: str) -> str:
    """The main text of a page: its blocks in page order, joined by a space."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.flush()
    if any(names for *_, names in page.blocks):
        ignored = _content_names(page)
        page.blocks = [block for block in page.blocks if block[2] <= ignored]
    if not page.blocks:
        return ""
    paths, texts, _ = map(list, zip(*page.blocks))
    ratios = path_ratios(paths, texts)
    content = {path for path, ratio in zip(paths, ratios) if ratio >= THRESHOLD * ratios.max()}

    def line(path: int) -> list[int]:
        steps = [path]
        while path:
            path = page.parents[path]
            steps.append(path)
        return steps[::-1]

    best = line(paths[int(np.argmax(ratios))])
    root = next((path for path in best if page.tags[path] in MAIN), None)
    if root is None:
        common = best
        for path in content:
            common = [a for a, b in zip(common, line(path)) if a == b]
        root = common[-1] if len(common) < len(best) or len(best) == 1 else page.parents[common[-1]]
    inside = {path for path in set(paths) if root in line(path)}
    inside -= {path for path in inside - content if page.links[path] > 1}
    return " ".join(text for path, text in zip(paths, texts) if path in inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``: the main text of column ``html``.

    Null and empty pages, and pages without text, give an empty text.  Repeated
    rows are kept.  A column ``text`` of the input is replaced.
    """
    ship_package()

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
