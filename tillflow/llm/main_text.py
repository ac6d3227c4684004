"""The main text of web pages, chosen block by block.

A page is read as a flat run of text blocks. A decision tree tells those of the article from the
rest by a block's words and link density, those of the blocks before and after it, and by what the
nearest telling element around it says that it holds. The tree is grown from a small table of
labelled blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import slices

#: Elements that never hold text of a page.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "svg", "iframe", "object"}
#: Elements that stay within a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in an element's name, class, id or role that say it holds an article, or anything else.
ARTICLE_WORDS = {"article", "main", "content", "post", "entry", "story"}
OTHER_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "dialog", "footer", "form", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "recommended", "related", "replies", "reply", "respond", "search", "share", "sidebar", "social", "sponsored",
    "subscribe", "toolbar", "widget",
}
#: Those that tell little beside a word of the article's own: share-price, social-history or a page
#: builder's text-widget. With nothing but such words and names of boxes, a class is clear.
UNCLEAR_WORDS = {"form", "notice", "search", "share", "social", "widget"}
BOX_WORDS = {"area", "bar", "box", "button", "buttons", "container", "icon", "icons", "link", "links", "list", "wrapper"}
#: Words of readers' comments, each of which may be an article element of its own.
COMMENT_WORDS = {"comment", "comments", "replies", "reply", "respond"}
#: Words that make a class a remark on the layout: has-sidebar names no sidebar.
LAYOUT_WORDS = {"has", "with", "without", "no", "closed", "disabled", "enabled", "open"}
#: Blocks labelled by hand: what the element around says (1 article, 0 nothing, -1 perhaps other, -2
#: other), then words and percent of them in links, of the block itself, the one before and the one after; last,
#: whether it belongs to the article.
LABELLED_BLOCKS = """
 1 120   0    8   0   90   0  1
 1  60   2  120   0   45   5  1
 1  45   5   60   2    6   0  1
 1   7   0    0   0   80   0  1
 1   3   0    7   0   60   0  1
 1   2   0   40   0   35   0  1
 1   1   0    0   0    1   0  1
 1  12   0    9 100   70   0  1
 1  25  40   70   0   60   0  1
 1  14   0   50   0    5 100  1
 1   4   0    3 100    4 100  1
 1   5 100   14   0    6 100  0
 1   6 100    5 100    4 100  0
 1   3 100   80   0    3 100  0
 1   9  95   60   0    0   0  0
-2   2 100    0   0    1 100  0
-2   1 100    2 100    3 100  0
-2   9   0    2 100    7   0  0
-2  12   0   80   0    0   0  0
-2  45   0   30   0   52   0  0
-2  70   3   45   0   20   0  0
-2 130   0   90   0    8   0  0
-2   6  50   60   0    0   0  0
-2   3   0    0   0   60   0  0
-1  60   0    5   0   60   0  1
-1  45   0   60   0   55   2  1
-1 120   3   60   0    3  90  1
-1  70   0    3 100   50   0  1
-1  20   0   45   0   40   0  1
-1  14   0   60   0   50   0  1
-1   7   0   50   0   65   0  1
-1   2   0   60   0    3 100  0
-1   4 100   60   0    3 100  0
-1   3 100    3 100    2 100  0
-1  14   0    3 100    4   0  0
-1  16   0    4 100    9   0  0
-1   6   0    5   0    4   0  0
-1  16  70   50   0   12  80  0
 0  80   0    6   0   75   0  1
 0  55   4   80   0   60   2  1
 0  35  10   40   0   50   0  1
 0  24   0    5   0   30   0  1
 0  30   0   45   0    4 100  1
 0   8   0   60   0   70   0  1
 0   5   0   45   0   90   0  1
 0   9   0    3 100   65   0  1
 0  11   0   55   0   48   3  1
 0  18   0   22   0   25   0  1
 0  60   0    1 100    5   0  1
 0  60   0    5   0    1 100  1
 0  90   5    3 100    0   0  1
 0  40   0   20   0    0   0  1
 0  70   0   60   0    4   0  1
 0 150   8    2 100    3  90  1
 0   1 100    1 100   60   0  0
 0   4 100    6 100   45   0  0
 0   3  90    0   0   80   0  0
 0   6 100   50   0   70   0  0
 0   3 100    2 100    3 100  0
 0   2 100    0   0    4 100  0
 0   5 100   70   0    3 100  0
 0  22  90    6 100   12  80  0
 0  40  75    5 100    9  90  0
 0   4   0    3 100    2 100  0
 0   6   0    4 100    5   0  0
 0   7  30    8   0    0   0  0
 0   9   0    6   0    3 100  0
 0   3   0    7   0    0   0  0
 0  10   0    3 100    2   0  0
"""


class Blocks(HTMLParser):
    """Collects (text, words, percent of words in links, what the element around says)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, float, int]] = []
        self.open: list[tuple[str, int]] = [("", 0)]  # tag, place in `telling` of the nearest telling element
        self.telling = [[0, 0, False, 0, None]]  # what it says, the one around it, whether it may wrap a page, its first block and the one after its last
        self.parts: list[str] = []
        self.linked = self.links = self.silent = 0
        self.feed(html)
        self.close()
        self.end_block()
        said = self.said()
        self.blocks = [(*block, said[at]) for *block, at in self.blocks]

    def said(self) -> list[int]:
        """What each telling element says; one that wraps the page says what is said around it.

        Such an element holds most of the page's words, and no article is named outside of it. Within an
        article, what is perhaps something else is taken for a part of it.
        """
        words = [0, *accumulate(n for _, n, _, _ in self.blocks)]
        named = [0, *accumulate(self.telling[at][0] == 1 for *_, at in self.blocks)]
        said = []
        for says_itself, around, may_wrap, first, end in self.telling:
            if says_itself == -1 and said and said[around] == 1:
                says_itself = 1
            end = len(self.blocks) if end is None else end
            wraps = may_wrap and 2 * (words[end] - words[first]) > words[-1] and named[end] - named[first] == named[-1]
            said.append(said[around] if wraps else says_itself)
        return said

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(100.0, 100 * self.linked / len(words)), self.open[-1][1]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        self.silent += tag in SILENT
        self.links = 0 if tag != "li" else self.links
        around = self.open[-1][1]
        names = tuple(v for k, v in attrs if v and k in ("class", "id", "role"))
        verdict, may_wrap = (0, False) if tag in ("html", "body") else says(tag, names)
        if verdict:
            self.telling.append([verdict, around, may_wrap, len(self.blocks), None])
        self.open.append((tag, len(self.telling) - 1 if verdict else around))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        if tag in INLINE or tag in VOID:
            if tag == "br":
                self.end_block()
            return
        self.end_block()
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if at:
            self.silent -= sum(t in SILENT for t, _ in self.open[at:])
            for (_, around), (_, own) in zip(self.open[at - 1 :], self.open[at:], strict=False):
                if own != around:
                    self.telling[own][-1] = len(self.blocks)
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data.split()) if self.links else 0


@lru_cache(maxsize=10_000)
def says(tag: str, names: tuple[str, ...]) -> tuple[int, bool]:
    """What an element's own words say, as in `LABELLED_BLOCKS`, and whether it may still wrap a whole page.

    Words for an article and for anything else say nothing together. An article or main element is
    one whatever its classes, unless they name a comment only.
    """
    classes = [set(re.findall(r"[a-z]+", name)) for name in " ".join(names).lower().split()]
    classes = [c for c in classes if not c & LAYOUT_WORDS]
    words = set().union(*classes)
    if tag in ("article", "main"):
        return (-2 if words & COMMENT_WORDS and not words & ARTICLE_WORDS else 1), False
    other = any(c & (OTHER_WORDS - UNCLEAR_WORDS) or c & UNCLEAR_WORDS and c <= UNCLEAR_WORDS | BOX_WORDS for c in classes)
    against = 2 if other or tag in OTHER_WORDS else int(bool(words & UNCLEAR_WORDS))
    may_wrap = against > 0 and (tag == "form" or tag not in OTHER_WORDS) and not words & COMMENT_WORDS
    if words & ARTICLE_WORDS and tag not in OTHER_WORDS:
        return int(not against), may_wrap
    return -against, may_wrap


def features(blocks: list[tuple[str, int, float, int]]) -> np.ndarray:
    own = np.array([(0, 0.0), *((words, linked) for _, words, linked, _ in blocks), (0, 0.0)])
    return np.column_stack([[b[3] for b in blocks], own[1:-1], own[:-2], own[2:]])


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree: its verdict, or (column, threshold, tree up to it, tree above it).

    Each split is the one with the least Gini impurity; the first such, should there be several.
    """
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            sides = [labels[s] for s in (rows[:, column] <= threshold, rows[:, column] > threshold)]
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in sides)
            best = min(best, (round(impurity, 9), column, float(threshold)))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, column, threshold = best
    low = rows[:, column] <= threshold
    return column, threshold, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@lru_cache(maxsize=4)
def tree_from(table: str) -> tuple | bool:
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow(rows[:, :-1], rows[:, -1] == 1)


def verdicts(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    column, threshold, low, high = tree
    return np.where(rows[:, column] <= threshold, verdicts(low, rows), verdicts(high, rows))


def article_text(html: str | None, labelled: str = LABELLED_BLOCKS) -> str:
    """The article's blocks in page order, joined by a space; empty if the page has none."""
    blocks = Blocks(html or "").blocks
    if not blocks:
        return ""
    chosen = verdicts(tree_from(labelled), features(blocks))
    return " ".join(text for (text, *_), taken in zip(blocks, chosen, strict=True) if taken)


def extract(pages: DataFrame, html: str = "html", labelled: str = LABELLED_BLOCKS) -> DataFrame:
    """`pages` without its html column, and with `text` and `n_chars`, its number of code points.

    Null and empty pages have an empty text. Columns already named `text` or `n_chars` are replaced;
    repeated rows stay repeated.
    """
    rows = pages.drop("text", "n_chars")
    kept = [c for c in rows.columns if c != html]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [article_text(x, labelled) for x in batch.column(html).to_pylist()]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [*kept, "text", "n_chars"])

    return rows.mapInArrow(extracted, rows.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema)
