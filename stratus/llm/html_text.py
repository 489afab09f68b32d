"""The main text of web pages, from flat text blocks that a decision tree classifies.

A page is cut into blocks at its block-level tags. A block's features are its
number of words and the share of them in links, the same of its neighbours,
and how much of the page's running text its part of the page holds. Prose in
adverts, notices and comments reads like an article's, so parts that are named
as such count as holding no running text. The tree is trained on a small table
of labelled blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead title tr ul""".split())
SILENT_TAGS = frozenset("""head script style noscript template title svg math iframe object canvas audio video select textarea
    button datalist""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Tags that a new tag of the group closes, unless one of the enclosing tags was opened in between.
CELLS = frozenset("table td th caption button object template".split())
CLOSED_BY = {
    "li": (("li",), CELLS | {"ul", "ol", "menu"}),
    "dt": (("dt", "dd"), CELLS | {"dl"}), "dd": (("dt", "dd"), CELLS | {"dl"}),
    "td": (("td", "th"), frozenset(("table",))), "th": (("td", "th"), frozenset(("table",))),
    "tr": (("tr",), frozenset(("table",))),
    **{tag: (("thead", "tbody", "tfoot", "caption"), frozenset(("table",))) for tag in ("thead", "tbody", "tfoot")},
    "a": (("a",), CELLS), "option": (("option",), frozenset(("select",))),
}
ARTICLE_TAGS = frozenset(("article", "main"))
PART_TAGS = frozenset(("body", "div", "section", "table", "td", "ul", "ol", "dl"))
BESIDE_TAGS = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog"))
BESIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disclaimer disqus footer header legal login masthead menu modal nav navbar navigation newsletter notice popup promo
    promoted related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    contentinfo complementary""".split())
NAME = re.compile(r"[a-z]+")
# Classes such as with-sidebar describe a page's layout, not what stands in the element.
LAYOUT_NAME = re.compile(r"(?<![a-z])(?:with|has|no|without|show|hide)[-_]\S*")

# Made-up pages as blocks in page order: part of the page, words, words in links, whether the part is
# named as standing beside the article, and 1 for main text or 0 for the rest.
LABELLED_PAGES = (
    # An article with short lines and single links, between a menu, an advert, comments and a footer.
    (("menu", 1, 1, 1, 0), ("menu", 2, 2, 1, 0), ("menu", 1, 1, 1, 0), ("advert", 10, 0, 1, 0),
     ("text", 8, 0, 0, 1), ("text", 60, 0, 0, 1), ("text", 1, 0, 0, 1), ("text", 45, 9, 0, 1), ("text", 4, 4, 0, 1),
     ("text", 30, 0, 0, 1), ("text", 14, 14, 0, 1), ("text", 25, 0, 0, 1), ("text", 3, 0, 0, 1),
     ("comments", 40, 0, 1, 0), ("comments", 55, 3, 1, 0), ("footer", 5, 1, 1, 0)),
    # An article of a few words.
    (("menu", 1, 1, 1, 0), ("menu", 1, 1, 1, 0), ("advert", 12, 0, 1, 0), ("text", 1, 0, 0, 1), ("text", 2, 0, 0, 1), ("footer", 6, 0, 1, 0)),
    # An article with a list of links to others in it.
    (("text", 9, 0, 0, 1), ("text", 70, 0, 0, 1), ("text", 6, 6, 0, 0), ("text", 9, 9, 0, 0), ("text", 7, 7, 0, 0), ("text", 5, 5, 0, 0),
     ("text", 50, 5, 0, 1), ("text", 4, 2, 0, 1), ("text", 20, 0, 0, 1)),
    # A linked title, and a list of links at the end of the article.
    (("menu", 1, 1, 1, 0), ("text", 8, 8, 0, 1), ("text", 50, 0, 0, 1), ("text", 30, 0, 0, 1),
     ("text", 6, 6, 0, 0), ("text", 9, 9, 0, 0), ("text", 5, 5, 0, 0)),
    # Parts without telling names: a menu, a box, the text, a list of links and small print.
    (("a", 1, 1, 0, 0), ("a", 1, 1, 0, 0), ("a", 2, 2, 0, 0), ("b", 4, 0, 0, 0), ("c", 7, 0, 0, 1), ("c", 70, 0, 0, 1), ("c", 35, 3, 0, 1),
     ("c", 3, 0, 0, 1), ("c", 80, 0, 0, 1), ("d", 3, 0, 0, 0), ("d", 5, 5, 0, 0), ("d", 4, 4, 0, 0), ("d", 6, 6, 0, 0), ("e", 6, 2, 0, 0),
     ("e", 5, 0, 0, 0)),
    # Each paragraph in a part of its own.
    (("a", 2, 2, 0, 0), ("a", 2, 2, 0, 0), ("b", 60, 0, 0, 1), ("c", 35, 0, 0, 1), ("d", 90, 8, 0, 1), ("e", 15, 0, 0, 1), ("f", 40, 0, 0, 1),
     ("g", 6, 3, 0, 0)),
)


@dataclass
class Block:
    """A run of text without a block-level tag in it."""

    part: str
    beside: bool
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


@dataclass
class Element:
    """An open tag: the part of the page it lies in, whether that stands beside the article, and whether it shows text."""

    tag: str = ""
    part: str = ""
    beside: bool = False
    silent: bool = False


class BlockParser(HTMLParser):
    """Collects the visible text blocks of a page, closing tags where HTML implies their end.

    ``places`` has the positions of each tag among the open ones, so no tag needs a search through them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element()]
        self.places: dict[str, list[int]] = {}
        self.block_places = [0]
        self.n_parts = 0
        self.article_seen = False
        self.comment_open = False
        self.fresh = True

    def parse_comment(self, i, report=1):
        # Once a comment has no end, no later one has: they are not searched again.
        end = -1 if self.comment_open else super().parse_comment(i, report)
        self.comment_open = end < 0
        return end

    def last(self, tags) -> int:
        """Position of the innermost open tag of ``tags``, or 0."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)

    def close_from(self, position: int) -> None:
        while len(self.open) > position:
            tag = self.open.pop().tag
            self.places[tag].pop()
            if tag in BLOCK_TAGS:
                self.block_places.pop()

    def close_implied(self, tag: str) -> None:
        closed, within = CLOSED_BY.get(tag, ((), ()))
        if (place := self.last(closed)) > self.last(within):
            self.close_from(place)
        if tag in BLOCK_TAGS and (place := self.last(("p",))) > self.last(CELLS):
            self.close_from(place)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.fresh = True
        if tag == "br":
            self.handle_data(" ")
        self.close_implied(tag)
        if tag in VOID_TAGS:
            return
        outer = self.open[-1]
        element = Element(tag, outer.part, outer.beside, outer.silent or tag in SILENT_TAGS or any(k == "hidden" for k, _ in attrs))
        if tag in ARTICLE_TAGS:
            # The first article of a page is no advert or comment, whatever the elements around it are called.
            element.beside = outer.beside and self.article_seen
            element.part = outer.part if element.beside else "article"
            self.article_seen = True
        elif tag in PART_TAGS and outer.part != "article":
            self.n_parts += 1
            element.part = str(self.n_parts)
        if not element.beside and (tag in BESIDE_TAGS or self.named_beside(tag, attrs)):
            self.n_parts += 1
            element.part, element.beside = str(self.n_parts), True
        if tag in BLOCK_TAGS:
            self.block_places.append(len(self.open))
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append(element)

    @staticmethod
    def named_beside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if not attrs or tag in ("html", "body", "a"):
            return False
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        return not BESIDE_NAMES.isdisjoint(NAME.findall(LAYOUT_NAME.sub(" ", names)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.fresh = True
        # The end of an inline tag does not close the block around it, nor that of a block the table cell around it.
        within = self.last(CELLS - {tag}) if tag in BLOCK_TAGS and tag not in ("table", "tr", "thead", "tbody", "tfoot") else 0
        if (place := self.last((tag,))) > (within if tag in BLOCK_TAGS else self.block_places[-1]):
            self.close_from(place)

    def handle_data(self, data):
        element = self.open[-1]
        if element.silent:
            return
        if self.fresh or not self.blocks:
            self.blocks.append(Block(element.part, element.beside))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        if self.places.get("a"):
            self.blocks[-1].linked.append(data)


def page_blocks(html: str | None) -> list[tuple[str, Block]]:
    """The non-empty text blocks of a page in order, each with its text."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    return [(text, block) for block in parser.blocks if (text := block.text())]


def block_features(blocks: list[tuple[str, int, int, int]]) -> list[tuple[float, ...]]:
    """Features of a page's blocks, given as part, words, words in links and whether their part is named as standing beside.

    These are words and share of words in links of the block, the one before and the one after in its part, and the running
    text of its part as a share of that of the page's fullest part. A part standing beside the article has none.
    """
    running = Counter()
    for part, words, linked, beside in blocks:
        running[part] += 0 if beside else words - linked
    fullest = max(running.values(), default=0) or 1

    def measures(i: int, part: str) -> tuple[float, float]:
        if not 0 <= i < len(blocks) or blocks[i][0] != part:
            return 0, 0.0
        return blocks[i][1], blocks[i][2] / blocks[i][1]

    return [(*measures(i, part), *measures(i - 1, part), *measures(i + 1, part), running[part] / fullest)
            for i, (part, *_) in enumerate(blocks)]


def labelled_features(pages) -> list[tuple[float, ...]]:
    """The features of labelled blocks, each followed by its label."""
    return [(*row, block[-1]) for page in pages for row, block in zip(block_features([b[:-1] for b in page]), page)]


def train_tree(rows: list[tuple[float, ...]]) -> int | tuple:
    """A decision tree from rows of features and a label: a label, or (feature, limit, tree up to it, tree above)."""

    def impurity(part: list[tuple[float, ...]]) -> float:
        ones = sum(r[-1] for r in part)
        return ones * (len(part) - ones) / len(part) if part else 0.0

    if not impurity(rows):
        return int(bool(rows) and rows[0][-1])
    splits = []
    for k in range(len(rows[0]) - 1):
        values = sorted({r[k] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            splits.append((impurity([r for r in rows if r[k] <= limit]) + impurity([r for r in rows if r[k] > limit]), k, limit))
    if not splits:
        return int(2 * sum(r[-1] for r in rows) > len(rows))
    _, k, limit = min(splits)
    return k, limit, train_tree([r for r in rows if r[k] <= limit]), train_tree([r for r in rows if r[k] > limit])


def classify(tree: int | tuple, row: tuple[float, ...]) -> int:
    while not isinstance(tree, int):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def extract_main_text(pages: DataFrame, labelled=LABELLED_PAGES) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``: its blocks joined by an empty line.

    White space within a block becomes one blank. Null and empty pages, and
    pages without main text, give an empty string. Every row gives one row;
    other columns pass through, a column named ``text`` is replaced. ``labelled``
    has pages of labelled blocks as ``LABELLED_PAGES`` does.
    """
    tree = train_tree(labelled_features(labelled))

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pd.Series([main_text(html) for html in pages_html], dtype=object)

    def main_text(html: str | None) -> str:
        blocks = page_blocks(html)
        sizes = [(b.part, text.count(" ") + 1, min(text.count(" ") + 1, len("".join(b.linked).split())), b.beside) for text, b in blocks]
        return "\n\n".join(text for (text, _), row in zip(blocks, block_features(sizes)) if classify(tree, row))

    return pages.drop("text").withColumn("text", extract("html"))
