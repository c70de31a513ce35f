"""The main text of web pages, without menus, adverts, comments and the like.

A page is cut into a flat list of text blocks. Each is described by its number
of words and the share of them in links, the same of the blocks before and
after it, whether it is a heading, and what the nearest telling element around
it is for. A decision tree, trained on a small table of labelled blocks, decides
which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources.tables import table_path

# What an element is for: part of the article (1), not part of it (-1), or untold (0).
ARTICLE, UNTOLD, OTHER = 1, 0, -1

OTHER_TAGS = frozenset("aside button dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset("article main".split())
# Words in class names, ids and roles.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies copyright disclaimer disqus dropdown footer form gdpr header legal login masthead "
    "menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted recommended "
    "related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe tags "
    "toolbar widget".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Elements whose text is never shown as part of a page's text.
UNSEEN_TAGS = frozenset("canvas datalist iframe noscript object script select style svg template textarea "
                        "title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                        "small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that end where the next one of their kind starts.
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())

FEATURES = ["words", "link_share", "words_before", "link_share_before", "words_after", "link_share_after",
            "heading", "purpose"]


class BlockReader(HTMLParser):
    """Collects the blocks of a page: (text, words, words in links, heading, purpose)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int, int]] = []
        self.open: list[tuple[str, int]] = []  # open elements with what the nearest telling one is for
        self.unseen: str | None = None
        self.in_link = False
        self.heading = 0
        self.text: list[str] = []
        self.linked: list[str] = []

    def end_block(self) -> None:
        """Finish the block before the current tag."""
        words = "".join(self.text).split()
        if words:
            linked = len("".join(self.linked).split())
            purpose = self.open[-1][1] if self.open else UNTOLD
            self.blocks.append((" ".join(words), len(words), min(linked, len(words)), self.heading, purpose))
        self.text, self.linked = [], []

    def _purpose(self, tag: str, attributes: list[tuple[str, str | None]]) -> int:
        around = self.open[-1][1] if self.open else UNTOLD
        given = dict(attributes)
        names = set(re.split(r"[^a-z]+", " ".join(given.get(a) or "" for a in ("class", "id", "role")).lower()))
        if tag == "header" and around == ARTICLE:
            return ARTICLE  # an article's own title
        if tag in OTHER_TAGS or names & OTHER_NAMES or "hidden" in given or given.get("aria-hidden") == "true":
            return OTHER if tag not in ("html", "body") else around
        # Nothing inside a comment or a sidebar belongs to the article, whatever it's called.
        return ARTICLE if around != OTHER and (tag in ARTICLE_TAGS or names & ARTICLE_NAMES) else around

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in UNSEEN_TAGS:
            self.unseen = tag
            return
        if tag == "a":
            self.in_link = True
        if tag in INLINE_TAGS:
            if tag == "br":
                self.text.append(" ")
            purpose = self._purpose(tag, attributes) if attributes and tag in ("span", "a") else None
            if purpose != OTHER or (self.open and self.open[-1][1] == OTHER):
                return
        self.end_block()
        self.heading = int(tag in HEADINGS)
        if tag in VOID_TAGS:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self.open.pop()
        self.open.append((tag, self._purpose(tag, attributes)))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag not in UNSEEN_TAGS:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        inside = any(name == tag for name, _ in self.open)
        if self.unseen and tag != self.unseen and not inside:
            return
        if self.unseen:
            seen_again, self.unseen = tag == self.unseen, None
            if seen_again:
                return  # else an element around an unclosed one ends, and that one with it
        if tag == "a":
            self.in_link = False
        if tag in INLINE_TAGS and not inside:
            return
        self.end_block()
        self.heading = 0
        while inside:
            inside = self.open.pop()[0] != tag

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.in_link:
                self.linked.append(data + " ")


def page_blocks(html: str | None) -> list[tuple[str, int, int, int, int]]:
    """The blocks of a whole page; none for a missing or empty one."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(blocks: list[tuple[str, int, int, int, int]]) -> list[list[float]]:
    """One row of :data:`FEATURES` per block."""
    shape = [(0.0, 0.0), *((float(words), linked / words) for _, words, linked, _, _ in blocks), (0.0, 0.0)]
    return [[*shape[i], *shape[i - 1], *shape[i + 1], float(heading), float(purpose)]
            for i, (_, _, _, heading, purpose) in enumerate(blocks, 1)]


# The labelled blocks: short made-up pages in pieces, each marked 1 if its text belongs to the article.
_LONG = " ".join(["The harbour was quiet that morning and the boats lay still."] * 4)
LABELLED_PAGES: tuple[tuple[tuple[int, str], ...], ...] = (
    ((0, "<body><nav><a href='/'>Home</a><ul><li><a href='/n'>News</a><li><a href='/s'>Sport and leisure</a></ul></nav>"),
     (0, "<div class='ad'>Buy two tickets and save today.</div>"),
     (1, f"<article><h1>A quiet morning</h1><p>{_LONG}</p><p>Yes.</p><p>{_LONG}</p><p>The boats lay still.</p>"),
     (0, "<section class='comments'><h3>Comments</h3><p>Lovely.</p><p>I was there too and it rained.</p></section>"),
     (0, "</article><footer>All rights reserved. <a href='/i'>Imprint</a></footer>")),
    ((0, "<div id='header'><h2>The Daily Boat</h2><p>News from the harbour since 1920</p></div>"),
     (1, f"<div class='post'><h2>Nets</h2><p>{_LONG} <a href='/x'>More on nets</a></p><ul><li>Rope</li><li>Cork</li></ul></div>"),
     (0, f"<div class='sidebar'><h4>About</h4><p>{_LONG}</p></div><p class='notice'>We use cookies to count visits.</p>")),
    ((0, "<div><a href='/1'>First page</a> <a href='/2'>Second page</a></div><div><a href='/3'>Maps</a></div>"),
     (1, f"<h1>Tides</h1><div>{_LONG}</div><div>{_LONG} {_LONG}</div>"),
     (0, "<div><a href='/a'>Older posts</a></div><div>Printed <a href='/b'>here</a></div>")),
    ((0, "<form><label>Your mail</label><p>Write to us, we answer every letter within two days.</p></form>"),
     (1, f"<main><h1>Letters</h1><p>Short.</p><p>{_LONG}</p><p>A</p></main>"),
     (0, f"<aside><p>{_LONG}</p><h2>Also read</h2></aside>")),
)


def labelled_blocks() -> list[tuple[float, list[float]]]:
    """(label, features) of every block of the labelled pages."""
    rows = []
    for page in LABELLED_PAGES:
        reader, labels = BlockReader(), []
        for label, piece in page:
            reader.feed(piece)
            reader.end_block()
            labels += [float(label)] * (len(reader.blocks) - len(labels))
        rows += list(zip(labels, block_features(reader.blocks)))
    return rows


# A tree is a leaf's decision, or (feature, threshold, tree up to it, tree above it).
Tree = float | tuple[int, float, "Tree", "Tree"]


def train_tree(spark: SparkSession, depth: int = 5) -> Tree:
    """A decision tree over :data:`FEATURES` for the labelled blocks."""
    table = spark.createDataFrame([(label, Vectors.dense(row)) for label, row in labelled_blocks()],
                                  ["label", "features"])
    model = DecisionTreeClassifier(maxDepth=depth, seed=1).fit(table)

    def read(node) -> Tree:
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._call_java("rootNode"))


def belongs(tree: Tree, features: list[float]) -> bool:
    """Whether the tree counts a block with these features as part of the article."""
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree == 1.0


def extract_text(html: str | None, tree: Tree) -> str:
    """The article's blocks in page order, with an empty line between them."""
    blocks = page_blocks(html)
    return "\n\n".join(b[0] for b, row in zip(blocks, block_features(blocks)) if belongs(tree, row))


def main_text(html: Column, tree: Tree) -> Column:
    """:func:`extract_text` as a column expression."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract_text(p, tree) for p in pages], dtype="object")

    return extract(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its length in characters.

    Character references are decoded and white space inside a block becomes one
    space. A missing or empty page, or one without an article, gives an empty
    text. Pages are worked on one by one: repeated rows stay, and very long pages
    are read whole. Columns of the names of the two new ones are replaced.
    """
    texts = pages.drop("text", "n_chars").withColumn("text", main_text(F.col("html"), train_tree(pages.sparkSession)))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return page_texts(spark.read.parquet(table_path(root, "pages"))).select("page_id", "url", "text", "n_chars")
