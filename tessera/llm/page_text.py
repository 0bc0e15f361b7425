"""Main text of web pages, by boosted trees over the nodes of the page.

A page becomes a tree of block elements and text blocks.  Boosted trees rate
each node by what its markup says (element and attribute words, here and
above) and by how its text lies (density, links, depth, siblings).  Decoding
then picks the likeliest choice for the whole tree in which a kept node has
only kept ancestors.

No page comes with marked main text, so the trees learn from pages whose own
markup names the article.  Copies of these pages with other element and class
names, and with added notices, comments, forms and sidebars, teach the trees
to do without any single name.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.samples import hash_sample
from tessera.session import table_path

FIT_PAGES = 200
TREES, DEPTH = 16, 4

# Element names and words of class, id and role attributes that mark surroundings of an article.
AROUND = set(
    """ad ads advert advertisement aside banner breadcrumb breadcrumbs button captcha comment comments consent cookie
    cookies copyright disclaimer dialog discussion disqus dropdown footer footnav form header hidden links login
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo promotion
    recommended related replies reply respond search select share sharing sidebar signup social sponsor sponsored
    subscribe tags toolbar tracking widget""".split()
)
# The same for articles.
ARTICLE = set("article articlebody body content entry main post story text".split())
# Elements whose text is not shown as such.  The first hold plain characters up to their end tag, or else to the end of the page.
RAW = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>?", re.I) for t in ("script", "style", "textarea", "title")}
UNSEEN = set("noscript template iframe svg select option".split())
# Elements within a line of text; they don't begin a block.
INLINE = set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the second set ends where one of the first begins.
CLOSES = {t: {"p"} for t in """address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr
    main nav ol p pre section table ul""".split()} | {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
HOLDERS = set("ul ol dl table body html article section div".split())

# A quote only counts as one after an equals sign.  A tag or comment that never closes runs to the end of the page.
TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<raw>{'|'.join(RAW)})(?=[\s/>])[^>]*+(?:>|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+")

FEATURES = [
    "around_here", "around_above", "article_here", "article_above", "depth", "chars", "link_share", "chars_per_node",
    "text_blocks", "sibling_place", "siblings", "share_of_parent", "is_text", "parent_is_list", "stops_per_char", "largest_sibling_share",
]


@dataclass
class Nodes:
    """Nodes of one page in page order; ``end`` is where a node's descendants stop."""

    parent: list[int]
    end: list[int]
    names: list[frozenset[str]]
    text: list[str | None]
    linked: list[int]


_WORDS: dict[str, frozenset[str]] = {}


def _names(tag: str, rest: str) -> frozenset[str]:
    key = tag + rest
    found = _WORDS.get(key)
    if found is None:
        if len(_WORDS) > 20_000:
            _WORDS.clear()
        own = " ".join(a or b or c for a, b, c in NAMED.findall(rest)) if rest else ""
        found = _WORDS[key] = frozenset([tag, *WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", own).lower())])
    return found


def parse(page: str | None) -> Nodes:
    """Tree of block elements with their text blocks as leaves.

    White space in a block is one blank, character references are decoded,
    and blocks without text are left out.  Missing and stray end tags are
    taken as browsers do, roughly; an unseen element without an end tag ends
    with the block around it.  A null page has a root alone.
    """
    page = page or ""
    out = Nodes([-1], [0], [frozenset()], [None], [0])
    stack: list[tuple[str, int]] = [("", 0)]
    run: list[str] = []
    link, linked = 0, 0
    unseen: list[str] = []  # the open unseen element and the open elements in it

    def flush() -> None:
        nonlocal linked
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            run.clear()
            if text:
                out.parent.append(stack[-1][1])
                out.end.append(len(out.parent))
                out.names.append(frozenset())
                out.text.append(text)
                out.linked.append(min(linked, len(text)))
            linked = 0

    def close(to: int) -> None:
        flush()
        while len(stack) > to:
            out.end[stack.pop()[1]] = len(out.parent)

    at = 0
    while m := TOKEN.search(page, at):
        if m.start() > at and not unseen:
            piece = page[at : m.start()]
            run.append(piece)
            if link:
                linked += len(piece)
        at = m.end()
        if m["raw"]:
            if not ("svg" in unseen and m[0].endswith("/>")):
                end = RAW[m["raw"].lower()].search(page, at)
                at = end.end() if end else len(page)
            continue
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if unseen and m["end"] and tag not in unseen and any(tag == t for t, _ in stack):
            unseen.clear()
        if unseen or tag in UNSEEN:
            if tag in unseen and (m["end"] or tag == "option"):
                del unseen[len(unseen) - 1 - unseen[::-1].index(tag) :]
            if not m["end"] and tag not in VOID and (tag == "option" or not m["rest"].endswith("/")):
                unseen.append(tag)
            continue
        if tag in INLINE:
            if tag == "a":
                link = 0 if m["end"] else 1
            elif tag == "br":
                run.append(" ")
            continue
        if m["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    close(k)
                    break
            else:
                flush()
            link = 0
            continue
        flush()
        link = 0
        ends = CLOSES.get(tag)
        if ends:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ends:
                    close(k)
                    break
                if stack[k][0] in HOLDERS:
                    break
        if tag in VOID:
            continue
        out.parent.append(stack[-1][1])
        out.end.append(0)
        out.names.append(_names(tag, m["rest"]))
        out.text.append(None)
        out.linked.append(0)
        stack.append((tag, len(out.parent) - 1))
    if at < len(page) and not unseen:
        run.append(page[at:])
    close(0)
    return out


class Forest:
    """Trees of several pages in one set of arrays, each page's root first."""

    def __init__(self, pages: list[Nodes]):
        sizes = np.array([len(p.parent) for p in pages], np.int64)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat(self.first[:-1], sizes)
        parent = np.concatenate([np.array(p.parent, np.int64) for p in pages])
        self.root = parent < 0
        self.parent = np.where(self.root, np.arange(len(parent)), parent + shift)
        self.end = np.concatenate([np.array(p.end, np.int64) for p in pages]) + shift
        self.text = [t for p in pages for t in p.text]
        self.length = np.array([len(t) if t else 0 for t in self.text], np.int64)
        self.linked = np.concatenate([np.array(p.linked, np.int64) for p in pages])
        names = [n for p in pages for n in p.names]
        self.around = np.array([len(n & AROUND) for n in names], np.int64)
        self.article = np.array([len(n & ARTICLE) for n in names], np.int64)
        self.lists = np.array([not n.isdisjoint(("ul", "ol", "li", "table")) for n in names])
        self.depth = np.zeros(len(parent), np.int64)
        self.levels = [np.flatnonzero(self.root)]
        up = self.parent
        at = np.flatnonzero(~self.root)
        known = self.root.copy()
        while len(at):  # one pass a level, over all pages at once
            now = known[up[at]]
            level = at[now]
            self.depth[level] = self.depth[up[level]] + 1
            known[level] = True
            self.levels.append(level)
            at = at[~now]

    def _below(self, values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.end] - sums[np.arange(len(values))]

    def features(self) -> np.ndarray:
        """One row per node; see :data:`FEATURES`."""
        n = len(self.parent)
        above = np.zeros((2, n))
        for level in self.levels[1:]:
            up = self.parent[level]
            above[0, level] = above[0, up] + self.around[up]
            above[1, level] = above[1, up] + self.article[up]
        is_text = self.length > 0
        stops = np.array([t.count(".") + t.count(",") if t else 0 for t in self.text])
        chars, linked, blocks = self._below(self.length), self._below(self.linked), self._below(is_text)
        order = np.argsort(self.parent, kind="stable")
        order = order[~self.root[order]]
        count = np.bincount(self.parent[order], minlength=n)
        before = np.cumsum(count) - count
        place = np.zeros(n)
        place[order] = np.arange(len(order)) - before[self.parent[order]]
        largest = np.zeros(n)
        np.maximum.at(largest, self.parent[order], chars[order])
        siblings = count[self.parent]
        parent_chars = np.maximum(chars[self.parent], 1)
        return np.stack(
            [
                self.around, above[0], self.article, above[1], self.depth, np.log1p(chars), linked / np.maximum(chars, 1), np.log1p(chars / (self.end - np.arange(n))),
                np.log1p(blocks), place / np.maximum(siblings, 1), siblings, chars / parent_chars, is_text, self.lists[self.parent], self._below(stops) / np.maximum(chars, 1), largest[self.parent] / parent_chars,
            ],
            1,
        ).astype(np.float32)

    def decode(self, odds: np.ndarray) -> np.ndarray:
        """Likeliest choice of kept nodes in which every kept node's parent is kept; ``odds`` are log odds."""
        gain = odds.astype(np.float64).copy()
        for level in reversed(self.levels[1:]):
            np.add.at(gain, self.parent[level], np.maximum(gain[level], 0))
        kept = np.zeros(len(gain), bool)
        kept[self.levels[0]] = gain[self.levels[0]] > 0
        for level in self.levels[1:]:
            kept[level] = kept[self.parent[level]] & (gain[level] > 0)
        return kept


@dataclass
class BoostedTrees:
    """Trees as arrays: node k's children are 2k + 1 and 2k + 2; leaves are on the last level."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_text(cls, text: str) -> BoostedTrees:
        """Read the description that Spark's fitted tree ensembles print."""
        weights = [float(x) for x in re.findall(r"Tree \d+ \(weight ([-\d.E]+)\)", text)]
        inner = 2**DEPTH - 1
        feature, threshold = np.zeros((len(weights), inner), np.int64), np.full((len(weights), inner), np.inf)
        leaf = np.zeros((len(weights), inner + 1))
        for t, tree in enumerate(re.split(r"Tree \d+ \(weight [-\d.E]+\):", text)[1:]):
            lines = iter(re.findall(r"(If|Else|Predict)(?:: | \(feature (\d+) (?:<=|>) )([-\d.E]+)", tree))

            def read(k: int, t: int = t, lines: Iterator = lines) -> None:
                kind, number, value = next(lines)
                if kind == "Predict":
                    low = k
                    high = k
                    while low < inner:
                        low, high = 2 * low + 1, 2 * high + 2
                    leaf[t, low - inner : high - inner + 1] = float(value)
                    return
                feature[t, k], threshold[t, k] = int(number), float(value)
                read(2 * k + 1)
                next(lines)  # the Else line repeats the condition
                read(2 * k + 2)

            read(0)
        return cls(feature, threshold, leaf, np.array(weights))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row of features."""
        rows, total = np.arange(len(x)), np.zeros(len(x))
        for feature, threshold, leaf, weight in zip(self.feature, self.threshold, self.leaf, self.weight, strict=True):
            k = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                k = 2 * k + 1 + (x[rows, feature[k]] > threshold[k])
            total += weight * leaf[k - len(feature)]
        return 2 * total


def known_text(page: Nodes) -> np.ndarray:
    """Nodes that hold text of the element the page itself calls its article; all false without one."""
    kept = np.zeros(len(page.parent), bool)
    inside = [False] * len(page.parent)
    for k in range(1, len(page.parent)):
        up, names = page.parent[k], page.names[k]
        inside[k] = not names & AROUND and (inside[up] or "article" in names)
        if inside[k] and page.text[k]:
            while k >= 0 and not kept[k]:
                kept[k] = True
                k = page.parent[k]
    return kept


def variants(page: str, k: int) -> list[str]:
    """The page, and copies with other names for its parts and with added surroundings (made up for the fit)."""
    words = re.sub(r"<[^>]*>", " ", page[page.find("<body") :]).split() or ["text"]
    some = lambda i, n: html.escape(" ".join(words[(k * 31 + i * 17) % len(words) :][:n]))
    extra = [
        f'<div class="cookie-notice"><p>{some(1, 25)}</p><button>{some(2, 1)}</button></div>',
        f'<section class="comments" id="comments"><h3>{some(3, 2)}</h3><div class="comment"><p>{some(4, 40)}</p></div><div class="comment"><p>{some(5, 12)}</p></div></section>',
        f'<aside class="sidebar"><h4>{some(6, 3)}</h4><p>{some(7, 30)}</p></aside>',
        f'<form class="newsletter"><p>{some(8, 15)}</p><input name="q"></form>',
        f'<header class="site-header"><p>{some(9, 8)}</p></header>',
        f'<div class="related"><ul><li><a href="/">{some(10, 6)}</a></li><li><a href="/">{some(11, 6)}</a></li></ul></div>',
    ]
    before, after = "".join(extra[i] for i in range(6) if k >> i & 1), "".join(extra[i] for i in range(6) if not k >> i & 1)
    fuller = page.replace("<article", before + "<article", 1).replace("</article>", extra[k % 6] + "</article>" + after, 1)
    short = f"<h1>{some(12, 1)[:1]}</h1><table><tr><td>{k % 9 + 1}</td><td>{k % 7}</td></tr></table>"
    return [page, fuller, re.sub(r"(<article[^>]*>)", lambda m: m[0] + short, page, count=1)]


RENAMED = [("article", "div", "article", "post-content"), ("nav", "div", "nav", "menu"), ("footer", "div", "footer", "page-footer"), ("aside", "div", "aside", "sidebar")]


def _renamed(page: Nodes, k: int) -> Nodes:
    """The same tree with classes in place of telling elements, or with no name for the article at all."""
    names = []
    for n in page.names:
        for tag, new, _, word in RENAMED:
            if tag in n:
                n = frozenset([new, *(() if tag == "article" and k % 2 else WORD.findall(word))])
        names.append(n)
    return Nodes(page.parent, page.end, names, page.text, page.linked)


def fit(pages: DataFrame, rows: int = FIT_PAGES, longest: int = 100_000) -> BoostedTrees | None:
    """Fit on those of a sample of ``rows`` pages that name their article; None if there is no such page.

    Pages of ``longest`` characters and more aren't learned from, which bounds
    what the fit holds; text is extracted from pages of any length.
    """
    named = F.col("html").rlike("(?i)<article") & (F.length("html") < longest)
    sample = sorted(r.html for r in hash_sample(pages.select("page_id", "html"), "page_id", rows).where(named).collect())
    trees, truth = [], []
    for k, page in enumerate(sample):
        for text in variants(page, k):
            tree = parse(text)
            known = known_text(tree)
            trees += [tree, _renamed(tree, k)]
            truth += [known, known]
    if not truth or not np.concatenate(truth).any():
        return None
    x, y = Forest(trees).features(), np.concatenate(truth)
    table = pa.table({"x": pa.FixedSizeListArray.from_arrays(pa.array(x.astype(np.float64).ravel()), x.shape[1]).cast(pa.list_(pa.float64())), "label": pa.array(y.astype(np.float64))})
    frame = pages.sparkSession.createDataFrame(table).select(array_to_vector("x").alias("features"), "label").coalesce(4).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(frame)
    frame.unpersist()
    return BoostedTrees.from_text(model.toDebugString)


def extract_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page: its blocks in page order, one a line.

    A null or empty page, and one without main text, gives an empty string.
    Without a model the names in the markup alone decide.  All rows and other
    columns but an earlier ``text`` stay.
    """
    pages = pages.drop("text")
    shared = pages.sparkSession.sparkContext.broadcast(model)  # a few small trees
    at = pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                forest = Forest([parse(p) for p in part.column(at).to_pylist()])
                x = forest.features()
                kept = forest.decode(own.log_odds(x) if own else np.where(x[:, 0] + x[:, 1] > 0, -1.0, 1.0))
                texts = []
                for a, b in zip(forest.first[:-1], forest.first[1:], strict=True):
                    texts.append("\n".join([forest.text[i] for i in range(a, b) if kept[i] and forest.text[i]]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return pages.mapInArrow(run, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return extract_text(pages, fit(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
