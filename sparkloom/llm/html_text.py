"""Main text of web pages by boosted trees over the nodes of the page.

Pages teach the trees themselves: a node inside an ``article`` or ``main`` is an
example of main text, one inside navigation, footers, adverts and the like an
example of the rest. Each example counts twice, once with these names hidden,
so the trees also learn from lengths, links, depth and neighbours. A node's
score then decides for its whole subtree, or leaves the choice to its children.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkloom.llm.learning import bounded_sample

# Pages whose nodes the trees learn from.
SAMPLE_PAGES = 1_000
# What a node's own verdict must gain over leaving the choice to its children.
SPLIT_COST = 1.0
# Log odds, at most, of a node that is named navigation, sidebar, advert or the like.
NAMED_OTHER = -2.0

# Elements that stand in a line of text; all others start and end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr "
             "math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup "
             "munder mover munderover mmultiscripts semantics annotation annotation-xml mtable mtr mtd".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
UNSEEN = set("script style title noscript template svg iframe object canvas audio video textarea select button "
             "datalist".split())
# A start tag of one of these ends an open one of the same row.
SIBLINGS = [{"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}]
# Words of tag names, classes, ids and roles.
MAIN_NAMES = set("article body content entry main post story text".split())
OTHER_NAMES = set("ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies copyright dialog disclaimer disqus footer form header login menu modal nav navbar "
                  "navigation newsletter notice pagination popup promo promotion related replies reply respond search "
                  "share sharing sidebar signup social sponsor sponsored subscribe toc toolbar widget".split())
_NAME = re.compile(r"[a-z]+")
# A class like "has-sidebar" tells what an element holds, not what it is.
_HOLDS = re.compile(r"(?<!\S)(?:has|with|without|no|hide|show)[-_]\S+")

FEATURES = ["name", "depth", "chars", "link_share", "chars_per_node", "siblings", "place", "parent_share",
            "sentence_marks", "alike_siblings", "paragraph", "list"]


@dataclass
class Node:
    """An element that is not inline; ``chars`` and what follows count its whole subtree."""

    tag: str
    parent: int
    depth: int
    name: int
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    marks: int = 0
    size: int = 1


class PageTree(HTMLParser):
    """Nodes of a page in page order, and its blocks of text with the node that holds each."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, 0, 0)]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._unseen, self._links, self._text = [0], [], 0, []
        self.feed(html or "")
        self.close()
        self._end_block()
        for i in range(len(self.nodes) - 1, 0, -1):
            node, parent = self.nodes[i], self.nodes[self.nodes[i].parent]
            for count in ("chars", "linked", "marks", "size"):
                setattr(parent, count, getattr(parent, count) + getattr(node, count))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen or tag in UNSEEN:
            if tag not in VOID and not (tag in UNSEEN and tag in self._unseen):
                self._unseen.append(tag)
            return
        if tag == "a":
            self._links = 1
        if tag in INLINE:
            if tag in ("br", "mtd"):
                self._text.append(" ")
            return
        self._end_block()
        for row in SIBLINGS:
            if tag in row and self.nodes[self._open[-1]].tag in row:
                self._open.pop()
        if tag in VOID or tag in ("html", "head", "body"):
            return
        named = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        words = {tag, *_NAME.findall(_HOLDS.sub(" ", named))}
        parent = self._open[-1]
        name = self.nodes[parent].name
        if words & OTHER_NAMES and not (name > 0 and tag == "header"):  # an article's own header has its title
            name = -1
        elif words & MAIN_NAMES and name >= 0:
            name = 1
        self.nodes[parent].children.append(len(self.nodes))
        self._open.append(len(self.nodes))
        self.nodes.append(Node(tag, parent, len(self._open) - 1, name))

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                pass
            return
        if self._unseen and all(self.nodes[i].tag != tag for i in self._open[1:]):
            return
        self._unseen = []  # also where an enclosing element ends before the unseen one does
        if tag == "a":
            self._links = 0
        elif tag not in INLINE:
            self._end_block()
            for place in range(len(self._open) - 1, 0, -1):
                if self.nodes[self._open[place]].tag == tag:
                    del self._open[place:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            if self._links:
                self.nodes[self._open[-1]].linked += len(data)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            at = self._open[-1]
            if not at:  # text that stands loose in the page's body is a paragraph of its own
                at = len(self.nodes)
                self.nodes[0].children.append(at)
                self.nodes.append(Node("p", 0, 1, 0, linked=self.nodes[0].linked))
                self.nodes[0].linked = 0
            node = self.nodes[at]
            node.chars += len(text)
            node.marks += sum(map(text.count, ".!?"))
            self.blocks.append((at, text))
        self._text = []

    def features(self) -> np.ndarray:
        """A row of ``FEATURES`` for each node."""
        rows = [[0.0] * len(FEATURES)]
        places = {child: i for node in self.nodes for i, child in enumerate(node.children)}
        for i, node in enumerate(self.nodes[1:], 1):
            parent = self.nodes[node.parent]
            alike = sum(self.nodes[c].tag == node.tag for c in parent.children) if len(parent.children) < 50 else 50
            rows.append([node.name, node.depth, np.log1p(node.chars), node.linked / max(1, node.chars),
                         np.log1p(node.chars / node.size), len(parent.children), places[i] / len(parent.children),
                         node.chars / max(1, parent.chars), node.marks / max(1, node.chars), alike,
                         node.tag == "p", node.tag in ("ul", "ol", "li")])
        return np.array(rows, dtype=float)


@dataclass(frozen=True)
class NodeModel:
    """Boosted regression trees; a tree is a number or (feature, limit, tree up to it, tree above it)."""

    trees: list
    weights: list[float]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds, from -4 to 4, that each node is main text."""
        total = np.zeros(len(features))
        for tree, weight in zip(self.trees, self.weights):
            waiting = [(tree, np.arange(len(features)))]
            while waiting:
                part, rows = waiting.pop()
                if isinstance(part, float):
                    total[rows] += weight * part
                else:
                    low = features[rows, part[0]] <= part[1]
                    waiting += [(part[2], rows[low]), (part[3], rows[~low])]
        return np.clip(2 * total, -4, 4)


# Where no page names its parts, names alone decide: main text unless named otherwise.
NAMES_ONLY = NodeModel([(0, -0.5, -1.0, 1.0)], [1.0])


def fit_node_model(pages: DataFrame) -> NodeModel:
    """Learn from a bounded sample of pages (page_id, html)."""
    def examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for html in frame.html:
                features = PageTree(html).features()
                named = features[features[:, 0] != 0]
                hidden = named * (np.arange(len(FEATURES)) != 0)
                rows += [(float(name > 0), x) for name, x in zip(np.tile(named[:, 0], 2), np.r_[named, hidden])]
            yield pd.DataFrame(rows, columns=["label", "values"])

    sample = bounded_sample(pages.select("page_id", "html"), SAMPLE_PAGES, "page_id")
    rows = sample.mapInPandas(examples, "label double, values array<double>").cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return NAMES_ONLY
        learner = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=3)
        model = learner.fit(rows.select("label", array_to_vector("values").alias("features")).coalesce(2))
    finally:
        rows.unpersist()
    return NodeModel([_read_tree(t.toDebugString) for t in model.trees], list(model.treeWeights))


def _read_tree(text: str) -> tuple | float:
    """A tree from its printed form, a line for each branch and leaf."""
    lines = iter(text.strip().split("\n")[1:])

    def branch() -> tuple | float:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return float(line.split(":")[1])
        feature, limit = re.search(r"feature (\d+) <= ([-\d.eE]+)", line).groups()
        low = branch()
        next(lines)  # the "else" of this branch
        return int(feature), float(limit), low, branch()

    return branch()


def main_text(html: str | None, model: NodeModel) -> str:
    """Text of the page's main part: blocks in page order, joined by one space; empty if there is none.

    White space inside a block becomes one space. A null page is empty.
    """
    tree = PageTree(html)
    features = tree.features()
    score = model.log_odds(features)
    score = np.where(features[:, 0] < 0, np.minimum(score, NAMED_OTHER), score)
    nodes = tree.nodes
    keep, drop, best = score.copy(), -score, np.zeros(len(nodes))
    choice = np.zeros(len(nodes), dtype=int)
    for i in range(len(nodes) - 1, -1, -1):
        children = nodes[i].children
        keep[i] += keep[children].sum()
        drop[i] += drop[children].sum()
        split = best[children].sum() + abs(score[i]) - SPLIT_COST if children else -np.inf
        options = (split, keep[i], drop[i]) if i else (np.inf, 0, 0)  # the page itself is never all or nothing
        choice[i] = int(np.argmax(options))
        best[i] = options[choice[i]]
    kept = np.zeros(len(nodes), dtype=bool)
    for i, node in enumerate(nodes):
        above = choice[node.parent] if i else 0
        if above:
            choice[i] = above  # a whole subtree goes one way
        kept[i] = choice[i] == 1 or choice[i] == 0 and score[i] > 0
    return " ".join(text for i, text in tree.blocks if kept[i])


def extract_main_text(pages: DataFrame, model: NodeModel) -> DataFrame:
    """Every row of ``pages`` with column text, its main text, added or replaced."""
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, model) for html in batch], dtype=object)

    return pages.withColumn("text", F.pandas_udf(extract, "string")("html"))
