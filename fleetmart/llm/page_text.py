"""The main text of web pages by a tree-structured graphical model.

A page becomes a tree: block elements, and below them the runs of text between
element borders. Every node is content or not. Its own features speak for either,
and potentials between parent and child make neighbours agree. Sum-product
messages, first up and then down the tree, give each run's marginal probability.
The trees of many pages are worked on together, level by level.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.batches import slices
from fleetmart.llm.page_layouts import MARK, labelled_pages

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe|template|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z!?][^>]*>", re.S | re.I)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

BLOCKS = frozenset("""html body head header footer nav main article section aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody
tfoot tr td th caption form fieldset label button blockquote pre figure figcaption address details summary hr center dialog""".split())
#: Open elements that a new one of the kind ends, and those that stop the search for them.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
NO_ENDS = (set(), set())

#: Words in class, id and role that tell what an element is for.
PURPOSES = {word: purpose for purpose, words in {
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion banner",
    "notice": "cookie cookies notice consent gdpr alert popup modal overlay subscribe newsletter paywall",
    "side": "sidebar side widget related recommended share sharing social complementary aside tags",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination toc search",
    "edge": "header footer masthead copyright contentinfo legal top bottom",
    "comments": "comment comments reply replies discussion respond disqus",
    "main": "article content post entry main story body text",
}.items() for word in words.split()}


@dataclass
class Trees:
    """Nodes of many pages; parents come before their children."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    features: list[tuple[str, ...]] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)

    def add(self, parent: int, features: tuple[str, ...]) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.features.append(features)
        return len(self.parents) - 1


@lru_cache(maxsize=20_000)
def element_features(tag: str, attributes: str) -> tuple[str, ...]:
    words = {w for m in ATTRIBUTES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return (f"tag {tag}", *sorted({f"purpose {PURPOSES[w]}" for w in words if w in PURPOSES}))


def text_features(text: str, linked: int, tag: str) -> tuple[str, ...]:
    return (f"length {min(6, len(text).bit_length() // 2)}", f"linked {min(2, 3 * linked // max(1, len(text)))}", f"text in {tag}")


def parse(page: str, trees: Trees) -> None:
    """Add a page's tree; white space in a run of text becomes single spaces."""
    open_tags, open_nodes = ["page"], [trees.add(-1, ("tag page",))]
    run: list[str] = []
    linked = in_link = 0

    def end_run() -> None:
        nonlocal linked
        if run and (text := " ".join(unescape("".join(run)).split())):
            trees.texts[trees.add(open_nodes[-1], text_features(text, linked, open_tags[-1]))] = text
        run.clear()
        linked = 0

    def close(position: int) -> None:
        del open_tags[position:], open_nodes[position:]

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            run.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = int(not m[2])
        elif tag in ("br", "img"):
            run.append(" ")
        elif tag in BLOCKS:
            end_run()
            if m[2]:
                if tag in open_tags:
                    close(len(open_tags) - 1 - open_tags[::-1].index(tag))
                continue
            if open_tags[-1] == "p":
                close(-1)
            ended, limits = ENDS.get(tag, NO_ENDS)
            for i in range(len(open_tags) - 1, 0, -1) if ended else ():
                if open_tags[i] in limits:
                    break
                if open_tags[i] in ended:
                    close(i)
            if tag != "hr":
                open_nodes.append(trees.add(open_nodes[-1], element_features(tag, m[4] or "")))
                open_tags.append(tag)
    run.append(page[at:])
    end_run()


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    pairs: np.ndarray  # log potentials by the parent's and the child's state

    def scores(self, trees: Trees) -> np.ndarray:
        return np.array([sum(self.weights.get(f, 0.0) for f in fs) for fs in trees.features])


def marginals(scores: np.ndarray, parents: np.ndarray, depths: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log marginals of every node's two states, and of the four of each node with its parent."""
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
    below = np.column_stack([np.zeros(len(scores)), scores])  # a node's own evidence and what comes from its children
    up = np.zeros((len(scores), 2))
    for level in levels[:0:-1]:
        up[level] = np.logaddexp.reduce(pairs[None] + below[level][:, None, :], axis=2)
        np.add.at(below, parents[level], up[level])
    whole = below.copy()
    joint = np.zeros((len(scores), 2, 2))
    for level in levels[1:]:
        above = whole[parents[level]] - up[level]
        joint[level] = above[:, :, None] + pairs + below[level][:, None, :]
        whole[level] = np.logaddexp.reduce(joint[level], axis=1)
    return (whole - np.logaddexp.reduce(whole, axis=1, keepdims=True),
            joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])


@lru_cache(maxsize=1)
def train(steps: int = 150) -> Model:
    """Ascent on the likelihood of the labelled pages; an element counts as content if it holds any article text."""
    trees = Trees()
    for page in labelled_pages():
        parse(page, trees)
    parents, depths = np.array(trees.parents), np.array(trees.depths)
    truth = np.zeros(len(parents), int)
    truth[[i for i, text in trees.texts.items() if MARK in text]] = 1
    for i in range(len(parents) - 1, 0, -1):
        if parents[i] >= 0:
            truth[parents[i]] |= truth[i]
    names = sorted({f for fs in trees.features for f in fs})
    place = {f: i for i, f in enumerate(names)}
    nodes = np.repeat(np.arange(len(parents)), [len(f) for f in trees.features])
    columns = np.array([place[f] for fs in trees.features for f in fs])
    child = np.flatnonzero(parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[parents[child]], truth[child]), 1)
    weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
    squares, pair_squares = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        single, joint = marginals(np.bincount(nodes, weights[columns], len(parents)), parents, depths, pairs)
        slope = np.bincount(columns, (truth - np.exp(single[:, 1]))[nodes], len(names)) - 0.5 * weights
        pair_slope = seen - np.exp(joint[child]).sum(0) - 0.5 * pairs
        squares += slope ** 2
        pair_squares += pair_slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
        pairs += 0.5 * pair_slope / np.sqrt(pair_squares)
    return Model(dict(zip(names, weights.tolist())), pairs)


def main_texts(pages: list[str | None], model: Model, least: float = 0.5) -> list[str]:
    """The runs of text that are likelier than ``least`` to be content, one per line."""
    trees, starts = Trees(), []
    for page in pages:
        starts.append(len(trees.parents))
        parse(page or "", trees)
    single, _ = marginals(model.scores(trees), np.array(trees.parents), np.array(trees.depths), model.pairs)
    lines: list[list[str]] = [[] for _ in pages]
    owner = np.searchsorted(starts, np.arange(len(trees.parents)), side="right") - 1
    for i, text in trees.texts.items():
        if single[i, 1] > np.log(least):
            lines[owner[i]].append(text)
    return ["\n".join(x) for x in lines]


def page_texts(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, then text and n_chars (code points) of every row of ``pages``.

    A null or empty page, and one without main text, gives an empty text. Null
    and repeated keys are returned as they come.
    """
    model = train()

    def run(batches):
        for part in slices(batches, 64):
            texts = main_texts(part.column(part.num_columns - 1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                             [*keep, "text", "n_chars"])

    rows = pages.select(*keep, F.col(html_col).cast("string").alias("_html"))
    return rows.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in rows.dtypes[:-1]) + ", text string, n_chars long")
