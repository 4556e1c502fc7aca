"""Main text of web pages, chosen by gradient-boosted trees over the nodes of their block structure.

Every block element and run of text gets log-odds of holding main text, from its subtree's density and
links, the words in its attributes and its ancestors', its depth, place and siblings.  Decoding then
keeps the set of nodes with the greatest total in which nothing kept lies within something dropped.
An article with many likely paragraphs is so kept although its own score is poor, and a likely
paragraph within a surely foreign block goes with it.

The trees learn from :mod:`keyedlog.llm.layouts`, ``TRAINING_PAGES`` composed pages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.llm import boosted_trees
from keyedlog.llm.dom import Page, parse
from keyedlog.llm.layouts import MARK, Composer

TRAINING_PAGES = 800
SLICE_CHARS = 1 << 20
_SIGNS = str.maketrans("", "", ".,;:!?")


@dataclass
class Model:
    """Log-odds that text is main text below an element with a tag or an attribute word, and the trees."""

    names: dict[str, float]
    trees: boosted_trees.BoostedTrees


def _levels(depth: np.ndarray) -> list[np.ndarray]:
    """Nodes by depth, from the pages down."""
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)


@dataclass
class Forest:
    """The nodes of several pages in one run of arrays."""

    pages: list[Page]
    parent: np.ndarray
    end: np.ndarray
    levels: list[np.ndarray]
    depth: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        sizes = [len(p.tag) for p in pages]
        first = np.cumsum([0, *sizes])
        shift = np.repeat(first[:-1], sizes)
        depth = np.array([d for p in pages for d in p.depth])
        return cls(pages, np.array([i for p in pages for i in p.parent]) + shift, np.array([i for p in pages for i in p.end]) + shift,
                   _levels(depth), depth, first)

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum of ``values`` over each node's subtree."""
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[self.end] - sums[np.arange(len(values))]

    def features(self, names: dict[str, float]) -> np.ndarray:
        """One row of features per node."""
        n = len(self.parent)
        texts = [t for p in self.pages for t in p.text]
        tags = [t for p in self.pages for t in p.tag]
        page = np.repeat(np.arange(len(self.pages)), np.diff(self.first))
        own = np.array([len(t) for t in texts], float)
        chars, linked = self.within(own), self.within(np.array([x for p in self.pages for x in p.linked], float))
        signs = self.within(np.array([len(t) - len(t.translate(_SIGNS)) for t in texts], float))
        blocks = self.end - np.arange(n)
        told = [[names[w] for w in (f"<{t}", *ws) if w in names] or [0.0] for t, ws in zip(tags, (w for p in self.pages for w in p.names), strict=True)]
        low, high = np.array([min(x) for x in told]), np.array([max(x) for x in told])
        least, most, nearest = low.copy(), high.copy(), np.where(-low > high, low, high)
        for level in self.levels[1:]:
            above = self.parent[level]
            least[level], most[level] = np.minimum(least[level], least[above]), np.maximum(most[level], most[above])
            nearest[level] = np.where(np.abs(nearest[level]) > 1, nearest[level], nearest[above])
        codes = {t: i for i, t in enumerate(dict.fromkeys(tags))}
        alike = self.parent * len(codes) + np.array([codes[t] for t in tags])
        _, kind, same = np.unique(alike, return_inverse=True, return_counts=True)
        siblings = np.bincount(self.parent, minlength=n)[self.parent]
        beside = np.bincount(self.parent, chars, n)[self.parent]
        before = np.concatenate(([0], np.cumsum(own)))[:-1]
        total = chars[self.first[:-1]][page]
        some = np.maximum(chars, 1)
        return np.stack([
            np.log1p(chars), linked / some, chars / blocks, signs / some, self.depth, np.log1p(total), chars / np.maximum(total, 1),
            (before - before[self.first[:-1]][page]) / np.maximum(total, 1), siblings, same[kind] / np.maximum(siblings, 1), np.log1p(beside / np.maximum(siblings, 1)),
            linked[self.parent] / some[self.parent], np.log1p(chars[self.parent]), low, high, least, most, nearest,
        ], axis=1)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """The best set of kept nodes in which each has all its ancestors; pages are always kept."""
        gain = log_odds.copy()
        for level in self.levels[:0:-1]:
            np.add.at(gain, self.parent[level], np.maximum(gain[level], 0))
        kept = gain > 0
        kept[self.levels[0]] = True
        for level in self.levels[1:]:
            kept[level] &= kept[self.parent[level]]
        return kept


def _learn_names(forest: Forest, main: np.ndarray, least: int = 5) -> dict[str, float]:
    """How much likelier than elsewhere text is main text below each tag and attribute word."""
    text = forest.within(np.array([t == "#text" for p in forest.pages for t in p.tag], float))
    good = forest.within(main.astype(float))
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(2))
    for i, (tag, words) in enumerate((t, w) for p in forest.pages for t, w in zip(p.tag, p.names, strict=True)):
        for name in {f"<{tag}", *words}:
            # A node counts once, however much text it holds.
            counts[name] += (good[i] / max(text[i], 1), 1 - good[i] / max(text[i], 1))
    return {name: math.log((a + 0.5) / (b + 0.5)) for name, (a, b) in counts.items() if a + b >= least and name != "<#text"}


@cache
def train(pages: int = TRAINING_PAGES, seed: int = 7) -> Model:
    """Learn from composed pages; the same model for the same arguments."""
    composer = Composer(seed)
    forest = Forest.of([parse(composer.page()) for _ in range(pages)])
    main = np.array([t.startswith(MARK) for p in forest.pages for t in p.text])
    names = _learn_names(forest, main)
    return Model(names, boosted_trees.train(forest.features(names), (forest.within(main) > 0).astype(float)))


def main_texts(pages: list[str | None], model: Model) -> list[str]:
    """Main text of each page, its blocks in page order joined by one space."""
    if not pages:
        return []
    forest = Forest.of([parse(html or "") for html in pages])
    kept = forest.decode(model.trees.log_odds(forest.features(model.names)))
    return [" ".join(t for t, k in zip(p.text, kept[a:].tolist(), strict=False) if t and k)
            for p, a in zip(forest.pages, forest.first[:-1].tolist(), strict=True)]


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of ``pages`` with these and ``html``.

    White space within a block becomes one space.  The text is empty for a page that is null, empty or
    holds no main text.  Each row given, repeated ones included, gives one; further columns are left out.
    """
    model = model or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = size = 0
            for i, n in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
                size += n or 0
                if size >= SLICE_CHARS or i == len(batch):
                    part = batch.slice(begin, i - begin)
                    yield pa.RecordBatch.from_arrays(
                        [part["page_id"], part["url"], pa.array(main_texts(part["html"].to_pylist(), model), pa.string())], ["page_id", "url", "text"])
                    begin, size = i, 0

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
