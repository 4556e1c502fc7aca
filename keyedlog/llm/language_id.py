"""Language identification with bit-sliced Bloom filters of character 4-grams.

Every slot of the filter holds one bit per language, so one lookup tells all languages that use an
n-gram.  Counting each language's bits over a text, less those expected from false positives,
gives its share of known n-grams; the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.splits import bounded_sample, fold
from keyedlog.llm.words import U64, mix, text_blocks

UNDETERMINED = "und"
SLOTS_PER_GRAM = 16
# Letters keep their lower-case byte, bytes beyond ASCII stay, and the rest is a gap.
_BYTES = np.full(256, 0x20, np.uint32)
_BYTES[97:123] = _BYTES[65:91] = np.arange(97, 123)
_BYTES[128:] = np.arange(128, 256)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """4-grams of bytes that lie within a row and hold no two gaps in sequence, and where each begins."""
    if len(data) < 4:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    b = _BYTES[data]
    gap = b == 0x20
    double = gap[1:] & gap[:-1]
    good = ~(double[:-2] | double[1:-1] | double[2:])
    for shift in (1, 2, 3):
        cut = offsets[1:-1] - shift
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    at = np.flatnonzero(good)
    grams = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return grams[at], at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each n-gram by language."""
    for batch in batches:
        for lang in batch.column(1).unique().to_pylist():
            own = batch.column(0).filter(pa.compute.equal(batch.column(1), lang))
            found = [_grams(data, offsets)[0] for _, _, data, offsets in text_blocks(own)]
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(n, pa.int64())],
                ["lang", "gram", "n"])


@dataclass
class LanguageFilter:
    """Bloom filter with a bit for each of up to 64 languages in every slot."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: list[np.ndarray]) -> LanguageFilter:
        if len(languages) > 64:
            raise ValueError("a filter tells at most 64 languages apart")
        size = 1 << max(10, (SLOTS_PER_GRAM * max([1, *map(len, grams)]) - 1).bit_length())
        kind = next(t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (U64, 64)) if len(languages) <= n)
        slots = np.zeros(size, kind)
        for i, own in enumerate(grams):
            for at in cls.places(own, size):
                slots[at] |= kind(1 << i)
        fill = np.array([((slots >> kind(i)) & kind(1)).mean() for i in range(len(languages))])
        return cls(languages, slots, fill**2)

    @staticmethod
    def places(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The two slots of each n-gram."""
        hashes = mix(grams.astype(U64) + U64(1))
        return (hashes & U64(size - 1)).astype(np.int64), ((hashes >> U64(32)) & U64(size - 1)).astype(np.int64)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each row and language, the share of n-grams that the language has."""
        grams, at = _grams(data, offsets)
        one, two = self.places(grams, len(self.slots))
        masks = self.slots[one] & self.slots[two]
        cuts = np.searchsorted(at, offsets)
        n = np.diff(cuts)
        out = np.empty((len(n), len(self.languages)))
        for i, chance in enumerate(self.false_positives):
            hits = np.concatenate(([0], np.cumsum((masks >> masks.dtype.type(i)) & masks.dtype.type(1), dtype=np.int64)))
            out[:, i] = (np.diff(hits[cuts]) - n * chance) / (1 - chance)
        return np.clip(out, 0, None) / np.maximum(n, 1)[:, None]


def train(docs: DataFrame, per_language: int = 3000, usual: float = 0.2, least: int = 3) -> LanguageFilter:
    """Learn a filter from ``docs`` (``doc_id``, ``text``, ``lang``; null languages are ignored).

    About ``per_language`` whole documents of each language are used at most.  A language gets an
    n-gram that it uses at least ``least`` times, at no less than the share ``usual`` of the rate
    of the language that uses it most, so passages in another language do no harm.  Languages come
    in order of their number of documents.
    """
    docs = docs.where("lang is not null")
    languages = [r.lang for r in docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    counts = (bounded_sample(docs, "lang", per_language).select("text", "lang")
              .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    table = counts.where(F.col("n") >= least).toArrow()
    lang = np.array(table["lang"].to_pylist(), object)
    gram, n = table["gram"].to_numpy(), table["n"].to_numpy().astype(float)
    for x in languages:
        n[lang == x] /= max(1, n[lang == x].sum())
    values, place = np.unique(gram, return_inverse=True)
    most = np.zeros(len(values))
    np.maximum.at(most, place, n)
    used = n >= usual * most[place]
    return LanguageFilter.build(languages, [gram[used & (lang == x)] for x in languages])


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` compares the share of n-grams of the best language with the runner-up: 0.5 for a
    tie, 1 when no other language knows any.  Texts that are null or have no letter are ``und`` with
    score 0.  Texts without a known n-gram get the most frequent language with score 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            names, scores = [], []
            for begin, end, data, offsets in text_blocks(batch.column(1)):
                shares = model.shares(data, offsets) if model.languages else np.zeros((end - begin, 1))
                best = shares.argmax(axis=1)
                top = np.sort(np.column_stack([shares, np.zeros(len(shares))]), axis=1)[:, -2:]
                sure = np.where(top[:, 1] > 0, top[:, 1] / np.maximum(top.sum(axis=1), 1e-12), 0)
                mute = ~batch.column(2)[begin:end].to_numpy(zero_copy_only=False)
                best[mute], sure[mute] = -1, 0
                names += [model.languages[i] if i >= 0 and model.languages else UNDETERMINED for i in best.tolist()]
                scores.append(sure)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64())],
                ["doc_id", "lang_pred", "score"])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_report(spark, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(fold("doc_id", 5) != 0))
    return identify(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
