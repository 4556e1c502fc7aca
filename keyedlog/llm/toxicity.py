"""Toxicity of texts by a support vector machine over a subsequence string kernel.

The kernel compares two words by the runs of four letters that they share in order, with gaps
allowed and discounted, so that ``i.d.i.o.t`` or ``idxiot`` still resembles the plain word.  Words
from labelled texts serve as Nystroem landmarks: a word's kernel values with them are the features
of a linear machine.  Its decision is itself a weighted sum of subsequences, kept as one table, so
scoring a word costs the same for any number of landmarks.  A sentence is as toxic as its worst
word, and a text as its worst sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keyedlog.llm.splits import bounded_sample, fold
from keyedlog.llm.words import U64, Words, mix, powers, word_blocks
from keyedlog.session import stage

LENGTH, SPAN, DECAY = 4, 7, 0.6
_EDGE, _OTHER = 30, 31
# Letters by value, accented ones by the last bits of their second byte, anything else as a gap.
_CODE = np.full(256, _OTHER, np.int32)
_CODE[97:123] = _CODE[65:91] = np.arange(26)
_CODE[128:192] = 26 + np.arange(64) % 4
_LEAD = np.zeros(256, bool)
_LEAD[192:] = True
_OFFSETS = [(0, *c) for c in combinations(range(1, SPAN), LENGTH - 1)]


def _units(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and row of each word, where a run of single letters counts as one word."""
    n = len(words.starts)
    rows = np.repeat(np.arange(len(words.counts)), words.counts)
    single = words.ends - words.starts == 1
    head = np.ones(n, bool)
    head[1:] = ~(single[1:] & single[:-1] & (rows[1:] == rows[:-1]))
    heads = np.flatnonzero(head)
    if not n:
        return heads, heads, words.hashes, rows
    size = np.diff(np.append(heads, n))
    place = np.arange(n) - np.repeat(heads, size)
    hashes = np.add.reduceat(words.hashes * powers(0x2545F4914F6CDD1D, int(size.max()))[place], heads)
    return words.starts[heads], words.ends[heads + size - 1], hashes, rows[heads]


def _codes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of words, each between two edge marks, and where each word begins."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.concatenate([np.empty(0, np.uint8), *texts])
    return _framed(data, np.concatenate(([0], np.cumsum(sizes))))


def _framed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keep = ~_LEAD[data]
    held = np.concatenate(([0], np.cumsum(keep)))[offsets]
    sizes = np.diff(held)
    first = held[:-1] + 2 * np.arange(len(sizes))
    codes = np.full(held[-1] + 2 * len(sizes), _EDGE, np.int32)
    codes[np.arange(held[-1]) + np.repeat(2 * np.arange(len(sizes)) + 1, sizes)] = _CODE[data[keep]]
    return codes, np.append(first, len(codes))


def _norms(longest: int) -> np.ndarray:
    """Length of a word's feature vector by its number of codes, as if all subsequences differed."""
    sizes = np.arange(longest + 1)
    total = sum(np.maximum(0, sizes - c[-1]) * DECAY ** (2 * (c[-1] - LENGTH + 1)) for c in _OFFSETS)
    return np.sqrt(np.maximum(total, 1))


def _subsequences(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: where it fits, the subsequences there, and their weight."""
    end = np.repeat(first[1:], np.diff(first))
    for c in _OFFSETS:
        at = np.flatnonzero(np.arange(len(codes)) + c[-1] < end)
        key = codes[at]
        for step in c[1:]:
            key = key << 5 | codes[at + step]
        yield at, key, DECAY ** (c[-1] - LENGTH + 1)


def _decide(table: np.ndarray, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(codes) + 1)
    for at, key, weight in _subsequences(codes, first):
        total[at] += weight * table[key]
    sums = np.concatenate(([0.0], np.cumsum(total)))
    return (sums[first[1:]] - sums[first[:-1]]) / _norms(int(np.diff(first).max(initial=0)))[np.diff(first)]


def _features(texts: list[bytes]) -> list[dict[int, float]]:
    """Normalised subsequence weights of each word; gaps themselves carry none."""
    codes, first = _codes([np.frombuffer(t, np.uint8) for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    norm = _norms(int(np.diff(first).max(initial=0)))[np.diff(first)]
    out: list[dict[int, float]] = [{} for _ in texts]
    for at, key, weight in _subsequences(codes, first):
        for i, k in zip(owner[at].tolist(), key.tolist(), strict=True):
            if _OTHER not in (k & 31, k >> 5 & 31, k >> 10 & 31, k >> 15):
                out[i][k] = out[i].get(k, 0.0) + weight / norm[i]
    return out


def _kernel(codes: np.ndarray, first: np.ndarray, features: list[dict[int, float]]) -> np.ndarray:
    """Kernel values of words (rows) with landmarks (columns)."""
    place = np.full(1 << (5 * LENGTH), -1, np.int32)
    keys = sorted({k for own in features for k in own})
    place[keys] = np.arange(len(keys))
    dense = np.zeros((len(keys), len(features)))
    for j, own in enumerate(features):
        dense[place[list(own)], j] = list(own.values())
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.zeros((len(first) - 1, len(features)))
    for at, key, weight in _subsequences(codes, first):
        use = place[key] >= 0
        word, row = owner[at[use]], place[key[use]]
        for i in range(0, len(word), 8000):
            own = word[i:i + 8000]
            heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            out[own[heads]] += weight * np.add.reduceat(dense[row[i:i + 8000]], heads)
    return out / _norms(int(np.diff(first).max(initial=0)))[np.diff(first)][:, None]


def _table(features: list[dict[int, float]], weights: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << (5 * LENGTH), np.float32)
    for own, w in zip(features, weights.tolist(), strict=True):
        for k, v in own.items():
            table[k] += w * v
    return table


@dataclass
class ToxicityModel:
    """Weights of subsequences, and the slope and offset that turn a text's worst word into a probability."""

    table: np.ndarray = field(default_factory=lambda: np.zeros(1 << (5 * LENGTH), np.float32))
    slope: float = 0.0
    offset: float = -5.0

    def worst(self, column: pa.Array) -> np.ndarray:
        """Decision value of the worst word of each text; -1 without words."""
        worst = np.full(len(column), -1.0)
        for begin, _, words in word_blocks(column, size=2 << 20):
            starts, ends, hashes, rows = _units(words)
            if not len(hashes):
                continue
            _, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            sizes = (ends - starts)[index]
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            data = words.data[np.arange(offsets[-1]) + np.repeat(starts[index] - offsets[:-1], sizes)]
            value = _decide(self.table, *_framed(data, offsets))[inverse]
            heads = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
            worst[begin + rows[heads]] = np.maximum.reduceat(value, heads)
        return worst

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -50, 50)))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other texts that have each word."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for begin, _, words in word_blocks(batch.column(0)):
            starts, ends, hashes, rows = _units(words)
            _, once = np.unique(mix(hashes) + rows.astype(U64) * U64(0x9E3779B97F4A7C15), return_index=True)
            _, index, inverse = np.unique(hashes[once], return_index=True, return_inverse=True)
            bad = np.bincount(inverse, toxic[begin + rows[once]], len(index)).astype(np.int64)
            every = np.bincount(inverse, minlength=len(index))
            data = words.data.tobytes().lower()
            cuts = zip(starts[once][index].tolist(), ends[once][index].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([data[a:b] for a, b in cuts], pa.binary()), pa.array(bad),
                                              pa.array(every - bad, pa.int64())], ["word", "toxic", "clean"])


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        active = y * (x @ w) < 1
        a = x[active] * weight[active, None]
        new = np.linalg.solve(a.T @ x[active] + ridge * np.eye(len(w)), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic fit with a weak pull towards zero."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([0.02, 0.002]), x.T @ (p - y) + np.array([0.02, 0.002]) * w)
        w = w - np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def _most_toxic(words: DataFrame, table: np.ndarray, n: int) -> list[bytes]:
    """The ``n`` words that a machine finds most toxic, the worst first."""
    held = words.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _decide(held.value, *_codes([np.frombuffer(t, np.uint8) for t in batch.column(0).to_pylist()]))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["word", "found"])
    worst = words.mapInArrow(run, "word binary, found double").orderBy(F.desc("found"), "word").limit(n).collect()
    return [bytes(r.word) for r in worst]


def train(docs: DataFrame, per_label: int = 6000, landmarks: int = 200, active: int = 8000) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``toxic`` 0 or 1; null labels are ignored).

    About ``per_label`` whole texts of each label are used at most.  Words that stand in toxic texts
    far more often than chance allows are the positive examples.  The words of the other texts are
    the negative ones: the machine works on the ``active`` most common and, after each of its steps,
    on those of all others that it mistakes most, which tasks look for.  The strongest words and those most easily
    mistaken for them become ``landmarks``.  Without both labels, nothing is toxic.
    """
    sample = bounded_sample(docs.where("toxic is not null and text is not null"), "toxic", per_label)
    sample = sample.select("text", F.col("toxic").cast("long"))
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel()
    counts = (sample.mapInArrow(_word_counts, "word binary, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = sizes[1] / (sizes[0] + sizes[1])
    seen = F.col("toxic") + F.col("clean")
    excess = (F.col("toxic") * F.log(F.greatest("toxic", F.lit(1)) / (seen * share))
              + F.col("clean") * F.log(F.greatest("clean", F.lit(1)) / (seen * (1 - share))))
    counts = stage(counts.withColumn("excess", F.when(F.col("toxic") > seen * share, excess).otherwise(0.0)), "words")
    # Words are so many that a few look toxic by chance; e^-14 of them is less than one.
    bad = counts.where("excess > 14").orderBy(F.desc("excess"), "word").limit(4 * landmarks).collect()
    good = counts.where("clean > 0 and excess < 2")
    if not bad:
        return ToxicityModel()
    positive = [bytes(r.word) for r in bad]
    used = [bytes(r.word) for r in good.orderBy(F.desc("clean"), F.xxhash64("word")).limit(active).collect()]
    heavy = np.array([r.toxic for r in bad], float)
    heavy /= heavy.sum()
    chosen = positive[:landmarks // 2]
    for last in (False, False, False, False, True):
        features = _features(chosen)
        own = _codes([np.frombuffer(t, np.uint8) for t in positive + used + chosen])
        kernel = _kernel(*own, features)
        values, vectors = np.linalg.eigh(kernel[-len(chosen):])
        strong = values > 1e-6 * values.max()
        root = vectors[:, strong] / np.sqrt(values[strong])
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(used))])
        w = _machine(kernel[:-len(chosen)] @ root, y, np.concatenate([heavy * len(used), np.ones(len(used))]))
        table, bias = _table(features, root @ w[:-1]), float(w[-1])
        if not last:  # the harmless words that look most toxic are learned from, and some are landmarks
            hard = _most_toxic(good.select("word"), table, active // 2)
            used = list(dict.fromkeys(used + hard))
            chosen = list(dict.fromkeys(chosen + hard[:landmarks // 4]))
    model = ToxicityModel(table)
    held = sample.sparkSession.sparkContext.broadcast(model)

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(held.value.worst(batch.column(0))), batch.column(1)], ["worst", "toxic"])
    seen = sample.mapInArrow(worst, "worst double, toxic long").toArrow()
    slope, offset = _logistic(seen["worst"].to_numpy() + bias, seen["toxic"].to_numpy().astype(float))
    return ToxicityModel(table, slope, offset + slope * bias)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``: the probability, from 0 to 1, that ``text`` is toxic.
    Texts that are null or have no words score as harmless words do."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = held.value.probability(held.value.worst(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])
    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("toxicity", DoubleType())]))


def train_on_labels(spark, folder: str, per_label: int = 6000) -> ToxicityModel:
    """Model of the ``labels`` table, learned from four fifths of its documents.

    The sample is drawn from the labels alone, so only the texts in it are read into a table."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    drawn = bounded_sample(labels.where("toxic is not null").where(fold("doc_id", 5) != 0), "toxic", per_label)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return train(stage(texts, "labelled"), per_label)


def toxicity_report(spark, folder: str) -> DataFrame:
    """Toxicity of every document; those held out took no part in training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, train_on_labels(spark, folder))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
