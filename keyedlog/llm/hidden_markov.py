"""Language model scores from a hidden Markov model trained over the whole corpus.

Latent states emit word classes (words by their last letters), and a class emits its words in
proportion to their counts in the corpus.  Baum-Welch runs where the texts are: every task adds up
expected counts for its share, Spark sums them, and only the parameters, whose number is fixed,
reach the driver.  Scoring runs the scaled forward recursion over whole texts, so the likelihood is
exact.  Word counts, which grow with the corpus, are gathered and returned per chunk of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.llm.chunks import bucket_bits, gathered, pack, reduce, send, unpack
from keyedlog.llm.splits import fold
from keyedlog.llm.words import U64, Words, mix, word_blocks
from keyedlog.session import scratch_scope, stage

STATES, CLASS_BITS, STRETCH = 8, 12, 64
END = 1 << CLASS_BITS  # class of the end of a text
PAD = END + 1
_CLASS = U64(END - 1)


def _keys(words: Words) -> np.ndarray:
    """A key per word: its hash, with the word's class as the last bits."""
    last = [words.data[np.maximum(words.ends - i, words.starts)].astype(U64) for i in (1, 2, 3)]
    upper = [np.where((x >= 65) & (x <= 90), x + U64(32), x) for x in last]
    ending = mix(upper[0] | upper[1] << U64(8) | upper[2] << U64(16))
    return words.hashes & ~_CLASS | ending & _CLASS


def _texts(batches: list[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, word keys and the first word of each row, block by block."""
    for batch in batches:
        for begin, end, words in word_blocks(batch.column(1)):
            yield batch.slice(begin, end - begin), _keys(words), words.first


def _learned(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column(2).to_numpy(zero_copy_only=False).astype(bool)


def _count(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Words of a chunk with their counts in the texts to learn from."""
    keys, seen = [np.empty(0, U64)], [np.empty(0, bool)]
    for rows, own, first in _texts(batches):
        keys.append(own)
        seen.append(np.repeat(_learned(rows), np.diff(first)))
    words, place = np.unique(np.concatenate(keys), return_inverse=True)
    return words, np.bincount(place, np.concatenate(seen), len(words)).astype(np.int64)


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, counts, len(words)).astype(np.int64), place


def _answer(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    total, place = _totals(keys, counts)
    return [total[place[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _class_sizes(group: pa.Table) -> pa.Table:
    """Tokens and distinct learned words of each class in a bucket."""
    keys, counts, _ = gathered(group, np.int64)
    total, place = _totals(keys, counts)
    words = np.empty(len(total), U64)
    words[place] = keys
    own = (words & _CLASS).astype(np.int64)[total > 0]
    tokens, kinds = np.bincount(own, total[total > 0], END).astype(np.int64), np.bincount(own, minlength=END)
    at = np.flatnonzero(kinds)
    return pa.table({"class": at, "tokens": tokens[at], "kinds": kinds[at]})


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word classes of the texts to learn from, and which of them begin a text, in stretches of equal length."""
    for batch in batches:
        for row in batch.to_pylist():
            classes, begins = [], []
            for rows, keys, first in _texts(unpack(row["rows"])):
                learn, sizes = _learned(rows), np.diff(first) + 1
                own = np.insert((keys & _CLASS).astype(np.uint16), first[1:], END)
                start = np.zeros(len(own), bool)
                start[np.cumsum(sizes) - sizes] = True
                kept = np.repeat(learn, sizes)
                classes.append(own[kept])
                begins.append(start[kept])
            classes, begins = np.concatenate(classes), np.concatenate(begins)
            room = -len(classes) % STRETCH
            classes, begins = np.append(classes, np.full(room, PAD, np.uint16)), np.append(begins, np.ones(room, bool))
            size = STRETCH * 2048
            for i in range(0, len(classes), size):
                yield pa.RecordBatch.from_arrays([pa.array([classes[i:i + size].tobytes()], pa.binary()),
                                                  pa.array([begins[i:i + size].tobytes()], pa.binary())], ["classes", "begins"])


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; emissions have a row per class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def begin(cls, share: np.ndarray) -> HiddenMarkov:
        """Sticky states that emit the corpus's classes with random preferences."""
        rng = np.random.Generator(np.random.PCG64(5))
        emit = share[:, None] * rng.gamma(2.0, 1.0, (len(share), STATES))
        move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, cells: np.ndarray, share: np.ndarray) -> HiddenMarkov:
        """Parameters from expected counts, each with a weak pull towards the whole corpus."""
        start, move, emit = np.split(cells, [STATES, STATES + STATES**2])
        emit = emit.reshape(-1, STATES) + 20 * share[:, None]
        move = move.reshape(STATES, STATES) + 0.1
        return cls((start + 0.1) / (start + 0.1).sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def expected(self, classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Expected counts over stretches (columns) of word classes, by the forward and backward recursions."""
        emit = np.vstack([self.emit, np.ones(STATES)]).astype(np.float32).T.copy()
        start, move = self.start.astype(np.float32)[:, None], self.move.astype(np.float32)
        back = move.T.copy()
        steps, width = classes.shape
        alpha, given = np.empty((steps, STATES, width), np.float32), np.empty((steps, STATES, width), np.float32)
        before = np.broadcast_to(start, (STATES, width))
        for t in range(steps):
            now = back @ before if t else before.copy()
            now[:, begins[t]] = start
            np.take(emit, classes[t], axis=1, out=given[t], mode="clip")
            now *= given[t]
            scale = now.sum(axis=0)
            given[t] /= scale
            before = np.divide(now, scale, out=alpha[t])
        moves, beta = np.zeros((STATES, STATES)), np.ones((STATES, width), np.float32)
        for t in range(steps - 1, 0, -1):
            ahead = beta * given[t]
            ahead[:, begins[t]] = 0
            moves += alpha[t - 1] @ ahead.T
            alpha[t] *= beta
            beta = move @ ahead
            beta[:, begins[t]] = 1
        alpha[0] *= beta
        kinds = classes.ravel()
        emitted = np.stack([np.bincount(kinds, alpha[:, k].ravel(), PAD + 1)[:PAD] for k in range(STATES)], axis=1)
        real = begins & (classes != PAD)
        started = [alpha[:, k][real].sum(dtype=float) for k in range(STATES)]
        return np.concatenate([started, (moves * self.move).ravel(), emitted.ravel()])

    def log_likelihood(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log probability of each row of classes, all rows advancing together."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        left, heads = np.sort(sizes), first[:-1][order]
        total, alpha = np.zeros(len(sizes)), np.broadcast_to(self.start, (len(sizes), STATES))
        for t in range(int(sizes.max(initial=0))):
            n = len(sizes) - int(np.searchsorted(left, t, "right"))
            alpha = (alpha[:n] @ self.move if t else alpha[:n]) * self.emit[classes[heads[:n] + t]]
            scale = alpha.sum(axis=1)
            alpha /= scale[:, None]
            total[:n] += np.log(scale)
        out = np.empty(len(sizes))
        out[order] = total
        return out


def _improve(model: HiddenMarkov, stretches: DataFrame, share: np.ndarray) -> HiddenMarkov:
    """One round of Baum-Welch over all ``stretches``."""
    held = stretches.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = 0.0
        for batch in batches:
            for classes, begins in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cells = cells + held.value.expected(np.frombuffer(classes, np.uint16).reshape(-1, STRETCH).T,
                                                    np.frombuffer(begins, bool).reshape(-1, STRETCH).T)
        at = np.flatnonzero(cells)
        if len(at):
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cells[at])], ["cell", "n"])
    sums = stretches.select("classes", "begins").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(STATES + STATES**2 + PAD * STATES)
    cells[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return HiddenMarkov.from_counts(cells, share)


def score_likelihood(docs: DataFrame, rounds: int = 15) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``
    (``doc_id``, ``text``, and ``learn``, which marks the texts to learn from).

    Tokens are the words, A-Z lower-cased, and one end per text; null texts have only the end.
    ``n_known`` counts tokens that the learned texts hold.  ``base_score`` and ``score`` are log10
    probabilities of the text under single-word counts with one added, and under the hidden
    Markov model, which takes ``rounds`` rounds of training over all learned texts.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        learn = F.coalesce(F.col("learn").cast("boolean"), F.lit(False)).alias("learn")
        chunks = pack(docs.select(F.col("doc_id").cast("long"), "text", learn), keep=True)
        sent = stage(send(chunks, bucket_bits(chunks), _count), "words")
        counts = stage(reduce(sent, _answer, np.int64), "counts", keep=True)
        sizes = (sent.groupBy("bucket").applyInArrow(_class_sizes, "class long, tokens long, kinds long")
                 .groupBy("class").agg(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")).toArrow())
        texts = docs.where(learn).count()
        tokens, kinds = np.zeros(PAD), np.zeros(PAD)
        tokens[sizes["class"].to_numpy()], kinds[sizes["class"].to_numpy()] = sizes["tokens"].to_numpy(), sizes["kinds"].to_numpy()
        tokens[END], kinds[END] = texts, int(texts > 0)
        share = (tokens + 0.5) / (tokens + 0.5).sum()
        stretches = stage(chunks.select("rows").mapInArrow(_stretches, "classes binary, begins binary"), "stretches")
        model = HiddenMarkov.begin(share)
        for _ in range(rounds):
            model = _improve(model, stretches, share)
    held = spark.sparkContext.broadcast((model, tokens, kinds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, tokens, kinds = held.value
        n, v = tokens.sum(), kinds.sum()
        within = np.log10(tokens + kinds + 1)
        for batch in batches:
            for row in batch.to_pylist():
                parts = list(_texts(unpack(row["rows"])))
                keys = np.concatenate([np.empty(0, U64), *(x[1] for x in parts)])
                words, place = np.unique(keys, return_inverse=True)
                seen = np.frombuffer(b"".join(row["answers"] or []), np.int64)[place]
                first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x[2]) for x in parts]))])
                kind = np.insert((keys & _CLASS).astype(np.int64), first[1:], END)
                seen = np.insert(seen, first[1:], int(tokens[END]))
                first = first + np.arange(len(first))
                added = [np.concatenate(([0.0], np.cumsum(x)))[first] for x in (
                    np.log10((seen + 1) / (n + v + 1)), np.log10(seen + 1) - within[kind], seen > 0)]
                base, own, known = map(np.diff, added)
                score = model.log_likelihood(kind, first) / np.log(10) + own
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([x[0].column(0) for x in parts]), pa.array(np.diff(first)), pa.array(known.astype(np.int64)),
                     pa.array(np.full(len(base), int(n))), pa.array(base), pa.array(score)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return chunks.join(counts, "chunk", "left").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def likelihood_report(spark, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 7) == 2
    scored = score_likelihood(docs.select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
