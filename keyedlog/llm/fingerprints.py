"""Document fingerprints by I-Match: hashes of the terms that are neither rare nor common.

A lexicon holds the terms within a band of inverse document frequency.  A text is reduced to its
distinct terms in the lexicon, and each of 96 randomised subsets of the lexicon gives one hash of
those it contains.  Subsets come in six sizes, from the whole lexicon to a thousandth of it, so that
long and short texts alike have hashes that survive an edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from keyedlog.llm.chunks import shares
from keyedlog.llm.words import U64, mix, word_blocks

SIZES, DRAWS, FEW = 6, 16, 8
_SEEDS = mix(np.arange(1, DRAWS + 1, dtype=U64) * U64(0x9E3779B97F4A7C15))
_HEX = np.array([f"{i:03x}".encode() for i in range(4096)], "S3")
_NONE = b"---"


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct terms, row by row."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])))[:len(hashes)]
    return hashes[new], rows[new]


def lexicon(docs: DataFrame, rare: float = 2e-4, common: float = 0.02) -> np.ndarray:
    """Sorted hashes of the terms of ``text`` that at least two documents and a share from ``rare``
    to ``common`` of all documents contain.

    There are at most as many as a document has distinct terms on average, divided by ``rare``,
    however large the corpus.
    """
    size, total = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    bits = max(4, ((size or 0) // (64 << 20)).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, words in word_blocks(batch.column(0)):
                found.append(_distinct(words.hashes, np.repeat(np.arange(len(words.counts)), words.counts))[0])
            terms, n = np.unique(np.concatenate([*found, np.empty(0, U64)]), return_counts=True)
            cuts = shares(terms, bits)
            yield pa.RecordBatch.from_arrays([
                pa.array([b for b, _, _ in cuts], pa.int32()), pa.array([terms[i:j].tobytes() for _, i, j in cuts], pa.binary()),
                pa.array([n[i:j].astype(np.int32).tobytes() for _, i, j in cuts], pa.binary())], ["bucket", "terms", "n"])

    def within(group: pa.Table) -> pa.Table:
        terms = np.concatenate([np.frombuffer(x.as_py(), U64) for x in group["terms"]])
        n = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in group["n"]])
        order = np.argsort(terms)
        terms = terms[order]
        heads = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
        seen = np.add.reduceat(n[order].astype(np.int64), heads)
        return pa.table({"term": terms[heads][(seen >= max(2, rare * total)) & (seen <= common * total)].view(np.int64)})

    counted = docs.select("text").mapInArrow(count, "bucket int, terms binary, n binary")
    kept = counted.groupBy("bucket").applyInArrow(within, "term long").toArrow()
    return np.sort(kept["term"].to_numpy().view(U64))


def leading(known: np.ndarray) -> np.ndarray:
    """Which leading bits the terms of a lexicon have, to rule out most others at once."""
    near = np.zeros(1 << 22, bool)
    near[known >> U64(42)] = True
    return near


def prints(column: pa.Array, known: np.ndarray, near: np.ndarray) -> list[bytes]:
    """Fingerprints of a text column by a lexicon and its :func:`leading` bits."""
    out = []
    for begin, end, words in word_blocks(column):
        rows = np.repeat(np.arange(end - begin), words.counts)
        some = np.flatnonzero(near[words.hashes >> U64(42)])
        at = np.minimum(np.searchsorted(known, words.hashes[some]), max(0, len(known) - 1))
        some = some[known[at] == words.hashes[some]] if len(known) else some[:0]
        terms, owner = _distinct(words.hashes[some], rows[some])
        few = np.bincount(owner, minlength=end - begin) < FEW
        if few.any():
            every, whose = _distinct(words.hashes[few[rows]], rows[few[rows]])
            terms, owner = np.concatenate([terms[~few[owner]], every]), np.concatenate([owner[~few[owner]], whose])
            order = np.argsort(owner, kind="stable")
            terms, owner = terms[order], owner[order]
        slots = np.full((end - begin, SIZES * DRAWS), _NONE, "S3")
        if len(terms):
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            for d in range(DRAWS):
                drawn = mix(terms ^ _SEEDS[d])
                for s in range(SIZES):
                    kept = drawn < U64(2**64 - 1 >> 2 * s)
                    n = np.add.reduceat(kept.astype(np.int64), heads)
                    sums = mix(np.add.reduceat(np.where(kept, mix(drawn), U64(0)), heads))
                    slots[owner[heads], s * DRAWS + d] = np.where(n > 0, _HEX[sums >> U64(52)], _NONE)
        data = slots.tobytes()
        width = slots.shape[1] * 3
        out += [data[i:i + width] for i in range(0, len(data), width)]
    return out


def add_fingerprints(docs: DataFrame, terms: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column: ``columns`` maps texts to new columns.

    Equal texts have equal fingerprints.  A text with fewer than eight terms in the lexicon is
    described by all its terms; null and wordless texts have the empty fingerprint.
    """
    held = docs.sparkSession.sparkContext.broadcast(terms)
    docs = docs.drop(*columns.values())
    names, new = docs.columns, list(columns.values())
    places = [names.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        near = leading(known)
        for batch in batches:
            made = [pa.array(prints(batch.column(i), known, near), pa.binary()).cast(pa.string()) for i in places]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*names, *new])
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *(StructField(c, StringType()) for c in new)]))


def alike(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Share of equal hashes of each two fingerprints; see :func:`likeness`."""
    x, y = (np.array(c, f"S{3 * SIZES * DRAWS}").view("S3").reshape(len(c), -1) for c in (a, b))
    used = ((x != _NONE) | (y != _NONE)).sum(axis=1)
    same = ((x == y) & (x != _NONE)).sum(axis=1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(alike(*(pc.cast(c.fill_null(""), pa.binary()).to_pylist() for c in (a, b))))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal hashes of two fingerprints, from 0 to 1; subsets that neither text has terms of
    don't count, and two empty fingerprints are alike."""
    return _likeness(a, b)
