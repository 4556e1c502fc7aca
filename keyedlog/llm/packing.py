"""Packing tokenized documents into training sequences of a fixed length.

How many pieces there are of each length is all that packing depends on, and there are no more
lengths than a sequence has tokens.  The plan is made from these counts: the longest piece left is
joined by one, two or three others whose lengths add up to exactly the gap, found in an index of
sums, as many times as all of them are available; where no sum fits, the largest pieces that do fit
are taken.  Spark then deals the pieces out by their number among those of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.llm.tokens import PieceEncoder
from keyedlog.session import stage

_PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, number long"


def _complement(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """Up to three available lengths that add up to ``gap``, the larger ones first; none if there aren't any."""
    if counts[gap]:
        return (gap,)
    have = counts > 0

    def pair(total: int, highest: int) -> tuple[int, int] | None:
        a = np.arange(min(highest, total - 1), (total - 1) // 2, -1)
        fits = a[have[a] & have[total - a] & ((2 * a != total) | (counts[a] > 1))]
        return (int(fits[0]), total - int(fits[0])) if len(fits) else None

    if two := pair(gap, gap - 1):
        return two
    for a in (np.flatnonzero(have[:max(0, gap - 1)])[::-1]).tolist():
        if 3 * a < gap:
            break
        if (two := pair(gap - a, a)) and all(counts[x] >= (a, *two).count(x) for x in two):
            return (a, *two)
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences have each, for ``counts[n]`` pieces of length
    ``n``; a sequence holds ``len(counts) - 1`` tokens."""
    counts, size = counts.copy(), len(counts) - 1
    plan = []
    for longest in range(size, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            others = _complement(counts, size - longest) if longest < size else ()
            gap = size - longest
            while not others and gap and (fits := np.flatnonzero(counts[:gap + 1])).size:
                # Best fit: the largest piece, then whatever completes or fits the rest.
                best = int(fits[-1])
                counts[best] -= 1
                rest = _complement(counts, gap - best) if gap > best else ()
                counts[best] += 1
                others = (best, *rest)
                if not rest:
                    taken = np.bincount([best], minlength=size + 1)
                    gap -= best
                    while gap and (fits := np.flatnonzero((counts - taken)[:gap + 1] > 0)).size:
                        others += (int(fits[-1]),)
                        taken[fits[-1]] += 1
                        gap -= int(fits[-1])
                    break
            counts[longest] += 1
            combination = (longest, *others)
            times = min(int(counts[x]) // combination.count(x) for x in set(combination))
            for x in combination:
                counts[x] -= times
            plan.append((combination, times))
    return plan


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset`` for every piece of ``docs``
    (``doc_id``, ``text``).

    A document is its token ids and ``end_id``; null texts have only the latter.  Documents longer
    than ``size`` are cut, the first piece taking what whole sequences leave over.  ``start`` is the
    piece's place in its document and ``offset`` that in its sequence, where pieces leave no gap.
    ``ids`` are little-endian unsigned 32-bit numbers, and ``ids_crc32`` lets readers check them.
    ``tokenizer`` is the path of a byte-level BPE definition that the driver can read.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = PieceEncoder(definition.value), TaskContext.get().partitionId()
        seen = [0] * (size + 1)
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                own = batch.slice(low, 500)
                for doc, ids in zip(own.column(0).to_pylist(), encoder.encode(own.column(1)), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        rows.append((doc, i, a, b - a, ids[a:b].tobytes(), part, seen[b - a]))
                        seen[b - a] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids", "part", "number"])

    pieces = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES), "pieces", keep=True)
    tally = stage(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "lengths", keep=True)
    counts = np.zeros(size + 1, np.int64)
    for r in tally.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r.length] = r.n
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tally = tally.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    slots, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for combination, times in plan_sequences(counts):
        offset = 0
        for n in combination:
            slots.append((n, int(used[n]), int(used[n]) + times, sequence - int(used[n]), offset))
            used[n] += times
            offset += n
        sequence += times
    slots = spark.createDataFrame(slots, "length int, low long, high long, shift long, offset long")
    place = F.col("number") + F.col("earlier")
    return (pieces.withColumn("ids_crc32", F.crc32("ids")).join(tally, ["part", "length"]).join(F.broadcast(slots), "length")
            .where((place >= F.col("low")) & (place < F.col("high")))
            .select("doc_id", "piece", "start", F.col("length").cast("long"), "ids", "ids_crc32", (place + F.col("shift")).alias("sequence_id"), "offset"))


def packing_report(spark, folder: str) -> DataFrame:
    """Where every piece of every document went."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())
    return packed.drop("ids")
