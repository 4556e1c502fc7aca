"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

Each document's distinct shingles fall into 512 buckets.  A bucket keeps its smallest hash as a
register of 16 bits: the count of leading zeros and the ten bits that follow.  Six registers
together are a band, and documents that share a band are candidates.  The share of equal
registers, corrected for registers that collide by chance, tells which candidate resembles a
document most; links are confirmed on full shingle sets.

With few shingles, empty buckets are filled from further rounds of hashing, so that two sets agree
in a register with a probability equal to their Jaccard similarity, whatever their sizes.  At a
similarity of 0.75 all 85 bands differ for about six pairs in a hundred million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedlog.llm.components import connected_components
from keyedlog.llm.words import U64, mix, sequences, shingle_sets, word_blocks
from keyedlog.session import scratch_scope, stage

REGISTERS, PER_BAND, MANTISSA, ROUNDS = 512, 6, 10, 7
_TOP = U64(55)
_BOUNDS = np.arange(REGISTERS, dtype=U64) << _TOP
_SEEDS = mix(np.arange(1, ROUNDS + REGISTERS + 1, dtype=U64) * U64(0x9E3779B97F4A7C15))
# Chance that two unrelated registers are equal: the same leading zeros (about a third) and mantissa.
_COLLISION = 2.0**-MANTISSA / 3
# Standard deviations below the threshold at which a pair's estimate rules it out.
_MARGIN = 5


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 512 registers of a sorted, non-empty set of 64-bit hashes."""
    least = np.zeros(REGISTERS, U64)
    empty = np.ones(REGISTERS, bool)
    for r in range(ROUNDS + 1):
        own = np.sort(mix(hashes ^ _SEEDS[r - 1])) if r else hashes
        at = np.searchsorted(own, _BOUNDS)
        fill = empty & (np.append(at[1:], len(own)) > at)
        least[fill] = own[at[fill]] << U64(9)
        empty &= ~fill
        if not empty.any():
            break
    else:
        seeds = _SEEDS[ROUNDS:][empty]
        least[empty] = mix(hashes[None, :] ^ seeds[:, None]).min(axis=1)
    zeros = np.clip(64 - np.frexp(least.astype(np.float64))[1], 0, 63).astype(U64)
    rest = (least << zeros << U64(1)) >> U64(64 - MANTISSA)
    return ((zeros << U64(MANTISSA)) | rest).astype(np.uint16)


def band_keys(own: np.ndarray) -> np.ndarray:
    """One hash for every six registers, which also tells their place."""
    keys = sequences(own.astype(U64), PER_BAND)[:len(own) - PER_BAND + 1:PER_BAND]
    return mix(keys + _SEEDS[:len(keys)]).view(np.int64)


def _sketch(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for _, _, words in word_blocks(batch.column(1)):
                for own in shingle_sets(words, k):
                    sizes.append(len(own))
                    if len(own):
                        digests.append(np.array([own.sum(dtype=U64), np.bitwise_xor.reduce(mix(own))]).tobytes())
                        bands.append(band_keys(registers(own)))
                    else:
                        digests.append(None)
                        bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"])
    return run


def _full_sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in word_blocks(batch.column(1)):
                sets = list(shingle_sets(words, k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin),
                     pa.array([registers(own).view(np.int64) if len(own) else None for own in sets], pa.list_(pa.int64())),
                     pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64()))], ["id", "sketch", "items"])
    return run


def _likeness(a: str, b: str) -> Column:
    """Jaccard similarity estimated from two documents' registers, four to a number."""
    lanes = " + ".join(f"int((x & {0xFFFF << s if s < 48 else -(1 << 48)}) = 0)" for s in (0, 16, 32, 48))
    same = F.expr(f"aggregate(zip_with({a}, {b}, (p, q) -> p ^ q), 0, (n, x) -> n + {lanes})")
    return (same / F.lit(REGISTERS) - _COLLISION) / (1 - _COLLISION)


def _closest(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each member with the most similar one of its bands' centres, unless all are far off."""
    wanted = percent / 100
    least = wanted - _MARGIN * (wanted * (1 - wanted) / REGISTERS) ** 0.5
    sketch = sets.select("id", "sketch")
    pairs = crowded.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    return (pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
            .select("a", "b", _likeness("sketch_a", "sketch_b").alias("likeness")).where(F.col("likeness") >= least)
            .groupBy("a").agg(F.max_by("b", F.struct("likeness", "b")).alias("b")))


def _across(parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of different ``part`` in ``parts`` (``id``, ``part``) that can be similar enough.

    Shingles are put in one order for all sets: first those that only one part has, then the others from
    rare to common.  Where two similar sets first meet in that order, both have so many shingles left that
    the wanted number can be shared.  Only the first few of a set qualify, so those that a large group
    has in common hardly ever pair its members.
    """
    by_item = Window.partitionBy("item")
    held = (sets.withColumn("row", F.monotonically_increasing_id()).join(parts, "id")
            .select("row", "id", "part", F.size("items").alias("size"), F.explode("items").alias("item"))
            .select("*", F.count(F.lit(1)).over(by_item).alias("n"), F.min("part").over(by_item).alias("low"), F.max("part").over(by_item).alias("high"))
            .where("low < high"))
    left = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("n"), F.desc("item")))
    first = stage(held.select("item", "id", "part", "size", left.alias("left")).where(100 * F.col("left") >= percent * F.col("size")), "first")
    # Members of an item's largest part pair with the others only.
    main = (first.groupBy("item", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("item")
            .agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    member = stage(first.join(main, "item"), "apart")
    outside = member.where("part <> main").select("item", *[F.col(c).alias(f"{c}_a") for c in ("id", "part", "size", "left")])
    return (outside.join(member, "item")
            .where("part <> part_a and (part = main or id < id_a)")
            .where((100 + percent) * F.least("left", "left_a") >= percent * (F.col("size") + F.col("size_a")))
            .select(F.greatest("id", "id_a").alias("a"), F.least("id", "id_a").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    items = sets.select("id", "items")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return stage(pairs.join(items.toDF("a", "items_a"), "a").join(items.toDF("b", "items_b"), "b")
                 .where(100 * shared >= percent * (F.size("items_a") + F.size("items_b") - shared)).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their distinct ``k``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` marks the document that bears it.  A text with fewer than ``k`` words has its whole
    word sequence as one shingle.  Texts that are null or have no words are linked with nothing.
    Rows that share a ``doc_id`` count as one document; rows without one are kept, unlinked, with
    a null component.  Other columns are ignored.

    Equal shingle sets collapse into one class first, so copies are never paired.  Each band has one
    of its classes as its centre, a different one in each band, and every class is compared with the
    centre most like it.  Members of a band that this leaves in different components are then
    looked for by their rarest shingles, which misses no link between them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with scratch_scope(docs.sparkSession):
        sketches = stage(docs.mapInArrow(_sketch(k), "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
        classes = stage(sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("rep")), "classes")
        bands = (sketches.join(classes.withColumnRenamed("rep", "doc_id"), ["digest", "doc_id"], "left_semi")
                 .select(F.col("doc_id").alias("id"), F.explode("bands").alias("key")))
        # One shuffle of the bands finds both the shared ones and their centres.
        band = Window.partitionBy("key")
        crowded = stage(
            bands.select("*", F.min("id").over(band).alias("low"), F.max("id").over(band).alias("high"),
                         F.min(F.struct(F.xxhash64("key", "id"), "id")).over(band)["id"].alias("centre"))
            .where("low < high").drop("low", "high"), "crowded")
        sets = stage(docs.join(crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                     .mapInArrow(_full_sets(k), "id long, sketch array<long>, items array<long>"), "sets")
        links = _confirmed(_closest(crowded, sets, percent), sets, percent)

        member = crowded.join(connected_components(links), "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("part"))
        split = member.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        parts = stage(member.join(split, "key", "left_semi").select("id", "part").distinct(), "parts")
        found = connected_components(links.unionByName(_confirmed(_across(parts, sets, percent), sets, percent)))

        groups = classes.select("digest", "rep").join(found.withColumnRenamed("id", "rep"), "rep", "left").select(
            "digest", F.coalesce("component_id", "rep").alias("component_id"))
        return stage(
            sketches.join(groups, "digest", "left").select(
                "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))), "near-duplicates", keep=True)


def near_duplicates_report(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at the default similarity."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
