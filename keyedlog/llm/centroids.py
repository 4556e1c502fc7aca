"""Clusters of vectors around centroids, with exact integer arithmetic.

Each round assigns every vector to its nearest centroid by the threshold algorithm.  The centroids'
values are sorted once per dimension.  From a vector's own value the search walks outwards in every
such list at once, measures each centroid it meets exactly, and adds up the squares of the distances
at which the walks stand.  No centroid still unmet can be nearer than that sum, so a vector is done
when it exceeds the best distance found.  It has to exceed it strictly: at equality an unmet centroid
could still tie and have the smaller number.

Only sums and counts per centroid reach Spark's driver, one number per centroid and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Scaled components are held within this bound, so that squared distances over 64 dimensions fit in a long.
BOUND = 1 << 27
LONGEST = 2**63 - 1
_ROWS = 4096


class Nearest:
    """Finds the nearest of some centroids (rows of integers) for many vectors at once."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        k, dims = centroids.shape
        order = np.argsort(centroids, axis=0, kind="stable")
        edge = np.full((1, dims), 4 * BOUND)
        # One list per dimension with an unreachable value at either end.
        self.values = np.concatenate([-edge, np.take_along_axis(centroids, order, 0), edge]).T.copy()
        self.numbers = np.pad(order, ((1, 1), (0, 0)), constant_values=k).T.copy()

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smallest at a tie) and the squared distance."""
        k, dims = self.centroids.shape
        n = len(vectors)
        best, near = np.full(n, LONGEST), np.zeros(n, np.int64)
        met = np.zeros((n, k + 1), bool)
        met[:, k] = True
        dim = np.arange(dims)
        right = np.stack([np.searchsorted(self.values[d], vectors[:, d], "left") for d in dim], axis=1)
        left, active = right - 1, np.arange(n)
        while len(active):
            x, lo, hi = vectors[active], left[active], right[active]
            below, above = x - self.values[dim, lo], self.values[dim, hi] - x
            down = below <= above
            found = np.zeros((len(active), k + 1), bool)
            np.put_along_axis(found, self.numbers[dim, np.where(down, lo, hi)], True, axis=1)
            found &= ~met[active]
            for c in np.flatnonzero(found.any(axis=0)).tolist():
                rows = np.flatnonzero(found[:, c])
                distance = np.square(x[rows] - self.centroids[c]).sum(axis=1)
                rows = active[rows]
                nearer = (distance < best[rows]) | ((distance == best[rows]) & (c < near[rows]))
                best[rows[nearer]], near[rows[nearer]] = distance[nearer], c
            met[active] |= found
            # At the end of a list the walk in that direction stops; all centroids are met by then.
            lo, hi = np.maximum(lo - down, 0), np.minimum(hi + ~down, k + 1)
            left[active], right[active] = lo, hi
            frontier = np.minimum(np.minimum(x - self.values[dim, lo], self.values[dim, hi] - x), 2 * BOUND)
            active = active[~met[active].all(axis=1) & (np.square(frontier).sum(axis=1) <= best[active])]
        return near, best


@dataclass
class Clusters:
    """Final centroids, and the number of vectors and the sum of squared distances of each."""

    centroids: np.ndarray
    sizes: list[int]
    inertia: list[int]


def _usable(batch: pa.RecordBatch, dims: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and scaled integer components of the vectors that have ``dims`` finite components."""
    ids, column = batch.column(0), batch.column(1)
    lengths = pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False)
    right = np.flatnonzero(lengths == dims)
    # Nulls among the components turn into NaN.
    values = column.take(pa.array(right)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.clip(np.floor(scale * values[finite]), -BOUND, BOUND).astype(np.int64)
    return ids.take(pa.array(right[finite])), scaled


def _first_centroids(vectors: DataFrame, k: int, seed: int, dims: int, scale: int) -> np.ndarray:
    """The ``k`` usable vectors with the smallest hashes of their ids, in the order of the hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[str, list[int]]] = []
        for batch in batches:
            ids, values = _usable(batch, dims, scale)
            names = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest() for i in ids.to_pylist()]
            best = sorted([*best, *((names[r], values[r].tolist()) for r in np.argsort(names, kind="stable")[:k])])[:k]
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in best], pa.string()),
                                          pa.array([v for _, v in best], pa.list_(pa.int64()))], ["hash", "components"])
    rows = vectors.mapInArrow(run, "hash string, components array<long>").orderBy("hash", "components").limit(k).collect()
    return np.array([r.components for r in rows], np.int64).reshape(-1, dims)


def _sums(vectors: DataFrame, centroids: np.ndarray, dims: int, scale: int) -> tuple[list[int], list[int], list[list[int]]]:
    """Number of vectors, sum of distances and componentwise sums of each centroid's vectors."""
    k = len(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(centroids)
        # Per centroid: count, distance, then the components.  Python's integers can't overflow.
        total = np.zeros((k, dims + 2), object)
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                _, values = _usable(batch.slice(begin, _ROWS), dims, scale)
                near, distance = nearest(values)
                for c in np.unique(near).tolist():
                    own = near == c
                    total[c, 0] += int(own.sum())
                    total[c, 1] += sum(distance[own].tolist())
                    total[c, 2:] += values[own].sum(axis=0).astype(object)
        yield pa.RecordBatch.from_pydict({"cell": list(range(k * (dims + 2))), "n": [str(n) for n in total.ravel()]})

    rows = (vectors.mapInArrow(run, "cell long, n string").groupBy("cell")
            .agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect())
    cells = np.zeros(k * (dims + 2), object)
    for r in rows:
        cells[r.cell] = int(r.n)
    cells = cells.reshape(k, dims + 2)
    return cells[:, 0].tolist(), cells[:, 1].tolist(), cells[:, 2:].tolist()


def fit(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, dims: int = 64, scale: int = 1024) -> Clusters:
    """Centroids after ``rounds`` rounds over all ``vectors``, an id column and an array column.

    Components count as the integers ``floor(scale * x)``.  Vectors that are null, of another length
    than ``dims`` or with a null or non-finite component are left out.  The first centroids are the
    ``k`` vectors whose ids have the smallest SHA-256 (all vectors if there are fewer).  A round
    replaces each centroid by the floor of its vectors' mean, and keeps one without vectors.
    """
    centroids = _first_centroids(vectors, k, seed, dims, scale)
    if not len(centroids):
        return Clusters(centroids, [], [])
    for _ in range(rounds):
        sizes, _, sums = _sums(vectors, centroids, dims, scale)
        centroids = np.array([[s // n for s in own] if n else old.tolist()
                              for n, own, old in zip(sizes, sums, centroids, strict=True)], np.int64)
    sizes, inertia, _ = _sums(vectors, centroids, dims, scale)
    return Clusters(centroids, sizes, inertia)


def cluster_vectors(vectors: DataFrame, clusters: Clusters, dims: int = 64, scale: int = 1024) -> DataFrame:
    """``id, cluster, distance`` of every usable vector: its nearest centroid, the smallest number at a
    tie, and the squared distance to it.  Repeated rows and ids give a row each."""
    schema = "id long, cluster int, distance long"
    if not len(clusters.centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = clusters.centroids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(centroids)
        for batch in batches:
            for begin in range(0, len(batch), _ROWS):
                ids, values = _usable(batch.slice(begin, _ROWS), dims, scale)
                near, distance = nearest(values)
                yield pa.RecordBatch.from_arrays([ids, pa.array(near, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])
    return vectors.mapInArrow(run, schema)


def centroid_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector of ``embeddings`` with its cluster, distance, the sums of squared distances
    of its cluster and of all vectors (at most the largest long), and a digest of its centroid."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").cast("long"), "embedding")
    found = fit(vectors)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    facts = spark.createDataFrame(
        [(c, min(s, LONGEST), min(sum(found.inertia), LONGEST), d) for c, (s, d) in enumerate(zip(found.inertia, digests, strict=True))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (cluster_vectors(vectors, found).join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
