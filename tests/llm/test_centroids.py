import hashlib
import math

import numpy as np
import pytest

from keyedlog.llm.centroids import Nearest, centroid_report

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k=8, rounds=10):
    """The same clustering with every distance computed in plain Python."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, near) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, c, d) for (i, _), (d, c) in zip(kept, assign())), centroids


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_threshold_search_equals_measuring_all(spread):
    rng = np.random.default_rng(spread)
    for k, dims in ((1, 64), (8, 64), (40, 3), (5, 1)):
        # Few distinct values, so that ties are common.
        centroids, vectors = rng.integers(-spread, spread, (k, dims)), rng.integers(-spread, spread, (500, dims))
        near, distance = Nearest(centroids)(vectors)
        every = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        assert (near == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_report_equals_plain_clustering(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=64) / 8 + (i % 5)).tolist()) for i in range(120)]
    # Odd rows: copies, a wrong length, null and non-finite components, no vector at all.
    rows += [(200, rows[0][1]), (201, rows[0][1]), (202, [0.5] * 63), (203, [None] + [0.5] * 63),
             (204, [float("nan")] * 64), (205, [float("inf")] + [0.0] * 63), (206, None), (207, [])]
    spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroid_report(spark, str(tmp_path)).collect()
    expected, centroids = plain_clusters(rows)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_fewer_vectors_than_centroids_and_none(spark, tmp_path):
    # Made-up extreme components: they are held within the stated bound.
    spark.createDataFrame([(1, [1e30] * 64, "x"), (2, [-1e30] * 64, "x")], SCHEMA).write.parquet(f"{tmp_path}/two/embeddings.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert sorted((r.vec_id, r.distance) for r in centroid_report(spark, f"{tmp_path}/two").collect()) == [(1, 0), (2, 0)]
    assert centroid_report(spark, f"{tmp_path}/none").collect() == []
