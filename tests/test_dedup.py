"""First-write-wins with a TTL against a sequential model."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyedlog.operators.dedup import NEVER, first_write_wins, last_write_wins

SCHEMA = "key string, val string, write_ms bigint, topic string, partition int, offset bigint"


def model(writes, ttl, seed=None):
    """Apply writes one by one in (write_ms, topic, partition, offset) order."""
    blocked = dict(seed or {})
    out = set()
    for w in sorted(set(writes), key=lambda w: (w[2], w[3], w[4], w[5])):
        key = w[0]
        if key not in blocked or w[2] > blocked[key]:
            out.add(w)
            blocked[key] = NEVER if ttl is None else w[2] + ttl
    return out


def accepted(df):
    return {(r.key, r.val, r.write_ms, r.topic, r.partition, r.offset) for r in df.collect()}


def test_boundary_is_inclusive_and_rejections_extend_nothing(spark):
    writes = [("a", "v1", 0, "t", 0, 0), ("a", "v2", 50, "t", 0, 1), ("a", "v3", 100, "t", 0, 2),
              ("a", "v4", 101, "t", 0, 3), ("a", "v5", 150, "t", 0, 4), ("a", "v6", 202, "t", 0, 5)]
    got = accepted(first_write_wins(spark.createDataFrame(writes, SCHEMA), 100))
    assert got == {writes[0], writes[3], writes[5]}


def test_ties_copies_and_a_hot_key(spark):
    rng = random.Random(7)
    writes = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{rng.randrange(40)}"
        t = rng.randrange(0, 40) * 1000
        writes.append((key, f"v{i}", t, rng.choice(["a", "b"]), rng.randrange(3), i))
    writes += writes[:50]  # redelivered copies
    df = spark.createDataFrame(writes, SCHEMA)
    assert accepted(first_write_wins(df, 7000)) == model(writes, 7000)
    assert accepted(first_write_wins(df, None)) == model(writes, None)


def test_seed_blocks_until_its_expiry(spark):
    writes = [("a", "x", 10, "t", 0, 0), ("a", "y", 31, "t", 0, 1), ("b", "z", 5, "t", 0, 2),
              ("c", "w", 1, "t", 0, 3)]
    seed = spark.createDataFrame([("a", 30), ("b", NEVER)], "key string, blocked_until bigint")
    got = accepted(first_write_wins(spark.createDataFrame(writes, SCHEMA), 20, seed=seed))
    assert got == model(writes, 20, {"a": 30, "b": NEVER})


def test_several_ttls_in_one_fold(spark):
    rng = random.Random(3)
    writes = [(f"k{rng.randrange(5)}", f"v{i}", rng.randrange(0, 100), "t", 0, i) for i in range(300)]
    df = spark.createDataFrame(writes, SCHEMA)
    from pyspark.sql import functions as F
    fanned = df.withColumn("ttl", F.explode(F.array(F.lit(5), F.lit(12), F.lit(40)))).withColumn(
        "ttl_ms", F.col("ttl").cast("bigint"))
    out = first_write_wins(fanned, ttl_col="ttl_ms", bucket_ms=5, group_cols=["ttl"]).collect()
    for ttl in (5, 12, 40):
        got = {(r.key, r.val, r.write_ms, r.topic, r.partition, r.offset) for r in out if r.ttl == ttl}
        assert got == model(writes, ttl)


def test_last_write_wins_ignores_arrival_order(spark):
    writes = [("a", "1", 5, "t", 0, 0), ("a", "2", 5, "t", 0, 1), ("a", "3", 4, "t", 1, 9), ("b", "4", 1, "t", 0, 2)]
    got = {(r.key, r.val) for r in last_write_wins(spark.createDataFrame(writes[::-1], SCHEMA)).collect()}
    assert got == {("a", "2"), ("b", "4")}


write = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.sampled_from(["t", "u"]),
                  st.integers(0, 2), st.integers(0, 30))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(write, min_size=1, max_size=40), st.sampled_from([1, 7, 25]))
def test_matches_sequential_model(spark, raw, ttl):
    writes = [(k, f"v{t}{o}", t, tp, p, o) for k, t, tp, p, o in raw]
    # The same position always carries the same write.
    seen = {}
    writes = [seen.setdefault((w[3], w[4], w[5]), w) for w in writes]
    got = accepted(first_write_wins(spark.createDataFrame(writes, SCHEMA), ttl))
    assert got == model(writes, ttl)


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert first_write_wins(df, 10).count() == 0
    with pytest.raises(ValueError):
        first_write_wins(df, 0)


def test_known_time_range_with_nothing_due(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert first_write_wins(df, 10, time_range=(5, 95)).count() == 0
    writes = [("a", "x", 7, "t", 0, 0), ("a", "y", 30, "t", 0, 1)]
    got = accepted(first_write_wins(spark.createDataFrame(writes, SCHEMA), 10, time_range=(7, 30)))
    assert got == model(writes, 10)
