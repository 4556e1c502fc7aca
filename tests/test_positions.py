"""Log positions: gaps, late messages, group positions and heavy hitters on small built logs."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from keyedlog.operators import positions
from keyedlog.operators.sketches import heavy_hitters

REC = "topic string, partition int, offset bigint, timestamp timestamp, value binary"


def log_rows():
    rng = random.Random(5)
    rows = []
    for p in range(2):
        offsets = sorted(rng.sample(range(0, 400), 250))
        t = dt.datetime(2026, 3, 1)
        for o in offsets:
            t += dt.timedelta(seconds=rng.randrange(0, 100))
            late = rng.random() < 0.1
            rows.append(("t", p, o, t - dt.timedelta(seconds=500) if late else t, b"{}"))
    return rows + rows[:7]  # redelivered copies


def test_offset_gaps_brute_force(spark):
    rows = log_rows()
    got = sorted(tuple(r) for r in positions.offset_gaps(spark.createDataFrame(rows, REC)).collect())
    exp = []
    for p in (0, 1):
        offs = sorted({r[2] for r in rows if r[1] == p})
        exp += [("t", p, a + 1, b, b - a - 1) for a, b in zip(offs, offs[1:]) if b > a + 1]
    assert got == sorted(exp)


def test_late_records_two_level_scan(spark):
    rows = log_rows()
    df = spark.createDataFrame(rows, REC)
    exp = []
    for p in (0, 1):
        msgs = sorted({(r[2], r[3]) for r in rows if r[1] == p})
        best = None
        for o, t in msgs:
            if best is not None and t < best:
                exp.append(("t", p, o, int((best - t).total_seconds() * 1000)))
            best = t if best is None else max(best, t)
    for chunk in (16, 1 << 20):
        got = sorted((r.topic, r.partition, r.offset, r.lateness_ms)
                     for r in positions.late_records(df, chunk=chunk).collect())
        assert got == sorted(exp)


def test_group_positions_take_last_landed_commit(spark):
    rows = [("g", "t", 0, 10, dt.datetime(2026, 3, 1, 1)), ("g", "t", 0, 30, dt.datetime(2026, 3, 1, 2)),
            ("g", "t", 0, 20, dt.datetime(2026, 3, 1, 3)), ("g", "t", 0, 20, dt.datetime(2026, 3, 1, 3)),
            ("g", "t", 1, 5, dt.datetime(2026, 3, 1, 3)), ("g", "t", 1, 7, dt.datetime(2026, 3, 1, 3))]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, offset bigint, commit_ts timestamp")
    got = sorted((r.partition, r.offset, r.max_offset) for r in positions.group_positions(df).collect())
    assert got == [(0, 20, 30), (1, 7, 7)]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(1)
    items = ["hot"] * 3000 + ["warm"] * 300 + [f"k{rng.randrange(20000)}" for _ in range(20000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "key string").repartition(6)
    got = {r.key: r.est_writes for r in heavy_hitters(df, "key", counters=200, report_share=0.005).collect()}
    n = len(items)
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 3000) <= n / 201 and abs(got["warm"] - 300) <= n / 201
    assert all(items.count(k) >= 0.0025 * n for k in got)


def test_kafka_reader_options_follow_the_start_mode():
    from keyedlog.sources.log import kafka_reader_options, split_topics

    assert split_topics("a, b,a,,B,") == ["a", " b", "B"]
    assert kafka_reader_options("h:1", "a,a,", 0)["startingOffsets"] == "earliest"
    assert kafka_reader_options("h:1", "a", 2)["startingOffsets"] == "latest"
    assert kafka_reader_options("h:1", "a", 1, {"a": {0: 23}})["startingOffsets"] == '{"a": {"0": 23}}'
    assert "startingOffsets" not in kafka_reader_options("h:1", "a", 1, {})
    assert "startingOffsets" not in kafka_reader_options("h:1", "a", 7, group_id="g")
    assert kafka_reader_options("h:1", "x,y", 0)["subscribe"] == "x,y"
    spaced = kafka_reader_options("h:1", "a, b", 0)
    assert "subscribe" not in spaced and spaced["subscribePattern"] == r"\Qa\E|\Q b\E"


def test_max_before_with_ties_and_small_chunks(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["g", "h"]), rng.randrange(0, 40), rng.randrange(0, 100)) for _ in range(300)]
    df = spark.createDataFrame(rows, "grp string, ord bigint, v bigint")
    for chunk in (1, 3, 1000):
        got = sorted((r.grp, r.ord, r.v, r.m) for r in positions.max_before(df, ["grp"], "ord", "v", chunk, "m").collect())
        exp = sorted((g, o, v, max((w for gg, oo, w in rows if gg == g and oo < o), default=None))
                     for g, o, v in rows)
        assert got == exp


def test_late_beyond_allowance_end_to_end(spark, tmp_path):
    from keyedlog import jobs
    from keyedlog.schemas import RECORD

    day = dt.timedelta(days=1)
    t0 = dt.datetime(2026, 3, 10)
    # A made-up log: offset 2 is 4 days behind offset 1, offset 3 exactly 3 days behind.
    rows = [(None, b"{}", "t", 0, 0, t0, 0), (None, b"{}", "t", 0, 1, t0 + 5 * day, 0),
            (None, b"{}", "t", 0, 2, t0 + day, 0), (None, b"{}", "t", 0, 3, t0 + 2 * day, 0),
            (None, b"{}", "t", 0, 2, t0 + day, 0)]
    spark.createDataFrame(rows, RECORD).write.parquet(str(tmp_path / "records.parquet"))
    got = [(r.offset, r.lateness_ms) for r in jobs.late_beyond_allowance(spark, str(tmp_path)).collect()]
    assert got == [(2, 4 * 86_400_000)]


def test_kafka_reader_fails_on_lost_messages():
    from keyedlog.sources.log import kafka_reader_options

    assert "failOnDataLoss" not in kafka_reader_options("b:9092", "orders", 0)


def test_live_source_starts_where_the_job_does(spark, data_dir, tmp_path):
    import pytest

    from keyedlog import jobs
    from keyedlog.sources.log import kafka_reader_options, read_kafka_stream, starting_offsets

    starts = jobs.job_start_offsets(spark, f"{data_dir}/sf0.001")
    some = starts.first()
    offsets = starting_offsets(starts, some.job_id)
    assert offsets[some.topic][some.partition] == some.start_offset
    assert sum(map(len, offsets.values())) == starts.where(starts.job_id == some.job_id).count()
    named = json.loads(kafka_reader_options("h:1", "a", 2, offsets)["startingOffsets"])
    assert named[some.topic][str(some.partition)] == some.start_offset

    (tmp_path / "offsets").mkdir()
    for start_type in (0, 2):
        with pytest.raises(ValueError, match="earlier run"):
            read_kafka_stream(spark, "h:1", "a", start_type, checkpoint=str(tmp_path))


def test_a_busy_partition_is_scanned_by_several_tasks(spark):
    messages = spark.range(1_000_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                             F.timestamp_seconds("id").alias("timestamp"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shares = [r.n for r in positions.arrival_days(messages).groupBy(F.spark_partition_id()).agg(
            F.count("batch_day").alias("n"), F.max("batch_day")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(shares) == 1_000_000 and max(shares) < 500_000
