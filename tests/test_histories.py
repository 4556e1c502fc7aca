"""Value periods, table comparison, reread offsets and nested fields against plain Python."""

import datetime as dt
import json
import random
from collections import Counter

from keyedlog import jobs
from keyedlog.operators.payload_paths import path_profile
from keyedlog.operators.positions import reread_ranges
from keyedlog.plans.reports import cutover_differences, value_history

from .conftest import rows

T0 = dt.datetime(2026, 3, 1)


def test_value_periods(spark):
    rng = random.Random(4)
    writes = [(rng.choice("kkkq"), rng.choice(["a", "b", ""]), rng.randrange(0, 40) * 900_000, "t", rng.randrange(2), i) for i in range(150)]
    held, expected = {}, []
    for key, at in sorted({(w[0], w[2]) for w in writes}):
        val = max(w[3:] + (w[1],) for w in writes if (w[0], w[2]) == (key, at))[-1]
        if held.get(key, (None,))[0] != val:
            if key in held:
                expected.append((key, *held[key], at))
            held[key] = (val, at)
    expected += [(key, *last, None) for key, last in held.items()]
    table = spark.createDataFrame(writes + writes[:9], "key string, val string, write_ms long, topic string, partition int, offset long")
    assert rows(value_history(table)) == sorted(expected, key=repr)
    assert value_history(table.limit(0)).count() == 0


def test_differences_between_tables(spark):
    schema = "key string, val string, write_ms long, expires_ms long"
    current = spark.createDataFrame([("same", "1", 5, None), ("gone", "", 5, 10), ("other", "x", 1, 99), ("other", "y", 2, 99), ("old", "z", 1, 9), ("hidden", "a", 1, None), ("hidden", "b", 2, 3)], schema)
    rebuilt = spark.createDataFrame([("same", "1", 7, 50), ("other", "x", 3, 10), ("old", "z", 3, 10), ("hidden", "a", 1, 9)], schema)
    assert rows(cutover_differences(current, rebuilt, 10)) == [("gone", "lost", "", None), ("old", "new", None, "z"), ("other", "changed", "y", "x")]


def test_reread_offsets(spark):
    rng = random.Random(2)
    commits = [(g, "t", 0, rng.randrange(0, 60), T0 + dt.timedelta(hours=rng.randrange(0, 90))) for g in "ab" for _ in range(30)]
    offsets = rng.sample(range(60), 35)
    expected = []
    for g in "ab":
        reads, before = Counter(), None
        for _, offset in sorted({(c[4], c[3]) for c in commits if c[0] == g}):
            reads.update(range(before, offset) if before is not None else ())
            before = offset
        start = 0
        for at in range(1, 62):
            if reads[at] != reads[start]:
                if reads[start] > 1:
                    expected.append((g, "t", 0, start, at, reads[start], sum(start <= o < at for o in offsets)))
                start = at
    log = spark.createDataFrame([("t", 0, o) for o in offsets + offsets[:5]], "topic string, partition int, offset long")
    table = spark.createDataFrame(commits + commits[:5], "group_id string, topic string, partition int, offset long, commit_ts timestamp")
    assert rows(reread_ranges(table, log)) == sorted(expected, key=repr)


def _walk(value, path=""):
    inside = value.items() if isinstance(value, dict) else [(None, x) for x in value] if isinstance(value, list) else []
    for name, x in inside:
        step = path + ("/*" if name is None else "/" + name.replace("~", "~0").replace("/", "~1").replace("*", "~2"))
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(x), "number")
        yield step, kind
        yield from _walk(x, step)


def test_paths_of_nested_fields(spark):
    # Made-up bodies: repeated, empty and escaped names, mixed arrays, and some that aren't objects.
    bodies = ['{"id":"1","val":{"tags":["a","b",3,null,[true]],"n":1.5}}', '{"id":"2","val":{"tags":[],"tags":{"x":{}}},"id":[1]}',
              '{"a/b":{"*":1,"~":"{\\"q\\":1}"},"":[[[]]],"A":null}', "{}", "[1]", '"text"', "{broken", ""]
    expected = {}
    for body in bodies[:4]:
        for key, n in Counter(_walk(json.loads(body))).items():
            messages, occurrences = expected.get(key, (0, 0))
            expected[key] = (messages + 1, occurrences + n)
    log = [("t", 0, i, T0, 0, None, body.encode()) for i, body in enumerate([*bodies, bodies[0]])]
    log = [(t, p, min(o, 8) % 8, ts, body) for t, p, o, ts, _, _, body in log]
    table = spark.createDataFrame(log, "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert rows(path_profile(table)) == sorted((("t", *key, *n) for key, n in expected.items()), key=repr)


def test_last_periods_hold_the_latest_values(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    current = jobs.value_history(spark, root).where("valid_to_ms is null")
    latest = {}
    for w in jobs.valid_writes(jobs.read_records(spark, root)).collect():
        latest[w.key] = max(latest.get(w.key, ()), (w.write_ms, w.topic, w.partition, w.offset, w.val))
    assert {r.key: r.val for r in current.collect()} == {key: w[-1] for key, w in latest.items()}
