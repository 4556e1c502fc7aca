"""A table written by messages and callers together, against a sequential model."""

import datetime as dt
import os
import random

import pytest

from keyedlog.operators import shared
from keyedlog.operators.shared import apply_events, call_events, gets_as_of, message_events, stored_cells
from keyedlog.schemas import DAY_MS, DEFAULT_TTL_MS, RECORD
from keyedlog.streaming.shared_table import SharedTable

CELLS = "table_name string, row_key string, family string, qualifier string, val string, write_ts timestamp, ttl_ms bigint"
CALLS = ("call_id bigint, call_ts timestamp, op string, table_name string, row_key string, val string, "
         "timeout bigint, time_unit string")
T0 = dt.datetime(2026, 3, 1)
BASE = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def made_up_history():
    """Made-up messages (some late, some redelivered), calls and stored cells over 40 days."""
    rng = random.Random(4)
    keys = ["hot", "hot", "hot", "a", "b", "c", "d", "e"]
    records, calls = [], []
    for i in range(260):
        t = T0 + dt.timedelta(hours=int(960 * i / 260))
        late = dt.timedelta(hours=rng.randrange(1, 60)) if rng.random() < 0.15 and i > 20 else dt.timedelta()
        body = b'{"id":"%s","val":"m%d"}' % (rng.choice(keys).encode(), i) if rng.random() > 0.05 else b"{"
        records.append((None, body, "t", i % 2, i // 2, t - late, 0))
        if rng.random() < 0.1:
            records.append(records[rng.randrange(max(0, i - 30), i + 1)])
        op = rng.choice(["get", "get", "exists", "set", "set_if_absent", "delete"])
        key = rng.choice([*keys, "", None]) if rng.random() < 0.3 else rng.choice(keys)
        timeout, unit = rng.choice([(2, "DAYS"), (5, "HOURS"), (0, "DAYS"), (None, None), (30, "DAYS")])
        calls.append((i, t, op, rng.choice(["main", "main", "main", "other"]), key, rng.choice(["", f"c{i}", None]), timeout, unit))
    cells = [("main", "a", "i", "i", "s", T0 - dt.timedelta(days=3), 8 * DAY_MS), ("main", "a", "i", "name", "n", T0 - dt.timedelta(days=3), None),
             ("main", "b", "x", "q", "w", T0 - dt.timedelta(days=3), 9 * DAY_MS), ("other", "c", "i", "i", "s", T0 - dt.timedelta(days=3), None),
             ("main", "d", "i", "i", "s", T0 - dt.timedelta(days=3), None), ("main", "d", "i", "i", "s", T0 - dt.timedelta(days=3), None)]
    return records, calls, cells


def ms(t):
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def model(records, calls, cells):
    """Applies everything one by one; final own cells, and cells found by each read."""
    state, found = {}, {}
    for table, key, family, qualifier, val, t, ttl in cells:
        if table == "main":
            state.setdefault(key, {})[family, qualifier] = (val, ms(t), None if ttl is None else ms(t) + ttl, "stored")
    events = []
    for _, body, topic, part, off, t, _ in set(records):
        if body != b"{":
            key, val = body.decode().split('"')[3], body.decode().split('"')[7]
            events.append(((ms(t), 1, topic, part, off), "set_if_absent", key, val, DEFAULT_TTL_MS, "message"))
    for i, t, op, table, key, val, timeout, unit in calls:
        if table == "main" and key and (val is not None or not op.startswith("set")):
            ttl = timeout * {"DAYS": DAY_MS, "HOURS": 3_600_000}[unit] if timeout else None
            events.append(((ms(t), 2, "", 0, i), op, key, val, ttl, "call"))
    for place, op, key, val, ttl, writer in sorted(events, key=lambda e: e[0]):
        at, row = place[0], state.setdefault(key, {})
        live = {c: v for c, v in row.items() if v[2] is None or at <= v[2]}
        if op in ("get", "exists"):
            found[place[4]] = {(f, q, v[0], v[1]) for (f, q), v in live.items()}
        elif op == "delete":
            row.clear()
        elif op == "set" or ("i", "i") not in live:
            row["i", "i"] = (val, at, None if ttl is None else at + ttl, writer)
    return {k: r["i", "i"] for k, r in state.items() if ("i", "i") in r}, found


def write_parts(df, folder, spark, rows, cuts):
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], df).coalesce(1).write.parquet(f"{folder}/{i:04d}")
        for name in os.listdir(f"{folder}/{i:04d}"):
            os.utime(f"{folder}/{i:04d}/{name}", (1_700_000_000 + 60 * i,) * 2)


@pytest.mark.parametrize("cuts, merge_every", [([130], 16), ([20, 90, 200], 2)])
def test_any_cut_gives_the_sequential_table(spark, tmp_path, cuts, merge_every):
    records, calls, cells = made_up_history()
    final, found = model(records, calls, cells)
    write_parts(RECORD, f"{tmp_path}/records", spark, records, cuts)
    write_parts(CALLS, f"{tmp_path}/calls", spark, calls, [c + 7 for c in cuts])
    table = SharedTable(spark, f"{tmp_path}/table", merge_every=merge_every)
    table.load(stored_cells(spark.createDataFrame(cells, CELLS), "main"))
    read = spark.readStream.option("maxFilesPerTrigger", "1")
    events = message_events(read.schema(RECORD).parquet(f"{tmp_path}/records/*/*.parquet")).unionByName(
        call_events(read.schema(CALLS).parquet(f"{tmp_path}/calls/*/*.parquet"), "main"))
    table.start(events, f"{tmp_path}/checkpoint").awaitTermination()
    table = SharedTable(spark, f"{tmp_path}/table")  # as a restart finds it
    table.flush()
    for day in (41, 60):
        at = BASE + day * DAY_MS
        assert {r.key: tuple(r)[1:] for r in table.live_values(at).collect()} == {k: v for k, v in final.items() if v[2] is None or at <= v[2]}
    got = {}
    for r in table.answers().collect():
        got.setdefault(r.call_id, set()).update({(r.family, r.qualifier, r.val, r.write_ms)} if r.family else ())
    assert got == found


def test_gets_see_the_table_at_their_own_time(spark):
    records, calls, cells = made_up_history()
    _, found = model(records, calls, cells)
    got = gets_as_of(spark.createDataFrame(records, RECORD), spark.createDataFrame(cells, CELLS), spark.createDataFrame(calls, CALLS), "main").collect()
    expected = set()
    for i, _, op, table, key, *_ in calls:
        if op == "get" and table == "main":
            expected |= {(i, key, q, v, w) for f, q, v, w in found.get(i, ()) if f == "i"} or {(i, key, None, None, None)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_gets_follow_only_the_keys_asked_for(spark, monkeypatch):
    followed = []

    def noted(cells, events):
        followed.extend(r.key for r in events.select("key").distinct().collect())
        return apply_events(cells, events)

    monkeypatch.setattr(shared, "apply_events", noted)
    records = [(None, b'{"id":"%s","val":"m"}' % k, "t", 0, i, T0, 0) for i, k in enumerate([b"a", b"b", b"c"])]
    calls = [(1, T0 + dt.timedelta(hours=1), "get", "main", "b", None, None, None), (2, T0, "set", "main", "c", "x", None, None)]
    got = gets_as_of(spark.createDataFrame(records, RECORD), spark.createDataFrame([], CELLS), spark.createDataFrame(calls, CALLS), "main").collect()
    assert followed == ["b"]
    assert [(r.call_id, r.val) for r in got] == [(1, "m")]


def test_batch_is_taken_in_without_being_held(spark, tmp_path, monkeypatch):
    """No task keeps its share of a batch in memory, however large the batch is."""
    records, calls, _ = made_up_history()
    events = message_events(spark.createDataFrame(records, RECORD)).unionByName(call_events(spark.createDataFrame(calls, CALLS), "main"))
    held = []
    monkeypatch.setattr(type(events), "persist", lambda df, *level: held.append(df) or df)
    table = SharedTable(spark, str(tmp_path / "table"))
    table.process_batch(events, 0)
    assert not held
    newest = {str(r.source): r.newest for r in events.groupBy("id.source").agg({"at_ms": "max"}).toDF("source", "newest").collect()}
    assert table.commits[-1].seen_ms == newest
