"""Keyed-table calls and the ordered replay of a call log."""

import datetime as dt
import json

from keyedlog.operators import keyed
from keyedlog.operators.replay import call_outcomes, conditional_writes, replayed_tables

CELLS = "table_name string, row_key string, family string, qualifier string, val string, write_ts timestamp, ttl_ms bigint"
CALLS = ("call_id bigint, call_ts timestamp, op string, table_name string, row_key string, val string, "
         "timeout bigint, time_unit string")

T0 = dt.datetime(2026, 3, 1)


def at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def cells_df(spark):
    rows = [("t", "a", "i", "i", "v", at(-100), None), ("t", "a", "i", "name", "n", at(-100), None),
            ("t", "a", "i", "name", "n", at(-100), None),  # a repeated row
            ("t", "b", "x", "q", "w", at(-100), None), ("t", "c", "i", "i", "old", at(-100), 110),
            ("t", "d", "i", "i", "new", at(-50), 10), ("t", "d", "i", "i", "older", at(-90), None)]
    return spark.createDataFrame(rows, CELLS)


def calls_df(spark, rows):
    return spark.createDataFrame(
        [(i, at(ms), op, "t", key, val, timeout, unit) for i, (ms, op, key, val, timeout, unit) in enumerate(rows, 1)],
        CALLS)


def test_get_and_exists_see_only_live_newest_versions(spark):
    calls = calls_df(spark, [(20, "get", "a", None, None, None), (20, "get", "b", None, None, None),
                             (20, "get", "c", None, None, None), (5, "get", "c", None, None, None),
                             (20, "get", "d", None, None, None), (20, "get", "", None, None, None),
                             (20, "exists", "a", None, None, None), (20, "exists", "b", None, None, None),
                             (20, "exists", "c", None, None, None), (20, "exists", "z", None, None, None),
                             (20, "exists", None, None, None, None)])
    got = sorted((r.call_id, r.qualifier, r.val) for r in keyed.kv_get(cells_df(spark), calls).collect())
    assert got == [(1, "i", "v"), (1, "name", "n"), (2, None, None), (3, None, None), (4, "i", "old"),
                   (5, None, None), (6, None, None)]
    ex = {r.call_id: r.present for r in keyed.kv_exists(cells_df(spark), calls).collect()}
    assert ex == {7: True, 8: True, 9: False, 10: False, 11: False}


def test_delete_removes_whole_rows_only(spark):
    deletes = calls_df(spark, [(1, "delete", "a", None, None, None), (1, "delete", "zz", None, None, None),
                               (1, "delete", None, None, None, None)])
    left = {(r.row_key, r.family, r.qualifier) for r in keyed.kv_delete(cells_df(spark), deletes).collect()}
    assert left == {("b", "x", "q"), ("c", "i", "i"), ("d", "i", "i")}


def model_replay(cells, calls, as_of):
    """Sequential model: apply every call in (time, id) order to a dict of cells."""
    state = {}
    for (tb, key, fam, qual, val, wms, ttl) in cells:
        cur = state.setdefault((tb, key), {}).get((fam, qual))
        if cur is None or wms >= cur[1]:
            state[(tb, key)][(fam, qual)] = (val, wms, None if ttl is None else wms + ttl)

    def live(expiry, t):
        return expiry is None or t <= expiry

    out = {}
    for cid, ms, op, tb, key, val, ttl in sorted(calls, key=lambda c: (c[1], c[0])):
        if not key or (op in ("set", "set_if_absent") and val is None):
            out[cid] = "error"
            continue
        row = state.setdefault((tb, key), {})
        own = row.get(("i", "i"))
        if op == "get":
            got = {q: v for (f, q), (v, _, e) in row.items() if f == "i" and live(e, ms)}
            out[cid] = json.dumps(dict(sorted(got.items())), separators=(",", ":"), ensure_ascii=False) if got else None
        elif op == "exists":
            out[cid] = "true" if any(live(e, ms) for (_, _, e) in row.values()) else "false"
        elif op == "delete":
            state[(tb, key)] = {}
            out[cid] = "ok"
        elif op == "set_if_absent" and own is not None and live(own[2], ms):
            out[cid] = "false"
        else:
            row[("i", "i")] = (val, ms, None if ttl is None else ms + ttl)
            out[cid] = "true" if op == "set_if_absent" else "ok"
    final = {k: r[("i", "i")] for k, r in state.items() if ("i", "i") in r and live(r[("i", "i")][2], as_of)}
    return out, final


def test_replay_matches_sequential_model(spark):
    import random
    rng = random.Random(11)
    ops = ["get", "exists", "set", "set_if_absent", "delete"]
    units = [("DAYS", 86_400_000), ("MILLISECONDS", 1), ("SECONDS", 1000), (None, None)]
    rows = []
    for i in range(600):
        key = rng.choice(["a", "b", "c", "d", "hot", "hot", "hot", "", None])
        op = rng.choice(ops)
        unit, mult = rng.choice(units)
        timeout = rng.choice([0, -1, 5, 30]) if unit else None
        val = None if rng.random() < 0.05 else rng.choice(["", "x", "y"])
        rows.append((rng.randrange(0, 400), op, key, val, timeout, unit))
    calls = calls_df(spark, rows)
    cells = cells_df(spark)
    base = int((T0 - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    outcomes = {r.call_id: r.result for r in call_outcomes(cells, calls).collect()}
    final = {(r.table_name, r.row_key): (r.val, r.write_ms, r.expires_ms) for r in replayed_tables(cells, calls, base + 300).collect()}
    model_cells = [(r.table_name, r.row_key, r.family, r.qualifier, r.val,
                    int((r.write_ts - T0).total_seconds() * 1000), r.ttl_ms) for r in cells.collect()]
    model_calls = []
    for cid, (ms, op, key, val, timeout, unit) in enumerate(rows, 1):
        mult = dict(units).get(unit)
        ttl = timeout * mult if (timeout is not None and timeout > 0 and mult) else None
        model_calls.append((cid, int((at(ms) - dt.datetime(1970, 1, 1)).total_seconds() * 1000), op, "t", key, val, ttl))
    model_cells = [(a, b, c, d, e, base + f, g) for a, b, c, d, e, f, g in model_cells]
    exp_out, exp_final = model_replay(model_cells, model_calls, base + 300)
    assert outcomes == exp_out
    assert final == exp_final
    alone, _ = model_replay([], [c for c in model_calls if c[2] == "set_if_absent"], base + 300)
    assert {r.call_id for r in conditional_writes(calls).collect()} == {c for c, result in alone.items() if result == "true"}


def test_calls_within_one_millisecond_keep_their_order(spark):
    # The later call has the smaller id.
    calls = spark.createDataFrame(
        [(2, T0 + dt.timedelta(microseconds=100), "set", "t", "k", "first", None, None),
         (1, T0 + dt.timedelta(microseconds=900), "set", "t", "k", "last", None, None),
         (4, T0 + dt.timedelta(microseconds=100), "set_if_absent", "t", "n", "first", None, None),
         (3, T0 + dt.timedelta(microseconds=900), "set_if_absent", "t", "n", "last", None, None)], CALLS)
    none, base = cells_df(spark).limit(0), int((T0 - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    assert [r.val for r in keyed.kv_set(none, calls, base).collect()] == ["last"]
    assert {r.row_key: r.val for r in replayed_tables(none, calls, base).collect()} == {"k": "last", "n": "first"}
    assert [r.call_id for r in conditional_writes(calls).collect()] == [4]


def test_set_if_absent_batch_flags(spark):
    calls = calls_df(spark, [(1, "set_if_absent", "a", "x", None, None), (1, "set_if_absent", "n", None, None, None),
                             (2, "set_if_absent", "n", "y", None, None), (3, "set_if_absent", "n", "z", None, None),
                             (1, "set_if_absent", "c", "", None, None)])
    base = int((T0 - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    got = {r.call_id: r.applied for r in keyed.kv_set_if_absent(cells_df(spark), calls, base).collect()}
    # "a" and "c" hold live values at the batch instant; the first usable call of "n" wins.
    assert got == {1: False, 2: False, 3: True, 4: False, 5: False}
