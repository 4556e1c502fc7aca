"""Whole-table jobs checked against sequential models and against each other."""

import os
from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from keyedlog import jobs
from keyedlog.operators.messages import valid_writes, validate_messages
from keyedlog.plans.launch import configured_runs
from keyedlog.schemas import RECORD
from keyedlog.session import checkpoint_root
from keyedlog.sources.tables import read_records


def fold(writes, ttl):
    by = defaultdict(list)
    for w in writes:
        by[w[0]].append(w)
    out = set()
    for ws in by.values():
        last = None
        for w in sorted(ws, key=lambda w: (w[2], w[3], w[4], w[5])):
            if last is None or w[2] > last + ttl:
                out.add(w)
                last = w[2]
    return out


def test_backfill_matches_sequential_fold(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    vw = [tuple(r) for r in valid_writes(read_records(spark, root)).select(
        "key", "val", "write_ms", "topic", "partition", "offset").collect()]
    got = {(r.key, r.val, r.write_ms, r.topic, r.partition, r.offset)
           for r in jobs.dedup_batch_backfill(spark, root).collect()}
    assert got == fold(vw, 864_000_000)
    what_if = {r.ttl_days: r for r in jobs.ttl_what_if(spark, root).collect()}
    assert what_if[10].accepted == len(got)
    for days in (1, 3, 30):
        assert what_if[days].accepted == len(fold(vw, days * 86_400_000))


def test_what_if_leaves_no_staged_tables(spark, data_dir):
    root = checkpoint_root(spark).removeprefix("file:")
    before = {n for n in os.listdir(root) if n.startswith("keyedlog-")}
    assert jobs.ttl_what_if(spark, f"{data_dir}/sf0.001").count() == 4
    assert {n for n in os.listdir(root) if n.startswith("keyedlog-")} == before


def test_quarantine_and_valid_cover_every_position(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rec = read_records(spark, root)
    positions = rec.select("topic", "partition", "offset").distinct().count()
    quarantined = jobs.quarantine_invalid_messages(spark, root).count()
    valid = validate_messages(rec).where(F.col("reason").isNull()).count()
    assert quarantined + valid == positions


def test_archive_rerun_adds_nothing(spark, data_dir, tmp_path):
    from keyedlog.sources.archive import archive_records

    rec = read_records(spark, f"{data_dir}/sf0.001")
    first = archive_records(rec, str(tmp_path / "archive")).count()
    again = archive_records(rec, str(tmp_path / "archive")).count()
    assert first == again == rec.select("topic", "partition", "offset").distinct().count()


def test_daily_increments_equal_backfill(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = sorted(tuple(r) for r in jobs.dedup_incremental_daily(spark, root).collect())
    b = sorted(tuple(r) for r in jobs.dedup_batch_backfill(spark, root).collect())
    assert a == b


def seeded_fold(writes, seed, ttl):
    by = defaultdict(list)
    for w in writes:
        by[w[0]].append(w)
    out = set()
    for k, ws in by.items():
        blocked = seed.get(k)
        for w in sorted(ws, key=lambda w: (w[2], w[3], w[4], w[5])):
            if blocked is None or w[2] > blocked:
                out.add(w)
                blocked = w[2] + ttl
    return out


def stored_expiries(spark, root):
    """Newest own-cell expiry per (table, key) of the exported tables, computed row by row."""
    newest = {}
    for r in spark.read.parquet(f"{root}/store_cells.parquet").collect():
        if r.family != "i" or r.qualifier != "i":
            continue
        ms = int(r.write_ts.timestamp() * 1000)
        cur = newest.get((r.table_name, r.row_key))
        if cur is None or ms > cur[0]:
            newest[(r.table_name, r.row_key)] = (ms, r.ttl_ms)
    never = 2 ** 63 - 1
    return {k: never if ttl is None else ms + ttl for k, (ms, ttl) in newest.items()}


def test_into_existing_and_configured_runs_match_model(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    ttl = 864_000_000
    vw = [tuple(r) for r in valid_writes(read_records(spark, root)).select(
        "key", "val", "write_ms", "topic", "partition", "offset").collect()]
    stored = stored_expiries(spark, root)
    exp = seeded_fold(vw, {k: v for (t, k), v in stored.items() if t == "dedup_main"}, ttl)
    got = {(r.key, r.val, r.write_ms, r.topic, r.partition, r.offset)
           for r in jobs.dedup_into_existing_table(spark, root).collect()}
    assert got == exp

    commits = {}
    for r in spark.read.parquet(f"{root}/group_commits.parquet").collect():
        k = (r.group_id, r.topic, r.partition)
        if k not in commits or (r.commit_ts, r.offset) > commits[k]:
            commits[k] = (r.commit_ts, r.offset)
    per_table = defaultdict(dict)
    for c in sorted(spark.read.parquet(f"{root}/job_configs.parquet").collect(), key=lambda c: c.job_id):
        names = {x for x in c.topics.split(",") if x}
        for w in vw:
            pos = commits.get((c.group_id, w[3], w[4]))
            read = w[3] in names and (c.start_type == 0 or (
                c.start_type != 2 and pos is not None and w[5] >= pos[1]))
            if read and (w[3], w[4], w[5]) not in per_table[c.table_name]:
                per_table[c.table_name][(w[3], w[4], w[5])] = (c.job_id, w)
    exp2 = set()
    for table, msgs in per_table.items():
        job_of = {w: j for j, w in msgs.values()}
        acc = seeded_fold(list(job_of), {k: v for (t, k), v in stored.items() if t == table}, ttl)
        exp2 |= {(table, job_of[w], *w) for w in acc}
    got2 = {(r.table_name, r.job_id, r.key, r.val, r.write_ms, r.topic, r.partition, r.offset)
            for r in jobs.configured_job_run(spark, root).collect()}
    assert got2 == exp2


def test_configured_runs_reject_jobs_without_a_usable_topic(spark, data_dir, tmp_path):
    tables = [spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
              for t in ("job_configs", "records", "group_commits", "store_cells")]
    out = configured_runs(*tables, out_path=str(tmp_path / "out"))
    known = {r.topic for r in tables[1].select("topic").distinct().collect()}
    expected = {r.job_id for r in tables[0].collect() if not known & set(r.topics.split(","))}
    rejected = {r.job_id for r in spark.read.parquet(str(tmp_path / "out/rejected")).collect()}
    assert expected and rejected == expected
    assert not rejected & {r.job_id for r in out.select("job_id").distinct().collect()}


def test_daily_runs_skip_days_without_messages(spark, tmp_path):
    # Messages made up for the test: one bears the clock's start, decades before the others.
    def message(offset, when):
        return {"key": None, "value": b'{"id": "a", "val": "%d"}' % offset, "topic": "t", "partition": 0,
                "offset": offset, "timestamp": when, "timestamp_type": 0}
    days = [datetime(1970, 1, 1, 1, tzinfo=timezone.utc), datetime(2026, 3, 1, tzinfo=timezone.utc),
            datetime(2026, 3, 5, tzinfo=timezone.utc), datetime(2026, 3, 12, tzinfo=timezone.utc)]
    spark.createDataFrame([message(i, d) for i, d in enumerate(days)], RECORD).write.parquet(str(tmp_path / "records.parquet"))
    assert sorted(r.val for r in jobs.dedup_incremental_daily(spark, str(tmp_path)).collect()) == ["0", "1", "3"]
