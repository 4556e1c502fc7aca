"""Late messages, mended messages and the size of the streaming job's memory."""

import datetime as dt

from keyedlog import jobs
from keyedlog.operators.messages import quarantine, valid_writes
from keyedlog.plans.repair import mended, repaired, reprocess
from keyedlog.schemas import DAY_MS, RECORD
from keyedlog.sources.tables import read_records

from .conftest import rows

T0 = dt.datetime(2026, 3, 1)


def test_repaired_table_equals_a_rebuild(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    records = read_records(spark, root)
    stamp = (records.topic == "ship.events") & (records.timestamp >= "2026-03-08") & (records.timestamp < "2026-03-12")
    old = jobs.batch_backfill(spark, records.where(~stamp))
    changes = jobs.dedup_late_repair(spark, root)
    before, after = set(rows(old)), set(rows(jobs.dedup_batch_backfill(spark, root)))
    assert {tuple(r)[1:] for r in changes.where("change = 'removed'").collect()} == before - after
    assert {tuple(r)[1:] for r in changes.where("change = 'added'").collect()} == after - before
    assert changes.count() == len(before ^ after) > 0
    assert set(rows(repaired(old, changes))) == after


def test_state_size_equals_counting_after_each_batch(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    records = read_records(spark, root)
    ms = {}
    newest = {}
    for r in sorted(set(records.select("topic", "partition", "offset", "timestamp").collect())):
        at = int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        newest[r.topic, r.partition] = max(at, newest.get((r.topic, r.partition), at))
        ms[r.topic, r.partition, r.offset] = (newest[r.topic, r.partition] // DAY_MS, at)
    writes = [(ms[r.topic, r.partition, r.offset][0], r.write_ms) for r in valid_writes(records).collect()]
    accepted = [(r.key, r.write_ms, r.expires_ms) for r in jobs.dedup_batch_backfill(spark, root).collect()]
    expected = []
    for day in sorted({d for d, _ in ms.values()}):
        limit = max(at for d, at in ms.values() if d <= day) - 3 * DAY_MS
        expected.append((dt.date(1970, 1, 1) + dt.timedelta(days=day), limit, len({k for k, w, e in accepted if w < limit <= e}),
                         sum(d <= day and w >= limit for d, w in writes)))
    assert sorted(map(tuple, jobs.dedup_state_size(spark, root).collect())) == expected


def test_mended_messages(spark):
    # Made-up faulty bodies, each with what it reads as after repair.
    cases = [(b'[{"id":"a","val":"1"}]', ("a", "1", None)), (b'{"ID":"b","val":"2"}', ("b", "2", None)),
             (b'[{"ID":7,"val":true}]', ("7", "true", None)), (b'{"id":null,"ID":"c","val":"3"}', (None, "3", "missing_id")),
             (b'[{"id":"a","val":"1"},{"id":"b","val":"2"}]', (None, None, "malformed")), (b"[]", (None, None, "malformed")),
             (b'["x"]', (None, None, "malformed")), (b'{"ID":"","val":"4"}', ("", "4", "empty_id")),
             (b'{"ID":"d"}', ("d", None, "missing_val")), (b'{"id":', (None, None, "malformed")), (None, (None, None, "no_payload")),
             (b'{"ID":"b","val":"late"}', ("b", "late", None)), (b'{"ID":"kept","val":"5"}', ("kept", "5", None))]
    records = spark.createDataFrame([(None, body, "t", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, (body, _) in enumerate(cases)], RECORD)
    bad = quarantine(records)
    assert {r.offset: (r.id, r.val, r.reason) for r in mended(bad).collect()} == {i: want for i, (_, want) in enumerate(cases)}
    table = spark.createDataFrame([("kept", "old", 0, 100), ("a", "old", 0, 10)], "key string, val string, write_ms long, expires_ms long")
    outcomes = {r.offset: r.outcome for r in reprocess(bad, table, 50).collect()}
    assert outcomes == {0: "written", 1: "written", 2: "written", 11: "present", 12: "present"} | {i: "invalid" for i, (_, w) in enumerate(cases) if w[2]}
