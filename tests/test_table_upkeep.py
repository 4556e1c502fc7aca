"""Compaction of the keyed table and erasure of deleted ids from the archive."""

import datetime as dt

from keyedlog.plans.dedup_jobs import compact_table
from keyedlog.schemas import RECORD
from keyedlog.sources.archive import without_deleted

from tests.conftest import rows

T0 = dt.datetime(2026, 3, 1)


def test_compaction_gives_every_row_one_outcome(spark, tmp_path):
    table = spark.createDataFrame([("a", "1", 0, 10), ("a", "2", 20, 30), ("b", "1", 0, 10), ("c", "1", 0, None)],
                                  "key string, val string, write_ms long, expires_ms long")
    found = compact_table(table, str(tmp_path / "one"), 30)
    assert rows(found, "key", "write_ms", "outcome") == [
        ("a", 0, "overwritten"), ("a", 20, "kept"), ("b", 0, "expired"), ("c", 0, "kept")]
    again = compact_table(found.where("outcome = 'kept'").drop("outcome"), str(tmp_path / "two"), 30)
    assert rows(again, "key", "outcome") == [("a", "kept"), ("c", "kept")]


def test_erasure_covers_ids_and_record_keys_up_to_the_deletion(spark):
    def message(offset, id_, key=None, hours=0):
        return key, None if id_ is None else b'{"id":"%s","val":"1"}' % id_, "t", 0, offset, T0 + dt.timedelta(hours=hours), 0

    log = spark.createDataFrame([message(0, b"a"), message(1, b"a", hours=2), message(2, b"A"), message(3, b"b", b"a"),
                                 message(4, None), message(5, None, b"a"), message(6, b"a", hours=1)], RECORD)
    deletions = spark.createDataFrame([("a", T0), ("a", T0 + dt.timedelta(hours=1)), ("", T0), (None, T0)],
                                      "row_key string, call_ts timestamp")
    assert rows(without_deleted(log, deletions), "offset") == [(1,), (2,), (4,)]
