"""A keyed table that a stream of messages and its callers write together.

Messages and calls (:mod:`keyedlog.operators.shared`) arrive as two streams in one query.  A micro-batch
decides everything at or before the watermark, in order: the newest time that *both* sources have
reached, minus the allowed lateness.  So a message respects the sets and deletes before it, whichever
batch brought them, and get and exists calls are answered from the table as it stood at their time.  The
outcome is the same for every cut into batches.

What comes later than allowed can't take its place any more.  It is put aside in ``late``, where a
redelivered copy of a decided message also ends, and changes nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedlog.operators.cells import live_at
from keyedlog.operators.shared import CALL, EVENT_COLUMNS, EVENTS, MESSAGE, apply_events, is_own
from keyedlog.operators.timeline import BEFORE_ALL
from keyedlog.schemas import DAY_MS
from keyedlog.session import scratch_scope
from keyedlog.streaming.keyed_table import Commit, KeyedTable, new_attempt, since_merge

CELLS = f"{EVENTS}, family string, qualifier string"
CELL_COLUMNS = [*EVENT_COLUMNS, "family", "qualifier"]
CHANGED = f"{EVENTS}, emptied boolean"
ANSWERS = "call_id bigint, key string, at_ms bigint, op string, family string, qualifier string, val string, write_ms bigint"


class SharedTable:
    """Writer and reader of the table in one folder.

    ``merge_every`` batches after the last time, the current cells and everything still undecided are
    written anew, so a batch reads a bounded number of folders.
    """

    def __init__(self, spark: SparkSession, path: str, lateness_ms: int = 3 * DAY_MS, merge_every: int = 16):
        self.spark, self.store = spark, KeyedTable(spark, path)
        self.lateness_ms, self.merge_every = lateness_ms, merge_every
        self.commits = self.store.commits()

    def load(self, cells: DataFrame) -> None:
        """Start the table with the cells of another one (see :func:`keyedlog.operators.shared.stored_cells`)."""
        if self.commits:
            raise ValueError("the table already has contents")
        first = Commit(-2, new_attempt(), -1, None, None, None, None, merged=True)
        cells.write.mode("errorifexists").parquet(self.store.part("state", first.seq, first.attempt))
        self.spark.createDataFrame([], EVENTS).write.mode("errorifexists").parquet(self.store.part("held", first.seq, first.attempt))
        self._commit(first)

    def _commit(self, commit: Commit) -> None:
        self.store.write_commit(commit)
        self.commits.append(commit)

    def cells(self, before: list[Commit] | None = None) -> DataFrame:
        """Current cells, expired ones included, after the committed batches."""
        base, recent = since_merge(self.commits if before is None else before)
        stored, changed = self.store.read("state", CELLS, base), self.store.read("data", CHANGED, recent)
        rest = stored.where(~is_own()).join(changed.where("emptied").select("key").distinct(), "key", "left_anti")
        last = F.max(F.struct(*EVENT_COLUMNS[1:])).alias("_last")
        own = (stored.where(is_own()).select(*EVENT_COLUMNS).unionByName(changed.select(*EVENT_COLUMNS)).groupBy("key").agg(last)
               .select("key", "_last.*").where(F.col("op") != "delete").withColumns({"family": F.lit("i"), "qualifier": F.lit("i")}))
        return rest.select(*CELL_COLUMNS).unionByName(own.select(*CELL_COLUMNS))

    def answers(self) -> DataFrame:
        """Cells found by every get and exists call decided so far; a call that found none has one row without a cell."""
        return self.store.read("answers", ANSWERS, [c for c in self.commits if c.batch_id >= 0])

    def process_batch(self, events: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch, and decide what both sources have passed."""
        seq, attempt = 2 * batch_id, new_attempt()
        before = [c for c in self.commits if c.seq < seq]
        last = before[-1] if before else None
        decided = last.decided_ms if last and last.decided_ms is not None else BEFORE_ALL
        events = events.select(*EVENT_COLUMNS)
        # Each output reads the batch for itself, so that no task has to hold its share of it.  Late events are
        # told by their time alone: only those are parsed again.
        span = Observation(f"shared-{seq}-{attempt}")
        newest_of = [F.max(F.when(F.col("id.source") == s, F.col("at_ms"))).alias(str(s)) for s in (MESSAGE, CALL)]
        events.where(F.col("at_ms") > decided).observe(span, *newest_of).write.mode("errorifexists").parquet(self.store.part("inbox", seq, attempt))
        events.where(F.col("at_ms") <= decided).write.mode("errorifexists").parquet(self.store.part("late", seq, attempt))
        newest = {s: ms for s, ms in span.get.items() if ms is not None}
        seen = dict(last.seen_ms or {}) if last else {}
        seen |= {s: max(n, seen.get(s, n)) for s, n in newest.items()}
        reached = min(seen.get(str(s), BEFORE_ALL) for s in (MESSAGE, CALL)) - self.lateness_ms - 1
        commit = Commit(seq, attempt, batch_id, max(seen.values(), default=None), max(decided, reached), max(newest.values(), default=None), None, seen_ms=seen)
        self._decide(before, self.spark.read.schema(EVENTS).parquet(self.store.part("inbox", seq, attempt)), decided, commit)

    def flush(self) -> None:
        """Decide everything still held back; call once both inputs are complete."""
        last = self.commits[-1] if self.commits else None
        if last and last.max_ms is not None and last.decided_ms < last.max_ms:
            commit = Commit(2 * last.batch_id + 1, new_attempt(), last.batch_id, last.max_ms, last.max_ms, None, None, seen_ms=last.seen_ms)
            self._decide(self.commits, self.spark.createDataFrame([], EVENTS), last.decided_ms, commit)

    def _decide(self, before: list[Commit], mine: DataFrame, decided: int, commit: Commit) -> None:
        base, recent = since_merge(before)
        waiting = [c for c in recent if c.inbox_max_ms is not None and c.inbox_max_ms > decided]
        held = (self.store.read("held", EVENTS, base).unionByName(self.store.read("inbox", EVENTS, waiting))
                .where(F.col("at_ms") > decided).unionByName(mine).distinct())
        part = {kind: self.store.part(kind, commit.seq, commit.attempt) for kind in ("data", "answers", "state", "held")}
        with scratch_scope(self.spark):
            due = held.where(F.col("at_ms") <= commit.decided_ms)
            cells = self.cells(before).join(due.select("key").distinct(), "key", "left_semi")
            applied, found = apply_events(cells, due)
            changed = (applied.where(F.col("at_ms") > decided).groupBy("key")
                       .agg(F.max(F.struct(*EVENT_COLUMNS[1:])).alias("_last"), F.bool_or(F.col("op") == "delete").alias("emptied")).select("key", "_last.*", "emptied"))
            changed.select(*EVENT_COLUMNS, "emptied").write.mode("errorifexists").parquet(part["data"])
            found.withColumn("call_id", F.col("id.offset")).select("call_id", "key", "at_ms", "op", "family", "qualifier", "val", "write_ms").write.mode("errorifexists").parquet(part["answers"])
        if len(recent) + 1 >= self.merge_every:
            # Nothing to come can see a value that expired by now.
            now = self.cells([*before, commit]).where(live_at(F.col("expires_ms"), F.lit(commit.decided_ms)))
            now.write.mode("errorifexists").parquet(part["state"])
            held.where(F.col("at_ms") > commit.decided_ms).write.mode("errorifexists").parquet(part["held"])
            commit = replace(commit, merged=True)
        self._commit(commit)

    def start(self, events: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Start the query on the union of both streams (default trigger: all that is available).

        Spark records a batch as read only after its output and marker are written."""
        return (events.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def live_values(self, as_of_ms: int) -> DataFrame:
        """``key, val, write_ms, expires_ms, writer`` of every key with a live value at an instant."""
        return (self.cells().where(is_own() & live_at(F.col("expires_ms"), F.lit(as_of_ms)))
                .select("key", "val", "write_ms", "expires_ms", "writer"))
