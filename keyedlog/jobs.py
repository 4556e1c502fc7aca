"""Runnable jobs and reports over a data folder.

Every function takes a session and the folder holding the Parquet tables (``records``,
``job_configs``, ``group_commits``, ``store_cells``, ``store_calls``) and returns a DataFrame.
Intermediate and output tables are written below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.functions.payload import utc_day
from keyedlog.operators import keyed, positions, replay
from keyedlog.operators.cells import visible_cells
from keyedlog.operators.messages import (decode_records as _decode, extract_fields as _extract,
                                         format_messages as _format, message_envelope as _envelope,
                                         payload_fields, quarantine, valid_writes,
                                         validate_messages as _validate)
from keyedlog.operators.payload_paths import path_profile
from keyedlog.operators.processors import process_partitions as _process
from keyedlog.operators.shared import gets_as_of
from keyedlog.plans import repair, reports
from keyedlog.plans.dedup_jobs import (accepted_writes, batch_backfill, compact_table, dedup_into_existing, stored_values,
                                       ttl_what_if as _ttl_what_if, write_snapshot)
from keyedlog.plans.launch import check_launch_args, configured_runs
from keyedlog.schemas import DAY_MS, DEFAULT_TTL_MS, POSITION
from keyedlog.session import scratch_path, scratch_scope, stage
from keyedlog.sources import log
from keyedlog.sources.archive import archive_records, without_deleted
from keyedlog.sources.tables import read_records, read_table


def ms(iso: str) -> int:
    """Epoch milliseconds of an ISO-8601 UTC instant."""
    return int(datetime.fromisoformat(iso.replace("Z", "+00:00")).astimezone(timezone.utc).timestamp() * 1000)


SPAN_START = ms("2026-03-01T00:00:00Z")
SPAN_END = ms("2026-03-31T00:00:00Z")
MID_SPAN = ms("2026-03-16T00:00:00Z")


# ---- the dedup job in batch form -------------------------------------------------------------

def dedup_batch_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the 10-day first-write-wins keyed table from the whole archived log."""
    return batch_backfill(spark, read_records(spark, root))


def dedup_into_existing_table(spark: SparkSession, root: str, table_name: str = "dedup_main") -> DataFrame:
    """Set-if-absent of the log's writes into an existing exported table; new rows only."""
    path = scratch_path(spark, f"append-{table_name}")
    with scratch_scope(spark):
        acc = dedup_into_existing(read_records(spark, root), read_table(spark, root, "store_cells"), table_name)
        acc.write.mode("errorifexists").parquet(path)
    return spark.read.schema(acc.schema).parquet(path)


def configured_job_run(spark: SparkSession, root: str) -> DataFrame:
    """Run every configured job from its launch arguments into its existing table."""
    with scratch_scope(spark):
        return configured_runs(read_table(spark, root, "job_configs"), read_records(spark, root),
                               read_table(spark, root, "group_commits"), read_table(spark, root, "store_cells"))


def quarantine_invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot become writes, with their reason and decoded body, in a table of their own;
    the valid ones go on into the keyed table."""
    batch_backfill(spark, read_records(spark, root))
    return write_snapshot(quarantine(read_records(spark, root)), scratch_path(spark, "quarantine"))


def quarantine_reprocess(spark: SparkSession, root: str, at_ms: int = SPAN_END) -> DataFrame:
    """Read quarantined messages again with known repairs; those now valid are written into the keyed
    table where their id has no live value, and the rest stay in quarantine."""
    table_path = scratch_path(spark, "keyed-table")
    table = batch_backfill(spark, read_records(spark, root), table_path)
    outcomes = repair.reprocess(quarantine(read_records(spark, root)), reports.current_view(table, at_ms), at_ms)
    written = write_snapshot(outcomes, scratch_path(spark, "reprocessed"))
    repair.reprocessed_writes(written, at_ms).write.mode("append").parquet(table_path)
    return written.drop("timestamp")


def dedup_late_repair(spark: SparkSession, root: str, topic: str = "ship.events", since_ms: int = ms("2026-03-08T00:00:00Z"),
                      until_ms: int = ms("2026-03-12T00:00:00Z")) -> DataFrame:
    """Repair the keyed table after one topic's messages of some days arrived only after all others.

    Writes the changed rows beside the table and returns them."""
    records, at = read_records(spark, root), F.unix_millis("timestamp")
    late = (F.col("topic") == topic) & (at >= since_ms) & (at < until_ms)
    table = batch_backfill(spark, records.where(~late))
    return write_snapshot(repair.late_repair(table, records.where(~late), records.where(late)), scratch_path(spark, "repair"))


def dedup_state_size(spark: SparkSession, root: str, lateness_ms: int = 3 * DAY_MS) -> DataFrame:
    """Per daily batch: keys whose expiry the streaming dedup job must keep, and writes it holds back."""
    records = read_records(spark, root)
    arrived = stage(positions.arrival_days(records.select(*POSITION, "timestamp").distinct()), "arrived")
    return reports.state_sizes(arrived, valid_writes(records), dedup_batch_backfill(spark, root), lateness_ms)


def record_archive_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Archive the log once per position into a folder partitioned by topic and UTC day."""
    return archive_records(read_records(spark, root), scratch_path(spark, "archive"))


def archive_erase_deleted_ids(spark: SparkSession, root: str, table_name: str = "dedup_main") -> DataFrame:
    """Archive the log without the messages of ids deleted later, so no replay brings them back."""
    deletions = _calls(spark, root).where((F.col("op") == "delete") & (F.col("table_name") == table_name))
    return archive_records(without_deleted(read_records(spark, root), deletions), scratch_path(spark, "erased-archive"))


def keyed_table_compaction(spark: SparkSession, root: str, as_of_ms: int = SPAN_END) -> DataFrame:
    """Compact the dedup job's table into a snapshot; every row with what became of it."""
    return compact_table(dedup_batch_backfill(spark, root), scratch_path(spark, "compacted"), as_of_ms)


def job_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The offset at which every configured job begins reading each partition of its topics."""
    return log.start_offsets(read_table(spark, root, "job_configs"), read_records(spark, root),
                             read_table(spark, root, "group_commits"))


def keyed_table_current_view(spark: SparkSession, root: str, as_of_ms: int = SPAN_END) -> DataFrame:
    """Current contents of the dedup job's append-only table at an instant."""
    return reports.current_view(dedup_batch_backfill(spark, root), as_of_ms)


def ttl_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Accepted writes under TTLs of 1, 3, 10 and 30 days."""
    return _ttl_what_if(read_records(spark, root))


# ---- keyed-table API over the exported tables and the call log --------------------------------

def _cells(spark, root):
    return read_table(spark, root, "store_cells")


def _calls(spark, root):
    return read_table(spark, root, "store_calls")


def cell_latest_versions(spark: SparkSession, root: str, at_ms: int = SPAN_START) -> DataFrame:
    """Visible contents of every exported table at the export instant."""
    return visible_cells(_cells(spark, root), at_ms).select(
        "table_name", "row_key", "family", "qualifier", "val", "write_ms", "expires_ms")


def kv_get(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged get call: the row's live family i cells as (qualifier, val) rows."""
    return keyed.kv_get(_cells(spark, root), _calls(spark, root))


def kv_get_as_of(spark: SparkSession, root: str, table_name: str = "dedup_main") -> DataFrame:
    """What each logged get call saw in the table that the log and the callers write together."""
    return gets_as_of(read_records(spark, root), _cells(spark, root), _calls(spark, root), table_name)


def kv_exists(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged exists call: whether the row has a live cell in any family then."""
    return keyed.kv_exists(_cells(spark, root), _calls(spark, root))


def kv_delete(spark: SparkSession, root: str) -> DataFrame:
    """Cells left after deleting the whole rows named by the logged delete calls."""
    deletes = _calls(spark, root).where(F.col("op") == "delete")
    return keyed.kv_delete(_cells(spark, root), deletes)


def kv_expire(spark: SparkSession, root: str, cut_ms: int = MID_SPAN) -> DataFrame:
    """TTL, expiry and liveness at an instant of every logged write call."""
    return keyed.kv_expire(_calls(spark, root), cut_ms)


def kv_set(spark: SparkSession, root: str, as_of_ms: int = SPAN_END) -> DataFrame:
    """Upsert the logged set calls into the exported tables; live rows at an instant."""
    return keyed.kv_set(_cells(spark, root), _calls(spark, root), as_of_ms)


def kv_set_if_absent(spark: SparkSession, root: str, at_ms: int = SPAN_START) -> DataFrame:
    """Apply all logged set-if-absent calls as one batch without TTL; applied flag per call."""
    return keyed.kv_set_if_absent(_cells(spark, root), _calls(spark, root), at_ms)


def kv_set_if_absent_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Conditional writes with their own TTLs over the whole call history, on an empty table."""
    return replay.conditional_writes(_calls(spark, root))


def store_call_replay(spark: SparkSession, root: str, as_of_ms: int = SPAN_END) -> DataFrame:
    """Final contents of the exported tables after replaying the call log; a new snapshot."""
    with scratch_scope(spark):
        return write_snapshot(replay.replayed_tables(_cells(spark, root), _calls(spark, root), as_of_ms), scratch_path(spark, "replayed-tables"))


def store_call_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The answer of every logged call when the log is replayed in order."""
    return replay.call_outcomes(_cells(spark, root), _calls(spark, root))


# ---- per-message projections ------------------------------------------------------------------

def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Key and value bytes of every record as UTF-8 text, invalid bytes replaced."""
    return _decode(read_records(spark, root))


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level id and val of every message body as text."""
    return _extract(read_records(spark, root))


def parse_json_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level field of every object body, with its value as text."""
    return payload_fields(read_records(spark, root)).select(
        "topic", "partition", "offset", "field", F.col("value").alias("field_value"))


def message_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every record as its envelope: position key, body as compact JSON, position, time."""
    return _envelope(read_records(spark, root))


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per message: id, val and why it cannot become a write (NULL if it can)."""
    return _validate(read_records(spark, root))


def format_messages(spark: SparkSession, root: str) -> DataFrame:
    """The audit line logged for every message with an object body."""
    return _format(read_records(spark, root))


def _repeat_by_offset(pdf):
    """Example user processor: each message ``offset % 3`` times, in offset order."""
    return pdf.loc[pdf.index.repeat(pdf["offset"] % 3)].reset_index(drop=True)


def process_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per-partition user function over daily batches; counts in and out per partition."""
    msgs = read_records(spark, root).select(
        utc_day("timestamp").alias("batch_day"), "topic", "partition", "offset", "value")
    _, counts = _process(msgs, _repeat_by_offset,
                         "batch_day date, topic string, partition int, offset bigint, value binary",
                         "batch_day")
    return counts


# ---- reports ----------------------------------------------------------------------------------

def rejected_message_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per topic and reason with their share of the topic."""
    return reports.rejected_summary(read_records(spark, root))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and field: bodies carrying it, JSON nulls, and the JSON types seen."""
    f = payload_fields(read_records(spark, root))
    return f.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("type") == "null").alias("nulls"),
        F.array_join(F.array_sort(F.collect_set("type")), ",").alias("types"))


def payload_path_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, path and JSON type: bodies with such a value at any depth, and its occurrences."""
    return path_profile(read_records(spark, root))


def id_variant_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ids kept apart byte for byte that differ only in case, outer space or Unicode form."""
    return reports.id_variant_collisions(valid_writes(read_records(spark, root)))


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Positions delivered more than once, with their number of copies."""
    return positions.redelivered(read_records(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return positions.offset_gaps(read_records(spark, root))


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """Messages older than a message at a lower offset of their partition, and by how much."""
    return positions.late_records(read_records(spark, root))


def late_beyond_allowance(spark: SparkSession, root: str, allowance_ms: int = 3 * 86_400_000) -> DataFrame:
    """Messages later than the streaming job's allowed lateness behind their partition's history.

    The streaming dedup job holds writes back until the newest timestamp read, minus the allowed
    lateness, has passed them; a message further behind may be decided after writes that follow
    it, so for its key the streamed table can differ from a batch rebuild.  Lateness is measured
    against earlier offsets of the same partition (a lower bound of the lag behind the whole
    stream).
    """
    late = positions.late_records(read_records(spark, root))
    return late.where(F.col("lateness_ms") > F.lit(allowance_ms))


def dedup_acceptance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day: messages read, rejected, valid, accepted and suppressed."""
    rec = read_records(spark, root)
    return reports.acceptance_summary(rec, accepted_writes(rec))


def suppressed_value_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed writes whose value differs from the value the table kept."""
    rec = read_records(spark, root)
    return reports.suppressed_conflicts(valid_writes(rec), accepted_writes(rec), DEFAULT_TTL_MS)


def key_write_history(spark: SparkSession, root: str) -> DataFrame:
    """Per key: valid and accepted writes, first and last write time, topics."""
    rec = read_records(spark, root)
    return reports.key_history(valid_writes(rec), accepted_writes(rec))


def hot_ids_top(spark: SparkSession, root: str) -> DataFrame:
    """The 20 keys with the most valid writes and their share."""
    return reports.hot_ids_top(valid_writes(read_records(spark, root)), 20)


def expiry_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Accepted values expiring per day and the distinct keys among them."""
    return reports.expiry_schedule(accepted_writes(read_records(spark, root)))


def live_keys_daily(spark: SparkSession, root: str) -> DataFrame:
    """Live keys of the table at each midnight of the span."""
    return reports.live_keys_daily(accepted_writes(read_records(spark, root)),
                                   ms("2026-03-02T00:00:00Z"), SPAN_END)


def keyed_table_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys inserted, expired or replaced between two instants."""
    return reports.table_changes(accepted_writes(read_records(spark, root)),
                                 ms("2026-03-10T00:00:00Z"), ms("2026-03-20T00:00:00Z"))


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every id's values with the periods in which they held, for joins on the value of any time."""
    return reports.value_history(valid_writes(read_records(spark, root), distinct=False))


def rebuild_cutover_check(spark: SparkSession, root: str, table_name: str = "dedup_main") -> DataFrame:
    """Keys that readers would see change if a table rebuilt from the log replaced the existing one."""
    columns = ["key", "val", "write_ms", "expires_ms"]
    stored = stored_values(_cells(spark, root), [table_name]).withColumnRenamed("row_key", "key").select(columns)
    current = stored.unionByName(dedup_into_existing_table(spark, root, table_name).select(columns))
    return reports.cutover_differences(current, dedup_batch_backfill(spark, root).select(columns), SPAN_END)


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day: valid writes and an estimate of distinct keys."""
    return reports.approx_distinct_ids(valid_writes(read_records(spark, root)))


def approx_hot_ids(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter keys found with a bounded-memory summary, with estimated writes."""
    from keyedlog.operators.sketches import heavy_hitters
    return heavy_hitters(valid_writes(read_records(spark, root)), "key", report_share=0.005)


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: late messages, estimated lateness quantiles and the maximum."""
    late = positions.late_records(read_records(spark, root))
    q = reports.approx_quantiles(late, "topic", "lateness_ms", [0.5, 0.9, 0.99],
                                 ["p50_ms", "p90_ms", "p99_ms"])
    return q.select("topic", F.col("_n").alias("late_messages"), "p50_ms", "p90_ms", "p99_ms",
                    F.col("_max").alias("max_ms"))


def approx_body_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, estimated body-size quantiles and the maximum."""
    rec = read_records(spark, root).where(F.col("value").isNotNull())
    sizes = rec.select(*POSITION, F.octet_length("value").alias("bytes")).distinct()
    q = reports.approx_quantiles(sizes, "topic", "bytes", [0.5, 0.95, 0.99],
                                 ["p50_bytes", "p95_bytes", "p99_bytes"])
    return q.select("topic", F.col("_n").alias("messages"), "p50_bytes", "p95_bytes", "p99_bytes",
                    F.col("_max").alias("max_bytes"))


# ---- log positions and start modes -------------------------------------------------------------

def partition_offset_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: offset bounds, distinct messages and time span."""
    return positions.partition_bounds(read_records(spark, root))


def batch_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per daily batch and partition: offset range read and messages."""
    return positions.batch_ranges(read_records(spark, root))


def subscribe_topics(spark: SparkSession, root: str,
                     topics: str = "pay.events, ship.events,Geo.Pings,acct.changes,") -> DataFrame:
    """Messages of a comma-separated topic list, names taken exactly as written."""
    return log.subscribe(read_records(spark, root), topics)


def start_earliest(spark: SparkSession, root: str, job_id: int = 2) -> DataFrame:
    """Messages a configured job reads when it starts from the earliest offsets."""
    return log.subscribe_job(read_records(spark, root), read_table(spark, root, "job_configs"), job_id)


def start_latest(spark: SparkSession, root: str, cut_ms: int = MID_SPAN) -> DataFrame:
    """Messages after each partition's end at a start instant."""
    return log.from_latest(read_records(spark, root), None, cut_ms)


def resume_committed(spark: SparkSession, root: str, group_id: str = "dedup-main",
                     topics: str = "ord.events,pay.events,ship.events") -> DataFrame:
    """Messages a consumer group reads when it resumes at its committed positions."""
    return log.resume_committed(read_records(spark, root), read_table(spark, root, "group_commits"),
                                group_id, topics)


def group_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each group's committed position per partition and the largest offset committed."""
    return positions.group_positions(read_table(spark, root, "group_commits"))


def consumer_group_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each group trails the end of each partition, in offsets and messages."""
    return positions.consumer_lag(read_table(spark, root, "group_commits"), read_records(spark, root))


def group_commit_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a position backwards or point past the end of the log."""
    return positions.commit_anomalies(read_table(spark, root, "group_commits"), read_records(spark, root))


def commit_reread_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offset ranges that groups read more than once when they restart from commits out of order."""
    return positions.reread_ranges(read_table(spark, root, "group_commits"), read_records(spark, root))


def launch_args_check(spark: SparkSession, root: str) -> DataFrame:
    """Each job's topic pieces with start mode, existence and issues found."""
    return check_launch_args(read_table(spark, root, "job_configs"), read_records(spark, root))



def dedup_incremental_daily(spark: SparkSession, root: str) -> DataFrame:
    """The dedup job as one run per UTC day, each continuing from the state the day before left."""
    from keyedlog.plans.incremental import run_daily

    rec = read_records(spark, root)
    base = scratch_path(spark, "daily")
    # The runs read the log from its archive partitioned by topic and day, so each run reads
    # only its own day.
    archive = archive_records(rec, f"{base}/archive")
    day = (F.floor(F.unix_millis("timestamp") / DAY_MS) * DAY_MS).alias("day_ms")
    days = [r.day_ms for r in archive.where("timestamp is not null").select(day).distinct().collect()]
    return run_daily(spark, archive, days or [SPAN_START], f"{base}/table", f"{base}/state")


# ---- reference SQL (DuckDB, tables registered as views under their names) ----------------------
# Each constant states independently what the job of the same name returns, for tests.


REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM records GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

PARTITION_OFFSET_BOUNDS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(*) AS messages, timezone('UTC', min("timestamp")) AS first_ts,
       timezone('UTC', max("timestamp")) AS last_ts
FROM p GROUP BY topic, "partition"
"""

BATCH_OFFSET_RANGES_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset",
                  CAST(timezone('UTC', "timestamp") AS DATE) AS batch_day FROM records)
SELECT batch_day, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS messages
FROM p GROUP BY batch_day, topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM records),
n AS (SELECT topic, "partition", "offset" AS a,
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS b FROM p)
SELECT topic, "partition", a + 1 AS gap_from, b AS gap_until, b - a - 1 AS missing
FROM n WHERE b > a + 1
"""

LATE_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM records),
m AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM p)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM m WHERE "timestamp" < prior_max
"""

GROUP_POSITIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", "offset", commit_ts FROM group_commits),
r AS (SELECT *, max("offset") OVER (PARTITION BY group_id, topic, "partition") AS max_offset,
             row_number() OVER (PARTITION BY group_id, topic, "partition"
                                ORDER BY commit_ts DESC, "offset" DESC) AS rn FROM c)
SELECT group_id, topic, "partition", "offset", timezone('UTC', commit_ts) AS commit_ts, max_offset
FROM r WHERE rn = 1
"""

JOB_START_OFFSETS_SQL = """
WITH j AS (SELECT DISTINCT job_id, group_id, start_type, unnest(string_split(topics, ',')) AS topic FROM job_configs),
b AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi FROM records GROUP BY ALL),
c AS (SELECT group_id, topic, "partition", max_by("offset", (commit_ts, "offset")) AS pos FROM group_commits GROUP BY ALL)
SELECT job_id, b.topic, b."partition",
       CASE WHEN start_type = 0 THEN lo WHEN start_type = 2 THEN hi ELSE coalesce(pos, hi) END AS start_offset,
       CASE WHEN start_type = 0 THEN 'earliest' WHEN start_type = 2 OR pos IS NULL THEN 'latest' ELSE 'committed' END AS start_from
FROM j JOIN b USING (topic) LEFT JOIN c ON c.group_id = j.group_id AND c.topic = b.topic AND c."partition" = b."partition"
"""

CONSUMER_GROUP_LAG_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", "offset", commit_ts FROM group_commits),
pos AS (SELECT group_id, topic, "partition", "offset" AS position FROM (
          SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY commit_ts DESC, "offset" DESC) AS rn FROM c) WHERE rn = 1),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM records GROUP BY topic, "partition"),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM records)
SELECT p.group_id, p.topic, p."partition", p.position, e.log_end, e.log_end - p.position AS lag_offsets,
       (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o."partition" = p."partition"
                                      AND o."offset" >= p.position) AS lag_messages
FROM pos p LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
"""

GROUP_COMMIT_ANOMALIES_SQL = """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", "offset", commit_ts FROM group_commits),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM records GROUP BY topic, "partition"),
x AS (SELECT c.*, e.log_end,
             (SELECT max(d."offset") FROM c d WHERE d.group_id = c.group_id AND d.topic = c.topic
                 AND d."partition" = c."partition" AND d.commit_ts < c.commit_ts) AS prior_max
      FROM c LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition")
SELECT group_id, topic, "partition", "offset", timezone('UTC', commit_ts) AS commit_ts, 'regressed' AS issue
FROM x WHERE "offset" < prior_max
UNION ALL
SELECT group_id, topic, "partition", "offset", timezone('UTC', commit_ts) AS commit_ts, 'beyond_end' AS issue
FROM x WHERE "offset" > log_end
"""

_RECORD_OUT = """topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestamp_type,
       "key", "value\""""

SUBSCRIBE_TOPICS_SQL = f"""
SELECT DISTINCT {_RECORD_OUT}
FROM records
WHERE topic IN (SELECT unnest(string_split('pay.events, ship.events,Geo.Pings,acct.changes,', ',')))
"""

START_EARLIEST_SQL = f"""
SELECT DISTINCT {_RECORD_OUT}
FROM records
WHERE topic IN (SELECT unnest(string_split(topics, ',')) FROM job_configs WHERE job_id = 2)
"""

START_LATEST_SQL = f"""
WITH ends AS (
  SELECT topic, "partition",
         coalesce(max(CASE WHEN "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00' THEN "offset" END) + 1,
                  min("offset")) AS start_offset
  FROM records GROUP BY topic, "partition")
SELECT DISTINCT {_RECORD_OUT.replace('topic, "partition", "offset"', 'r.topic, r."partition", r."offset"')}
FROM records r JOIN ends e ON e.topic = r.topic AND e."partition" = r."partition"
WHERE r."offset" >= e.start_offset
"""

RESUME_COMMITTED_SQL = f"""
WITH c AS (SELECT DISTINCT topic, "partition", "offset", commit_ts FROM group_commits
           WHERE group_id = 'dedup-main'),
pos AS (SELECT topic, "partition", "offset" AS position FROM (
          SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                       ORDER BY commit_ts DESC, "offset" DESC) AS rn FROM c) WHERE rn = 1)
SELECT DISTINCT {_RECORD_OUT.replace('topic, "partition", "offset"', 'r.topic, r."partition", r."offset"')}
FROM records r JOIN pos p ON p.topic = r.topic AND p."partition" = r."partition"
WHERE r.topic IN ('ord.events', 'pay.events', 'ship.events') AND r."offset" >= p.position
"""

LAUNCH_ARGS_CHECK_SQL = """
WITH pieces AS (
  SELECT job_id, start_type, unnest(string_split(topics, ',')) AS topic_name FROM job_configs),
counted AS (
  SELECT job_id, start_type, topic_name, count(*) AS n FROM pieces WHERE topic_name <> ''
  GROUP BY job_id, start_type, topic_name),
known AS (SELECT DISTINCT topic FROM records)
SELECT job_id, topic_name,
       CASE start_type WHEN 0 THEN 'earliest' WHEN 1 THEN 'offsets' WHEN 2 THEN 'latest' ELSE 'committed' END
         AS start_mode,
       k.topic IS NOT NULL AS "exists",
       array_to_string(list_sort(list_filter([
         CASE WHEN regexp_matches(topic_name, '^\\s|\\s$') THEN 'space' END,
         CASE WHEN n > 1 THEN 'repeated' END,
         CASE WHEN k.topic IS NULL THEN 'unknown' END], lambda x: x IS NOT NULL)), ',') AS issues
FROM counted LEFT JOIN known k ON k.topic = counted.topic_name
"""

_NEWEST_CELLS = """
newest AS (
  SELECT table_name, row_key, family, qualifier, val, epoch_us(write_ts) // 1000 AS write_ms, ttl_ms,
         CASE WHEN ttl_ms IS NULL THEN NULL ELSE epoch_us(write_ts) // 1000 + ttl_ms END AS expires_ms
  FROM (SELECT DISTINCT * FROM store_cells)
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                             ORDER BY write_ts DESC) = 1)"""

CELL_LATEST_VERSIONS_SQL = f"""
WITH {_NEWEST_CELLS}
SELECT table_name, row_key, family, qualifier, val, write_ms, expires_ms FROM newest
WHERE expires_ms IS NULL OR expires_ms >= 1772323200000
"""

_TTL = """CASE WHEN timeout > 0 THEN timeout * CASE time_unit WHEN 'DAYS' THEN 86400000 WHEN 'HOURS' THEN 3600000
          WHEN 'MINUTES' THEN 60000 WHEN 'SECONDS' THEN 1000 WHEN 'MILLISECONDS' THEN 1 END END"""

KV_EXPIRE_SQL = f"""
WITH w AS (SELECT call_id, epoch_us(call_ts) // 1000 AS call_ms, {_TTL} AS ttl_ms
           FROM store_calls WHERE op IN ('set', 'set_if_absent'))
SELECT call_id, ttl_ms, call_ms + ttl_ms AS expires_ms,
       call_ms <= 1773619200000 AND (ttl_ms IS NULL OR call_ms + ttl_ms >= 1773619200000) AS live_at_cut
FROM w
"""

KV_GET_SQL = f"""
WITH {_NEWEST_CELLS},
g AS (SELECT call_id, table_name, row_key, epoch_us(call_ts) // 1000 AS call_ms FROM store_calls WHERE op = 'get')
SELECT g.call_id, g.row_key, n.qualifier, n.val
FROM g LEFT JOIN newest n ON n.table_name = g.table_name AND n.row_key = g.row_key AND n.family = 'i'
                         AND (n.expires_ms IS NULL OR g.call_ms <= n.expires_ms)
"""

KV_EXISTS_SQL = f"""
WITH {_NEWEST_CELLS},
e AS (SELECT call_id, table_name, row_key, epoch_us(call_ts) // 1000 AS call_ms FROM store_calls
      WHERE op = 'exists')
SELECT e.call_id, e.row_key,
       EXISTS (SELECT 1 FROM newest n WHERE n.table_name = e.table_name AND n.row_key = e.row_key
               AND (n.expires_ms IS NULL OR e.call_ms <= n.expires_ms)) AS present
FROM e
"""

KV_DELETE_SQL = """
SELECT DISTINCT c.table_name, c.row_key, c.family, c.qualifier, c.val, epoch_us(c.write_ts) // 1000 AS write_ms,
       c.ttl_ms
FROM store_cells c
WHERE NOT EXISTS (SELECT 1 FROM store_calls d WHERE d.op = 'delete' AND d.row_key IS NOT NULL AND d.row_key <> ''
                  AND d.table_name = c.table_name AND d.row_key = c.row_key)
"""

KV_SET_SQL = f"""
WITH {_NEWEST_CELLS},
stored AS (SELECT table_name, row_key, val, write_ms, expires_ms, -1 AS seq FROM newest
           WHERE family = 'i' AND qualifier = 'i'),
sets AS (SELECT table_name, row_key, val, epoch_us(call_ts) // 1000 AS write_ms,
                epoch_us(call_ts) // 1000 + ({_TTL}) AS expires_ms, call_id AS seq
         FROM store_calls WHERE op = 'set' AND row_key IS NOT NULL AND row_key <> '' AND val IS NOT NULL),
latest AS (SELECT * FROM (SELECT * FROM stored UNION ALL SELECT * FROM sets)
           QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY write_ms DESC, seq DESC) = 1)
SELECT table_name, row_key, val, write_ms, expires_ms FROM latest
WHERE expires_ms IS NULL OR expires_ms >= 1774915200000
"""

KV_SET_IF_ABSENT_SQL = f"""
WITH {_NEWEST_CELLS},
live AS (SELECT table_name, row_key FROM newest WHERE family = 'i' AND qualifier = 'i'
         AND (expires_ms IS NULL OR expires_ms >= 1772323200000)),
c AS (SELECT call_id, call_ts, table_name, row_key, val,
             row_key IS NOT NULL AND row_key <> '' AND val IS NOT NULL AS usable
      FROM store_calls WHERE op = 'set_if_absent'),
firsts AS (SELECT call_id FROM c WHERE usable
           QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY call_ts, call_id) = 1)
SELECT c.call_id, c.table_name, c.row_key,
       c.call_id IN (SELECT call_id FROM firsts) AND NOT EXISTS (
         SELECT 1 FROM live l WHERE l.table_name = c.table_name AND l.row_key = c.row_key) AS applied
FROM c
"""

LATE_BEYOND_ALLOWANCE_SQL = LATE_RECORDS_SQL.replace(
    'FROM m WHERE "timestamp" < prior_max',
    'FROM m WHERE "timestamp" < prior_max AND (epoch_us(prior_max) - epoch_us("timestamp")) // 1000 > 259200000')

PROCESS_PARTITIONS_SQL = """
WITH p AS (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS batch_day, topic, "partition", "offset"
           FROM records)
SELECT batch_day, topic, "partition", count(*) AS messages_in, sum("offset" % 3) AS rows_out
FROM p GROUP BY batch_day, topic, "partition"
"""

REFERENCE_SQL = {
    "redelivered_records": REDELIVERED_RECORDS_SQL,
    "partition_offset_bounds": PARTITION_OFFSET_BOUNDS_SQL,
    "batch_offset_ranges": BATCH_OFFSET_RANGES_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "late_records": LATE_RECORDS_SQL,
    "late_beyond_allowance": LATE_BEYOND_ALLOWANCE_SQL,
    "group_positions": GROUP_POSITIONS_SQL,
    "consumer_group_lag": CONSUMER_GROUP_LAG_SQL,
    "job_start_offsets": JOB_START_OFFSETS_SQL,
    "group_commit_anomalies": GROUP_COMMIT_ANOMALIES_SQL,
    "subscribe_topics": SUBSCRIBE_TOPICS_SQL,
    "start_earliest": START_EARLIEST_SQL,
    "start_latest": START_LATEST_SQL,
    "resume_committed": RESUME_COMMITTED_SQL,
    "launch_args_check": LAUNCH_ARGS_CHECK_SQL,
    "cell_latest_versions": CELL_LATEST_VERSIONS_SQL,
    "kv_expire": KV_EXPIRE_SQL,
    "kv_get": KV_GET_SQL,
    "kv_exists": KV_EXISTS_SQL,
    "kv_delete": KV_DELETE_SQL,
    "kv_set": KV_SET_SQL,
    "kv_set_if_absent": KV_SET_IF_ABSENT_SQL,
    "process_partitions": PROCESS_PARTITIONS_SQL,
}
