"""Batch runs of the first-write-wins dedup job over the archived log."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedlog.operators.cells import newest_versions
from keyedlog.operators.dedup import first_write_wins, seed_from_expiry
from keyedlog.operators.messages import valid_writes
from keyedlog.operators.timeline import accepted_conditional, change_id
from keyedlog.schemas import ACCEPTED_COLUMNS, DAY_MS, DEFAULT_TTL_MS, POSITION
from keyedlog.session import scratch_path, scratch_scope, stage


def accepted_writes(records: DataFrame, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Accepted writes of a fresh first-write-wins table fed with the whole log."""
    acc = first_write_wins(valid_writes(records, distinct=False), ttl_ms)
    return acc.select(*ACCEPTED_COLUMNS)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table snapshot at ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_backfill(spark: SparkSession, records: DataFrame, table_path: str | None = None,
                   ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Rebuild the keyed table from the whole archived log in one batch run.

    Invalid bodies never become writes; the accepted writes are written as a new snapshot.
    """
    path = table_path or scratch_path(spark, "keyed-table")
    with scratch_scope(spark):
        return write_snapshot(accepted_writes(records, ttl_ms), path)


def stored_values(cells: DataFrame, table_names: Sequence[str] | None = None) -> DataFrame:
    """Newest family ``i``, qualifier ``i`` version of every row of the exported tables, with
    ``expires_ms`` (NULL when it never expires)."""
    own = cells.where((F.col("family") == "i") & (F.col("qualifier") == "i"))
    if table_names is not None:
        own = own.where(F.col("table_name").isin(list(table_names)))
    return newest_versions(own)


def dedup_into_existing(records: DataFrame, cells: DataFrame, table_name: str,
                        ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Set-if-absent of the log's writes into an existing table, respecting stored values.

    A stored value blocks writes up to its expiry (for ever without TTL).  Only newly accepted
    writes are returned; stored rows are never rewritten.
    """
    stored = stored_values(cells, [table_name])
    seed = seed_from_expiry(stored, "row_key", "expires_ms")
    acc = first_write_wins(valid_writes(records, distinct=False), ttl_ms, seed=seed)
    return acc.select(*ACCEPTED_COLUMNS)


def ttl_what_if(records: DataFrame, ttl_days: Sequence[int] = (1, 3, 10, 30)) -> DataFrame:
    """Accepted, distinct-key and suppressed counts of the dedup rule under several TTLs.

    The TTLs are independent of each other and are decided side by side.  A key's first write is always
    accepted, so every TTL keeps the same keys.
    """
    spark = records.sparkSession
    with scratch_scope(spark):
        writes = stage(valid_writes(records, distinct=False).drop("val").distinct(), "valid-writes")
        total, keys = writes.agg(F.count(F.lit(1)), F.count_distinct("key")).first()
        # At most one write of an instant is accepted; which one it is changes no count.
        instants = writes.select("key", "write_ms", F.lit("").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))

        def accepted(days: int) -> int:
            with scratch_scope(spark):
                return first_write_wins(instants, int(days) * DAY_MS, payload_cols=()).count()

        with ThreadPoolExecutor(max_workers=max(len(ttl_days), 1)) as pool:
            counts = list(pool.map(accepted, ttl_days))
    rows = [(int(d), n, keys, total - n) for d, n in zip(ttl_days, counts)]
    return spark.createDataFrame(rows, "ttl_days int, accepted bigint, keys bigint, suppressed bigint")


def compact_table(table: DataFrame, path: str, as_of_ms: int) -> DataFrame:
    """Sort an append-only keyed table into one current row per key and what it no longer needs.

    Writes every row below ``path`` in a folder by ``outcome``: ``kept`` is the new snapshot, and
    ``overwritten`` and ``expired`` are what was dropped from it.  The counts of dropped rows are
    logged.  Returns all rows with their outcome; ``table`` itself stays as it is.
    """
    newest = table.groupBy("key").agg(F.max("write_ms").alias("_newest"))
    outcome = (F.when(F.col("write_ms") < F.col("_newest"), "overwritten")
               .when(F.col("expires_ms") < F.lit(as_of_ms), "expired").otherwise("kept"))
    rows = table.join(newest, "key").select("key", "val", "write_ms", "expires_ms", outcome.alias("outcome"))
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    written = table.sparkSession.read.schema(rows.schema).parquet(path)
    dropped = {r["outcome"]: r["count"] for r in written.where("outcome <> 'kept'").groupBy("outcome").count().collect()}
    logging.getLogger(__name__).info("dropped %d overwritten and %d expired rows", dropped.get("overwritten", 0), dropped.get("expired", 0))
    return written
