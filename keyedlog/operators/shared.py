"""Messages and store calls as changes and reads of one keyed table.

Both sources meet in one order: time in milliseconds, messages before calls at equal times, messages by
(topic, partition, offset) and calls by id.  A message sets its key for a fixed time if it has no live
value; calls do what they say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.payload import with_id_val, write_ms
from keyedlog.functions.ttl import expires_ms, ttl_ms
from keyedlog.operators.cells import newest_versions
from keyedlog.operators.timeline import BEFORE_ALL, applied_changes, change_id, seen_cells
from keyedlog.schemas import DEFAULT_TTL_MS, POSITION

STORED, MESSAGE, CALL = range(3)
KEY = ["key"]
EVENTS = ("key string, at_ms bigint, id struct<source:int,topic:string,partition:int,offset:bigint>, op string, "
          "val string, write_ms bigint, expires_ms bigint, writer string")
EVENT_COLUMNS = [c.split()[0] for c in EVENTS.split(", ")]


def message_events(records: DataFrame, ttl: int = DEFAULT_TTL_MS) -> DataFrame:
    """Every message with a valid body as a conditional write; copies of a message are equal rows."""
    valid = with_id_val(records.select(*POSITION, "timestamp", "value")).where(F.col("reason").isNull())
    at = write_ms("timestamp")
    return valid.select(
        F.col("id").alias("key"), at.alias("at_ms"), change_id(MESSAGE, *map(F.col, POSITION)).alias("id"),
        F.lit("set_if_absent").alias("op"), "val", at.alias("write_ms"), (at + F.lit(ttl)).alias("expires_ms"), F.lit("message").alias("writer"))


def call_events(calls: DataFrame, table_name: str) -> DataFrame:
    """The calls on one table that can have an effect or an answer: those with a key and, to write, a value."""
    writes = F.col("op").isin("set", "set_if_absent")
    usable = calls.where((F.col("table_name") == table_name) & (F.col("row_key") != "") & (~writes | F.col("val").isNotNull()))
    at = F.unix_millis("call_ts")
    return usable.select(
        F.col("row_key").alias("key"), at.alias("at_ms"), change_id(CALL, F.lit(""), F.lit(0), F.col("call_id")).alias("id"), "op", "val",
        at.alias("write_ms"), expires_ms(at, ttl_ms(F.col("timeout"), F.col("time_unit"))).alias("expires_ms"), F.lit("call").alias("writer"))


def stored_cells(cells: DataFrame, table_name: str) -> DataFrame:
    """The newest cells of an exported table, with ``family`` and ``qualifier``, as events before all others."""
    newest = newest_versions(cells.where(F.col("table_name") == table_name))
    return newest.select(
        F.col("row_key").alias("key"), F.lit(BEFORE_ALL).alias("at_ms"), change_id(STORED, F.lit(""), F.lit(0), F.lit(0).cast("long")).alias("id"),
        F.lit("set").alias("op"), "val", "write_ms", "expires_ms", F.lit("stored").alias("writer"), "family", "qualifier")


def is_own() -> Column:
    """The cell that messages and calls write."""
    return (F.col("family") == "i") & (F.col("qualifier") == "i")


def apply_events(cells: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Changes that take effect, and the cells found by every read, of ``events`` on a table's ``cells``.

    The first includes the table's own cells; the second has a row per live cell, and one without a
    cell for a read that finds none.
    """
    reads = events.where(F.col("op").isin("get", "exists"))
    changes = events.where(~F.col("op").isin("get", "exists"))
    applied = applied_changes(cells.where(is_own()).select(*EVENT_COLUMNS).unionByName(changes), KEY)
    found = seen_cells(reads, applied, cells.where(~is_own()), KEY)
    return applied, reads.select("id", "key", "at_ms", "op").join(found, "id", "left")


def gets_as_of(records: DataFrame, cells: DataFrame, calls: DataFrame, table_name: str) -> DataFrame:
    """What each get call saw at its own time: one row per live cell of family ``i``, or one without a cell."""
    asked = calls.where((F.col("op") == "get") & (F.col("table_name") == table_name)).select("call_id", "row_key")
    # No call sees another key than its own.
    keys = asked.select(F.col("row_key").alias("key")).distinct()
    events = (message_events(records).join(keys, "key", "left_semi").distinct()
              .unionByName(call_events(calls.where(F.col("op") != "exists"), table_name).join(keys, "key", "left_semi")))
    _, found = apply_events(stored_cells(cells, table_name).join(keys, "key", "left_semi"), events)
    seen = found.where(F.col("family") == "i").select(F.col("id.offset").alias("call_id"), "qualifier", "val", "write_ms")
    return asked.join(seen, "call_id", "left")
