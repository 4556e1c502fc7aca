"""Keyed-table calls applied to whole DataFrames of keys or writes at once.

A batch of lookups becomes one join between the probes and the table's visible cells, instead of
one remote call per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.ttl import expires_ms, ttl_ms
from keyedlog.operators.cells import cell_versions, live_at, newest_versions

ROW = ["table_name", "row_key"]


def calls_of(calls: DataFrame, *ops: str) -> DataFrame:
    """Calls of the given operations with ``call_ms`` (epoch ms of the call)."""
    return calls.where(F.col("op").isin(list(ops))).withColumn("call_ms", F.unix_millis("call_ts"))


def usable_key(col: str = "row_key"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def write_calls(calls: DataFrame, *ops: str) -> DataFrame:
    """Write calls with their TTL and expiry, and whether they can apply at all."""
    w = calls_of(calls, *ops)
    ttl = ttl_ms(F.col("timeout"), F.col("time_unit"))
    return (w.withColumn("ttl_ms", ttl)
            .withColumn("expires_ms", expires_ms(F.col("call_ms"), F.col("ttl_ms")))
            .withColumn("usable", usable_key() & F.col("val").isNotNull()))


def kv_expire(calls: DataFrame, cut_ms: int) -> DataFrame:
    """TTL and expiry of every write call, and whether it is live at ``cut_ms``."""
    w = write_calls(calls, "set", "set_if_absent")
    live = (F.col("call_ms") <= F.lit(cut_ms)) & live_at(F.col("expires_ms"), F.lit(cut_ms))
    return w.select("call_id", "ttl_ms", "expires_ms", live.alias("live_at_cut"))


def kv_get(cells: DataFrame, calls: DataFrame) -> DataFrame:
    """Each get call's live family ``i`` cells as (qualifier, val) rows; a call with none gives one
    row with NULLs."""
    gets = calls_of(calls, "get").select("call_id", "table_name", "row_key", "call_ms")
    fam = newest_versions(cells.where(F.col("family") == "i")).select(
        *ROW, "qualifier", F.col("val").alias("_val"), "expires_ms")
    cond = ((gets["table_name"] == fam["table_name"]) & (gets["row_key"] == fam["row_key"])
            & live_at(fam["expires_ms"], gets["call_ms"]))
    j = gets.join(fam, cond, "left")
    return j.select(gets["call_id"], gets["row_key"], fam["qualifier"], F.col("_val").alias("val"))


def kv_exists(cells: DataFrame, calls: DataFrame) -> DataFrame:
    """Each exists call: whether its row has a live cell in any family at the call's time."""
    probes = calls_of(calls, "exists").select("call_id", "table_name", "row_key", "call_ms")
    newest = newest_versions(cells).select(*ROW, "expires_ms")
    cond = ((probes["table_name"] == newest["table_name"]) & (probes["row_key"] == newest["row_key"])
            & live_at(newest["expires_ms"], probes["call_ms"]))
    j = probes.join(newest, cond, "left")
    return j.groupBy(probes["call_id"], probes["row_key"]).agg(
        (F.count(newest["table_name"]) > 0).alias("present"))


def kv_delete(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells left after deleting whole rows for a batch of (table_name, row_key); unknown keys
    change nothing and expired versions stay as stored."""
    v = cell_versions(cells).distinct()
    doomed = keys.where(usable_key()).select(*ROW).distinct()
    return v.join(doomed, ROW, "left_anti").select(
        *ROW, "family", "qualifier", "val", "write_ms", "ttl_ms")


def own_cells(cells: DataFrame) -> DataFrame:
    """Newest version of the job's own cell (family ``i``, qualifier ``i``) of every row."""
    return newest_versions(cells.where((F.col("family") == "i") & (F.col("qualifier") == "i")))


def kv_set(cells: DataFrame, calls: DataFrame, as_of_ms: int) -> DataFrame:
    """Upsert: the last write per key wins, stored or called, with its own expiry; keys whose
    latest write is live at ``as_of_ms``.  An overwritten value never comes back."""
    stored = own_cells(cells).select(
        *ROW, "val", "write_ms", "expires_ms", (F.col("write_ms") * 1000).alias("_us"), F.lit(-1).cast("bigint").alias("_seq"))
    sets = write_calls(calls, "set").where(F.col("usable")).select(
        *ROW, "val", F.col("call_ms").alias("write_ms"), "expires_ms",
        F.unix_micros("call_ts").alias("_us"), F.col("call_id").alias("_seq"))
    latest = stored.unionByName(sets).groupBy(*ROW).agg(
        F.max(F.struct("_us", "_seq", "write_ms", "val", "expires_ms")).alias("_w"))
    return latest.where(live_at(F.col("_w.expires_ms"), F.lit(as_of_ms))).select(
        *ROW, F.col("_w.val").alias("val"), F.col("_w.write_ms").alias("write_ms"),
        F.col("_w.expires_ms").alias("expires_ms"))


def kv_set_if_absent(cells: DataFrame, calls: DataFrame, at_ms: int) -> DataFrame:
    """Set-if-absent of one batch of calls (no TTL) at one instant, with an applied flag per call.

    The first usable call of each key, in (call_ts, call_id) order, applies when the key has no
    live value; unusable calls apply nowhere and block nothing.
    """
    live = own_cells(cells).where(live_at(F.col("expires_ms"), F.lit(at_ms))).select(*ROW)
    w = write_calls(calls, "set_if_absent")
    first = (w.where(F.col("usable")).groupBy(*ROW)
             .agg(F.min(F.struct("call_ts", "call_id")).alias("_first"))
             .join(live, ROW, "left_anti")
             .select(F.col("_first.call_id").alias("call_id"), F.lit(True).alias("_applied")))
    return w.join(first, "call_id", "left").select(
        "call_id", *ROW, F.coalesce("_applied", F.lit(False)).alias("applied"))
