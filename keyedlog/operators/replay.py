"""Replay of a keyed-table call log, in order, on top of exported tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.ttl import expires_ms, ttl_ms
from keyedlog.operators.cells import newest_versions
from keyedlog.operators.timeline import BEFORE_ALL, accepted_conditional, applied_changes, change_id, live_values, seen_cells

ROW = ["table_name", "row_key"]
WRITES = ("set", "set_if_absent")


def stored_changes(cells: DataFrame) -> DataFrame:
    """The values of exported tables (family and qualifier ``i``) as sets before every call."""
    own = newest_versions(cells.where((F.col("family") == "i") & (F.col("qualifier") == "i")))
    return own.select(*ROW, F.lit(BEFORE_ALL).alias("at_ms"), change_id(0, F.lit(""), F.lit(0), F.lit(0).cast("long")).alias("id"),
                      F.lit("set").alias("op"), "val", "write_ms", "expires_ms")


def other_cells(cells: DataFrame) -> DataFrame:
    """Newest versions of the exported cells that no call writes."""
    return newest_versions(cells.where((F.col("family") != "i") | (F.col("qualifier") != "i")))


def ordered_calls(calls: DataFrame) -> DataFrame:
    """Calls with their place in (call_ts, call_id) order and whether they can take effect.

    A call without a row key, or a write without a value, is not ``usable``.
    """
    at = F.unix_millis("call_ts")
    ttl = ttl_ms(F.col("timeout"), F.col("time_unit"))
    return calls.select(
        *ROW, at.alias("at_ms"), change_id(2, F.lit(""), F.unix_micros("call_ts") % 1000, F.col("call_id")).alias("id"), "op", "val",
        at.alias("write_ms"), expires_ms(at, ttl).alias("expires_ms"), "call_id",
        ((F.coalesce("row_key", F.lit("")) != "") & (~F.col("op").isin(*WRITES) | F.col("val").isNotNull())).alias("usable"))


def changing(calls: DataFrame) -> DataFrame:
    """The usable calls that can change a table."""
    return calls.where(F.col("usable") & F.col("op").isin(*WRITES, "delete")).select(
        *ROW, "at_ms", "id", "op", "val", "write_ms", "expires_ms")


def conditional_writes(calls: DataFrame) -> DataFrame:
    """The set-if-absent calls that apply, with their own times-to-live, on an empty table."""
    writes = ordered_calls(calls.where(F.col("op") == "set_if_absent")).where("usable")
    accepted = accepted_conditional(writes.select(*ROW, "at_ms", "id", "expires_ms"), ROW)
    return writes.join(accepted, "id", "left_semi").select("call_id", *ROW, "val", "write_ms", "expires_ms")


def replayed_tables(cells: DataFrame, calls: DataFrame, as_of_ms: int) -> DataFrame:
    """Values of the exported tables live at ``as_of_ms`` after all calls."""
    applied = applied_changes(stored_changes(cells).unionByName(changing(ordered_calls(calls))), ROW)
    return live_values(applied, ROW, as_of_ms).select(*ROW, "val", "write_ms", "expires_ms")


def as_json_object(found: DataFrame, by: Sequence[str]) -> DataFrame:
    """``result``: the cells found as one JSON object of qualifier to value, qualifiers in order."""
    pairs = F.sort_array(F.collect_list(F.struct("qualifier", "val")))
    return found.groupBy(*by).agg(F.to_json(F.map_from_entries(pairs)).alias("result"))


def call_outcomes(cells: DataFrame, calls: DataFrame) -> DataFrame:
    """``call_id, op, result``: the answer of every call when the log is replayed in order."""
    calls = ordered_calls(calls)
    applied = applied_changes(stored_changes(cells).unionByName(changing(calls)), ROW)
    reads = calls.where(F.col("usable") & F.col("op").isin("get", "exists"))
    found = seen_cells(reads, applied, other_cells(cells), ROW).join(reads.select("id", "op"), "id")
    answers = (as_json_object(found.where((F.col("op") == "get") & (F.col("family") == "i")), ["id"])
               .unionByName(found.where(F.col("op") == "exists").select("id", F.lit("true").alias("result")).distinct())
               .unionByName(applied.where(F.col("op") == "set_if_absent").select("id", F.lit("true").alias("result"))))
    result = (F.when(~F.col("usable"), "error").when(F.col("op").isin("set", "delete"), "ok")
              .when(F.col("op") == "get", F.col("result")).otherwise(F.coalesce("result", F.lit("false"))))
    return calls.join(answers, "id", "left").select("call_id", "op", result.alias("result"))
