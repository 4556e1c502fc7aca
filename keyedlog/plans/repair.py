"""Repairs of a first-write-wins table: messages delivered far too late, and quarantined ones mended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.payload import JSON_OPTIONS, decode_utf8, with_id_val, with_top_level_fields
from keyedlog.operators.cells import live_at
from keyedlog.operators.dedup import first_write_wins
from keyedlog.operators.messages import valid_writes
from keyedlog.schemas import ACCEPTED_COLUMNS, DEFAULT_TTL_MS, POSITION, WRITE_ORDER
from keyedlog.session import stage


def late_repair(table: DataFrame, known: DataFrame, late: DataFrame, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Rows that ``late`` messages remove from and add to ``table``, with ``change`` telling which.

    ``table`` holds what was accepted of the ``known`` messages.  Nothing before a key's first late write
    can change, so that key alone is decided again, from there on, with the value then in force.  Keys
    without a late write are not read beyond their names.
    """
    table, new = stage(table.select(*ACCEPTED_COLUMNS), "table"), stage(valid_writes(late), "late-writes")
    place = F.struct(*WRITE_ORDER)
    since = stage(new.groupBy("key").agg(F.min(place).alias("_since")), "late-keys")
    stands = table.join(since, "key").where(place < F.col("_since"))
    seed = stands.groupBy("key").agg(F.max("expires_ms").alias("blocked_until"))
    again = valid_writes(known, distinct=False).join(since, "key").where(place >= F.col("_since")).drop("_since")
    decided = stage(first_write_wins(again.unionByName(new), ttl_ms, seed=seed).select(*ACCEPTED_COLUMNS), "decided-again")
    old = table.join(since, "key").where(place >= F.col("_since")).select(*ACCEPTED_COLUMNS)
    return (old.join(decided, POSITION, "left_anti").withColumn("change", F.lit("removed"))
            .unionByName(decided.join(old, POSITION, "left_anti").withColumn("change", F.lit("added"))).select("change", *ACCEPTED_COLUMNS))


def repaired(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` as ``changes`` (written beside it) leave it; its own files stay as they are."""
    removed = changes.where(F.col("change") == "removed").select(*POSITION)
    return table.join(removed, POSITION, "left_anti").select(*ACCEPTED_COLUMNS).unionByName(
        changes.where(F.col("change") == "added").select(*ACCEPTED_COLUMNS))


def mended(quarantined: DataFrame) -> DataFrame:
    """Quarantined messages (``topic, partition, offset, timestamp, body``) read again with two repairs:
    an array of exactly one object counts as the object, and a field ``ID`` as ``id`` where there is none.

    Adds ``id``, ``val`` and ``reason``, null for a message that is now valid.
    """
    items = F.from_json("body", "array<string>", JSON_OPTIONS)
    unwrapped = quarantined.withColumn("_items", F.when(F.col("body").rlike(r"^[ \t\r\n]*\["), items)).withColumn(
        "_value", F.when((F.size("_items") == 1) & F.element_at("_items", 1).rlike(r"^[ \t\r\n]*\{"), F.element_at("_items", 1)).otherwise(F.col("body")).cast("binary"))
    read = with_top_level_fields(with_id_val(unwrapped, "_value"), decode_utf8("_value"), "_fields")
    named = F.filter("_fields", lambda f: f["field"] == "ID")
    spare = F.when(~F.exists("_fields", lambda f: f["field"] == "id") & (F.size(named) == 1), named[0]["value"])
    id_ = F.coalesce("id", spare)
    reason = F.when(~F.col("reason").eqNullSafe("missing_id"), F.col("reason")).when(id_.isNull(), "missing_id").when(
        id_ == "", "empty_id").when(F.col("val").isNull(), "missing_val")
    return read.select(*POSITION, "timestamp", id_.alias("id"), "val", reason.alias("reason"))


def reprocess(quarantined: DataFrame, table: DataFrame, at_ms: int) -> DataFrame:
    """Outcome of every quarantined message when the mended ones are written at ``at_ms`` where their id
    has no live value in ``table``: ``written``, ``present`` or ``invalid``."""
    read = stage(mended(quarantined), "mended")
    live = table.where(live_at(F.col("expires_ms"), F.lit(at_ms))).select(F.col("key").alias("id")).distinct()
    order = F.struct("timestamp", *POSITION)
    first = (read.where("reason is null").join(live, "id", "left_anti").groupBy("id").agg(F.min(order).alias("_first"))
             .select(*[F.col(f"_first.{c}").alias(c) for c in POSITION], F.lit("written").alias("_outcome")))
    outcome = F.when(F.col("reason").isNotNull(), "invalid").otherwise(F.coalesce("_outcome", F.lit("present")))
    return read.join(first, POSITION, "left").select(*POSITION, "timestamp", "id", "val", "reason", outcome.alias("outcome"))


def reprocessed_writes(outcomes: DataFrame, at_ms: int, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """The rows that :func:`reprocess` adds to the keyed table."""
    return outcomes.where(F.col("outcome") == "written").select(
        F.col("id").alias("key"), "val", F.lit(at_ms).alias("write_ms"), F.lit(at_ms + ttl_ms).alias("expires_ms"), *POSITION)
