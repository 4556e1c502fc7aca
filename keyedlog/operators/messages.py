"""Per-message projections of the log: decoding, field extraction, validation, envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedlog.functions.payload import (audit_line, decode_utf8, position_key, render_object,
                                        with_id_val, with_top_level_fields, write_ms)
from keyedlog.schemas import POSITION


def distinct_positions(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies are identical rows, so a plain ``distinct`` removes them: a hash
    aggregation on every column, partially aggregated before its shuffle (``dropDuplicates`` on
    the position would need a sort aggregate because of the binary body).
    """
    return records.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; every row of the log, copies included."""
    return records.select("topic", "partition", "offset",
                          decode_utf8("key").alias("key_text"), decode_utf8("value").alias("value_text"))


def extract_fields(records: DataFrame) -> DataFrame:
    """Top-level ``id`` and ``val`` of every body as text (NULL when absent or not an object)."""
    return with_id_val(records.select("topic", "partition", "offset", "value")).select(
        "topic", "partition", "offset", "id", "val")


def validate_messages(records: DataFrame) -> DataFrame:
    """Per distinct position: id, val and the reason it cannot become a write (NULL if it can).

    The body is parsed before the position shuffle so only the small parsed columns move.
    """
    parsed = with_id_val(records.select("topic", "partition", "offset", "value")).select(
        "topic", "partition", "offset", "id", "val", "reason")
    return parsed.distinct()


def valid_writes(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Messages that become writes: ``key, val, write_ms, topic, partition, offset``.

    With ``distinct=False`` redelivered copies are kept; first-write-wins folds are unaffected by
    identical copies, so they can skip the position shuffle.
    """
    parsed = with_id_val(records.select("topic", "partition", "offset", "timestamp", "value"))
    writes = parsed.where(F.col("reason").isNull()).select(
        F.col("id").alias("key"), "val", write_ms("timestamp").alias("write_ms"),
        "topic", "partition", "offset")
    return writes.distinct() if distinct else writes


def quarantine(records: DataFrame) -> DataFrame:
    """Messages that cannot become writes, with reason and the body decoded as text."""
    parsed = with_id_val(records.select("topic", "partition", "offset", "timestamp", "value"))
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "reason", decode_utf8("value").alias("body"))
    return bad.distinct()


def payload_fields(records: DataFrame) -> DataFrame:
    """One row per (position, top-level field) of object bodies, with text value and JSON type."""
    once = records.select("topic", "partition", "offset", "value").distinct()
    fields = with_top_level_fields(once, decode_utf8("value"), "_f")
    # inline_outer: plain inline makes the optimizer push a size(_f) > 0 filter below the
    # parse, evaluating the parsers twice.
    return (fields.select("topic", "partition", "offset", F.inline_outer("_f"))
            .where(F.col("field").isNotNull()))


def message_envelope(records: DataFrame) -> DataFrame:
    """Position key, body re-rendered as compact JSON (NULL if not an object), topic .. timestamp."""
    fields = with_top_level_fields(records, decode_utf8("value"), "_f")
    return fields.select(
        position_key().alias("key"), render_object(F.col("_f")).alias("message"),
        "topic", "partition", "offset", "timestamp")


def format_messages(records: DataFrame) -> DataFrame:
    """The audit line of every distinct message whose body is one JSON object."""
    env = message_envelope(distinct_positions(records.select("topic", "partition", "offset",
                                                             "timestamp", "value")))
    line = F.when(F.col("message").isNotNull(), audit_line(
        F.col("key"), F.col("message"), F.col("topic"), F.col("partition"), F.col("offset")))
    # The filter sits above a generator so the optimizer cannot push it below the parse and
    # evaluate the parsers a second time.
    return (env.select("topic", "partition", "offset", F.explode_outer(F.array(line)).alias("line"))
            .where(F.col("line").isNotNull()))
