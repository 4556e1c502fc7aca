"""JSON message bodies as Spark column expressions.

All parsing runs in the JVM through ``from_json``: no Python per row.  The parser accepts
single-quoted strings and unquoted field names, ignores text after the first complete object
and keeps the last value of a repeated field, which is how the job reads its messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_ID_VAL_SCHEMA = "id string, val string, _corrupt_record string"

# Reasons a message cannot become an id-to-val write, in the order they are tested.
REASONS = ["no_payload", "malformed", "missing_id", "empty_id", "missing_val"]


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text as UTF-8; each maximal ill-formed sequence becomes one U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def looks_like_object(body: Column) -> Column:
    """The first non-blank character of the body opens an object."""
    return F.regexp_like(body, F.lit(r"^[ \t\r\n]*\{"))


def parse_id_val(body: Column) -> Column:
    """Struct ``(id, val, _corrupt_record)`` of a decoded body."""
    return F.from_json(body, _ID_VAL_SCHEMA, JSON_OPTIONS)


def with_id_val(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id``, ``val`` and ``reason`` read from the raw ``value`` bytes.

    ``reason`` is NULL when the message can become a write, otherwise the first of
    :data:`REASONS` that applies.

    The body is decoded once and parsed once per row.  The parsed fields come out of a one-row
    ``inline_outer``: the optimizer pushes filters (say ``reason IS NULL``) through projections
    by substituting their expressions, which would parse every body again inside the filter and
    below any preceding shuffle; it cannot push them below a generator whose output they read.
    """
    raw = F.col(value_col)
    keep = [c for c in df.columns if c not in ("id", "val", "reason")]
    decoded = df.select("*", decode_utf8(value_col).alias("_body"))
    parsed_row = F.struct(parse_id_val(F.col("_body")).alias("_parsed"),
                          looks_like_object(F.col("_body")).alias("_head"))
    parsed = decoded.select("*", F.inline_outer(F.array(parsed_row)))
    obj = F.col("_head") & F.col("_parsed._corrupt_record").isNull()
    id_ = F.when(obj, F.col("_parsed.id"))
    val = F.when(obj, F.col("_parsed.val"))
    reason = (
        F.when(raw.isNull() | (F.octet_length(raw) == 0), F.lit("no_payload"))
        .when(~obj, F.lit("malformed"))
        .when(id_.isNull(), F.lit("missing_id"))
        .when(id_ == "", F.lit("empty_id"))
        .when(val.isNull(), F.lit("missing_val"))
    )
    return parsed.select(*keep, id_.alias("id"), val.alias("val"), reason.alias("reason"))


def write_ms(ts: Column | str = "timestamp") -> Column:
    """Epoch milliseconds of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def utc_day(ts: Column | str = "timestamp") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_millis(c) / F.lit(86_400_000)).cast("int"))


def utc_day_of_ms(ms: Column | str) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(F.floor(c / F.lit(86_400_000)).cast("int"))


def ts_literal(ms: int) -> Column:
    """A timestamp literal from epoch milliseconds; folds to a constant, so filters push down."""
    return F.timestamp_millis(F.lit(ms))


FIELDS_TYPE = "array<struct<field:string,value:string,type:string>>"


def with_top_level_fields(df: DataFrame, body: Column, out: str = "fields") -> DataFrame:
    """Add ``out``: array of ``struct(field, value, type)`` for the top-level fields of a body.

    Fields are in body order; a repeated name appears once, at its first position, with its
    last value.  ``value`` is the text rendering of ``extract_fields`` (NULL for JSON null) and
    ``type`` one of array, boolean, null, number, object, string.  NULL when the body is not one
    JSON object.

    The body is parsed twice (values as text, and as variants for their JSON type) in a
    projection of its own; the field arrays are built in the next one, so the parsers run once
    per row rather than once per reference inside the array lambdas.  Only bodies that repeat a
    name need the search for its last value.
    """
    keep = [c for c in df.columns if c != out]
    # Without this setting a name repeated inside a nested object hides the types of all fields.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.select("*", looks_like_object(body).alias("_tf_obj"),
                       F.from_json(body, "map<string,string>", JSON_OPTIONS).alias("_tf_text"),
                       F.from_json(body, "map<string,variant>", JSON_OPTIONS).alias("_tf_var"))
    arrays = parsed.select(
        "*", F.map_keys("_tf_text").alias("_tf_k"), F.map_values("_tf_text").alias("_tf_v"),
        F.transform(F.transform(F.map_values("_tf_var"), F.schema_of_variant), _json_type).alias("_tf_t"))
    keys, vals, types = F.col("_tf_k"), F.col("_tf_v"), F.col("_tf_t")
    rkeys, rvals, rtypes = F.reverse(keys), F.reverse(vals), F.reverse(types)
    n = F.size(keys)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def last_of(arr, i):
        return F.element_at(arr, F.array_position(rkeys, F.element_at(keys, i)).cast("int"))

    entries = F.transform(idx, lambda i: F.struct(
        F.element_at(keys, i).alias("field"), last_of(rvals, i).alias("value"),
        last_of(rtypes, i).alias("type"), i.alias("pos")))
    firsts = F.filter(entries, lambda e: F.array_position(keys, e["field"]) == e["pos"])
    dedup = F.transform(firsts, lambda e: F.struct(e["field"].alias("field"), e["value"].alias("value"),
                                                   e["type"].alias("type")))
    ok = F.col("_tf_obj") & F.col("_tf_text").isNotNull()
    searched = (F.size(F.array_distinct(keys)) < n) | types.isNull()
    fields = (F.when(ok & searched & (n > 0), dedup.cast(FIELDS_TYPE))
              .when(ok, F.arrays_zip(keys, vals, types).cast(FIELDS_TYPE)))
    return arrays.select(*keep, fields.alias(out))


def variant_type(v: Column) -> Column:
    """JSON type of a variant: array, boolean, null, number, object or string."""
    return _json_type(F.schema_of_variant(v))


def _json_type(t: Column) -> Column:
    return (F.when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .otherwise("number"))


def _json_string(s: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped)."""
    arr = F.to_json(F.array(s))
    escaped = F.regexp_extract(arr, r"(?s)^\[(.*)\]$", 1)
    # Most strings hold nothing that JSON escapes.
    return F.when(~F.regexp_like(s, F.lit(r'[\x00-\x1f"\\]')), F.concat(F.lit('"'), s, F.lit('"'))).otherwise(escaped)


def render_object(fields: Column) -> Column:
    """Compact JSON text of an array of ``struct(field, value, type)``."""
    parts = F.transform(fields, lambda e: F.concat(
        _json_string(e["field"]), F.lit(":"),
        F.when(e["type"] == "string", _json_string(e["value"]))
         .when(e["type"] == "null", F.lit("null"))
         .otherwise(e["value"])))
    return F.when(fields.isNotNull(), F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")))


# Compact JSON of up to 64 simple fields, in which nothing is escaped.  Longer numbers, and those with a
# fraction or an exponent, may be written in another way.
_TEXT = r'"[^"\\\x00-\x1f]*+"'
_COMPACT = rf"^\{{{_TEXT}:(?:{_TEXT}|true|false|null|0|-?[1-9][0-9]{{0,17}}+)(?:,{_TEXT}:(?:{_TEXT}|true|false|null|0|-?[1-9][0-9]{{0,17}}+)){{0,63}}+\}}\z"


def with_object_text(df: DataFrame, body: Column, out: str = "message") -> DataFrame:
    """Add ``out``: the body as :func:`render_object` writes its fields, NULL when it is not one JSON object.

    A body that already is compact JSON and repeats no name is its own text.  Only the others are
    taken apart, which costs many times more.
    """
    names = F.json_object_keys(body)
    compact = F.regexp_like(body, F.lit(_COMPACT)) & (F.size(F.array_distinct(names)) == F.size(names))
    told = df.select("*", F.when(compact, body).alias("_compact"))
    fields = with_top_level_fields(told, F.when(F.col("_compact").isNull(), body), "_fields")
    return fields.select(*[c for c in df.columns if c != out], F.coalesce("_compact", render_object(F.col("_fields"))).alias(out))


def position_key(topic: str = "topic", partition: str = "partition", offset: str = "offset") -> Column:
    """``topic:partition:offset``, the message's position as one string."""
    return F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def audit_line(key: Column, message: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """The one-line audit text logged for a message before it is written."""
    return F.concat(
        F.lit("Message{key='"), key, F.lit("', message="), message, F.lit(", topic='"), topic,
        F.lit("', partition="), partition.cast("string"), F.lit(", offset="), offset.cast("string"),
        F.lit("}"))
