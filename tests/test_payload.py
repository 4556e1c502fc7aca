"""Reading message bodies: decoding, id/val extraction, validation and rendering."""

import json

import pytest
from pyspark.sql import functions as F

from keyedlog.functions.payload import render_object, with_id_val, with_object_text, with_top_level_fields
from keyedlog.operators.messages import decode_records, format_messages, message_envelope

# Made-up message bodies covering the legal variants and every rejection reason.
BODIES = [
    ('{"id":"a","val":"x"}', "a", "x", None),
    ('{"id":7,"val":true}', "7", "true", None),
    ('{"id":"b","val":1.50}', "b", "1.5", None),
    ('{"id":"b","val":1e3}', "b", "1000.0", None),
    ('{"id":"c","val":{"k": [1, 2]}}', "c", '{"k":[1,2]}', None),
    ('{"id":"d","val":"x","extra":1}', "d", "x", None),
    ('{"id":"e","val":""}', "e", "", None),
    ('{"id":"键","val":"值"}', "键", "值", None),
    ("{'id':'f','val':'x'}", "f", "x", None),
    ('{id:"g",val:"x"}', "g", "x", None),
    ('{"id":"h","id":"i","val":"x"}', "i", "x", None),
    ('{"id":"n","val":"x"} junk', "n", "x", None),
    ('\n  {"id": " sp ", "val": "x"}\n', " sp ", "x", None),
    ('{"ID":"j","val":"x"}', None, "x", "missing_id"),
    ("{}", None, None, "missing_id"),
    ('{"id":null,"val":"x"}', None, "x", "missing_id"),
    ('{"id":"","val":"x"}', "", "x", "empty_id"),
    ('{"id":"k"}', "k", None, "missing_val"),
    ('{"id":"k","val":null}', "k", None, "missing_val"),
    ('{"id":"l","val":', None, None, "malformed"),
    ('{"id":"o","val":"x",}', None, None, "malformed"),
    ('[{"id":"m","val":"x"}]', None, None, "malformed"),
    ("42", None, None, "malformed"),
    ("null", None, None, "malformed"),
    ('"text"', None, None, "malformed"),
    ("   ", None, None, "malformed"),
    ("", None, None, "no_payload"),
    (None, None, None, "no_payload"),
]


@pytest.fixture(scope="module")
def bodies(spark):
    data = [(i, None if b is None else b.encode("utf-8")) for i, (b, *_rest) in enumerate(BODIES)]
    return spark.createDataFrame(data, "i int, value binary")


def test_id_val_and_reason(bodies):
    got = {r.i: (r.id, r.val, r.reason) for r in with_id_val(bodies).collect()}
    for i, (_, id_, val, reason) in enumerate(BODIES):
        assert got[i] == (id_, val, reason), BODIES[i]


def test_invalid_utf8_is_replaced_per_maximal_subpart(spark):
    # Made-up byte strings with ill-formed UTF-8 sequences.
    raw = [bytes([0x61, 0xFF, 0xFE, 0x62]), bytes([0xE2, 0x82, 0x61]), bytes([0xF0, 0x9F, 0x98]),
           bytes([0xED, 0xA0, 0x80]), "café".encode(), b"", None]
    df = spark.createDataFrame([("t", 0, i, None, v) for i, v in enumerate(raw)],
                               "topic string, partition int, offset bigint, key binary, value binary")
    got = {r.offset: r.value_text for r in decode_records(df).collect()}
    for i, v in enumerate(raw):
        assert got[i] == (None if v is None else v.decode("utf-8", "replace"))


def test_top_level_fields_keep_body_order_and_last_value(spark):
    body = '{"b": 1, "a": "x", "b": [1, {"z": 2, "y": null}], "n": null, "t": true, "f": 2.50}'
    df = spark.createDataFrame([(body,)], "body string")
    parsed = with_top_level_fields(df, F.col("body"), "f")
    fields = parsed.select(F.inline("f")).collect()
    assert [tuple(r) for r in fields] == [
        ("b", '[1,{"z":2,"y":null}]', "array"), ("a", "x", "string"), ("n", None, "null"),
        ("t", "true", "boolean"), ("f", "2.5", "number")]
    rendered = parsed.select(render_object(F.col("f"))).first()[0]
    assert rendered == '{"b":[1,{"z":2,"y":null}],"a":"x","n":null,"t":true,"f":2.5}'


def test_envelope_and_audit_line(spark):
    data = [("pay.events", 3, 1207, None, b'{"id": "a", "val": "q\\"x"}'),
            ("pay.events", 3, 1207, None, b'{"id": "a", "val": "q\\"x"}'),
            ("pay.events", 3, 1208, None, b"[1]")]
    df = spark.createDataFrame(
        [(t, p, o, None, v) for t, p, o, _, v in data],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    env = message_envelope(df).collect()
    assert len(env) == 3
    assert {r.message for r in env} == {'{"id":"a","val":"q\\"x"}', None}
    lines = format_messages(df).collect()
    assert [r.line for r in lines] == [
        "Message{key='pay.events:3:1207', message={\"id\":\"a\",\"val\":\"q\\\"x\"}, topic='pay.events', "
        "partition=3, offset=1207}"]


def test_bodies_with_nan_are_malformed_and_nested_repeats_keep_types(spark):
    bodies = ['{"id":"a","val":NaN}', '{"id":"a","val":"x","o":{"k":1,"k":2}}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    fields = {r.n: r.fields for r in with_top_level_fields(df, F.col("body")).collect()}
    assert fields[0] is None
    assert [(f.field, f.type) for f in fields[1]] == [("id", "string"), ("val", "string"), ("o", "object")]


def test_each_field_has_its_type_read_once(spark):
    df = spark.createDataFrame([('{"a": 1}',)], "body string").repartition(2)
    plan = with_top_level_fields(df, F.col("body"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("schema_of_variant(") == 1


def test_rendering_escapes_what_json_must(spark):
    odd = {"q": 'a"b', "back\\slash": "c\\d", "lines": "e\nf\tg\u0001", "plain": "h/i \x7f é \u2028 😀", "": ""}  # made up
    df = spark.createDataFrame([(json.dumps(odd),), ("{}",)], "body string")
    got = [r[0] for r in with_top_level_fields(df, F.col("body"), "f").select(render_object(F.col("f"))).collect()]
    assert got[0] == json.dumps(odd, ensure_ascii=False, separators=(",", ":")) and got[1] == "{}"


def test_object_text_equals_rendered_fields(spark):
    """Bodies that are their own text, and others that only look alike."""
    bodies = ['{"a":1}', '{"a":"x","b":null,"c":true,"d":-5}', '{"":0}', '{"é":" \x7f"}', '{"a":1,"a":2}', '{"a":-0}', '{"a":1.50}',
              '{"a":1234567890123456789012}', '{"a":"x\\"y"}', '{"a":1}\n', '{"a":1} x', '{"a" :1}', "{'a':1}", "{a:1}", '{"a":[1, 2]}',
              '{"a":1,}', "{}", "[1]", "", None, "{" + ",".join(f'"k{i}":{i}' for i in range(70)) + "}"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    whole = with_top_level_fields(df, F.col("body"), "f").select("body", render_object(F.col("f")).alias("expected"))
    for row in with_object_text(whole, F.col("body"), "text").collect():
        assert row.text == row.expected, row.body
