"""Field listings, envelopes and approximate reports checked against exact Python answers."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyedlog import jobs
from keyedlog.operators import positions
from keyedlog.operators.messages import valid_writes
from keyedlog.sources.tables import read_records


def render(v):
    """Text of a value the way the field listing shows it."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def json_type(v):
    return ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
            else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")


@pytest.fixture(scope="module")
def standard_bodies(spark, data_dir):
    """Distinct positions whose body standard JSON reads as one object and nothing more."""
    root = f"{data_dir}/sf0.001"
    out = {}
    for r in read_records(spark, root).select("topic", "partition", "offset", "value").collect():
        try:
            text = bytes(r.value).decode("utf-8")
            obj = json.loads(text)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            out[(r.topic, r.partition, r.offset)] = obj
    return root, out


def test_field_listing_and_envelope(spark, standard_bodies):
    root, bodies = standard_bodies
    fields = defaultdict(list)
    for r in jobs.parse_json_payload(spark, root).collect():
        fields[(r.topic, r.partition, r.offset)].append((r.field, r.field_value))
    envelopes = {(r.topic, r.partition, r.offset): r.message for r in jobs.message_envelope(spark, root).collect()}
    for pos, obj in bodies.items():
        assert sorted(fields[pos]) == sorted((k, render(v)) for k, v in obj.items())
        assert envelopes[pos] == json.dumps(obj, separators=(",", ":"), ensure_ascii=False)


def test_field_profile(spark, standard_bodies):
    root, bodies = standard_bodies
    got = {(r.topic, r.field): (r.messages, r.nulls, r.types) for r in jobs.payload_field_profile(spark, root).collect()}
    seen = defaultdict(lambda: [0, 0, set()])
    for (topic, _, _), obj in bodies.items():
        for k, v in obj.items():
            row = seen[(topic, k)]
            row[0] += 1
            row[1] += v is None
            row[2].add(json_type(v))
    for key, (n, nulls, types) in seen.items():
        # Bodies that only the lenient reader accepts add to these counts, never remove.
        assert got[key][0] >= n and got[key][1] >= nulls
        assert set(got[key][2].split(",")) >= types


def within_rank(values, estimate, q, tolerance):
    ordered = sorted(values)
    n = len(ordered)
    lo = [i for i, v in enumerate(ordered, 1) if v == estimate]
    return bool(lo) and min(abs(r - q * n) for r in lo) <= tolerance * n + 1


def test_quantile_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rec = read_records(spark, root)
    sizes = defaultdict(list)
    for r in rec.where(F.col("value").isNotNull()).select(
            "topic", "partition", "offset", F.octet_length("value").alias("b")).distinct().collect():
        sizes[r.topic].append(r.b)
    for r in jobs.approx_body_size_quantiles(spark, root).collect():
        vals = sizes[r.topic]
        assert r.messages == len(vals) and r.max_bytes == max(vals)
        for q, est in ((0.5, r.p50_bytes), (0.95, r.p95_bytes), (0.99, r.p99_bytes)):
            assert within_rank(vals, est, q, 0.01)
    late = defaultdict(list)
    for r in positions.late_records(rec).collect():
        late[r.topic].append(r.lateness_ms)
    for r in jobs.approx_lateness_quantiles(spark, root).collect():
        vals = late[r.topic]
        assert r.late_messages == len(vals) and r.max_ms == max(vals)
        for q, est in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert within_rank(vals, est, q, 0.01)


def test_heavy_hitters_on_the_log(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = Counter(r.key for r in valid_writes(read_records(spark, root)).select("key").collect())
    n = sum(exact.values())
    got = {r.key: r.est_writes for r in jobs.approx_hot_ids(spark, root).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.0025 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n
