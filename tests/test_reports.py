"""Reports over validated messages and accepted writes, recomputed in plain Python."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyedlog import jobs
from keyedlog.operators.messages import validate_messages
from keyedlog.sources.tables import read_records

DAY = 86_400_000


def day_of(ms):
    return dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY)


@pytest.fixture(scope="module")
def log(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rec = read_records(spark, root)
    ts = {(r.topic, r.partition, r.offset): r.ms
          for r in rec.select("topic", "partition", "offset", F.unix_millis("timestamp").alias("ms")).collect()}
    checked = {(r.topic, r.partition, r.offset): (r.id, r.val, r.reason)
               for r in validate_messages(rec).collect()}
    writes = [(v[0], v[1], ts[k], *k) for k, v in checked.items() if v[2] is None]
    accepted = [tuple(r) for r in jobs.dedup_batch_backfill(spark, root).collect()]
    return root, ts, checked, writes, accepted


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_acceptance_summary(spark, log):
    root, ts, checked, writes, accepted = log
    acc = {(a[4], a[5], a[6]) for a in accepted}
    exp = defaultdict(lambda: [0, 0, 0])
    for k, (_, _, reason) in checked.items():
        row = exp[(k[0], day_of(ts[k]))]
        row[0] += 1
        row[1] += reason is not None
        row[2] += k in acc
    want = sorted((t, d, m, i, m - i, a, m - i - a) for (t, d), (m, i, a) in exp.items())
    assert collect(jobs.dedup_acceptance_summary(spark, root)) == want


def test_rejected_summary(spark, log):
    root, ts, checked, *_ = log
    per_topic = Counter(k[0] for k in checked)
    rej = Counter((k[0], v[2]) for k, v in checked.items() if v[2] is not None)
    got = {(r.topic, r.reason): (r.messages, r.share) for r in jobs.rejected_message_summary(spark, root).collect()}
    assert set(got) == set(rej)
    for k, n in rej.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(n / per_topic[k[0]])


def test_suppressed_conflicts_and_history(spark, log):
    root, ts, checked, writes, accepted = log
    acc_by_key = defaultdict(list)
    for a in accepted:
        acc_by_key[a[0]].append(a)
    acc_pos = {(a[4], a[5], a[6]) for a in accepted}
    want = []
    for w in writes:
        if (w[3], w[4], w[5]) in acc_pos:
            continue
        before = [a for a in acc_by_key[w[0]] if (a[2], a[4], a[5], a[6]) < (w[2], w[3], w[4], w[5])]
        kept = max(before, key=lambda a: (a[2], a[4], a[5], a[6]))
        if kept[1] != w[1]:
            want.append((w[0], w[3], w[4], w[5], w[2], w[1], kept[1], kept[2]))
    assert collect(jobs.suppressed_value_conflicts(spark, root)) == sorted(want)

    hist = defaultdict(list)
    for w in writes:
        hist[w[0]].append(w)
    want_h = sorted((k, len(ws), len(acc_by_key[k]), min(w[2] for w in ws), max(w[2] for w in ws),
                     len({w[3] for w in ws})) for k, ws in hist.items())
    assert collect(jobs.key_write_history(spark, root)) == want_h


def test_hot_ids_and_distinct_estimates(spark, log):
    root, ts, checked, writes, _ = log
    per = Counter(w[0] for w in writes)
    top = sorted(per.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r.rank, r.key, r.writes) for r in jobs.hot_ids_top(spark, root).orderBy("rank").collect()]
    assert got == [(i + 1, k, n) for i, (k, n) in enumerate(top)]
    groups = defaultdict(list)
    for w in writes:
        groups[(w[3], day_of(w[2]))].append(w[0])
    for r in jobs.approx_distinct_ids(spark, root).collect():
        keys = groups[(r.topic, r.day)]
        assert r.writes == len(keys)
        assert abs(r.est_ids - len(set(keys))) <= 0.05 * len(set(keys))
    assert len(groups) == jobs.approx_distinct_ids(spark, root).count()


def test_expiry_live_keys_changes_and_view(spark, log):
    root, _, _, _, accepted = log
    exp = defaultdict(list)
    for a in accepted:
        exp[day_of(a[3])].append(a[0])
    assert collect(jobs.expiry_schedule(spark, root)) == sorted((d, len(ks), len(set(ks))) for d, ks in exp.items())

    start = jobs.ms("2026-03-02T00:00:00Z")
    want_live = []
    for i in range(30):
        m = start + i * DAY
        want_live.append((m, len({a[0] for a in accepted if a[2] <= m <= a[3]})))
    got_live = [(r.ms, r.live_keys) for r in jobs.live_keys_daily(spark, root).select(
        F.unix_millis("at").alias("ms"), "live_keys").orderBy("ms").collect()]
    assert got_live == want_live

    def state(t):
        out = {}
        for a in accepted:
            if a[2] <= t and (a[0] not in out or a[2] > out[a[0]][2]):
                out[a[0]] = a
        return {k: a for k, a in out.items() if t <= a[3]}

    t1, t2 = jobs.ms("2026-03-10T00:00:00Z"), jobs.ms("2026-03-20T00:00:00Z")
    s1, s2 = state(t1), state(t2)
    want = []
    for k in set(s1) | set(s2):
        a, b = s1.get(k), s2.get(k)
        change = "inserted" if a is None else "expired" if b is None else "replaced" if a[2] != b[2] else None
        if change:
            want.append((k, change, a and a[1], b and b[1]))
    assert collect(jobs.keyed_table_changes(spark, root)) == sorted(want)

    view = state(jobs.SPAN_END)
    assert collect(jobs.keyed_table_current_view(spark, root)) == sorted(
        (k, a[1], a[2], a[3]) for k, a in view.items())


def test_id_variants(spark, log):
    root, _, _, writes, _ = log
    per = Counter(w[0] for w in writes)
    norm = {k: unicodedata.normalize("NFC", k).strip().lower() for k in per}
    variants = Counter(norm.values())
    want = sorted((norm[k], k, n, variants[norm[k]]) for k, n in per.items() if variants[norm[k]] > 1)
    assert collect(jobs.id_variant_collisions(spark, root)) == want
