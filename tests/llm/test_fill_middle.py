import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from keyedlog.llm.fill_middle import arrange, fill_in_middle, fill_in_middle_report, restore, restore_texts, rotate


def expected(doc_id, text):
    """The form written out directly, without rotations."""
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = min(h1 % (n + 1), h2 % (n + 1)), max(h1 % (n + 1), h2 % (n + 1))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rotation_exchanges_blocks():
    buffer = bytearray(b"xxabcdeyy")
    rotate(buffer, 2, 4, 7)
    assert buffer == b"xxcdeabyy"


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<>PSM aé漢😀\n", max_size=30), st.integers(0, 30), st.integers(0, 30), st.sampled_from(["psm", "spm"]))
def test_every_arrangement_can_be_undone(text, a, b, form):
    if any(s in text for s in ("<P>", "<S>", "<M>")):
        return
    a, b = sorted((min(a, len(text)), min(b, len(text))))
    assert restore(arrange(text, a, b, form), form) == text


def test_forms_equal_the_direct_construction(docs):
    # Texts made up for the test: letters of one to four bytes, sentinels, empty, null and long ones.
    texts = ["plain words here", "é漢😀 mixed <b>", "has <S> inside", "", None, "<", "long " * 300_000]
    rows = [(i, texts[i % len(texts)]) for i in range(60)] + [(3, "again"), (3, "again")]
    out = restore_texts(fill_in_middle(docs(rows))).collect()
    assert sorted((r.doc_id, r.n, r.form, r.prefix_chars or 0, r.output) for r in out) == sorted(
        (i, e[0], e[1], e[2] or 0, e[4]) for i, t in rows for e in [expected(i, t)])
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    assert all(r.restored in texts or r.restored == "again" for r in out)
    assert fill_in_middle(docs([])).count() == 0
    assert fill_in_middle(docs([(None, "no id")])).first().n == 5


def test_report_gives_digests(spark, docs, tmp_path):
    rows = [(i, f"text é {i}") for i in range(20)] + [(20, None)]
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fill_in_middle_report(spark, str(tmp_path)).collect()}
    for i, text in rows:
        n, form, a, m, output = expected(i, text)
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, a, m)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
