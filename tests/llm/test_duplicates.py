"""Near duplicates, repeated sequences and repeated lines against brute force on made-up texts."""

import random

import numpy as np

from keyedlog.llm.components import connected_components
from keyedlog.llm.line_dedup import remove_repeated_lines
from keyedlog.llm.near_dedup import _across, band_keys, near_duplicates, registers
from keyedlog.llm.substring_dedup import remove_repeated_sequences
from keyedlog.llm.words import U64


def _texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([3, 15, 40, 200])) for _ in range(30)]
    rows = []
    for i in range(150):
        own = list(base[rng.randrange(30)])
        for _ in range(rng.choice([0, 0, 1, 2])):
            own[rng.randrange(len(own))] = rng.choice(words)
        rows.append((i, " ".join(own)))
    return [*rows, (150, None), (151, ""), (152, " \n\t"), (153, "Same Same Same Same Same Same " * 40), (154, "one"), (155, "ONE"), (None, "one")]


def _shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicates_equal_all_pairs(docs):
    rows = _texts()
    sets = {i: _shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates(docs(rows)).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id == group.get(r.doc_id)) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]
    assert near_duplicates(docs([])).count() == 0


def test_registers_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    same = []
    for n in (4, 40, 4000):
        for _ in range(30):
            x = rng.integers(0, 2**63, n * 5 // 4, dtype=U64) * U64(2)
            same.append((registers(np.sort(x)) == registers(np.sort(x[:n]))).mean())
    assert abs(np.mean(same) - 0.8) < 0.02


def test_similar_sets_share_a_band():
    rng = np.random.default_rng(6)
    for _ in range(20000):
        x = rng.integers(0, 2**63, 1600, dtype=U64) * U64(2)
        a, b = (band_keys(registers(np.sort(own))) for own in (x[:1400], x[200:]))
        assert (a == b).any()


def test_a_large_group_of_unlike_copies_makes_few_pairs(spark):
    # Made-up sets: all share 70 of 100 shingles, too few for a link, but each tenth one has a near copy.
    sets = [(i, [*range(70), *range(1000 * i + 100, 1000 * i + 130)]) for i in range(1, 81)]
    sets += [(i + 100, [*own[:-5], *range(1000 * i + 500, 1000 * i + 505)]) for i, own in sets if i % 10 == 0]
    parts = spark.createDataFrame([(i, i) for i, _ in sets], "id long, part long")
    pairs = {(r.a, r.b) for r in _across(parts, spark.createDataFrame(sets, "id long, items array<long>"), 75).collect()}
    assert pairs >= {(i + 100, i) for i in range(10, 81, 10)}
    assert len(pairs) < 2 * len(sets)


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7), (None, 3)], "a long, b long")
    found = {r.id: r.component_id for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {50: 40}


def test_repeated_sequences_equal_a_scan(docs):
    rows = _texts()
    place = lambda i: 2**63 if i is None else i
    first = {}
    for i, t in rows:
        w = (t or "").split()
        for j in range(len(w) - 12):
            first[tuple(w[j:j + 13])] = min(place(i), first.get(tuple(w[j:j + 13]), 2**64))
    expected = []
    for i, t in rows:
        w = (t or "").split()
        gone = {j + d for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < place(i) for d in range(13)}
        expected.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    assert sorted(map(tuple, remove_repeated_sequences(docs(rows)).collect()), key=str) == sorted(expected, key=str)
    assert remove_repeated_sequences(docs([])).count() == 0


def test_later_runs_of_lines_go(docs):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n b\nc \nd\ny"), (3, "a\nz"), (4, None), (5, ""), (6, "q\nr\ns\nq\nr\ns"), (None, "a\nb\nc\nd")]
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.score) for r in remove_repeated_lines(docs(rows)).collect()}
    assert found == {1: ("a\nb\nc\nd", 4, 0, "x"), 2: ("x\ny", 5, 3, "x"), 3: ("a\nz", 2, 0, "x"), 4: (None, 0, 0, "x"),
                     5: ("", 1, 0, "x"), 6: ("q\nr\ns", 6, 3, "x"), None: ("", 4, 4, "x")}
    assert remove_repeated_lines(docs([])).count() == 0


def test_long_lines_go_alone(docs):
    long = "a passage of many words that stands on a single line of its own"
    rows = [(1, f"a\n{long}\nb"), (2, f"c\nd\n {long}\ne"), (3, "a\nf"), (4, long), (5, f"{long} more")]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("c\nd\ne", 1), 3: ("a\nf", 0), 4: ("", 1), 5: (rows[4][1], 0)}


def _standing_earlier(rows, n):
    """Lines covered by a run of ``n`` lines that also stands earlier, by document."""
    seen, found = set(), {}
    for i, text in rows:
        lines = [x.strip(" ") for x in text.split("\n")]
        found[i] = set()
        for at in range(len(lines) - n + 1):
            run = tuple(lines[at:at + n])
            if run in seen:
                found[i] |= set(range(at, at + n))
            seen.add(run)
    return found


def test_repeated_lines_against_all_runs(docs):
    rng = random.Random(8)
    rows = [(1, "b\nc"), (2, "a\nb\nc\nd"), (3, "a\nb\nc\nd")]
    rows += [(i, "\n".join(rng.choice("abcdefghij") for _ in range(rng.randrange(1, 14)))) for i in range(4, 120)]
    every = {r.doc_id: r.n_removed for r in remove_repeated_lines(docs(rows), window=1).collect()}
    assert every == {i: len(gone) for i, gone in _standing_earlier(rows, 2).items()}
    for window in (2, 3):
        surely, perhaps = _standing_earlier(rows, 1 + window), _standing_earlier(rows, 2)
        for r in remove_repeated_lines(docs(rows), window=window).collect():
            assert len(surely[r.doc_id]) <= r.n_removed <= len(perhaps[r.doc_id])
            assert r.doc_id != 3 or r.text == ""


def test_very_many_equal_lines(docs):
    found = remove_repeated_lines(docs([(1, "same\n" * 100_000 + "end")])).first()
    assert (found.text, found.n_removed) == ("same\nend", 99_999)
