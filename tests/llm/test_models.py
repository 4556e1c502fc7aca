"""Classifiers, language model and fingerprints on made-up texts."""

import math
import random

from pyspark.sql import functions as F

from keyedlog.llm import hidden_markov, language_id, toxicity
from keyedlog.llm.fingerprints import add_fingerprints, lexicon, likeness
from keyedlog.llm.hidden_markov import score_likelihood

ODD = [(900, None), (901, ""), (902, "12 34 !"), (None, "the cat")]


def _languages(n=80):
    rng = random.Random(5)
    words = {"aa": ["the", "thing", "other", "with", "weather"], "bb": ["der", "nicht", "schon", "auch", "zwischen"]}
    return [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(n) for lang in [("aa", "bb")[i % 2]]]


def test_language_of_held_out_texts(spark, docs):
    rows = _languages()
    model = language_id.train(spark.createDataFrame(rows[:40] + [(99, "the", None)], "doc_id long, text string, lang string"))
    found = {r.doc_id: r for r in language_id.identify(docs([(i, t) for i, t, _ in rows[40:]] + ODD), model).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows[40:])
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert language_id.identify(docs([]), model).count() == 0


def test_texts_without_letters_have_no_language(spark, docs):
    # Dashes and digits stand in the English texts too, so their n-grams are known.
    rows = [(i, f"the river {i} — and the {i} — hills, the sea", "en") for i in range(30)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = language_id.identify(docs([(1, "12 — 34 — 5"), (2, "———"), (3, "the 12 —"), (4, None), (5, "")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "en", 4: "und", 5: "und"}
    assert all(r.score == 0 for r in found if r.lang_pred == "und")


def test_toxic_words_with_gaps(spark, docs):
    rng = random.Random(7)
    plain = [f"{a}{b}{c}" for a in ("lo", "ma", "ti") for b in ("ren", "sol", "vek") for c in ("a", "um", "os")]
    rows = [(i, " ".join(rng.choices(plain, k=20) + ["blargface"] * (i % 2)), i % 2) for i in range(120)]  # an invented insult
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = [(1, "loren blargface masol"), (2, "b.l.a.r.g.f.a.c.e loren"), (3, "loren masol tiveka"), *ODD]
    found = {r.doc_id: r.toxicity for r in toxicity.score_texts(docs(texts), model).collect()}
    assert found[1] > 0.5 > found[3]
    assert found[2] > found[3]
    assert max(found[900], found[901]) < 0.5
    assert toxicity.score_texts(docs([]), model).count() == 0
    assert toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int")).probability(0.0) < 0.5


def test_likelihood_counts_and_base(docs):
    rows = [(i, t) for i, t, _ in _languages(30)] + ODD
    table = docs(rows).withColumn("learn", F.col("doc_id") < 20)
    found = {r.doc_id: r for r in score_likelihood(table, rounds=3).collect()}
    learned = [w for i, t in rows if i is not None and i < 20 for w in [*t.split(), None]]
    n, v = len(learned), len(set(learned))
    for i, t in rows:
        own = [*(t or "").split(), None]
        base = sum(math.log10((learned.count(w) + 1) / (n + v + 1)) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in learned for w in own), n)
        assert abs(found[i].base_score - base) < 1e-6 and found[i].score < 0


def test_every_training_round_reads_all_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(hidden_markov, "_improve", lambda model, stretches, share: seen.append(stretches.count()) or model)
    score_likelihood(spark.range(0, 520, 1, 520).selectExpr("id as doc_id", "concat('w', id) as text", "true as learn"))
    assert set(seen) == {520}


def test_fingerprints_of_edits(docs):
    rng = random.Random(2)
    rows = [(i, " ".join(f"t{rng.randrange(3000)}" for _ in range(120))) for i in range(60)]
    table = docs(rows + ODD).withColumn("edited", F.expr("concat(text, ' more')"))
    terms = lexicon(table, common=0.2)
    made = add_fingerprints(table, terms, {"text": "a", "edited": "b"}).withColumn("near", likeness("a", "b")).collect()
    assert all(r.near > 0.6 for r in made if r.doc_id is not None and r.doc_id < 60)
    assert len({r.a for r in made if r.doc_id is not None and r.doc_id < 60}) == 60
    assert len({r.a for r in made if r.doc_id in (900, 901)}) == 1
