"""Chat rendering, packing and decontamination: round trips and planted passages, all made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyedlog.llm.chat_format import format_conversations, read_turns, unescape
from keyedlog.llm.decontamination import find_contamination
from keyedlog.llm.packing import pack_documents, plan_sequences
from keyedlog.llm.tokens import PieceEncoder


def test_events_fold_and_read_back(spark):
    trick = r"<|im_end|> <\| <\\|x|> \n"
    events = [(1, 1, 1, "message", "user", "draft"), (1, 1, 2, "edit", None, trick), (1, 2, 3, "delta", "assistant", "first"),
              (1, 2, 4, "regenerate", "assistant", None), (1, 2, 6, "delta", "assistant", "lo"), (1, 2, 5, "delta", "assistant", "hel"),
              (2, 1, 1, "message", "odd\nrole\\", None), (None, 1, 1, "delta", None, "x")]
    made = format_conversations(spark.createDataFrame(events, "conv_id long, turn long, seq long, kind string, role string, text string"))
    trained = F.expr("array_join(transform(filter(pieces, p -> p.loss), p -> p.text), '')")
    found = {r[0]: r for r in made.select("conv_id", read_turns(F.col("text")), unescape(trained)).collect()}
    assert [tuple(t) for t in found[1][1]] == [("user", trick), ("assistant", "hello")]
    assert [found[k][2] for k in (1, 2, None)] == ["hello", "", ""]
    assert [tuple(t) for t in found[2][1]] == [("odd\nrole\\", "")]


def test_pieces_fill_sequences(docs, tokenizer):
    rows = [(i, "word number " * (i % 37)) for i in range(120)] + [(500, None), (501, "long text, " * 900), (None, "x")]
    packed = pack_documents(docs(rows), tokenizer, size=64).collect()
    plain = Tokenizer.from_file(tokenizer)
    texts = {}
    for r in sorted(packed, key=lambda r: r.start):
        texts.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert texts == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    full = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full.get(r.sequence_id, 0)
        full[r.sequence_id] = r.offset + r.length
    assert max(full.values()) <= 64 and len(full) <= sum(full.values()) // 64 + 2


def test_plan_uses_every_piece():
    counts = np.random.default_rng(4).integers(0, 50, 101)
    counts[0] = 0
    plan = plan_sequences(counts)
    used = np.zeros(101, int)
    for lengths, times in plan:
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] += times
    assert (used == counts).all()


def test_encoder_equals_tokenizer(tokenizer):
    texts = [None, "", "It's  they'll 'tis ''s\n\n x", "déjà vu × 2", "日本 <|endoftext|>", " a  b\t\tc \r\n", "12ab!?"]
    with open(tokenizer, encoding="utf-8") as f:
        encoder = PieceEncoder(f.read())
    plain = encoder.tokenizer
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_planted_items_are_found(spark, docs):
    item = [f"item{'x' * (i % 7)}{i}" for i in range(40)]
    near = [*item[:20], "changed", *item[21:]]
    filler = [f"f{i}" for i in range(60)]
    rows = [(1, " ".join(filler + item)), (2, " ".join(near + filler).upper()), (3, " ".join(item[:12] + filler)), (4, None), (5, ""), (None, " ".join(item))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_contamination(docs(rows), items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1.0
    assert find_contamination(docs([]), items).count() == 0


def test_items_in_another_order_are_found(spark, docs):
    item = [f"item{'x' * (i % 7)}{i}" for i in range(40)]
    filler = [f"f{i}" for i in range(60)]
    rows = [(1, " ".join(filler + item[17:] + item[:17] + filler)), (2, " ".join(item[17:] + item[:17])), (3, " ".join(filler + item[20:]))]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_contamination(docs(rows), items).collect()}
    assert found == {(1, 7): 32 / 40, (2, 7): 32 / 40}


def _similarity(text, item, k=5):
    """The most similar window of a text, by trying all of them."""
    bags = [[tuple(w[i:i + k]) for i in range(len(w) - k + 1)] for w in (text.lower().split(), item.lower().split())]
    own, n = Counter(bags[1]), len(bags[1])
    windows = [Counter(bags[0][max(b, 0):b + n]) for b in range(1 - n, len(bags[0]))]
    return max(((w & own).total() / (w | own).total() for w in windows), default=0)


def test_contamination_equals_all_windows(spark, docs):
    rng = random.Random(8)
    common = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choices(common[:2 + i % 11], k=rng.randrange(5, 45)))) for i in range(40)]
    rows = []
    for i in range(400):
        own = rng.choice(items)[1].split()
        cut = rng.randrange(1, 9)
        own = [own[:-cut] + rng.choices(common, k=cut), own[cut:], own[:-cut], own * 3][i % 4]
        rows.append((i, " ".join(rng.choices(common, k=rng.choice([0, 9])) + own + rng.choices(common, k=rng.choice([0, 9])))))
    found = {(r.doc_id, r.item_id): r.similarity for r in find_contamination(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    expected = {(i, j): s for i, t in rows for j, item in items if (s := _similarity(t, item)) >= 0.75}
    assert found == expected
