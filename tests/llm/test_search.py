"""Ranked search against a plain score of every document. All texts are made
up for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest

from saleslens.llm import search
from saleslens.llm.search import search_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["ba", "Ko", "lü", "42", "x9y", "日本", "tir", "men", "os", "ra"]


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lower)


def plain(docs, items, k):
    bags = {d: terms(t) for d, t in docs}
    n_docs, total = sum(bool(b) for b in bags.values()), sum(map(len, bags.values()))
    out = set()
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags.items():
            m = 25 + 75 * len(bag) * n_docs // max(total, 1)
            score = 0
            for t in terms(text):
                tf, df = bag.count(t), sum(t in b for b in bags.values())
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += w * (1000000000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out |= {(item_id, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize("block", [20, 500_000])
def test_same_as_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "_PIECE", 10)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(WORDS) + rng.choice([" ", "-", "_\n", ", "]) for _ in range(n))
    texts = [text(rng.randint(1, 30)) for _ in range(150)] + [None, "", "?!", "ÄB äb", "only here"]
    docs = list(enumerate(texts * 2 + ["ba ko", "ba, Ko!", "KO ba"] * 15))
    items = [(i, text(rng.randint(1, 8))) for i in range(12)] + [(90, None), (91, "!"), (92, "only here here"), (93, "none")]
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id bigint, text string, m string")
    found = search_items(frame.repartition(7), spark.createDataFrame(items, "item_id bigint, text string"), 10)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain(docs, items, 10)
    assert len(rows) == len(set(rows))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (3, "one"), (3, "one"), (4, "x " * 300_000 + "one")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "one"), (1, "x"), (None, "two one")], "item_id bigint, text string")
    found = search_items(docs, items).collect()
    assert {(r["item_id"], r["doc_id"]) for r in found} == {(1, 3), (1, 4), (None, 3), (None, 4)}
    assert sorted(r["rank"] for r in found if r["item_id"] is None) == [1, 2, 3]
    assert search_items(docs.limit(0), items).count() == 0
    assert search_items(docs, items.limit(0)).count() == 0
