"""Text operators against brute force and hand-made cases. All texts are made
up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saleslens.llm import (
    fingerprints, jaccard, language, licenses, line_dedup, mixing, pieces, quality, repeats, scoring,
)
from saleslens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, at int"
WORDS = [a + b for a in ("ba", "lo", "mir", "ten", "su") for b in ("ka", "ne", "dor", "li", "pa", "zu")]


def table(spark, rows):
    """Documents from (doc_id, text[, source, lang]), with two more columns
    whose names the operators use themselves."""
    full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2] if len(r) > 2 else "a", None, "x", 1) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    base, passage = text(120), text(40)
    near = base.split()
    near[60] = "changed"
    out = [text(rng.randint(60, 150)) for _ in range(30)]
    out += [base, base, " ".join(near), text(30) + " " + passage + " " + text(20), passage + "\n" + text(9),
            None, "", "   ", "one", "two words", "é" * 300, "ab " * 200, text(3000)]
    return list(enumerate(out)) + [(None, "no id at all"), (7, out[7])]


def operators():
    return {
        "mix": mixing.mix_sources, "mixed": mixing.mixed_documents, "lines": line_dedup.drop_boilerplate_lines,
        "links": jaccard.link_similar, "repeats": repeats.remove_repeats, "scores": scoring.score_documents,
        "prints": fingerprints.fingerprint_documents, "languages": language.identify_held_out,
        "licenses": licenses.scan_licenses,
        "quality": lambda d: quality.judge_quality(d, d.selectExpr("doc_id", "1 as quality")),
        "pieces": lambda d: pieces.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    }


@pytest.mark.parametrize("name", operators())
def test_odd_rows_and_empty_tables(spark, rows, name):
    run = operators()[name]
    got = run(table(spark, rows)).collect()
    if name != "mixed":
        assert len(got) == len(rows)
    assert run(table(spark, [])).count() == 0


def test_mix_meets_targets(spark):
    docs = table(spark, [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None) for i in range(200)])
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    total = sum(r["size"] for r in got)
    per = {r["source"]: (r["source_size"], r["target"]) for r in got}
    assert math.isclose(sum(t for _, t in per.values()), 1.5 * total)
    for source, (size, target) in per.items():
        assert sum(r["taken"] for r in got if r["source"] == source) == round(target) <= 2 * size
    assert all(r["taken"] <= 2 * r["size"] for r in got)


def test_mixed_rows_meet_targets_with_repeated_rows(spark):
    rows = [(1, "one two three four five six seven eight nine ten")] * 3 + [(i, "a b c", "b") for i in range(5, 30)]
    rows += [(90, None), (91, "  "), (None, "no id here", None)]
    docs = table(spark, rows).withColumn("epochs", F.lit("kept")).withColumn("cut", F.lit(None).cast("int"))
    taken = {}
    for r in mixing.mix_sources(docs).collect():
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert {s: sum(len(r["text"].split()) for r in found if r["source"] == s) for s in taken} == taken
    assert {r["epochs"] for r in found} == {"kept"}


def test_quality_counts(spark):
    text = "a b c x a b c\nrow # one\nrow # one\n \n"
    got = quality.text_measures(table(spark, [(1, text)])).first()
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"]) == (13, 21, 2, 1)
    assert got["n_repeat_words"] == 12  # all but the x


def test_binomial_tail(spark):
    from pyspark.sql import functions as F

    n, k, p = 400, 9, 0.03
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    got = spark.range(1).select(quality.log_binomial_tail(F.lit(n), F.lit(k).cast("long"), p)).first()[0]
    assert math.isclose(math.exp(got), exact, rel_tol=1e-9)


def test_boilerplate_goes_only_where_it_is_frequent(spark):
    docs = [(i, f"home\nstory {i}", "a") for i in range(30)] + [(99, "home\nother", "b")]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate_lines(table(spark, docs)).collect()}
    assert got[5] == "story 5" and got[99] == "home\nother"


def check_links(spark, docs, width, percent):
    """Compare the groups of documents with those of all pairs."""
    sets = {i: {tuple(t.split()[j : j + width]) for j in range(len(t.split()) - width + 1)} or {tuple(t.split())}
            for i, t in docs}
    root = {i: i for i in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2)
             if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["component_id"], r["n_shingles"])
           for r in jaccard.link_similar(table(spark, docs), width=width, percent=percent).collect()}
    assert got == {i: (root[i], len(sets[i])) for i in sets}


@pytest.mark.parametrize("block", [1000, 4])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    monkeypatch.setattr(jaccard, "BROADCAST_IDS", 10 * (block - 4))
    monkeypatch.setattr(jaccard, "PIVOTS", min(block // 4, 8))
    rng = random.Random(8)
    base = [rng.choice(WORDS) + str(i) for i in range(90)]
    docs = []
    for i in range(60):
        words = list(base) if i % 2 else [rng.choice(WORDS) for _ in range(rng.randint(3, 12))]
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"new{rng.randint(0, 5)}"
        docs.append((i, " ".join(words)))
    check_links(spark, docs, 4, 85)


def test_links_of_short_texts_match_brute_force(spark):
    """Pairs of 7 to 12 runs of five words: one text goes on where the other
    ends, or has another last word."""
    docs = []
    for short, long, last in itertools.product(range(11, 17), range(11, 17), ("same", "other")):
        if short <= long:
            words = [f"w{len(docs)}x{i}" for i in range(long)]
            docs.append((len(docs), " ".join(words[:short])))
            docs.append((len(docs), " ".join(words if last == "same" else [*words[:-1], "other"])))
    check_links(spark, docs, 5, 80)


def test_linked_sets_share_a_region_even_if_only_empty_parts_agree():
    """Nine shingles and the same with two more, all of which fall into two of
    the ten parts, so that both of these differ."""
    rng = np.random.default_rng(1)
    drawn = rng.integers(1, 2**63, 2000).astype(np.uint64)
    part = (drawn >> np.uint64(20)) % np.uint64(10)
    zero, one = drawn[part == 0], drawn[part == 1]
    large = np.concatenate([zero[:6], one[:5]])
    small = np.concatenate([zero[:5], one[:4]])
    regions = [set(jaccard.region_keys(np.sort(x), np.array([0, len(x)]), 0.8)[1].tolist()) for x in (small, large)]
    assert regions[0] & regions[1]


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(203, 201), (203, 202)]
    random.Random(2).shuffle(edges)
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100), **dict.fromkeys(range(201, 204), 201)}


def test_repeats_match_brute_force(spark, rows):
    docs = [r for r in rows[:-2]]
    seen, want = set(), {}
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = [True] * 100
            seen.add(data[p : p + 100])
        want[i] = (sum(gone), bytes(b for b, g in zip(data, gone, strict=True) if not g))
    got = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(table(spark, docs)).collect()}
    assert got == want


def test_n_best_matches_all_segmentations():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = pieces.PieceModel(f.read())

    def every(text):
        if not text:
            yield 0.0
        for n in range(1, len(text) + 1):
            if text[:n] in model.ids:
                for rest in every(text[n:]):
                    yield model.log_p[model.ids[text[:n]]] + rest

    unit = pieces.marked("another")
    want = sorted(every(unit), reverse=True)
    assert [s for s, _ in model.n_best(unit, 5)] == pytest.approx(want[:5])
    _, _, best, gap = model.best([unit])
    assert (best[0], gap[0]) == pytest.approx((want[0], want[0] - want[1]))


def test_pieces_round_trip(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert all(r["round_trip"] for r in pieces.encode_documents(table(spark, rows + [(500, " a\t\n 日本😀 ")]), path).collect())


def test_all_best_segmentations_are_returned(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["another word", "aaaaaaa aaaaaaa", "日本 news 😀 ünseen 😀😀 ends", "a", "", None, "two\nlines  of text"]
    found = pieces.encode_documents(table(spark, list(enumerate(texts))), path, 4)
    with open(path, "rb") as f:
        model = pieces.PieceModel(f.read())
    written_out = pieces.all_segmentations(found).orderBy("doc_id", "rank").collect()
    for r in found.collect():
        text, ways = texts[r["doc_id"]] or "", [w["ids"] for w in written_out if w["doc_id"] == r["doc_id"]]
        assert ways[0] == r["ids"] and len({*map(tuple, ways)}) == len(ways) == len(r["scores"])
        assert r["scores"] == pytest.approx([s for s, _ in pieces.text_n_best(model, text, 4)])
        assert [model.decode(w) if w else "" for w in ways] == [text] * len(ways)
        if text.isascii() and "\n" not in text:  # others hold characters without a piece
            assert [sum(model.log_p[w]) for w in ways] == pytest.approx(r["scores"])
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(found, path).collect()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_licenses(spark):
    docs = [(1, "word " * 40 + licenses.TEMPLATES["MIT"][2] + " end" * 9), (2, "Licensed under CC BY 4.0."), (3, "a license")]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(table(spark, docs)).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-4.0"], 3: []}


def test_licenses_whatever_the_punctuation(spark):
    header = ["Licensed under the Apache License, Version 2.0 (the \"License\");", "you may not use this file except in",
              "compliance with the License.", "You may obtain a copy of the License at", "", "  http://example.org/license"]
    docs = [(1, "Released under the MIT License"), (2, "It is released under the MIT License, as is."),
            (3, "“Licensed under CC BY-NC 4.0”"), (4, "\n".join("# " + line for line in header)),
            (5, "/*\n" + "\n".join(" * " + line for line in header) + "\n */"), (6, "-" * 50_000 + "x " + "#" * 50_000)]
    got = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(table(spark, docs)).collect()}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: ["CC-BY-NC-4.0"], 4: ["Apache-2.0"], 5: ["Apache-2.0"], 6: []}


def test_fingerprints(spark, rows):
    docs = rows[:-2]
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(table(spark, docs)).collect()}
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1], strict=True):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[30]["fingerprint"] == got[31]["fingerprint"] and got[30]["near_next"] == 1


def test_languages_held_out(spark, small_dir):
    found = language.document_languages(spark, small_dir).where("held_out").join(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)


def test_scores_prefer_the_usual_order(spark):
    usual = " ".join(["red green blue gold"] * 30)
    docs = [(i, usual) for i in range(40)] + [(99, " ".join(["gold blue red green green red"] * 20))]
    got = {r["doc_id"]: r["mean_log_prob"] for r in scoring.score_documents(table(spark, docs)).collect()}
    assert got[1] > got[99]


@pytest.mark.parametrize("near", [1 << 18, 50])
def test_every_word_has_its_own_probability(spark, monkeypatch, near):
    monkeypatch.setattr(scoring, "N_NEAR", near)
    rng = random.Random(4)
    often, seldom = [f"often{i}" for i in range(400)], [f"seldom{i}" for i in range(400)]
    docs = [(i, " ".join(rng.choice(often) for _ in range(100))) for i in range(200)]
    docs += [(1000, " ".join(often)), (1001, " ".join(seldom))]
    got = {r["doc_id"]: r["mean_log_prob"] for r in scoring.score_documents(table(spark, docs)).collect()}
    assert got[1000] > got[1001] + 2

    words = scoring.count_words(table(spark, docs))
    shares = scoring.class_shares(words, scoring.frequent_words(words)).collect()
    assert len(shares) == 800 - scoring.N_WORDS
    totals = {}
    for r in shares:
        totals[r["word"] % 128] = totals.get(r["word"] % 128, 0) + math.exp(r["log_share"])
    assert all(math.isclose(t, 1, abs_tol=1e-4) for t in totals.values())
