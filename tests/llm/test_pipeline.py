"""The corpus pipeline from documents to ids. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, n_lines int, text_id string"
WORDS = {"en": ["the", "house", "green", "walks", "under", "water", "quick", "never"],
         "de": ["das", "haus", "grün", "läuft", "unter", "wasser", "schnell", "niemals"]}


def folder_of(docs, tmp_path):
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        lang = "de" if i % 3 == 0 else "en"
        text = " ".join(rng.choice(WORDS[lang]) + str(rng.randint(0, 400)) * (rng.random() < 0.5) for _ in range(60))
        rows.append((i, text + "\nall rights reserved here", lang if i % 4 else None, "ab"[i % 2], len(text), 7.5, 99, "t"))
    rows += [(200 + i, rows[5][1] + (" more" if i % 2 else ""), "en", "a", 1, 7.5, 99, "t") for i in range(6)]
    rows += [(300, None, None, None, None, 7.5, 99, "t"), (301, "12345 ---", "en", "a", 9, 7.5, 99, "t")]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_columns_and_take_effect(spark, docs, tmp_path):
    folder = folder_of(docs, tmp_path)
    now, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, now, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{folder}/{name}")
        now = spark.read.parquet(f"{folder}/{name}")
        rows = seen[name] = now.collect()
        assert {(r["score"], r["n_lines"], r["text_id"]) for r in rows} == {(7.5, 99, "t")}
    ids = {name: {r["doc_id"] for r in rows} for name, rows in seen.items()}
    assert ids["language"] & {300, 301} == set() and len(ids["language"]) > 120
    assert not any("all rights reserved here" in r["text"].split("\n") for r in seen["lines"])
    assert ids["lines"] - ids["near_duplicates"] == set(range(200, 206))
    assert all(r["n_chars"] == len(r["text"]) for r in seen["mix"])
    words = lambda name: sum(len(r["text"].split()) for r in seen[name])
    assert words("mix") == pytest.approx(1.5 * words("near_duplicates"), rel=0.01)


def test_whole_run(spark, docs, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(docs, tmp_path)).count() > 120


def test_missing_vocabulary_is_reported_first(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/nowhere")
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, "/no such data")
