"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights of hashed byte n-grams. Each known
language is clustered into a few centroids, so that registers or scripts
within a language need not share one mean. A text gets the language of the
nearest centroid; one that is farther from it than nearly all texts of that
language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.llm.arrays import BYTE_CODES, IS_SPACE, LOWER, chunks, mixed
from saleslens.llm.text import in_small_batches
from saleslens.sources.tables import read_table

DIMENSIONS = 4096
#: No letters: bytes below 128 that are neither a to z nor, after lowering, A to Z.
_BLANK = np.where((np.arange(256) < 128) & ~((np.arange(256) >= 97) & (np.arange(256) <= 122)), 32, np.arange(256)).astype(np.uint8)
UNDETERMINED = "und"


def gram_counts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Counts of the hashed two- and three-byte sequences of each text.
    Everything but letters counts as one space."""
    n = len(starts) - 1
    letters = _BLANK[LOWER[data]]
    doc = np.repeat(np.arange(n), np.diff(starts))
    keep = ~(IS_SPACE[letters] & np.concatenate(([False], IS_SPACE[letters[:-1]] & (doc[1:] == doc[:-1]))) if len(data) else np.zeros(0, bool))
    letters, doc = letters[keep], doc[keep]
    codes = BYTE_CODES[letters]
    pairs = codes[:-1] * np.uint64(3) + codes[1:] * np.uint64(5)
    counts = np.zeros(n * DIMENSIONS, np.float32)
    for gram, width in ((pairs, 2), (pairs[:-1] * np.uint64(7) + codes[2:], 3)):
        whole = doc[: len(gram)] == doc[width - 1 :][: len(gram)]
        slot = (mixed(gram[whole]) >> np.uint64(52)).astype(np.int64)
        counts += np.bincount(doc[: len(gram)][whole] * DIMENSIONS + slot, minlength=len(counts)).astype(np.float32)
    return counts.reshape(n, DIMENSIONS)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    """The language of each centroid."""
    least: np.ndarray
    """The cosine below which each centroid rejects a text."""

    def predict(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of the nearest centroid of each text."""
        cosines = unit_rows(np.log1p(gram_counts(data, starts)) * self.idf) @ self.centroids.T
        return cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)


def cluster(rows: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Unit centroids of unit rows by cosine, started at the rows farthest
    from those chosen before."""
    centroids = rows[:1]
    while len(centroids) < min(k, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(steps):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c
                                        for i, c in enumerate(centroids)]))
    return centroids


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, n = np.zeros(DIMENSIONS + 1, np.int64), 0
    for batch in batches:
        for part, data, starts in chunks(batch):
            found[:-1] += (gram_counts(data, starts) > 0).sum(axis=0)
            n += part.num_rows
    found[-1] = n
    yield pa.record_batch({"slot": np.arange(DIMENSIONS + 1), "n": found})


def train_languages(labelled: DataFrame, sample_per_language: int = 400, centroids_per_language: int = 3,
                    rejected_share: float = 0.001) -> LanguageModel | None:
    """Fit the model to (text, lang) rows; None if there are none.

    Document frequencies count every row. Centroids are fitted to
    ``sample_per_language`` texts of each language, chosen by a hash of the
    text. A text is too far from a language if its cosine is under half of
    that which all but ``rejected_share`` of the language's own texts reach.
    """
    rows = in_small_batches(labelled).where("lang is not null and text rlike '\\\\p{L}'").select("text", "lang")
    totals = dict(rows.select("text").mapInArrow(_document_counts, "slot bigint, n bigint")
                  .groupBy("slot").agg(F.sum("n")).collect())
    n_docs = totals.get(DIMENSIONS, 0)
    if not n_docs:
        return None
    idf = np.log((1 + n_docs) / (1 + np.array([totals[i] for i in range(DIMENSIONS)]))).astype(np.float32)
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    sample = rows.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample_per_language)
    table = pa.Table.from_pandas(sample.select("lang", "text").orderBy("lang", "place").toPandas())
    vectors, names = [], []
    for batch in table.combine_chunks().to_batches():
        for part, data, starts in chunks(batch):
            vectors.append(unit_rows(np.log1p(gram_counts(data, starts)) * idf))
            names += part["lang"].to_pylist()
    x, langs = np.concatenate(vectors), np.array(names)
    centroids, owners, least = [], [], []
    for lang in sorted(set(names)):
        own = x[langs == lang]
        found = cluster(own, centroids_per_language)
        centroids.append(found)
        owners += [lang] * len(found)
        least += [np.quantile((own @ found.T).max(axis=1), rejected_share) / 2] * len(found)
    return LanguageModel(idf, np.concatenate(centroids), owners, np.array(least))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centroid, 0 to 1)
    and ``rejected`` to all columns of ``docs``; only the text is looked at.

    Texts that are null or have no letter are ``und``, score 0, rejected.
    Without a model every text is. Repeated rows get equal answers.
    """
    fields = "struct<lang_pred:string,score:double,rejected:boolean>"

    @F.pandas_udf(fields)
    def guess(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for t in texts:
            batch = pa.record_batch({"text": pa.array(t, pa.string())})
            out = []
            for _, data, starts in chunks(batch):
                nearest, cosine = model.predict(data, starts)
                out.append(pd.DataFrame({"lang_pred": np.array(model.languages, object)[nearest],
                                         "score": cosine.astype(float), "rejected": cosine < model.least[nearest]}))
            yield pd.concat(out) if out else pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        found: Column = unknown
    else:
        found = F.when(F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)), F.col("_found")).otherwise(unknown)
        docs = docs.withColumn("_found", guess("text"))
    return docs.drop("lang_pred", "score", "rejected").withColumn("_found", found).select("*", "_found.*").drop("_found")


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from two thirds of the documents, by a checksum of doc_id, and
    name the language of all: doc_id, held_out, lang_pred, score, rejected."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    held_out = F.coalesce(fold == 1, F.lit(False))
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_held_out(read_table(spark, data_dir, "documents"))
