"""Ranked search of items in documents by their words.

Only words of the items matter for a score, so each document is reduced to its
bag: how often it holds each of those words, and a number for its length.
Copies and many short documents have equal bags. Each distinct bag is scored
once, and its documents follow in the order of doc_id.

Items are taken in blocks of a bounded number of words, whose vocabulary all
tasks know; each block goes through all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.llm.text import in_small_batches
from saleslens.sources.tables import read_table
from saleslens.workspace import stored

#: Distinct (item, term) pairs in a block of items.
BLOCK_TERMS = 500_000
#: Percentage of a document's weight that depends on its length.
LENGTH_SHARE = 75
_PIECE = 1 << 20
_AT_ONCE = 256
#: Terms are runs of ASCII letters and digits and of all other characters
#: beyond ASCII. In UTF-8, all bytes of the latter are above 127.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text with A-Z in lower case, about a megabyte at a time."""
    data = (text or "").encode().translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter() for _ in range(batch.num_rows)]
        for count, text in zip(counts, batch["text"].to_pylist()):
            for some in terms(text):
                count.update(some)
        rows = np.repeat(np.arange(batch.num_rows), [len(c) for c in counts])
        yield pa.record_batch({
            "item_id": batch["item_id"].take(pa.array(rows, pa.int64())),
            "term": pa.array([t for c in counts for t in c], pa.binary()),
            "repeats": pa.array([n for c in counts for n in c.values()], pa.int64())})


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms of the whole text), and the terms of the vocabulary in
    it (by number, ascending) with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, bags = [], []
            for text in batch["text"]:
                bag, n = Counter(), 0
                for some in terms(text.as_py()):
                    n += len(some)
                    bag.update(map(number, some))
                bag.pop(None, None)
                sizes.append(n)
                bags.append(sorted(bag.items()))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()),
                "terms": pa.array([[t for t, _ in b] for b in bags], pa.list_(pa.int32())),
                "counts": pa.array([[c for _, c in b] for b in bags], pa.list_(pa.int64()))})

    schema = "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"
    return stored(in_small_batches(docs.select("doc_id", "text")).mapInArrow(count, schema), "search")


class _Best:
    """The ``k`` best bags of each item among those seen."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.zeros(n_items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # item, score, first_id, bag

    def add(self, scores: np.ndarray, first_id: np.ndarray, bag: np.ndarray) -> None:
        at, item = np.nonzero((scores > 0) & (scores >= self.least))
        new = np.stack([item, scores[at, item], first_id[at], bag[at]])
        item, score, first, _ = rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((first, -score, item))]
        starts = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - starts
        self.rows = rows[:, place < self.k]
        full = place == self.k - 1
        self.least[rows[0, full]] = rows[1, full]


def _best_bags(bags: DataFrame, postings: tuple, n_items: int, k: int) -> DataFrame:
    """Candidates for each item: item, score, first_id and bag. A bag outside
    a task's ``k`` best is outside the ``k`` best of all."""
    shared = bags.sparkSession.sparkContext.broadcast(postings)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, items, weights = shared.value
        best = _Best(n_items, k)
        for batch in batches:
            for first in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(first, _AT_ONCE)
                term = part["terms"].flatten().to_numpy().astype(np.int64)
                tf = part["counts"].flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                value = 1_000_000_000 * tf // (1000 * tf + 8 * part["m"].to_numpy()[row])
                n = starts[term + 1] - starts[term]
                entry = np.repeat(np.arange(len(term)), n)
                post = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - starts[term], n)
                scores = np.zeros((part.num_rows, n_items), np.int64)
                np.add.at(scores, (row[entry], items[post]), weights[post] * value[entry])
                best.add(scores, part["first_id"].to_numpy(), part["bag"].to_numpy())
        yield pa.record_batch(list(map(pa.array, best.rows)), names=["item", "score", "first_id", "bag"])

    return bags.mapInArrow(score, "item bigint, score bigint, first_id bigint, bag bigint")


def _search_block(docs: DataFrame, rows: list, item_type, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(r["term"]) for r in rows}))}
    item_ids = list(dict.fromkeys(r["item_id"] for r in rows))
    bags = _bags(docs, vocabulary)
    n_docs, n_terms = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["term"]: r["count"] for r in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}

    number = {item_id: i for i, item_id in enumerate(item_ids)}
    postings = np.array(sorted((vocabulary[bytes(r["term"])], number[r["item_id"]], r["repeats"]) for r in rows), np.int64)
    rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1)))
                       for t in range(len(vocabulary))], np.int64)
    starts = np.searchsorted(postings[:, 0], np.arange(len(vocabulary) + 1))

    # The product can pass 64 bits in a large corpus.
    length = F.expr(f"(cast({LENGTH_SHARE} * n as decimal(19)) * cast({n_docs} as decimal(19))) div {max(n_terms, 1)}")
    bag = ("m", "terms", "counts")
    same = Window.partitionBy("bag", *bag).orderBy("doc_id")
    members = stored(
        bags.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
        .withColumn("m", F.lit(100 - LENGTH_SHARE) + length).withColumn("bag", F.xxhash64(*bag))
        .withColumn("place", F.row_number().over(same)).where(F.col("place") <= k)
        .withColumn("first_id", F.first("doc_id").over(same))
        .select("doc_id", "bag", "first_id", "m",
                *[F.when(F.col("place") == 1, F.col(c)).alias(c) for c in ("terms", "counts")]), "search")
    best = _best_bags(members.where("terms is not null"), (starts, postings[:, 1], postings[:, 2] * rarity[postings[:, 0]]),
                      len(item_ids), k)
    found = _first(best, k, "first_id").drop("rank").join(members.select("doc_id", "bag", "first_id"), ["bag", "first_id"])
    names = spark.createDataFrame(list(enumerate(item_ids)), f"item bigint, item_id {item_type}")
    return (_first(found, k, "doc_id").join(names, "item")
            .select("item_id", "rank", "doc_id", "score"))


def _first(found: DataFrame, k: int, then: str) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), then)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_items(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text):
    item_id, rank, doc_id and score.

    A term that few documents hold weighs more; further occurrences in a
    document add less and less, and less so in long documents. All arithmetic
    but that of the weights is in whole numbers, so equal documents have equal
    scores; they follow by doc_id. Documents with score 0 are no result.

    Null texts and texts without a term are never found and have no part in
    the statistics; documents without doc_id have, but can't be found. Rows
    with the same item_id are one item with the terms of all; documents that
    repeat are found each. Empty tables give no rows.
    """
    pairs = stored(
        items.select("item_id", "text")
        .mapInArrow(_item_terms, f"item_id {items.schema['item_id'].dataType.simpleString()}, term binary, repeats bigint")
        .groupBy("item_id", "term").agg(F.sum("repeats").alias("repeats")), "search")
    n_blocks = -(-pairs.count() // BLOCK_TERMS)
    block: Column = F.pmod(F.xxhash64("item_id"), F.lit(max(1, n_blocks)))
    item_type = items.schema["item_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id bigint, score bigint")
    for b in range(n_blocks):
        out = out.union(_search_block(docs, pairs.where(block == b).collect(), item_type, k))
    return out


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words."""
    return search_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
