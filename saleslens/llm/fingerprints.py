"""Locality-sensitive digests of documents.

A digest counts the text's byte triplets in hashed buckets and keeps, for each
bucket, the quartile its count falls into, and a code of the text's length.
Similar texts have similar counts, so two digests can be compared without the
texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.arrays import chunks
from saleslens.sources.tables import read_table

N_BUCKETS = 256
_SHIFT = np.uint32(32 - 8)
#: Difference of two digests at which nothing is alike: three quarters of the
#: mean that digests of unrelated random counts have.
_LIKE_RANGE = 0.75 * 1.25 * N_BUCKETS


def digests(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """One row per text: the quartile (0 to 3) of each bucket, then the code
    of the length. Texts under three bytes have no triplets and all zeros."""
    out = []
    for part, data, starts in chunks(batch.select([column]), column):
        n = part.num_rows
        doc = np.repeat(np.arange(n), np.diff(starts))
        b = data.astype(np.uint32)
        triplet = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        bucket = (triplet * np.uint32(0x9E3779B1) ^ triplet >> np.uint32(7)) * np.uint32(0x85EBCA6B) >> _SHIFT
        whole = doc[:-2] == doc[2:]
        counts = np.bincount(doc[:-2][whole] * N_BUCKETS + bucket[whole], minlength=n * N_BUCKETS)
        counts = counts.reshape(n, N_BUCKETS)
        ranked = np.sort(counts, axis=1)
        code = sum((counts > ranked[:, [N_BUCKETS * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
        length = np.minimum(255, np.log1p(np.diff(starts)) * 10).astype(np.uint8)
        out.append(np.column_stack([code, length]))
    return np.concatenate(out) if out else np.zeros((0, N_BUCKETS + 1), np.uint8)


def as_text(rows: np.ndarray) -> list[str]:
    """Digests as lowercase hex: four buckets a byte, then the length code."""
    q = rows[:, :-1].reshape(len(rows), -1, 4)
    packed = q[:, :, 0] << 6 | q[:, :, 1] << 4 | q[:, :, 2] << 2 | q[:, :, 3]
    return [x.tobytes().hex() for x in np.column_stack([packed, rows[:, -1]]).astype(np.uint8)]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling to 0 with the quartile steps between the
    buckets and the steps between the lengths."""
    steps = np.abs(a.astype(np.int16) - b.astype(np.int16))
    return np.clip(1 - (steps[:, :-1].sum(axis=1) + np.minimum(steps[:, -1], 40)) / _LIKE_RANGE, 0, 1)


def followed_by_next(docs: DataFrame) -> tuple[DataFrame, int]:
    """Deal doc_id and text into ranges of doc_id. Each range also holds a
    copy of the document after its last one (the last range: the first
    document), with ``borrowed`` set. Returns the rows and the number of ranges."""
    spark = docs.sparkSession
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"))
    # One row per range reaches the driver, whatever the number of documents.
    firsts = [r["id"] for r in ids.repartitionByRange(n, "id").groupBy(F.spark_partition_id())
              .agg(F.min("id").alias("id")).orderBy("id").collect()]
    last = len(firsts) - 1

    @F.pandas_udf("array<struct<part:int,borrowed:boolean>>")
    def parts(id_: pd.Series) -> pd.Series:
        own = np.searchsorted(firsts, id_.to_numpy(), "right") - 1
        opens = np.asarray(firsts)[own] == id_.to_numpy()
        return pd.Series([[(int(p), False), (int(p) - 1 if p else last, True)] if o else [(int(p), False)]
                          for p, o in zip(own, opens, strict=True)])

    place = F.explode(parts(F.coalesce("doc_id", F.lit(-(2**63)))))
    return docs.select("doc_id", "text", place.alias("at")).select("doc_id", "text", "at.*"), max(1, len(firsts))


SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks().to_batches()[0]
        part, borrowed = rows["part"].to_numpy(), rows["borrowed"].to_numpy(zero_copy_only=False)
        held = rows.slice(rows.num_rows - 1)
        pairs = np.flatnonzero((part[:-1] == part[1:]) & ~borrowed[:-1])
        if not len(pairs):
            continue
        own = digests(rows, "text")
        texts = [t or "" for t in rows["text"].to_pylist()]
        edited = [texts[i][: len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][: len(texts[i]) // 4] for i in pairs]
        other = digests(pa.record_batch({"text": pa.array(edited, pa.string())}), "text")
        yield pa.record_batch({
            "doc_id": rows["doc_id"].take(pa.array(pairs)),
            "n_chars": pa.array([len(texts[i]) for i in pairs], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": as_text(own[pairs]), "edited_fingerprint": as_text(other),
            "near_edited": likeness(own[pairs], other), "near_next": likeness(own[pairs], own[pairs + 1])})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Digest every text and measure how far an edit moves the digest.

    The edited text has its last quarter of characters replaced by as many
    from the start of the next document, by doc_id. ``near_edited`` and
    ``near_next`` compare the document's digest with those of the edited text
    and of the next document. The last document is followed by the first, a
    single one by itself. A null doc_id comes before all others; of rows with
    the same doc_id the order is by text.
    """
    rows, n = followed_by_next(docs.select("doc_id", "text"))
    # Of several rows with the id that opens a range, the first is the next one.
    dealt = rows.repartition(n, "part").sortWithinPartitions("part", "borrowed", "doc_id", "text")
    return dealt.mapInArrow(_compare_neighbours, SCHEMA)


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Digest of every document, of its edited text, and their likeness."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
