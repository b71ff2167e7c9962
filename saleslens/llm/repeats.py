"""Remove long strings that also occur earlier in the corpus.

Every string of ``length`` bytes is judged, at every position, without listing
them all. A string's anchor is its k-gram with the least hash; equal strings
have equal anchors at the same place. The strings that share an anchor at one
place of a text are consecutive, so they travel as one run:

1. A run that equals an earlier run is covered whole.
2. Runs that differ but have the same anchor may still share some strings.
   Only for these are the single strings compared.

Each comparison keeps the earliest of equal entries. Tasks do so among their own
entries before the shuffle, so a passage that is everywhere sends one entry per
task to the place where it is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.arrays import MOST_ENTRIES, Rolling, chunks, packed, unpacked
from saleslens.llm.text import in_small_batches
from saleslens.sources.tables import read_table
from saleslens.workspace import stored

_NO_ID = -(2**63)
_ENTRY = {"key": np.uint64, "anchor": np.uint64, "doc": np.int64, "text_id": np.int64, "start": np.int64, "size": np.int32}
_ENTRY_SCHEMA = "part bigint, key binary, anchor binary, doc binary, text_id binary, start binary, size binary"
_SPAN = {"doc": np.int64, "text_id": np.int64, "start": np.int64, "size": np.int32, "open": np.bool_}
_SPAN_SCHEMA = "part bigint, doc binary, text_id binary, start binary, size binary, open binary"


def runs(data: np.ndarray, starts: np.ndarray, length: int, k: int) -> tuple[np.ndarray, ...]:
    """The runs of strings with one anchor: first start, last start, hash of
    all their bytes, hash of the anchor."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    rolling = Rolling(data)
    grams = rolling.windows(k)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - k + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(data) - length + 1
    least = np.minimum(least[:n], least[width - span :][:n])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long_ = np.flatnonzero(np.diff(starts) >= length)
    inside[starts[long_]] += 1
    inside[starts[long_ + 1] - length + 1] -= 1
    valid = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[:n])
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(at[valid]) != 0) | (np.diff(valid) != 1))))[: len(valid)]
    first, last = valid[opens], valid[np.append(opens[1:], len(valid)) - 1] if len(valid) else valid
    return first, last, rolling.of(first, last + length), grams[at[first]]


def _later(key: np.ndarray, doc: np.ndarray, text_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether an entry has an equal one before it."""
    order = np.lexsort((start, text_id, doc, key))
    later = np.zeros(len(key), bool)
    later[order[1:]] = key[order[1:]] == key[order[:-1]]
    return later


def _deal(entries: list[tuple[np.ndarray, ...]], n: int) -> pa.RecordBatch:
    """Send each first entry to the part of its anchor. Those that this task
    knows to be later ones go to any part, with a key of 0."""
    key, anchor, doc, text_id, start, size = (np.concatenate(x) for x in zip(*entries, strict=True))
    later = _later(key, doc, text_id, start)
    key = np.where(later, np.uint64(0), np.maximum(key, np.uint64(1)))
    to = np.where(later, (doc ^ start).view(np.uint64), anchor) % np.uint64(n)
    return packed(to.astype(np.int64), n, key=key, anchor=anchor, doc=doc, text_id=text_id, start=start, size=size)


def _dealt(entries: Iterator[tuple[np.ndarray, ...]], n: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []
    for some in entries:
        held.append(some)
        if sum(len(x[0]) for x in held) > MOST_ENTRIES:
            yield _deal(held, n)
            held = []
    if held:
        yield _deal(held, n)


def _spans_by_document(entries: DataFrame, n: int) -> DataFrame:
    """Compare the entries and return, per document, the spans that are
    covered and those still open (as packed starts and sizes)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, anchor, doc, text_id, start, size = unpacked(batches, **_ENTRY)
        known = key == 0
        later = known.copy()
        later[~known] = _later(key[~known], doc[~known], text_id[~known], start[~known])
        _, number, times = np.unique(anchor[~later], return_inverse=True, return_counts=True)
        open_ = np.zeros(len(key), bool)
        open_[~later] = times[number] > 1
        out = np.flatnonzero(later | open_)
        to = ((doc[out] * 31 + text_id[out]).view(np.uint64) % np.uint64(n)).astype(np.int64)
        yield packed(to, n, doc=doc[out], text_id=text_id[out], start=start[out], size=size[out], open=open_[out])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, text_id, start, size, open_ = unpacked(batches, **_SPAN)
        order = np.lexsort((start, text_id, doc))
        doc, text_id, start, size, open_ = (x[order] for x in (doc, text_id, start, size, open_))
        cuts = np.flatnonzero(np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(text_id) != 0), [True])))[: len(doc) + 1]
        for i in range(0, len(cuts) - 1, 5000):
            own = list(zip(cuts[i : i + 5000], cuts[i + 1 : i + 5001], strict=False))
            pick = lambda x, which: pa.array([x[a:b][which[a:b]].tobytes() for a, b in own], pa.binary())
            yield pa.record_batch({
                "id": doc[[a for a, _ in own]], "text_id": text_id[[a for a, _ in own]],
                "starts": pick(start, ~open_), "sizes": pick(size, ~open_),
                "open_starts": pick(start, open_), "open_sizes": pick(size, open_)})

    return (entries.repartition(n, "part").mapInArrow(compare, _SPAN_SCHEMA).repartition(n, "part").mapInArrow(
        collect, "id bigint, text_id bigint, starts binary, sizes binary, open_starts binary, open_sizes binary"))


def remove_repeats(docs: DataFrame, length: int = 100, k: int = 40) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which
    also starts earlier: in a document with a smaller doc_id, or before it in
    the same one. Strings are judged on the input and don't cross documents.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the
    bytes that are left). Null texts are empty. A null doc_id comes first;
    documents with one doc_id go by a hash of their text; rows that repeat as a
    whole count as one document, and each of them keeps the same.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = in_small_batches(docs).select("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.xxhash64("text").alias("text_id"), "text")

    def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for part, data, starts in (chunk for batch in batches for chunk in chunks(batch)):
            first, last, key, anchor = runs(data, starts, length, k)
            row = np.searchsorted(starts, first, "right") - 1
            yield (key, anchor, part["id"].to_numpy()[row], part["text_id"].to_numpy()[row],
                   first - starts[row], (last - first + length).astype(np.int32))

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for part, data, starts in (chunk for batch in batches for chunk in chunks(batch)):
            spans = zip(part["open_starts"].to_pylist(), part["open_sizes"].to_pylist(), starts[:-1], strict=True)
            spans = [(np.frombuffer(a, np.int64) + s, np.frombuffer(b, np.int32)) for a, b, s in spans]
            row = np.repeat(np.arange(len(spans)), [len(a) for a, _ in spans])
            first, size = (np.concatenate(x) for x in zip(*spans, strict=True))
            each = size - length + 1
            at = np.repeat(first - (np.cumsum(each) - each), each) + np.arange(each.sum())
            row = np.repeat(row, each)
            key = Rolling(data).of(at, at + length)
            yield (key, key, part["id"].to_numpy()[row], part["text_id"].to_numpy()[row],
                   at - starts[row], np.full(len(at), length, np.int32))

    entries = own.select("id", "text_id", "text").mapInArrow(lambda x: _dealt(text_runs(x), n), _ENTRY_SCHEMA)
    by_run = stored(_spans_by_document(entries, n), "repeats")
    still_open = by_run.where("length(open_starts) > 0").select("id", "text_id", "open_starts", "open_sizes")
    texts = own.select("id", "text_id", "text").join(still_open, ["id", "text_id"])
    by_string = _spans_by_document(texts.mapInArrow(lambda x: _dealt(single_strings(x), n), _ENTRY_SCHEMA), n)
    covered = stored(by_run.select("id", "text_id", "starts", "sizes").where("length(starts) > 0").union(
        by_string.select("id", "text_id", "starts", "sizes")).groupBy("id", "text_id").agg(
            F.collect_list("starts").alias("starts"), F.collect_list("sizes").alias("sizes")), "repeats")
    return own.join(covered, ["id", "text_id"], "left").select("doc_id", "text", "starts", "sizes").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, starts in chunks(batch):
            edge = np.zeros(len(data) + 1, np.int64)
            for s, at, size in zip(starts[:-1], part["starts"].to_pylist(), part["sizes"].to_pylist(), strict=True):
                first = np.frombuffer(b"".join(at or []), np.int64) + s
                np.add.at(edge, first, 1)
                np.add.at(edge, first + np.frombuffer(b"".join(size or []), np.int32), -1)
            gone = np.cumsum(edge[:-1]) > 0
            total = np.concatenate(([0], np.cumsum(gone)))
            opens = gone & ~np.concatenate(([False], gone[:-1]))
            firsts = starts[:-1][np.diff(starts) > 0]
            opens[firsts] = gone[firsts]
            n_opens = np.concatenate(([0], np.cumsum(opens)))
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_bytes": np.diff(starts), "n_removed": np.diff(total[starts]),
                "n_spans": np.diff(n_opens[starts]), "kept": pa.array(
                    [data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())})


def document_repeats(spark, data_dir: str) -> DataFrame:
    """Bytes of every document in strings of 100 bytes that occur earlier, and
    the SHA-256 of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
