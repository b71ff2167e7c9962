"""Whole columns of texts as flat NumPy arrays.

The functions work on Arrow batches inside Spark tasks. A batch is cut into
chunks of half a megabyte, so that the arrays made from one stay small; only a
text that is longer than that makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 512
#: Entries that a task gathers before it hands them on.
MOST_ENTRIES = 300_000
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: A random 64-bit number for each byte; the same in every process.
BYTE_CODES = np.random.Generator(np.random.PCG64(2024)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts (one more entry
    at the end). A null text is an empty one."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[starts[0] : starts[-1]], starts - starts[0]


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batch with the bytes and starts of their texts."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    first = 0
    while first < batch.num_rows:
        so_far = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, so_far + CHUNK_BYTES, "right")))
        part = batch.slice(first, min(last - first, CHUNK_ROWS))
        yield (part, *utf8(part[column]))
        first += part.num_rows


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Rolling:
    """Hashes of any stretches of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE)
        powers[0] = 1
        inverse = np.full(len(data) + 1, _BASE_INVERSE)
        inverse[0] = 1
        self._inverse = np.cumprod(inverse)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * np.cumprod(powers)[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on."""
        return mixed((self._sums[width:] - self._sums[:-width]) * self._inverse[:-width] + np.uint64(width))


def word_hashes(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (a run of bytes other than white space) and the
    index of its text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if lower:
        data = LOWER[data]
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    before = np.concatenate(([False], inside[:-1])) & ~cut[:-1]
    after = np.concatenate((inside[1:], [False])) & ~cut[1:]
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Rolling(data).of(start, end), np.searchsorted(starts, start, "right") - 1


def packed(to: np.ndarray, n: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Deal entries to ``n`` parts: one row per part, with its number in
    ``part`` and each column's values as bytes. Millions of small entries then
    pass through a shuffle as a few rows."""
    order = np.argsort(to.astype(np.uint16) if n < 1 << 16 else to, kind="stable")
    ends = np.cumsum(np.bincount(to, minlength=n))
    used = np.flatnonzero(np.diff(ends, prepend=0))
    cuts = [(ends[i - 1] if i else 0, ends[i]) for i in used]
    out = {"part": pa.array(used, pa.int64())}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary())
    return pa.record_batch(out)


def unpacked(batches: Iterator[pa.RecordBatch], **dtypes: type) -> list[np.ndarray]:
    """All entries of a partition of packed rows, as one array a column."""
    held: list[list[bytes]] = [[] for _ in dtypes]
    for batch in batches:
        for rows, name in zip(held, dtypes, strict=True):
            rows += batch[name].to_pylist()
    return [np.frombuffer(b"".join(rows), dtype) for rows, dtype in zip(held, dtypes.values(), strict=True)]
