"""Encode texts with a SentencePiece vocabulary, with the n best segmentations.

No piece of the vocabulary crosses from a word into the space after it or over
a line feed, so a text's lattice falls apart into one small lattice per unit (a
word with the spaces before it). Forward Viterbi runs over all different units
of a batch at once. The n best segmentations of a unit come from an A* search
that starts at its end: the forward score of a position is exactly the best
that is still to come, so the search meets the segmentations in order. The n
best of a text differ from the best one only in the units where a change
costs least.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.llm.arrays import mixed
from saleslens.llm.text import in_small_batches
from saleslens.sources.tables import read_table

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT = np.uint64(64 - 22)


class PieceModel:
    """The lattice of a vocabulary. A piece's log-probability follows from its
    rank by Zipf's law, since the scores of a merge vocabulary are ranks. A
    character without a piece is spelt in byte pieces, at a cost above any."""

    def __init__(self, proto: bytes):
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        pieces = [self._processor.id_to_piece(i) for i in range(self._processor.get_piece_size())]
        plain = [i for i, p in enumerate(pieces) if not (
            self._processor.is_control(i) or self._processor.is_unknown(i) or self._processor.is_byte(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i] for i in plain):
            raise ValueError("pieces that cross a space or a line feed are not supported")
        self.longest = max(len(pieces[i]) for i in plain)
        self.log_p = np.zeros(len(pieces))
        self.log_p[plain] = -np.log(np.arange(len(plain)) + 2.0) - np.log(np.log(len(plain) + 2.0))
        self.unknown = 2 * self.log_p.min()
        self.ids = {pieces[i]: i for i in plain}
        self.bytes = np.array([self._processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        hashes = np.array([self._hashes(pieces[i])[-1] for i in plain])
        order = np.argsort(hashes)
        self._hash, self._id = hashes[order], np.array(plain)[order]
        self._may = np.zeros(1 << 22, bool)
        self._may[hashes >> _SLOT] = True
        self._seen: dict[tuple[str, int], list[tuple[float, list[int]]]] = {}

    @staticmethod
    def _hashes(text: str) -> list[np.uint64]:
        h, out = np.uint64(0), []
        with np.errstate(over="ignore"):
            for c in text:
                h = mixed(h * _STEP + np.uint64(ord(c) + 1))
                out.append(h)
        return out

    def _edges(self, chars: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and piece of every edge of the lattice. ``room`` is the
        number of characters from each position to the end of its unit. A
        character without a piece gets an edge -1 - character."""
        h = np.zeros(len(chars), np.uint64)
        at = np.arange(len(chars))
        found = []
        for size in range(1, self.longest + 1):
            fits = room[at] >= size
            at, h = at[fits], h[fits]
            h = mixed(h * _STEP + chars[at + size - 1] + np.uint64(1))
            maybe = np.flatnonzero(self._may[h >> _SLOT])
            near = np.minimum(np.searchsorted(self._hash, h[maybe]), len(self._hash) - 1)
            hit = self._hash[near] == h[maybe]
            start, piece = at[maybe[hit]], self._id[near[hit]]
            if size == 1:
                without = np.setdiff1d(at, start, assume_unique=True)
                start = np.concatenate([start, without])
                piece = np.concatenate([piece, -1 - chars[without].astype(np.int64)])
            found.append((start, np.full(len(start), size), piece))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def best(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Viterbi over the lattices of all units together. Returns the best
        pieces end to end, where each unit's pieces start, each unit's score,
        and how much the second best segmentation scores less."""
        length = np.array([len(u) for u in units])
        chars = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
        unit = np.repeat(np.arange(len(units)), length)
        ends = np.cumsum(length)
        start, size, piece = self._edges(chars, ends[unit] - np.arange(len(chars)))
        # Each unit has one more position than characters. Edges are taken by the
        # place of their end in the unit, then by size: no two then end, or start, alike.
        turn = (start - (ends - length)[unit[start]] + size) * (self.longest + 1) + size
        order = np.argsort(turn.astype(np.uint16) if turn.max() < 1 << 16 else turn, kind="stable")
        of, node, size, piece = unit[start][order], (start + unit[start])[order], size[order], piece[order]
        step = np.where(piece >= 0, self.log_p[piece], self.unknown)
        groups = np.flatnonzero(np.diff(turn[order], prepend=-1, append=-1))
        forward = np.full(len(chars) + len(units), -np.inf)
        backward = forward.copy()
        opens, closes = ends - length + np.arange(len(units)), ends + np.arange(len(units))
        forward[opens] = backward[closes] = 0
        last = np.zeros(len(forward), np.int64)
        for a, b in zip(groups[:-1], groups[1:], strict=True):
            new, to = forward[node[a:b]] + step[a:b], node[a:b] + size[a]
            better = new > forward[to]
            forward[to[better]], last[to[better]] = new[better], np.arange(a, b)[better]
        for a, b in zip(groups[-2::-1], groups[:0:-1], strict=True):
            new = backward[node[a:b] + size[a]] + step[a:b]
            backward[node[a:b]] = np.maximum(backward[node[a:b]], new)
        at, live, used, owner = closes.copy(), np.arange(len(units)), [], []
        while len(live := live[at[live] > opens[live]]):
            edge = last[at[live]]
            at[live] = node[edge]
            used.append(edge)
            owner.append(live)
        path, own = np.concatenate(used), np.concatenate(owner)
        starts = np.concatenate(([0], np.cumsum(np.bincount(own, minlength=len(units)))))
        best = np.empty(len(path), np.int64)
        best[starts[own + 1] - 1 - np.repeat(np.arange(len(used)), [len(x) for x in used])] = piece[path]
        # The second best segmentation uses an edge that the best one does not.
        through = forward[node] + step + backward[node + size]
        through[path] = -np.inf
        second = np.full(len(units), -np.inf)
        np.maximum.at(second, of, through)
        return best, starts, forward[closes], forward[closes] - second

    def n_best(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """The n best segmentations of one unit, best first."""
        edges: list[list[tuple[int, int, float]]] = [[] for _ in range(len(unit) + 1)]
        ahead = [0.0] + [-np.inf] * len(unit)
        for end in range(1, len(unit) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.ids.get(unit[start:end])
                if piece is not None:
                    edges[end].append((start, piece, float(self.log_p[piece])))
            if not any(start == end - 1 for start, _, _ in edges[end]):
                edges[end].append((end - 1, -1 - ord(unit[end - 1]), float(self.unknown)))
            ahead[end] = max(ahead[start] + s for start, _, s in edges[end])
        out: list[tuple[float, list[int]]] = []
        queue, made = [(-ahead[-1], 0, len(unit), 0.0, None)], 0
        while queue and len(out) < n:
            cost, _, at, done, path = heapq.heappop(queue)
            if at == 0:
                pieces = []
                while path:
                    piece, path = path
                    pieces.append(piece)
                out.append((-cost, pieces))
            for start, piece, s in edges[at] if at else ():
                made += 1
                heapq.heappush(queue, (-(done + s + ahead[start]), made, start, done + s, (piece, path)))
        return out

    def spelt(self, pieces: np.ndarray) -> np.ndarray:
        """Put byte pieces in the place of characters without a piece."""
        if not (pieces < 0).any():
            return pieces
        one_byte = (pieces < 0) & (pieces >= -128)
        pieces = np.where(one_byte, self.bytes[np.where(one_byte, -1 - pieces, 0)], pieces)
        if not (pieces < 0).any():
            return pieces
        return np.concatenate([[p] if p >= 0 else self.bytes[list(chr(-1 - p).encode())] for p in pieces.tolist()])

    @staticmethod
    def places(pieces: np.ndarray) -> np.ndarray:
        """Where each piece starts, and the last one ends, once they are spelt."""
        char = -1 - pieces
        return np.cumsum([0, *(1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF))]).tolist()

    def choices(self, unit: str, n: int, best: np.ndarray) -> list[tuple[float, list[int]]]:
        """The n best segmentations of a unit, spelt. Of several that are equally
        good, ``best`` comes first."""
        if (unit, n) not in self._seen:
            if len(self._seen) >= 100_000:
                self._seen.clear()
            found = self.n_best(unit, n)
            ways = [best.tolist(), *(p for _, p in found if p != best.tolist())]
            self._seen[unit, n] = [(s, self.spelt(np.array(p)).tolist()) for (s, _), p in zip(found, ways, strict=False)]
        return self._seen[unit, n]

    def decode(self, ids: list) -> str | list[str]:
        """The text of one list of ids, or the texts of several."""
        return self._processor.decode(ids)


def marked(text: str) -> str:
    """The text as the lattice sees it: one space before it, spaces visible."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def text_n_best(model: PieceModel, text: str, n: int) -> list[tuple[float, list[int]]]:
    """The n best segmentations of a whole text as (log-probability, ids)."""
    units = _UNIT.findall(marked(text))
    if not units:
        return [(0.0, [])]
    options = [model.n_best(u, n) for u in units]
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for unit in options:
        best = heapq.nlargest(n, ((a + s, x + p) for a, x in best for s, p in unit), key=lambda x: x[0])
    return [(s, model.spelt(np.array(p)).tolist()) for s, p in best]


_OTHERS = pa.list_(pa.list_(pa.struct({"at": pa.int32(), "size": pa.int32(), "ids": pa.list_(pa.int32())})))


@lru_cache(maxsize=2)
def _loaded(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def _best_sums(options: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The n largest sums that take one number from each descending list, and
    the places of the numbers that each takes."""
    sums: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for own in options:
        sums = heapq.nlargest(n, ((a + b, taken + (i,)) for a, taken in sums for i, b in enumerate(own)), key=lambda x: x[0])
    return sums


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows).astype(np.int32)))


def encode_documents(docs: DataFrame, model_file: str, n_best: int = 3) -> DataFrame:
    """One row per document: doc_id, ids (the best segmentation), n_pieces,
    scores (log-probabilities of the ``n_best`` best segmentations, best
    first, fewer if there are no more), round_trip (decoding gives back the
    text) and others (the other ``n_best`` - 1 segmentations, each as the few
    places where it differs from ids; ``all_segmentations`` writes them out).

    ``model_file`` is read once, where this function is called, and sent to
    the tasks. A null or empty text has no pieces and the one score 0.
    """
    with open(model_file, "rb") as f:
        proto = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(proto.value)
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 4000:
                yield from _encode(model, held, n_best)
                held = []
        if held:
            yield from _encode(model, held, n_best)

    return in_small_batches(docs).select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, ids array<int>, n_pieces int, scores array<double>, round_trip boolean, "
             "others array<array<struct<at:int,size:int,ids:array<int>>>>")


def all_segmentations(encoded: DataFrame) -> DataFrame:
    """One row per document and segmentation: doc_id, rank (0 for the best),
    score and ids."""
    # Changes are listed from the last to the first, so each leaves the places of the next as they are.
    changed = lambda ids, c: F.concat(F.slice(ids, 1, c["at"]), c["ids"], F.slice(ids, c["at"] + c["size"] + 1, F.size(ids) + 1))
    every = F.concat(F.array("ids"), F.transform("others", lambda way: F.aggregate(way, F.col("ids"), changed)))
    return (encoded.select("doc_id", "scores", F.posexplode(every).alias("rank", "ids"))
            .select("doc_id", "rank", F.get("scores", F.col("rank")).alias("score"), "ids"))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The text of every row's ``ids``: doc_id and text. Null ids have none."""
    with open(model_file, "rb") as f:
        proto = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(proto.value)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) if ids else "" for ids in batch["ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return in_small_batches(encoded).select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def _encode(model: PieceModel, batches: list[pa.RecordBatch], n_best: int) -> Iterator[pa.RecordBatch]:
    """The units of all batches are segmented once, some at a time."""
    batch = pa.Table.from_batches(batches).combine_chunks()
    index: defaultdict[str, int] = defaultdict()
    index.default_factory = index.__len__  # a new unit gets the next number
    texts = [t or "" for t in batch["text"].to_pylist()]
    rows = [np.array([*map(index.__getitem__, _UNIT.findall(marked(t)))], np.int32) for t in texts]
    units = list(index) or [SPACE]
    found = [model.best(units[i : i + 50_000]) for i in range(0, len(units), 50_000)]
    pieces, score, gap = (np.concatenate([f[i] for f in found]) for i in (0, 2, 3))
    count = np.concatenate([np.diff(f[1]) for f in found])
    starts = np.cumsum(count) - count
    for first in range(0, len(rows), 512):
        ids, scores, others = [], [], []
        for row in rows[first : first + 512]:
            n = count[row]
            ends = np.cumsum(n)
            own = pieces[np.repeat(starts[row] - (ends - n), n) + np.arange(n.sum())]
            # Only the units whose second choice costs least differ from the best segmentation.
            near = np.argsort(gap[row], kind="stable")[: n_best - 1]
            near.sort()
            rest = score[row].sum() - score[row[near]].sum()
            spans = [(ends[i] - n[i], ends[i]) for i in near]
            choices = [model.choices(units[row[i]], n_best, own[a:b]) for i, (a, b) in zip(near, spans, strict=True)]
            sums = _best_sums([[s for s, _ in c] for c in choices], n_best)
            scores.append([rest + s for s, _ in sums])
            ids.append(model.spelt(own))
            place = model.places(own) if len(ids[-1]) > len(own) else range(len(own) + 1)
            others.append([[
                {"at": place[a], "size": place[b] - place[a], "ids": choice[i][1]}
                for (a, b), choice, i in zip(spans[::-1], choices[::-1], taken[::-1], strict=True) if i] for _, taken in sums[1:]])
        back = model.decode([x.tolist() for x in ids])
        yield pa.record_batch({
            "doc_id": batch["doc_id"].slice(first, len(ids)).combine_chunks(), "ids": _lists(ids),
            "n_pieces": pa.array([len(x) for x in ids], pa.int32()), "scores": pa.array(scores, pa.list_(pa.float64())),
            "round_trip": [x == t for x, t in zip(back, texts[first : first + 512], strict=True)],
            "others": pa.array(others, _OTHERS)})


def document_pieces(spark, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, by the vocabulary in the folder
    TOKENIZER_DIR unless another file is named."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, data_dir, "documents"), path)
