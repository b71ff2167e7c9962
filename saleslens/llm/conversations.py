"""The tree of common beginnings of conversations.

Serving and training cost less when conversations that begin alike share the
work for their common turns. Every distinct beginning is a node of a tree, and
the nodes tell how many conversations share it and how much text that saves.

Each turn becomes an id of 16 bytes and each conversation the row of its
turns' ids. Sorted by those keys, conversations with a common beginning lie
side by side. Tasks put a stretch of them at a time into a radix tree, whose
branches hold their common bytes in one piece and change their layout as they
get more children; only depths at whole turns become nodes. A node that goes
on into the next stretch is put together from its parts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.workspace import stored

WIDTH = 16
#: Conversations in one tree at a time.
STRETCH = 20_000

_PARTS = ("depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ended array<bigint>, mark binary, parent_mark binary")


class Branch:
    """A branch of a radix tree: the bytes that lead to it from the branch
    above, the conversations that end here, and its children by their first
    byte. Up to 16 children are listed, up to 48 found through an index of all
    bytes, and more have a place for each byte."""

    __slots__ = ("path", "row", "ends", "keys", "children")

    def __init__(self, path: bytes, row: int):
        self.path, self.row, self.ends = path, row, []
        self.keys: bytearray | None = bytearray()
        self.children: list[Branch | None] = []

    def _slot(self, byte: int) -> int:
        return self.keys[byte] - 1 if len(self.keys) == 256 else self.keys.find(byte)

    def get(self, byte: int) -> Branch | None:
        if self.keys is None:
            return self.children[byte]
        slot = self._slot(byte)
        return self.children[slot] if slot >= 0 else None

    def put(self, byte: int, child: Branch) -> None:
        """Add a child or replace the one with the same first byte."""
        if self.keys is None:
            self.children[byte] = child
            return
        slot = self._slot(byte)
        if slot >= 0:
            self.children[slot] = child
            return
        self.children.append(child)
        if len(self.keys) == 256:
            self.keys[byte] = len(self.children)
            if len(self.children) > 48:
                places = [None] * 256
                for key, used in enumerate(self.keys):
                    if used:
                        places[key] = self.children[used - 1]
                self.keys, self.children = None, places
            return
        self.keys.append(byte)
        if len(self.children) > 16:
            index = bytearray(256)
            for i, key in enumerate(self.keys):
                index[key] = i + 1
            self.keys = index

    def insert(self, key: bytes, row: int, conv_id: int) -> None:
        """Add a conversation below this branch."""
        branch, at = self, 0
        while at < len(key):
            child = branch.get(key[at])
            if child is None:
                child = Branch(key[at:], row)
                branch.put(key[at], child)
                branch = child
                break
            same = _common(child.path, key[at:at + len(child.path)])
            if same < len(child.path):
                upper = Branch(child.path[:same], child.row)
                branch.put(key[at], upper)
                child.path = child.path[same:]
                upper.put(child.path[0], child)
                child = upper
            branch, at = child, at + same
        branch.ends.append(conv_id)


def _common(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two keys share."""
    if a == b:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _marks(key: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns of a key."""
    digest = hashlib.blake2b(digest_size=16)
    out = [digest.digest()]
    for d in range(depth):
        digest.update(key[d * WIDTH:(d + 1) * WIDTH])
        out.append(digest.copy().digest())
    return out


def stretch_nodes(rows: list[tuple], before: int, after: int) -> list[tuple]:
    """The nodes of a stretch of sorted conversations (key, conv_id, bytes of
    each turn's text). ``before`` and ``after`` are the turns that its first
    one shares with the conversation before the stretch, and its last one with
    the one after it; -1 where there is none. Nodes that lie in other
    stretches too carry a mark, and count only what is new in this one."""
    tree = Branch(b"", 0)
    for i, (key, conv_id, _) in enumerate(rows):
        tree.insert(key, i, conv_id)
    depth, parent, first, ends = [0], [-1], [0], [tree.ends]
    waiting = [(child, 0, 0) for child in tree.children if child]
    while waiting:
        branch, start, above = waiting.pop()
        end = start + len(branch.path)
        for d in range(start // WIDTH + 1, end // WIDTH + 1):
            depth.append(d)
            parent.append(above)
            first.append(branch.row)
            ends.append([])
            above = len(depth) - 1
        if branch.ends:
            ends[above] = branch.ends
        waiting += [(child, end, above) for child in branch.children if child]

    n = len(depth)
    members, smallest, leaves, saved, children = ([0] * n for _ in range(5))
    inner, marks = [False] * n, [None] * n
    before_marks, after_marks = _marks(rows[0][0], max(before, 0)), _marks(rows[-1][0], max(after, 0))
    for i in range(n - 1, -1, -1):  # children come after their parents
        members[i] += len(ends[i])
        if ends[i]:
            smallest[i] = min(smallest[i], ends[i][0]) if inner[i] else ends[i][0]
        seen = first[i] == 0 and depth[i] <= before
        goes_on = first[i] + members[i] == len(rows) and depth[i] <= after
        if seen or goes_on:
            marks[i] = before_marks[depth[i]] if seen else after_marks[depth[i]]
        leaves[i] += not inner[i] and not goes_on
        size = rows[first[i]][2][depth[i] - 1] if depth[i] else 0
        saved[i] += size * (members[i] - (not seen))
        p = parent[i]
        if p >= 0:
            members[p] += members[i]
            smallest[p] = min(smallest[p], smallest[i]) if inner[p] else smallest[i]
            leaves[p] += leaves[i]
            saved[p] += saved[i]
            children[p] += not seen
            inner[p] = True
    return [(depth[i], smallest[i], smallest[p] if p >= 0 and marks[p] is None else None, members[i], children[i],
             leaves[i], saved[i], ends[i], marks[i], marks[p] if p >= 0 else None)
            for i, p in enumerate(parent)]


def _keyed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, key and the bytes of each turn's text. Of the texts only their
    ids and lengths leave a task."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.octet_length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("key"), F.col("t.size").alias("sizes"))


class ConversationTree(NamedTuple):
    """``nodes``: one row per distinct beginning, known by its depth (number of
    turns) and its smallest conversation. ``endings``: the conversations with
    just those turns, ascending; a node with very many has several rows."""

    nodes: DataFrame
    endings: DataFrame


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTree:
    """Build the tree of conversations from their turns (conv_id, turn, role,
    text). ``conversations`` (conv_id) may name some that have no turn; they
    end at the root.

    Nodes have conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves
    and saved_tokens: over the node and all below it, the bytes of the last
    turn's text times the conversations that need not repeat it.

    Turns go by ``turn``, null first; turns with the same number, by their id.
    A null role or text is an empty one. Rows without conv_id are left out,
    and rows that repeat are turns of their own. No rows give no nodes. One
    task holds the ids of a whole conversation, 16 bytes a turn.
    """
    spark = turns.sparkSession
    keyed = stored(_keyed(turns, conversations), "conversations")
    n = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Two keys per range reach the driver, whatever the number of conversations.
    ranges = sorted(
        (r["first"]["key"], r["first"]["conv_id"], r["last"])
        for r in keyed.repartitionByRange(n, "key", "conv_id").groupBy(F.spark_partition_id())
        .agg(F.min(F.struct("key", "conv_id")).alias("first"), F.max("key").alias("last")).collect())
    firsts = [(bytes(key), conv_id) for key, conv_id, _ in ranges]
    joints = [-1, *[_common(bytes(a[2]), bytes(b[0])) // WIDTH for a, b in zip(ranges, ranges[1:])], -1]

    @F.pandas_udf("int")
    def range_of(key: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(firsts, row) - 1 for row in zip(key, conv_id)], dtype="int32")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in
                                                          ("part", "key", "conv_id", "sizes"))))
        for part, of_part in groupby(rows, lambda row: row[0]):
            before, now = joints[part], [row[1:] for row in islice(of_part, STRETCH)]
            while now:
                following = [row[1:] for row in islice(of_part, STRETCH)]
                after = _common(now[-1][0], following[0][0]) // WIDTH if following else joints[part + 1]
                columns = zip(*stretch_nodes(now, before, after))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, _ARROW.types)], schema=_ARROW)
                before, now = after, following

    dealt = keyed.withColumn("part", range_of("key", "conv_id")).repartition(n, "part")
    parts = stored(dealt.sortWithinPartitions("part", "key", "conv_id").mapInArrow(grow, _PARTS), "conversations")
    return _joined(parts)


_ARROW = pa.schema([("depth", pa.int32()), *[(c, pa.int64()) for c in (
    "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ended", pa.list_(pa.int64())), ("mark", pa.binary()), ("parent_mark", pa.binary())])


def _joined(parts: DataFrame) -> ConversationTree:
    """Put the nodes that lie in several stretches together. There are at most
    two for each stretch and turn, so this is a small table."""
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = stored(
        parts.where("mark is not null").groupBy("mark").agg(
            F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
            F.first("parent_mark").alias("parent_mark"), *[F.sum(c).alias(c) for c in sums]), "conversations")
    names = shared.select(F.col("mark").alias("parent_mark"), F.col("conv_id").alias("parent"))
    whole = parts.where("mark is null").select("conv_id", "depth", "parent_conv_id", "parent_mark", *sums)
    nodes = (
        whole.unionByName(shared.drop("mark"), allowMissingColumns=True).join(names, "parent_mark", "left")
        .select("conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), *sums))
    own = shared.select("mark", F.col("conv_id").alias("own"))
    endings = (parts.where(F.size("ended") > 0).join(own, "mark", "left")
               .select(F.coalesce("own", "conv_id").alias("conv_id"), "depth", "ended"))
    return ConversationTree(nodes, endings)


def ending_digests(endings: DataFrame) -> DataFrame:
    """conv_id, depth and ends_sha256 per node with endings: the digest of the
    ended conversations' ids, ascending and with commas between them. Ids pass
    through a task in turn, whatever their number."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in
                                                          ("conv_id", "depth", "ended"))))
        out = []
        for node, of_node in groupby(rows, lambda row: row[:2]):
            sha = hashlib.sha256()
            for i, (_, _, ended) in enumerate(of_node):
                sha.update((("," if i else "") + ",".join(map(str, ended))).encode())
            out.append((*node, sha.hexdigest()))
            if len(out) == STRETCH:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["conv_id", "depth", "ends_sha256"])
                out = []
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["conv_id", "depth", "ends_sha256"])

    dealt = endings.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ended")[0])
    return dealt.mapInArrow(digest, "conv_id bigint, depth bigint, ends_sha256 string")


def describe_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversation tree, each with a digest of the
    conversations that end there (of nothing, where none does)."""
    tree = conversation_tree(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    return (
        tree.nodes.withColumn("depth", F.col("depth").cast("long"))
        .join(ending_digests(tree.endings), ["conv_id", "depth"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))
