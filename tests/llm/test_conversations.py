"""The conversation tree against a plain count of all beginnings. All turns
are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from saleslens.llm import conversations
from saleslens.llm.conversations import Branch, conversation_tree, describe_prefixes

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, key string"


def counted(chats: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """(conv_id, depth) to the node's figures, from all beginnings."""
    members: dict[tuple, list[int]] = {}
    for conv_id in sorted(chats):
        for d in range(len(chats[conv_id]) + 1):
            members.setdefault(tuple(chats[conv_id][:d]), []).append(conv_id)
    out = {}
    for node, of_node in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(y[: len(x)] == x and len(y) > len(x) for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ended = ",".join(str(c) for c in of_node if len(chats[c]) == len(node))
        out[of_node[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(of_node), len(children), len(leaves), saved,
            hashlib.sha256(ended.encode()).hexdigest())
    return out


@pytest.mark.parametrize("stretch", [3, 20_000])
def test_tree_counts_every_beginning(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    rng = random.Random(stretch)
    texts = ["", "a", "é", "ab", "longer text"]
    chats = {c: [(rng.choice(["user", ""]), rng.choice(texts[: 2 + d])) for d in range(rng.randint(0, 5))]
             for c in range(-20, 60)}
    chats |= {c: [("user", "the same"), ("assistant", "reply")] for c in range(100, 140)}
    rows = [(c, 10 * i if i else None, r or None, t or None, 0, "x")
            for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    found = describe_prefixes(spark.createDataFrame([*rows, (None, 1, "user", "no id", 0, "x")], TURNS), ids).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == counted(chats)
    assert len(found) == len(counted(chats))


def test_empty_table_and_single_conversation(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).nodes.count() == 0
    long = spark.createDataFrame([(5, i, "user", "x" * (i % 7), 0, "x") for i in range(3000)], TURNS)
    nodes = conversation_tree(long).nodes
    assert nodes.count() == 3001
    assert nodes.where("n_leaves = 1 and n_convs = 1 and saved_tokens = 0").count() == 3001


def test_branches_grow_through_all_layouts():
    rng = random.Random(1)
    keys = [bytes([a, b]) for a in range(256) for b in rng.sample(range(256), 3)]
    rng.shuffle(keys)
    tree = Branch(b"", 0)
    sizes = set()
    for i, key in enumerate(keys):
        tree.insert(key, i, i)
        sizes.add(0 if tree.keys is None else len(tree.keys) // 256)
    assert sizes == {0, 1}
    for i, key in enumerate(keys):
        child = tree.get(key[0])
        found = child if child.path == key else child.get(key[1])
        assert i in found.ends
