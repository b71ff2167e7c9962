"""Near duplicates of vectors against all pairs. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from saleslens.llm import vectors
from saleslens.llm.vectors import link_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, size string"


def all_pairs(rows, limit):
    """vec_id to (n_links, component_id) by comparing every pair."""
    usable = [(i, np.float32(v).astype(float), k) for i, v, k, _ in rows
              if v and k is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    near = {i: {i} for i, *_ in rows}
    for n, (i, a, k) in enumerate(usable):
        for j, b, other in usable[:n]:
            if k == other and len(a) == len(b) and a @ b >= limit * np.linalg.norm(a) * np.linalg.norm(b):
                near[i].add(j)
                near[j].add(i)
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]) - 1, min(seen))
    return out


@pytest.mark.parametrize(("block", "size"), [(2048, 64), (20, 64), (8, 5)])
def test_same_as_all_pairs(spark, monkeypatch, block, size):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(size + block)
    base = rng.standard_normal((150, size))
    near = base[:40] + rng.standard_normal((40, size)) * 0.12
    chain = base[50] + np.cumsum(rng.standard_normal((15, size)) * 0.1, axis=0)
    group = base[60] + rng.standard_normal((60, size)) * 0.05
    every = np.concatenate([base, near, chain, group, base[:5] * 3, base[:9], base[:9]])
    rows = [(int(i), v.tolist(), int(k), "x") for i, v, k in
            zip(rng.permutation(len(every)), every, np.where(np.arange(len(every)) % 7, 1, 2))]
    rows += [(900, None, 1, "x"), (901, [0.0] * size, 1, "x"), (902, [None] * size, 1, "x"), (903, [float("nan")] * size, 1, "x"),
             (904, base[0].tolist(), None, "x"), (905, base[0].tolist()[:3], 1, "x"), (906, [], 1, "x"),
             (907, [float("inf")] * size, 1, "x"), (908, (base[0] * 1e30).tolist(), 1, "x")]
    found = link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == all_pairs(rows, 0.98)
    assert len(found) == len(rows)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_odd_rows(spark):
    rows = [(None, [1.0, 0.0], 1, "x"), (5, [1.0, 0.0], 1, "x"), (5, [1.0, 0.0], 1, "x"), (6, [1.0, 0.01], 1, "x")]
    found = sorted(map(tuple, link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(5, 2, 5, True), (5, 2, 5, True), (6, 2, 5, False), (None, 0, None, True)]
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
