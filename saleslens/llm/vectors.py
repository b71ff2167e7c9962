"""Near duplicates among embedding vectors of the same label.

Each vector is turned by a random rotation and reduced to the signs of its
coordinates, with the cosine between the vector and its signs as a correction
factor. Signs of one vector and coordinates of another estimate their cosine
without bias, and the factor bounds how far off the estimate can be. Pairs
whose bound stays below the limit are settled; the others are computed exactly.

To meet at all, two vectors need a common cell. A cell is a direction along
which a rotated vector reaches far; a vector goes to every cell that a
neighbour within the limit may have as its farthest. Cells of very many vectors
are compared in blocks, spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.llm.components import connected_components
from saleslens.llm.text import in_small_batches
from saleslens.sources.tables import read_table
from saleslens.workspace import stored

#: Vectors of one cell in a task at a time; as many again from a second block.
BLOCK = 2048
#: Standard deviations by which two neighbours' farthest directions may differ.
#: At 5, one linked pair in three million has no common cell.
CONFIDENCE = 5.0
_ROWS_AT_ONCE = 256


@lru_cache(maxsize=16)
def rotation(size: int, level: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64([size, level])).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _directions(units: np.ndarray, limit: float, levels: int) -> list[np.ndarray]:
    """Per level, whether each vector goes to each of the cells: both ways
    along every rotated axis."""
    size = units.shape[1]
    slack = CONFIDENCE * math.sqrt((2 - 2 * limit) / (2 * size))
    out = []
    for level in range(levels):
        turned = units @ rotation(size, level)
        both = np.concatenate([turned, -turned], axis=1)
        out.append(both >= both.max(axis=1, keepdims=True) - slack)
    return out


def _unit(rows: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _code(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, and their cosines with the vectors."""
    turned = units @ rotation(units.shape[1], 0)
    return turned > 0, np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def _encoder(limit: float, levels: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units = _unit(part["embedding"])
                signs, factor = _code(units)
                directions = _directions(units, limit, levels)
                cells = [[0] for _ in range(len(units))]
                for goes in directions:
                    own = np.split(np.nonzero(goes)[1], np.cumsum(goes.sum(axis=1))[:-1])
                    cells = [[c * 2 * int(size) + int(x) for c in before for x in o] for before, o in zip(cells, own)]
                bits = lambda rows: [r.tobytes() for r in np.packbits(rows, axis=1)]
                yield pa.record_batch({
                    **{c: part[c] for c in ("high", "low", "first_id", "copies", "label", "embedding")},
                    "code": pa.array(bits(signs), pa.binary()), "factor": factor,
                    "reach": pa.array(bits(np.concatenate(directions, axis=1)), pa.binary()),
                    "cells": pa.array(cells, pa.list_(pa.int64()))})

    return encode


def linked(left: dict, right: dict, limit: float) -> np.ndarray:
    """Which vectors of two blocks link. Codes and correction factors of the
    left ones dismiss most pairs; the cosine of the rest is computed."""
    size = left["units"].shape[1]
    signs = (2 * left["code"] - 1.0).astype(np.float32) / np.float32(math.sqrt(size))
    turned = (right["units"] @ rotation(size, 0)).astype(np.float32)
    factor = np.minimum(left["factor"], 1)
    # The least that a code can have in common with a vector within the limit.
    least = factor * limit - np.sqrt(1 - factor**2) * math.sqrt(1 - limit**2) - 1e-5
    out = np.zeros((len(signs), len(turned)), bool)
    for first in range(0, len(signs), _ROWS_AT_ONCE):
        rows = slice(first, first + _ROWS_AT_ONCE)
        maybe = signs[rows] @ turned.T >= least[rows, None]
        a, b = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if len(a):
            exact = left["units"][first + a] @ right["units"][b].T >= limit
            out[np.ix_(first + a, b)] = exact & maybe[np.ix_(a, b)]
    return out


def _met_before(left: dict, right: dict, cell: int, levels: int) -> np.ndarray:
    """Pairs that have an earlier cell in common, which counts them."""
    width = 2 * left["units"].shape[1]
    places = [(level * width, level * width + cell // width ** (levels - 1 - level) % width) for level in range(levels)]
    earlier = lambda x: np.concatenate([x["reach"][:, a:b] for a, b in places], axis=1).astype(np.float32)
    return earlier(left) @ earlier(right).T > 0


def components(link: np.ndarray) -> np.ndarray:
    """The first vector of each one's component, from a symmetric table of links."""
    root = np.arange(len(link))
    waiting = link.any(axis=1)
    while waiting.any():
        start = int(np.argmax(waiting))
        ends = np.array([start])
        waiting[start] = False
        while len(ends):
            found = link[ends].any(axis=0) & waiting
            root[found] = start
            waiting &= ~found
            ends = np.flatnonzero(found)
    return root


def _comparer(limit: float, levels: int):
    def block(rows: pa.Table) -> dict:
        units = _unit(rows["embedding"].combine_chunks())
        bits = lambda c, n: np.unpackbits(np.frombuffer(b"".join(rows[c].to_pylist()), np.uint8).reshape(len(rows), -1),
                                          axis=1)[:, :n].astype(bool)
        size = units.shape[1]
        return {"units": units, "factor": rows["factor"].to_numpy(), "copies": rows["copies"].to_numpy(),
                "code": bits("code", size), "reach": bits("reach", 2 * size * levels)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, pieces in groupby(_pieces(batches), lambda piece: piece[0]):
            rows = pa.concat_tables([piece for _, piece in pieces])
            half = rows["half"].to_numpy()
            halves = [rows.filter(pa.array(half == h)) for h in np.unique(half)]
            one_block = rows["low_half"][0].as_py() == rows["high_half"][0].as_py()
            if not one_block and len(halves) < 2:
                continue
            left, right = block(halves[0]), block(halves[-1])
            number = rows["cell"][0].as_py()
            link = linked(left, right, limit) & ~_met_before(left, right, number, levels)
            if one_block:
                np.fill_diagonal(link, False)
                link |= link.T  # rounding may tell the two directions apart
                n_links = link @ right["copies"]
            else:
                n_links = np.concatenate([link @ right["copies"], left["copies"] @ link])
                a = len(link)
                both = np.zeros((sum(link.shape),) * 2, bool)
                both[:a, a:], both[a:, :a] = link, link.T
                link = both
            some = n_links > 0
            if some.any():
                ordered = pa.concat_tables(halves)
                first = ordered["first_id"].to_numpy()
                yield pa.record_batch({
                    "high": ordered["high"].to_numpy()[some], "low": ordered["low"].to_numpy()[some],
                    "first_id": first[some], "n_links": n_links[some], "near_id": first[components(link)][some]})

    return compare


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    """Runs of rows with the same bucket."""
    for batch in batches:
        if batch.num_rows:
            names = batch["bucket"].to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            for a, b in zip(starts, starts[1:]):
                yield names[a], pa.Table.from_batches([batch.slice(a, b - a)])


def _keys() -> list[Column]:
    """128 bits that tell a vector and its label from all others."""
    return [F.xxhash64(F.lit(seed), "label", "embedding").alias(name) for seed, name in ((1, "high"), (2, "low"))]


def _comparable() -> Column:
    """Whether a row can link: it has an id, a label and a vector of finite
    numbers that aren't all 0."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    some = F.exists("embedding", lambda x: x != 0)
    return F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & some, F.lit(False))


def _in_blocks(coded: DataFrame) -> DataFrame:
    """One row per vector and cell, and for cells of several blocks one per
    pair of blocks that the vector's own takes part in."""
    rows = coded.withColumn("cell", F.explode("cells")).drop("cells")
    name = F.concat_ws("|", F.size("embedding"), "cell", "label")
    sizes = (coded.select("embedding", "label", F.explode("cells").alias("cell")).groupBy(name.alias("name")).count()
             .select("name", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"))
    placed = (rows.withColumn("name", name).join(stored(sizes, "vectors"), "name", "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("half", F.pmod(F.col("high"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (placed.withColumn("low_half", F.least("half", "other")).withColumn("high_half", F.greatest("half", "other"))
            .withColumn("bucket", F.concat_ws("|", "low_half", "high_half", "name")).drop("name", "blocks", "other", "label"))


def link_vectors(vectors: DataFrame, limit: float = 0.98) -> DataFrame:
    """Group vectors (vec_id, label, embedding) of equal labels whose cosine
    is ``limit`` or more.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether that is its own).
    Equal vectors are compared once, whatever their number. Vectors link only
    with ones of the same length. Rows that hold a null, an infinite number or
    only zeros, or have no label or vec_id, link with nothing and are kept.
    Rows with the same vec_id stand for one vector in a component.
    """
    classes = stored(
        vectors.where(_comparable()).groupBy(*_keys(), "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "vectors")
    largest, size = classes.groupBy("label").agg(F.count("*").alias("n"), F.min(F.size("embedding")).alias("size")).agg(
        F.coalesce(F.max("n"), F.lit(1)), F.coalesce(F.min("size"), F.lit(1))).first()
    # Each level divides the cells once more, so that they don't grow with the table.
    levels = max(1, math.ceil(math.log(max(1, largest / BLOCK)) / math.log(2 * size)))
    columns = ("high bigint, low bigint, first_id bigint, copies bigint, "
               f"label {classes.schema['label'].dataType.simpleString()}, "
               f"embedding {classes.schema['embedding'].dataType.simpleString()}, ")
    coded = stored(in_small_batches(classes).mapInArrow(
        _encoder(limit, levels), columns + "code binary, factor double, reach binary, cells array<bigint>"), "vectors")
    found = stored(
        _in_blocks(coded).repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_comparer(limit, levels), "high bigint, low bigint, first_id bigint, n_links bigint, near_id bigint"),
        "vectors")
    roots = connected_components(found.select(F.col("first_id").alias("a"), F.col("near_id").alias("b")))
    linked_classes = found.groupBy("high", "low").agg(F.sum("n_links").alias("n_links"))
    groups = (
        classes.select("high", "low", "copies", "first_id").join(linked_classes, ["high", "low"], "left")
        .where("copies > 1 or n_links > 0")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("high", "low", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "first_id").alias("component_id")))
    key = [F.when(_comparable(), c).alias(name) for c, name in zip(_keys(), ("high", "low"))]
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", *key).join(groups, ["high", "low"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_duplicates(spark, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
