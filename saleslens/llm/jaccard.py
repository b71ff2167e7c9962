"""Exact similarity join of documents by the Jaccard distance of their word
n-grams.

The distance is a metric, which bounds where a document's partners can be:

1. Documents with equal sets become one.
2. Sets of similar size are cut into parts by hash, some parts more than the
   elements in which two partners can differ. Partners therefore agree in those
   many parts, and every part that occurs is the pivot of a region: the documents
   that lie at distance 0 from it. Sets near the end of a size range, whose
   partners may lie in the next one, also enter the regions of that range.
   Documents that share fewer regions with others than partners do have none.
3. The remaining documents are dealt to regions once more, now by
   their rarest n-grams: a document can differ from a partner in so many at
   most, so they have one in common among one more than that.
4. Regions that share documents form a cluster, cut into blocks that all hold
   the cluster's pivots. In a block a pivot's distances to all others are
   taken, and the triangle inequality leaves a window of documents that can be
   partners of one at a given distance; each document is compared with those
   in its window until no other group can join its own.
5. Documents that are not in the largest group of a cluster with several blocks
   are compared in the same way with all its blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.llm.arrays import MOST_ENTRIES, chunks, mixed, packed, unpacked, word_hashes
from saleslens.llm.components import connected_components
from saleslens.llm.text import in_small_batches
from saleslens.sources.tables import read_table
from saleslens.workspace import stored

BLOCK = 1000
PIVOTS = 8
#: Sets of up to this size differ in one element at most at a similarity of 0.8 or more.
_SMALL = 8
_GROWTH = 1.6
#: Ids of documents to fetch that are sent to all tasks (16 bytes each). More
#: are joined with a shuffle of the texts.
BROADCAST_IDS = 2_000_000


def shingle_sets(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``width`` words of each text, sorted, end
    to end, and where each text's begin. A text with fewer words has one run."""
    n = len(starts) - 1
    word, doc = word_hashes(data, starts, lower=True)
    count = np.bincount(doc, minlength=n)
    first = np.cumsum(count) - count
    begin = np.concatenate([np.flatnonzero(doc[: len(doc) - width + 1] == doc[width - 1 :]) if len(doc) >= width
                            else np.zeros(0, np.int64), first[(count > 0) & (count < width)]])
    own = doc[begin]
    h = np.zeros(len(begin), np.uint64)
    for j in range(width):
        inside = j < count[own]
        h[inside] = mixed(h[inside] + word[begin[inside] + j])
    order = np.lexsort((h, own))
    h, own = h[order], own[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (own[1:] != own[:-1])
    return h[new], np.concatenate(([0], np.cumsum(np.bincount(own[new], minlength=n))))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[starts[1:]] - total[starts[:-1]]


def set_ids(h: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever its order."""
    return mixed(_sums(mixed(h), starts) + np.diff(starts).astype(np.uint64)).view(np.int64)


def region_keys(h: np.ndarray, starts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The regions of each set, as the index of the set and the key of the
    region, and for each set in how many of them it meets any partner at least."""
    size = np.diff(starts)
    sums = _sums(mixed(h), starts)
    doc = np.repeat(np.arange(len(size)), size)
    small = size <= _SMALL
    # Small partners are equal but for one element: the larger without it is the smaller.
    inner = small[doc] & (size[doc] > 1)
    owners = [np.flatnonzero(small & (size > 0)), doc[inner]]
    keys = [mixed(sums[owners[0]]), mixed(sums[doc[inner]] - mixed(h[inner]))]
    # A set just above that size still needs the whole of a small partner: itself without one element.
    edge = size[doc] == _SMALL + 1
    owners.append(doc[edge])
    keys.append(mixed(sums[doc[edge]] - mixed(h[edge])))
    if _SMALL / (_SMALL + 2) >= similarity:
        # So does one of two elements more: itself without any two.
        wide = np.flatnonzero(size == _SMALL + 2)
        one, two = np.triu_indices(_SMALL + 2, 1)
        begin = starts[wide][:, None]
        owners.append(np.repeat(wide, len(one)))
        keys.append(mixed(sums[wide][:, None] - mixed(h[begin + one]) - mixed(h[begin + two])).ravel())
    shared = np.full(len(size), np.iinfo(np.int64).max)
    level = np.floor(np.log(np.maximum(size, 1) / (_SMALL + 1)) / np.log(_GROWTH) + 1e-9).astype(int)
    upper = np.floor(np.log(np.maximum(size, 1) / similarity / (_SMALL + 1)) / np.log(_GROWTH) + 1e-9).astype(int)
    for at, use in ((level, ~small), (upper, ~small & (upper > level))):
        most = (_SMALL + 1) * _GROWTH ** (at + 1)
        differ = np.floor(2 * most * (1 - similarity) / (1 + similarity))
        # Partners agree in more parts than these are beyond ``differ``, but some
        # of those can be empty in both.
        parts = np.where(use, differ + 7 + most // 64, 0).astype(np.int64)
        inside = use[doc]
        h_in, doc_in = h[inside], doc[inside]
        slot = (h_in >> np.uint64(20)) % parts[doc_in].astype(np.uint64)
        place = (np.cumsum(parts) - parts)[doc_in] + slot.astype(np.int64)
        part = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(part, place, mixed(h_in))
        owner = np.repeat(np.arange(len(size)), parts)
        number = np.arange(len(part)) - (np.cumsum(parts) - parts)[owner]
        # Partners that agree in empty parts only have all others among those in
        # which they differ. Sets with so few parts in use take the empty ones too.
        in_use = np.bincount(owner[part != 0], minlength=len(size))
        full = np.flatnonzero((part != 0) | (in_use <= differ)[owner])
        shared = np.where(use, np.minimum(shared, in_use - differ), shared)
        owners.append(owner[full])
        keys.append(mixed(part[full] + mixed((number[full] + 4096 * (1 + at[owner[full]])).astype(np.uint64))))
    shared = np.where(size <= _SMALL + 2, 1, np.maximum(shared, 1))
    return np.concatenate(owners), np.concatenate(keys), shared


def _set_table(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, size and id of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, starts in chunks(batch):
                h, at = shingle_sets(data, starts, width)
                yield pa.record_batch({"doc_id": part["doc_id"], "n_shingles": np.diff(at), "set_id": set_ids(h, at)})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, set_id bigint")


def _same_region(docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """set_id of the sets that meet others in as many regions as partners do.
    Keys travel in packed arrays, dealt by their last digits; most regions hold
    one set."""
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = lambda x: (x.view(np.uint64) % np.uint64(n)).astype(np.int64)

    def deal(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        key, own, least = (np.concatenate(x) for x in zip(*found, strict=True))
        return packed(part(key), n, keys=key, sets=own, least=least)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        for _, data, starts in (chunk for batch in batches for chunk in chunks(batch)):
            h, at = shingle_sets(data, starts, width)
            owner, key, least = region_keys(h, at, similarity)
            found.append((key, set_ids(h, at)[owner], np.minimum(least, 65535).astype(np.uint16)[owner]))
            if sum(len(x[0]) for x in found) > MOST_ENTRIES:
                yield deal(found)
                found = []
        if found:
            yield deal(found)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, least = unpacked(batches, keys=np.uint64, sets=np.int64, least=np.uint16)
        order = np.lexsort((own, key))
        key, own, least = key[order], own[order], least[order]
        new = np.ones(len(key), bool)  # copies of a text bring the same entries
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        key, own, least = key[new], own[new], least[new]
        _, region, sets = np.unique(key, return_inverse=True, return_counts=True)
        met = sets[region] > 1
        own, first, regions = np.unique(own[met], return_index=True, return_counts=True)
        yield packed(part(own), n, sets=own, least=least[met][first], regions=regions.astype(np.int32))

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, least, regions = unpacked(batches, sets=np.int64, least=np.uint16, regions=np.int32)
        known, first, number = np.unique(own, return_index=True, return_inverse=True)
        yield pa.record_batch({"set_id": known[np.bincount(number, regions, len(known)) >= least[first]]})

    met = (docs.select("text").mapInArrow(keys, "part bigint, keys binary, sets binary, least binary").repartition(n, "part")
           .mapInArrow(meet, "part bigint, sets binary, least binary, regions binary"))
    return met.repartition(n, "part").mapInArrow(enough, "set_id bigint")


def _meet(regions: DataFrame, n: int) -> DataFrame:
    """Edges from every set to the smallest of each of its regions."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = unpacked(batches, keys=np.uint64, sets=np.int64)
        order = np.lexsort((own, key))
        key, own = key[order], own[order]
        opens = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
        least = np.repeat(own[opens], np.diff(np.append(opens, len(key))))
        pair = np.unique(np.stack([own, least], axis=1)[own != least], axis=0)
        for i in range(0, len(pair), 100_000):
            yield pa.record_batch({"a": pair[i : i + 100_000, 0], "b": pair[i : i + 100_000, 1]})

    return regions.repartition(n, "part").mapInArrow(meet, "a bigint, b bigint").distinct()


def _same_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Edges as above, for regions of the sets that have a shingle in common
    among the rarest of each. All sets rank shingles alike: by the number of
    sets that hold them, then by hash."""
    n = 2 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = lambda x: (x.view(np.uint64) % np.uint64(n)).astype(np.int64)

    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 300) for whole in batches for i in range(0, whole.num_rows, 300)):
            held = [np.frombuffer(x, np.uint64) for x in batch["shingles"].to_pylist()]
            if held:
                key = np.concatenate(held)
                yield packed(part(key), n, keys=key, sets=np.repeat(batch["set_id"].to_numpy(), [len(x) for x in held]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = unpacked(batches, keys=np.uint64, sets=np.int64)
        _, number, times = np.unique(key, return_inverse=True, return_counts=True)
        yield packed(part(own), n, keys=key, sets=own, times=times[number].astype(np.int32))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, times = unpacked(batches, keys=np.uint64, sets=np.int64, times=np.int32)
        order = np.lexsort((key, times, own))
        key, own, times = key[order], own[order], times[order]
        _, first, size = np.unique(own, return_index=True, return_counts=True)
        most = size - -(-percent * size // 100) + 1
        keep = (np.arange(len(own)) - np.repeat(first, size) < np.repeat(most, size)) & (times > 1)
        yield packed(part(key[keep]), n, keys=key[keep], sets=own[keep])

    columns = "part bigint, keys binary, sets binary"
    counted = (sets.select("set_id", "shingles").mapInArrow(by_shingle, columns).repartition(n, "part")
               .mapInArrow(count, columns + ", times binary"))
    return _meet(counted.repartition(n, "part").mapInArrow(rarest, columns), n)


def block_groups(sets: list[np.ndarray], group: np.ndarray, asks: np.ndarray,
                 similarity: Callable[[np.ndarray, np.ndarray], np.ndarray], radius: float) -> np.ndarray:
    """Join the groups of sets that have a link between them. ``group`` gives
    each set's group before; returns the groups after. Pairs in which neither
    set ``asks`` are known already.

    Distances to a pivot are taken first. A set at distance x from the pivot
    can only link with sets at x - radius to x + radius, and only if the smaller
    of two sets is large enough.
    """
    size = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    starts = np.cumsum(size) - size
    group = group.copy()

    def common(one: int, others: np.ndarray) -> np.ndarray:
        n = size[others]
        at = np.repeat(starts[others] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        near = np.minimum(np.searchsorted(sets[one], flat[at]), size[one] - 1)
        return np.add.reduceat((sets[one][near] == flat[at]).astype(np.int64), np.cumsum(n) - n)

    everything = np.arange(len(sets))
    shared = common(0, everything)
    from_pivot = 1 - shared / (size + size[0] - shared)
    fresh = np.ones(len(sets), bool)
    for one in np.flatnonzero(asks):
        fresh[one] = False  # sets that ask later need not look back at this one
        others = everything[fresh & (group != group[one]) & (np.abs(from_pivot - from_pivot[one]) <= radius)
                            & similarity(np.minimum(size, size[one]), np.maximum(size, size[one]))]
        if len(others):
            both = common(one, others)
            linked = others[similarity(both, size[one] + size[others] - both)]
            if len(linked):
                group[np.isin(group, group[linked])] = group[one]
    return group


def _join_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Edges from every group in a block (columns block, grp, asks, shingles)
    to the smallest of those that it has joined."""

    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        known, group = np.unique(table["grp"].to_numpy(), return_inverse=True)
        after = block_groups(sets, group, table["asks"].to_numpy(), lambda both, union: 100 * both >= percent * union,
                             1 - percent / 100 + 1e-9)
        least = np.full(len(known), len(known))
        np.minimum.at(least, after, group)
        joined = np.unique(np.stack([known[group], known[least[after]]], axis=1), axis=0)
        return pa.table({"a": joined[:, 0], "b": joined[:, 1]})

    return rows.groupBy("block").applyInArrow(run, "a bigint, b bigint").where("a <> b")


def _with_shingles(docs: DataFrame, sets: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The shingles of each member set, from one document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, starts in chunks(batch):
                h, at = shingle_sets(data, starts, width)
                yield pa.record_batch({"set_id": part["set_id"], "shingles": pa.array(
                    [h[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())})

    one_each = stored(sets.join(members.select("set_id"), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")),
                      "jaccard")
    if one_each.count() <= BROADCAST_IDS:
        one_each = F.broadcast(one_each)
    texts = docs.select("doc_id", "text").join(one_each, "doc_id").select("set_id", "text")
    return texts.mapInArrow(run, "set_id bigint, shingles binary").dropDuplicates(["set_id"])


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of similarity ``percent`` / 100 or more.

    Returns doc_id, n_shingles and component_id (the smallest doc_id that can
    be reached by links, the document's own included). Texts with fewer than
    ``width`` words count as one run; texts that are null or have no word are
    linked with nothing. Letters A to Z match in either case. Rows with a null
    doc_id are left out of the links and get a null component.
    """
    similarity = percent / 100
    known = in_small_batches(docs).where("doc_id is not null")
    sets = stored(_set_table(docs, width), "jaccard")
    near = stored(_same_region(known, width, similarity), "jaccard")
    shingles = stored(_with_shingles(known, sets, near, width), "jaccard")
    clusters = stored(connected_components(_same_rare_shingles(shingles, percent)).select(
        F.col("node").alias("set_id"), F.col("root").alias("cluster")), "jaccard")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = clusters.join(sizes, "cluster").withColumn("n_blocks", blocks)
    members = stored(shingles.join(members, "set_id"), "jaccard")

    own = F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")
    by_hash = Window.partitionBy("cluster").orderBy(F.xxhash64("set_id", F.lit(1)))
    pivots = (members.where("n_blocks > 1").select("cluster", "set_id", F.row_number().over(by_hash).alias("place"))
              .where(F.col("place") <= PIVOTS).select("set_id", F.lit(True).alias("pivot")))
    every_block = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    placed = members.join(pivots, "set_id", "left").withColumn(
        "at", F.explode(F.when(F.col("pivot"), every_block).otherwise(F.array(own))))
    in_blocks = placed.select(F.struct("cluster", "at").alias("block"), F.col("set_id").alias("grp"),
                              F.lit(True).alias("asks"), "shingles")
    groups = members.select("set_id", "cluster", "n_blocks", F.col("set_id").alias("grp"))
    groups = _joined(groups, _join_blocks(in_blocks, percent))

    # Clusters of several blocks: whoever is outside the largest group meets every block.
    large = groups.where("n_blocks > 1")
    group_sizes = large.groupBy("cluster", "grp").agg(F.count("*").alias("n"))
    main = group_sizes.groupBy("cluster").agg(F.max_by("grp", F.struct("n", "grp")).alias("main"), F.sum("n").alias("all"),
                                              F.max("n").alias("in_main"))
    open_ = stored(main.where("all > in_main").withColumn(
        "rows", F.ceil((F.col("all") - F.col("in_main")) / BLOCK).cast("int")), "jaccard")
    if not open_.isEmpty():
        left = members.join(groups.select("set_id", "grp"), "set_id").join(open_, "cluster")
        row = F.pmod(F.xxhash64("set_id", F.lit(2)), F.col("rows")).cast("int")
        outer = left.where("grp <> main").select("cluster", row.alias("r"), F.explode(every_block).alias("c"),
                                                 "grp", F.lit(True).alias("asks"), "shingles")
        inner = left.select("cluster", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("r"), own.alias("c"),
                            "grp", F.lit(False).alias("asks"), "shingles")
        cells = outer.union(inner).select(F.struct("cluster", "r", "c").alias("block"), "grp", "asks", "shingles")
        groups = _joined(groups, _join_blocks(cells, percent))

    linked = sets.where("n_shingles > 0 and doc_id is not null").join(groups.select("set_id", "grp"), "set_id", "left")
    linked = linked.withColumn("grp", F.coalesce("grp", "set_id"))
    # Stored, so that the join is one of two plain tables, which Spark can split where a group is very large.
    least = stored(linked.groupBy("grp").agg(F.min("doc_id").alias("component_id")), "jaccard")
    alone = sets.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.join(least, "grp").select("doc_id", "n_shingles", "component_id").union(alone)


def _joined(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """``groups`` (set_id, cluster, n_blocks, grp) after the edges between them."""
    roots = connected_components(edges).select(F.col("node").alias("grp"), "root")
    return stored(groups.join(roots, "grp", "left").select(
        "set_id", "cluster", "n_blocks", F.coalesce("root", "grp").alias("grp")), "jaccard")


def document_links(spark, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return link_similar(read_table(spark, data_dir, "documents"), width=4, percent=85)
