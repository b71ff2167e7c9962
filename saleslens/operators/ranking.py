"""Exact order statistics that stay distributed.

Spark's exact ``median``/``percentile`` aggregates keep every distinct value
of a group in one buffer, and an unpartitioned window sorts a whole table in
one task. Neither survives a table with billions of distinct values. This
module provides two exact replacements:

* ``exact_medians``: iterative selection. Each pass scans the data once and
  counts values per bucket of the current value interval (a few thousand
  buckets, partial aggregation before the shuffle), then narrows the interval
  to the bucket holding the wanted rank. Only bucket counts reach the driver,
  and the last pass collects at most ``direct_limit`` distinct values.
* ``exclusive_prefix_sum`` / ``competition_rank`` / ``row_position``: range
  partition on the sort key, checkpoint (so every branch sees the same
  partition bounds), sum per partition, broadcast the few partition offsets
  and finish with a window inside each range partition.

``rank_within_groups`` ranks the rows of many groups together in one range
partitioning; a group may span partitions and so may equal values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.workspace import checkpoint_dir, stored


def _long_form(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols
    ])
    return (
        df.select(F.explode(pairs).alias("kv"))
        .select("kv.name", "kv.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def exact_order_statistics(
    df: DataFrame,
    cols: list[str],
    ranks_for,
    buckets: int = 4096,
    direct_limit: int = 20000,
) -> tuple[dict[str, int], dict[str, dict[int, float]]]:
    """Exact k-th smallest non-null, non-NaN value (k 1-based) of columns.

    ``ranks_for(n)`` gives the ranks wanted for a column with n values.
    Returns (column -> n, column -> rank -> value). Every pass is one Spark
    job over ``df``; what reaches the driver is bounded by ``buckets`` and
    ``direct_limit`` per interval.
    """
    if not cols:
        return {}, {}
    long = _long_form(df, cols)
    # probe: (column, rank) -> [lo, hi, below, count]
    first = long.groupBy("name").agg(
        F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    ).collect()
    stats = {r["name"]: r for r in first}
    sizes = {c: (stats[c]["n"] if c in stats else 0) for c in cols}
    probes: dict[tuple[str, int], list] = {}
    result: dict[str, dict[int, float]] = {c: {} for c in cols}
    for c in cols:
        s = stats.get(c)
        for k in (ranks_for(sizes[c]) if s is not None else []):
            if s is None or not (1 <= k <= s["n"]):
                continue
            if s["lo"] == s["hi"]:
                result[c][k] = s["lo"]
            else:
                probes[(c, k)] = [s["lo"], s["hi"], 0, s["n"]]
    while probes:
        intervals: dict[tuple, int] = {}
        for (c, _k), (lo, hi, _below, cnt) in probes.items():
            intervals.setdefault((c, lo, hi, cnt), len(intervals))
        tag = None
        bucket = None
        for (c, lo, hi, cnt), iid in intervals.items():
            cond = (F.col("name") == c) & F.col("value").between(lo, hi)
            tag = (F.when(cond, iid) if tag is None else tag.when(cond, iid))
            if cnt <= direct_limit:
                b = F.col("value")
            else:
                scaled = F.floor((F.col("value") - F.lit(lo)) / F.lit(hi - lo) * buckets)
                b = F.least(scaled, F.lit(buckets - 1)).cast("double")
            bucket = (F.when(F.col("_iv") == iid, b) if bucket is None
                      else bucket.when(F.col("_iv") == iid, b))
        rows = (
            long.withColumn("_iv", tag)
            .where(F.col("_iv").isNotNull())
            .withColumn("_b", bucket)
            .groupBy("_iv", "_b")
            .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        )
        per_iv: dict[int, list] = {}
        for r in rows:
            per_iv.setdefault(r["_iv"], []).append(r)
        for lst in per_iv.values():
            lst.sort(key=lambda r: r["lo"])
        nxt: dict[tuple[str, int], list] = {}
        for (c, k), (lo, hi, below, cnt) in probes.items():
            iid = intervals[(c, lo, hi, cnt)]
            need = k - below
            acc = 0
            for r in per_iv.get(iid, []):
                if acc + r["n"] >= need:
                    if r["lo"] == r["hi"]:
                        result[c][k] = r["lo"]
                    else:
                        nxt[(c, k)] = [r["lo"], r["hi"], below + acc, r["n"]]
                    break
                acc += r["n"]
            else:
                raise RuntimeError(f"selection lost rank {k} of {c}")
        probes = nxt
    return sizes, result


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null, non-NaN values: the
    middle value, or the mean of the two middle values for an even count.
    None for a column without values."""
    if not cols:
        return {}
    n, found = exact_order_statistics(
        df, cols, lambda size: sorted({(size + 1) // 2, size // 2 + 1})
    )
    out: dict[str, float | None] = {}
    for c in cols:
        if not n.get(c):
            out[c] = None
            continue
        a, b = found[c][(n[c] + 1) // 2], found[c][n[c] // 2 + 1]
        out[c] = (a + b) / 2.0
    return out


def _range_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def exclusive_prefix_sum(
    df: DataFrame,
    order_cols: list[str],
    weight_col: str,
    out_col: str,
    partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """For rows whose ``order_cols`` are unique: the sum of ``weight_col`` over
    all rows ordered strictly before, as ``out_col``. Returns the result and
    the total weight.

    The rows are range partitioned on the key and checkpointed, so the
    partition bounds are fixed once; per-partition totals (one row per
    partition) give each partition's offset, and a window inside each range
    partition adds the local running sum. No step holds more than one range
    partition in a task.
    """
    checkpoint_dir(df.sparkSession)
    p = _range_partitions(df, partitions)
    staged = (
        df.repartitionByRange(p, *[F.col(c).asc_nulls_first() for c in order_cols])
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = staged.groupBy("_part").agg(F.sum(weight_col).alias("_total")).collect()
    totals.sort(key=lambda r: r["_part"])
    offsets, running = [], 0
    for r in totals:
        offsets.append((r["_part"], running))
        running += r["_total"] or 0
    offs = df.sparkSession.createDataFrame(offsets, "_part int, _offset long")
    w = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = (
        staged.join(F.broadcast(offs), "_part")
        .withColumn(out_col, F.col("_offset") + F.coalesce(F.sum(weight_col).over(w), F.lit(0)))
        .drop("_part", "_offset")
    )
    return out, running


def row_position(
    df: DataFrame, order_cols: list[str], out_col: str, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """1-based position of each row in the order of ``order_cols`` (which must
    be unique per row), and the number of rows."""
    tmp, n = exclusive_prefix_sum(
        df.withColumn("_one", F.lit(1)), order_cols, "_one", "_before", partitions
    )
    return tmp.withColumn(out_col, F.col("_before") + 1).drop("_one", "_before"), n


# A rank table with at most this many distinct values is broadcast to the
# rows it ranks; larger ones are joined with a shuffle (skew split by AQE).
BROADCAST_RANK_ROWS = 2_000_000


def competition_rank(
    df: DataFrame, value_col: str, out_col: str, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Standard competition rank (1 + count of strictly smaller values) of
    ``value_col`` for every row, null for a null value; and the number of
    non-null values.

    Equal values are first collapsed to one row with their count (partial
    aggregation absorbs hot values), the distinct values are ranked with
    ``exclusive_prefix_sum``, and the ranks are joined back on the value.
    The input is checkpointed first: a floating-point sum recomputed in two
    branches can differ in its last bit, and the join must see one value.
    """
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count("*").alias("_n"))
    )
    ranked, n = exclusive_prefix_sum(counts, [value_col], "_n", "_smaller", partitions)
    distinct_values = ranked.count()
    table = ranked.select(value_col, (F.col("_smaller") + 1).alias(out_col))
    if distinct_values <= BROADCAST_RANK_ROWS:
        table = F.broadcast(table)
    return df.join(table, on=value_col, how="left"), n


def rank_within_groups(df: DataFrame, groups: list[str], key: list[str], spread: list[str]) -> DataFrame:
    """Add ``rank`` (1 + the number of rows of the same group with a smaller
    ``key``) and ``group_size``. Groups must not be null.

    Rows are range partitioned by group and key, and by ``spread`` within equal
    keys, so neither a large group nor a frequent value fills one task. A task
    ranks its own rows; one row per task and group tells how many rows lie
    before them.
    """
    place = [F.col(c).asc_nulls_first() for c in (*groups, *key, *spread)]
    dealt = stored(df.repartitionByRange(_range_partitions(df, None), *place)
                   .withColumn("_part", F.spark_partition_id()), "ranks")
    own = Window.partitionBy("_part", *groups).orderBy(*[F.col(c).asc_nulls_first() for c in key])
    local = dealt.withColumn("_smaller", F.rank().over(own) - 1)
    spans = (
        local.groupBy("_part", *groups)
        .agg(F.count("*").alias("n"), F.min(F.struct(*key)).alias("first"), F.max(F.struct(*key)).alias("last"),
             F.max("_smaller").alias("before_last"))
        .orderBy("_part").collect()
    )
    # Per group: rows so far, the last key and the number of rows before it.
    state: dict[tuple, tuple] = {}
    offsets = []
    for span in spans:
        group = tuple(span[c] for c in groups)
        so_far, last, before = state.get(group, (0, None, 0))
        before_first = before if span["first"] == last else so_far
        offsets.append((span["_part"], *group, so_far, before_first))
        before_last = before_first if span["first"] == span["last"] else so_far + span["before_last"]
        state[group] = so_far + span["n"], span["last"], before_last
    types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in groups)
    table = df.sparkSession.createDataFrame(
        [(*row, state[row[1:-2]][0]) for row in offsets],
        f"_part int, {types}, _offset long, _before_first long, group_size long")
    smaller = F.when(F.col("_smaller") == 0, F.col("_before_first")).otherwise(F.col("_offset") + F.col("_smaller"))
    return (local.join(F.broadcast(table), ["_part", *groups]).withColumn("rank", smaller + 1)
            .drop("_part", "_smaller", "_offset", "_before_first"))
