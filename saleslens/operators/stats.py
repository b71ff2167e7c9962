"""Exploratory statistics of cleaned lines: the data behind the charts.

Groupings follow the exploratory tools: a null key is left out and an
all-null sum is 0. Distribution statistics are single aggregation passes
whose per-column parameters (minimum, maximum, bandwidth) come from a small
statistics table, so no step pairs every row with every bin.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.functions.moments import merged_moments, pair_moments

CORRELATION_COLUMNS = (
    "sales", "quantity", "discount", "profit", "shipping_days", "profit_margin", "cost",
)


def _sum0(c: str):
    return F.coalesce(F.sum(F.col(c)), F.lit(0.0)).cast("double")


def monthly_totals(df: DataFrame) -> DataFrame:
    """Sales and profit per non-null order month, in month order."""
    return (
        df.where(F.col("order_yearmonth").isNotNull())
        .groupBy("order_yearmonth")
        .agg(_sum0("sales").alias("sales"), _sum0("profit").alias("profit"))
        .orderBy("order_yearmonth")
    )


def category_totals(df: DataFrame) -> DataFrame:
    """Sales and profit per non-null category, by sales ascending."""
    return (
        df.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(_sum0("sales").alias("sales"), _sum0("profit").alias("profit"))
        .orderBy("sales", "category")
    )


def region_totals(df: DataFrame) -> DataFrame:
    """Sales and profit per non-null region, by region name."""
    return (
        df.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(_sum0("sales").alias("sales"), _sum0("profit").alias("profit"))
        .orderBy("region")
    )


def _long(df: DataFrame, cols, keys: list[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols
    ])
    return (
        df.select(*keys, F.explode(pairs).alias("kv"))
        .select(*keys, "kv.column_name", "kv.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def _histogram(df: DataFrame, cols, bins: int, keys: list[str]) -> DataFrame:
    long = _long(df, cols, keys)
    gk = keys + ["column_name"]
    ranges = long.groupBy(*gk).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    ranges = ranges.select(
        *gk,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # Bin of each value; the maximum belongs to the last bin.
    binned = long.join(F.broadcast(ranges), gk).select(
        *gk,
        F.least(
            F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*gk, "bin").agg(F.count("*").alias("count"))
    grid = ranges.select(
        *gk, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return (
        grid.join(counts, gk + ["bin"], "left")
        .select(
            *gk,
            F.col("bin").cast("int"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy(*gk, "bin")
    )


def histogram(df: DataFrame, cols=("sales", "profit"), bins: int = 50) -> DataFrame:
    """Counts in equal-width bins from minimum to maximum, empty bins included."""
    return _histogram(df, cols, bins, [])


def histogram_by_category(df: DataFrame, cols=("sales", "profit"), bins: int = 50) -> DataFrame:
    """The histogram computed separately within each non-null category."""
    return _histogram(df.where(F.col("category").isNotNull()), cols, bins, ["category"])


#: Cells per bandwidth and powers kept of the distances from a cell's centre.
#: The sums are then within 1e-10 of adding each value's kernel, far tails included.
_CELLS_PER_WIDTH = 40
_POWERS = 10


def _kernel_sums(params: dict, points: int):
    """Gaussian kernel sums at every grid point from the power sums of cells,
    as (column_name, point, s) rows. The kernel around a cell's centre is
    expanded in Hermite polynomials."""

    def run(batches):
        total: dict[str, np.ndarray] = {}
        for pdf in batches:
            for name, cells in pdf.groupby("column_name", sort=False):
                p = params[name]
                grid = p["lo"] + np.arange(points) * p["step"]
                centre = p["lo"] + (cells["cell"].to_numpy() + 0.5) * p["h"] / _CELLS_PER_WIDTH
                z = (grid[None, :] - centre[:, None]) / p["h"]
                below, hermite, sums = np.zeros_like(z), np.ones_like(z), np.zeros_like(z)
                for k in range(_POWERS + 1):
                    sums += hermite * (cells[f"p{k}"].to_numpy() / math.factorial(k))[:, None]
                    below, hermite = hermite, z * hermite - k * below
                total[name] = total.get(name, 0) + (np.exp(-0.5 * z * z) * sums).sum(axis=0)
        rows = [(name, j + 1, float(t)) for name, sums in total.items() for j, t in enumerate(sums)]
        yield pd.DataFrame(rows, columns=["column_name", "point", "s"])

    return run


def density_curve(
    df: DataFrame, cols=("sales", "profit"), points: int = 200, bins: int = 50
) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth h = sd * n^(-1/5)) on
    ``points`` evenly spaced grid points from minimum to maximum, and the
    density scaled to histogram counts (n * bin width). Columns with zero
    variance or fewer than two values give no rows.

    Values are first reduced to cells of a fortieth of the bandwidth, each with
    the power sums of its values' distances from its centre. Kernels are then
    worked out per cell, so that step doesn't grow with the number of lines.
    Only the per-column parameters (four numbers each) reach the driver.
    """
    spark = df.sparkSession
    long = _long(df, cols, [])
    stats_rows = long.groupBy("column_name").agg(
        F.count("*").alias("n"),
        F.stddev_samp("value").alias("sd"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    ).collect()
    params = {}
    for r in stats_rows:
        if r["n"] >= 2 and r["sd"] is not None and r["sd"] > 0:
            params[r["column_name"]] = {
                "n": r["n"], "lo": r["lo"], "hi": r["hi"],
                "h": r["sd"] * r["n"] ** -0.2, "step": (r["hi"] - r["lo"]) / (points - 1),
            }
    schema = "column_name string, point int, x double, density double, scaled_count double"
    if not params:
        return spark.createDataFrame([], schema)
    meta = spark.createDataFrame(
        [(k, float(v["n"]), v["lo"], v["hi"], v["h"], v["step"]) for k, v in params.items()],
        "column_name string, n double, lo double, hi double, h double, step double",
    )
    place = (F.col("value") - F.col("lo")) / F.col("h") * _CELLS_PER_WIDTH
    placed = (long.join(F.broadcast(meta), "column_name").withColumn("cell", F.floor(place))
              .withColumn("d", (place - F.col("cell") - 0.5) / _CELLS_PER_WIDTH))
    cells = placed.groupBy("column_name", "cell").agg(
        *[F.sum(F.pow("d", F.lit(float(k)))).alias(f"p{k}") for k in range(_POWERS + 1)])
    partial = cells.mapInPandas(_kernel_sums(params, points), "column_name string, point int, s double")
    sums = partial.groupBy("column_name", "point").agg(F.sum("s").alias("s"))
    norm = 1.0 / math.sqrt(2 * math.pi)
    out = sums.join(F.broadcast(meta), "column_name").select(
        "column_name",
        "point",
        (F.col("lo") + (F.col("point") - 1) * F.col("step")).alias("x"),
        (F.col("s") * norm / (F.col("n") * F.col("h"))).alias("density"),
        "n", "hi", "lo",
    )
    return out.select(
        "column_name", "point", "x", "density",
        (F.col("density") * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("scaled_count"),
    ).orderBy("column_name", "point")


def _correlations(df: DataFrame, cols, key: str | None) -> DataFrame:
    keys = [key] if key else []
    # Parts of a constant column have no deviations and equal means.
    alike = lambda c, d: (F.max(c) == F.min(c)) & (F.max(d) == 0)
    moments = merged_moments(
        pair_moments(df, cols, key).where("n > 0"), [*keys, "column_x", "column_y"],
        (alike("x_mean", "xx") | alike("y_mean", "yy")).alias("constant"))
    r = F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))
    r = F.when(F.col("column_x") == F.col("column_y"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    found = moments.select(*keys, "column_x", "column_y", F.when(~F.col("constant"), r).alias("correlation"))
    pairs = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols], "column_x string, column_y string")
    if not key:
        return pairs.join(found, ["column_x", "column_y"], "left")
    groups = df.select(key).distinct().withColumn("column_x", F.explode(F.array(*map(F.lit, cols)))).withColumn(
        "column_y", F.explode(F.array(*map(F.lit, cols))))
    return groups.join(found, [key, "column_x", "column_y"], "left")


def correlation_matrix(df: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair, over lines where both are
    present; null for fewer than two lines or a constant column."""
    return _correlations(df, cols, None)


def correlation_by_region(df: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """The correlation matrix within each non-null region."""
    return _correlations(df.where(F.col("region").isNotNull()), cols, "region")


def sample_lines(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """min(n, rows) distinct lines drawn uniformly without replacement.

    Each line gets a pseudo-random key from a seeded hash of all its columns
    and the n smallest keys win: a top-n (bounded memory per task, no full
    sort), reproducible for a given seed whatever the partitioning.
    """
    ident = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *ident)
    tie = F.xxhash64(F.lit(seed + 1), *ident)
    return (
        df.withColumn("_k", key).withColumn("_t", tie)
        .orderBy("_k", "_t")
        .limit(n)
        .select("row_id", "discount", "profit", "category")
    )


# DuckDB statements over a view named cleaned_lines, used to check the
# grouped totals.
MONTHLY_TOTALS_SQL = """
SELECT order_yearmonth, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
FROM cleaned_lines WHERE order_yearmonth IS NOT NULL GROUP BY order_yearmonth
"""

CATEGORY_TOTALS_SQL = """
SELECT category, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
FROM cleaned_lines WHERE category IS NOT NULL GROUP BY category
"""

REGION_TOTALS_SQL = """
SELECT region, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
FROM cleaned_lines WHERE region IS NOT NULL GROUP BY region
"""

STATS_SQL = {
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "category_totals": CATEGORY_TOTALS_SQL,
    "region_totals": REGION_TOTALS_SQL,
}
