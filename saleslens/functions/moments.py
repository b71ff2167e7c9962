"""Counts, means and squared deviations of pairs of values, in parts that can
be put together without subtracting large sums from each other.

A part has ``n``, ``x_mean``, ``y_mean`` and, from those means, the sums of
squared deviations ``xx`` and ``yy`` and of their products ``xy``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_moments(parts: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """One row of moments per key, and the aggregates ``more``. Deviations from
    a key's mean are those from its parts' means plus the distances of these."""
    same = Window.partitionBy(*keys)
    mean = lambda c: F.try_divide(F.sum(F.col("n") * F.col(c)).over(same), F.sum("n").over(same))
    moved = (parts.withColumn("_x", mean("x_mean")).withColumn("_y", mean("y_mean"))
             .withColumn("_dx", F.col("x_mean") - F.col("_x")).withColumn("_dy", F.col("y_mean") - F.col("_y")))
    around = lambda c, a, b: F.sum(F.col(c) + F.col("n") * F.col(a) * F.col(b)).alias(c)
    return moved.groupBy(*keys).agg(
        F.first("_x").alias("x_mean"), F.first("_y").alias("y_mean"), around("xx", "_dx", "_dx"),
        around("yy", "_dy", "_dy"), around("xy", "_dx", "_dy"), F.sum("n").alias("n"), *more)


def _of_rows(values: np.ndarray) -> np.ndarray:
    """n, x_mean, y_mean, xx, yy and xy for every pair of columns, over rows
    that have both (NaN: missing)."""
    present = ~np.isnan(values)
    # Distances from a value of the column itself: 0 throughout if it is constant.
    base = values[np.argmax(present, axis=0), np.arange(values.shape[1])]
    base = np.where(np.isnan(base), 0, base)
    d, m = np.where(present, values - base, 0), present.astype(float)
    n = m.T @ m
    some = np.maximum(n, 1)
    sx, sxx = d.T @ m, (d * d).T @ m
    xx = np.maximum(sxx - sx * sx / some, 0)
    mean = base[:, None] + sx / some
    return np.stack([n, mean, mean.T, xx, xx.T, d.T @ d - sx * sx.T / some])


def _together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    dx, dy = b[1] - a[1], b[2] - a[2]
    dx, dy = np.where(a[0] > 0, dx, 0), np.where(a[0] > 0, dy, 0)
    x, y = np.where(a[0] > 0, a[1] + dx * share, b[1]), np.where(a[0] > 0, a[2] + dy * share, b[2])
    apart = a[0] * share
    return np.stack([n, x, y, a[3] + b[3] + apart * dx * dx, a[4] + b[4] + apart * dy * dy, a[5] + b[5] + apart * dx * dy])


def pair_moments(df: DataFrame, columns: list[str], key: str | None) -> DataFrame:
    """Parts for every ordered pair of columns (column_x, column_y), within
    each value of the text column ``key`` if given: one per task."""
    names = list(columns)
    keys = ["key"] if key else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            values = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in names])
            codes, found = pd.factorize(batch["key"].to_pandas()) if key else (np.zeros(len(values), int), [""])
            for code, name in enumerate(found):
                own = values[codes == code]
                if len(own):
                    held[name] = _together(held[name], _of_rows(own)) if name in held else _of_rows(own)
        pairs = len(names) ** 2
        for name, moments in held.items():
            columns = {"column_x": np.repeat(names, len(names)), "column_y": np.tile(names, len(names)),
                       **dict(zip(("n", "x_mean", "y_mean", "xx", "yy", "xy"), moments.reshape(6, pairs)))}
            yield pa.record_batch({**({"key": [name] * pairs} if key else {}), **columns})

    schema = "column_x string, column_y string, n double, x_mean double, y_mean double, xx double, yy double, xy double"
    rows = df.select(*([F.col(key).alias("key")] if key else []), *[F.col(c).cast("double").alias(c) for c in names])
    parts = rows.mapInArrow(run, ("key string, " if keys else "") + schema)
    return parts.withColumnRenamed("key", key) if key else parts
