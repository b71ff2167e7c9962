"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list,
    k: int,
    rank_col: str,
    salt_buckets: int | None = None,
    salt_cols: list[str] | None = None,
) -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k in
    ``rank_col``.

    A ``row_number() <= k`` filter lets Spark plan a partial group limit
    before the shuffle, so each task forwards at most k rows per group. With
    ``salt_buckets`` the rows of a group are first spread over that many
    salted sub-groups (hash of ``salt_cols``, default the whole row) that
    each keep their own top k,
    so even a group holding most rows is sorted by many tasks; the final
    ranking then sees at most ``k * salt_buckets`` rows per group.
    """
    if salt_buckets and salt_buckets > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_cols or df.columns)]),
                      F.lit(salt_buckets))
        w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_r", F.row_number().over(w1))
            .where(F.col("_r") <= k)
            .drop("_r", "_salt")
        )
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )
