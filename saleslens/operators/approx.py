"""Bounded-memory estimates for very large tables.

Each estimate is one aggregation pass with a fixed-size sketch per group
(theta sketches for distinct counts, Greenwald-Khanna summaries for
quantiles), so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.operators.cleaning import columns_with_missing, impute_with_medians

# Theta sketch size: 2^14 retained hashes. Counts below that are exact; above
# it the relative standard error is about 1/128 (0.8 %).
THETA_LG_ENTRIES = 14

# Quantile summary accuracy: rank error at most 1/accuracy of the values.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(df: DataFrame) -> DataFrame:
    """Exact line count and estimated distinct customers and orders per month
    (a null month is its own group)."""
    return df.groupBy("order_yearmonth").agg(
        F.count("*").cast("long").alias("lines"),
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", THETA_LG_ENTRIES))
        .cast("long").alias("customers"),
        F.theta_sketch_estimate(F.theta_sketch_agg("order_id", THETA_LG_ENTRIES))
        .cast("long").alias("orders"),
    ).orderBy(F.col("order_yearmonth").asc_nulls_last())


def approx_sales_quantiles(
    df: DataFrame,
    cols=("sales", "profit"),
    quantiles=(0.01, 0.25, 0.5, 0.75, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimated quantiles of each column (rank error about n/accuracy);
    null when a column has no values."""
    spark = df.sparkSession
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols
    ])
    est = (
        df.select(F.explode(pairs).alias("kv"))
        .select("kv.column_name", "kv.value")
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("column_name")
        .agg(F.percentile_approx("value", list(quantiles), accuracy).alias("qs"))
    )
    grid = spark.createDataFrame(
        [(c, i, float(q)) for c in cols for i, q in enumerate(quantiles)],
        T.StructType([
            T.StructField("column_name", T.StringType()),
            T.StructField("_i", T.IntegerType()),
            T.StructField("quantile", T.DoubleType()),
        ]),
    )
    return (
        grid.join(F.broadcast(est), "column_name", "left")
        .select(
            "column_name",
            "quantile",
            F.when(F.col("qs").isNotNull(), F.element_at("qs", F.col("_i") + 1))
            .cast("double").alias("value"),
        )
        .orderBy("column_name", "quantile")
    )


def approx_median_impute(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """impute_median with approximate medians: one summary per numeric column
    with missing values, in one pass."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    need = columns_with_missing(df, numeric)
    medians: dict[str, float | None] = {}
    if need:
        aggs = []
        for c in need:
            v = F.col(c).cast("double")
            v = F.when(~F.isnan(v), v)
            aggs.append(F.percentile_approx(v, 0.5, accuracy).alias(c))
        row = df.agg(*aggs).collect()[0]
        medians = {c: (None if row[c] is None else float(row[c])) for c in need}
    return impute_with_medians(df, medians, numeric)


def approx_top_products(df: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most lines.

    Counting per product is a grouped aggregation whose shuffle carries one
    partial count per product per task, so the counts are exact at the cost
    of one pass; the error bound of a frequent-items sketch is met with
    zero error."""
    return (
        df.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").cast("long").alias("lines"))
        .orderBy(F.col("lines").desc(), F.col("product_id").asc())
        .limit(k)
    )
