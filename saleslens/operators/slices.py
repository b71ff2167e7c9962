"""Dashboard slice queries: a filter on regions and categories, then figures
of the selected lines.

``filter_sales`` turns the selection into an ``isin`` predicate that Spark
pushes into the Parquet scan; ``None`` means no predicate at all (so lines
with a null region or category stay selected), and an empty list selects
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.expressions import exact_sum


def filter_sales(df: DataFrame, regions=None, categories=None) -> DataFrame:
    """Lines whose region and category are selected."""
    cond = F.lit(True)
    if regions is not None:
        cond = cond & (F.col("region").isin(list(regions)) if regions else F.lit(False))
    if categories is not None:
        cond = cond & (F.col("category").isin(list(categories)) if categories else F.lit(False))
    return df.where(cond)


def filter_options(df: DataFrame, dims=("region", "category")) -> DataFrame:
    """Distinct non-null values per dimension in order of first appearance
    (smallest row_id)."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])
    firsts = (
        df.select("row_id", F.explode(pairs).alias("p"))
        .select("p.dimension", "p.value", "row_id")
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    w = Window.partitionBy("dimension").orderBy("first_row_id")
    return firsts.withColumn("position", F.rank().over(w).cast("int")).orderBy(
        "dimension", "position", "value"
    )


def slice_kpis(s: DataFrame) -> DataFrame:
    """Total sales, total profit, margin (0 on zero sales), distinct orders
    and mean discount of the selected lines; one row even when empty."""
    g = s.agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit"),
        F.countDistinct("order_id").cast("long").alias("orders"),
        (F.avg("discount") * 100).alias("avg_discount_pct"),
    )
    return g.select(
        F.col("total_sales").cast("double"),
        F.col("total_profit").cast("double"),
        F.when(F.col("total_sales") == 0, F.lit(0.0))
        .otherwise(F.col("total_profit") / F.col("total_sales") * 100)
        .alias("profit_margin_pct"),
        "orders",
        F.col("avg_discount_pct").cast("double"),
    )


def _dashboard_sum(s: DataFrame, key: str, measures: list[str]) -> DataFrame:
    return (
        s.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.coalesce(exact_sum(m), F.lit(0.0)).alias(m) for m in measures])
    )


def slice_monthly_sales(s: DataFrame) -> DataFrame:
    """Sales per order month of the selected lines, in month order."""
    return _dashboard_sum(s, "order_yearmonth", ["sales"]).orderBy("order_yearmonth")


def slice_state_profit(s: DataFrame) -> DataFrame:
    """Profit per state of the selected lines."""
    return _dashboard_sum(s, "state", ["profit"]).orderBy("state")


def slice_category_totals(s: DataFrame) -> DataFrame:
    """Sales and profit per category of the selected lines, by name."""
    return _dashboard_sum(s, "category", ["sales", "profit"]).orderBy("category")


def slice_discount_points(s: DataFrame) -> DataFrame:
    """Every selected line's discount, profit, category and product name."""
    return s.select("row_id", "discount", "profit", "category", "product_name")


def discount_profit_trend(s: DataFrame, by: str = "category") -> DataFrame:
    """Ordinary least-squares line of profit on discount per group: count,
    slope, intercept, R², and the discount range."""
    g = s.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.regr_count("profit", "discount").alias("n"),
        F.regr_sxx("profit", "discount").alias("_sxx"),
        F.regr_syy("profit", "discount").alias("_syy"),
        F.regr_sxy("profit", "discount").alias("_sxy"),
        F.regr_avgx("profit", "discount").alias("_ax"),
        F.regr_avgy("profit", "discount").alias("_ay"),
        F.min(F.when(F.col("profit").isNotNull(), F.col("discount"))).alias("x_min"),
        F.max(F.when(F.col("profit").isNotNull(), F.col("discount"))).alias("x_max"),
    )
    fit = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    slope = F.when(fit, F.col("_sxy") / F.col("_sxx"))
    return g.select(
        by,
        F.col("n").cast("long"),
        slope.alias("slope"),
        F.when(fit, F.col("_ay") - F.col("_sxy") / F.col("_sxx") * F.col("_ax")).alias("intercept"),
        F.when(fit & (F.col("_syy") > 0),
               F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
        F.col("x_min").cast("double"),
        F.col("x_max").cast("double"),
    ).orderBy(by)


def slice_top_products(s: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling product names among the selected lines."""
    return (
        _dashboard_sum(s, "product_name", ["sales", "profit", "quantity"])
        .orderBy(F.col("sales").desc(), F.col("product_name").asc())
        .limit(k)
    )


# DuckDB statements of the slice figures with no selection (every line), over
# a view named cleaned_lines; used to check the queries.
SLICE_KPIS_SQL = """
SELECT coalesce(sum(sales), 0) AS total_sales, coalesce(sum(profit), 0) AS total_profit,
       CASE WHEN coalesce(sum(sales), 0) = 0 THEN 0
            ELSE coalesce(sum(profit), 0) / sum(sales) * 100 END AS profit_margin_pct,
       count(DISTINCT order_id) AS orders, avg(discount) * 100 AS avg_discount_pct
FROM cleaned_lines
"""

SLICE_MONTHLY_SALES_SQL = """
SELECT order_yearmonth, coalesce(sum(sales), 0) AS sales
FROM cleaned_lines WHERE order_yearmonth IS NOT NULL GROUP BY order_yearmonth
"""

SLICE_STATE_PROFIT_SQL = """
SELECT state, coalesce(sum(profit), 0) AS profit
FROM cleaned_lines WHERE state IS NOT NULL GROUP BY state
"""

SLICE_CATEGORY_TOTALS_SQL = """
SELECT category, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit
FROM cleaned_lines WHERE category IS NOT NULL GROUP BY category
"""

SLICE_TOP_PRODUCTS_SQL = """
SELECT product_name, coalesce(sum(sales), 0) AS sales, coalesce(sum(profit), 0) AS profit,
       coalesce(sum(quantity), 0) AS quantity
FROM cleaned_lines WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY sales DESC, product_name LIMIT 10
"""

FILTER_OPTIONS_SQL = """
SELECT dimension, value, first_row_id,
       CAST(rank() OVER (PARTITION BY dimension ORDER BY first_row_id) AS INTEGER) AS position
FROM (SELECT 'region' AS dimension, region AS value, min(row_id) AS first_row_id
      FROM cleaned_lines WHERE region IS NOT NULL GROUP BY region
      UNION ALL
      SELECT 'category', category, min(row_id) FROM cleaned_lines
      WHERE category IS NOT NULL GROUP BY category) f
"""

SLICE_DISCOUNT_POINTS_SQL = """
SELECT row_id, discount, profit, category, product_name FROM cleaned_lines
"""

SLICE_SQL = {
    "slice_kpis": SLICE_KPIS_SQL,
    "slice_monthly_sales": SLICE_MONTHLY_SALES_SQL,
    "slice_state_profit": SLICE_STATE_PROFIT_SQL,
    "slice_category_totals": SLICE_CATEGORY_TOTALS_SQL,
    "slice_top_products": SLICE_TOP_PRODUCTS_SQL,
    "slice_discount_points": SLICE_DISCOUNT_POINTS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
}
