"""Business reports over cleaned lines.

Each report aggregates first (partial aggregation before the shuffle, so the
shuffle carries one row per group per task) and runs any window over the
small aggregated result. Revenue is the sum of sales, profit the sum of
profit, and margin the profit share of revenue in percent; rounded figures
are rounded after summing, halves away from zero. A null group key forms its
own group, as in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.expressions import discount_bucket, exact_sum, ratio_pct, round_half_up
from saleslens.operators.topk import top_k_per_group


def _sum(c: str) -> Column:
    return exact_sum(c)


def _margin(rev: str = "_rev", prof: str = "_prof") -> Column:
    return round_half_up(ratio_pct(prof, rev))


def _money(df: DataFrame, keys: list, extra: list | None = None) -> DataFrame:
    """Group on keys with raw revenue and profit sums (``_rev``, ``_prof``)."""
    aggs = [_sum("sales").alias("_rev"), _sum("profit").alias("_prof")] + (extra or [])
    return df.groupBy(*keys).agg(*aggs)


def executive_summary(df: DataFrame) -> DataFrame:
    """Headline figures of all lines in one row."""
    g = df.agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        _sum("sales").alias("_rev"),
        _sum("profit").alias("_prof"),
        F.avg("discount").alias("_disc"),
    )
    return g.select(
        F.col("total_orders").cast("long"),
        F.col("total_customers").cast("long"),
        round_half_up("_rev").alias("total_revenue"),
        round_half_up("_prof").alias("total_profit"),
        _margin().alias("overall_profit_margin_pct"),
        round_half_up(F.try_divide(F.col("_rev"), F.col("total_orders"))).alias("avg_order_value"),
        round_half_up(F.col("_disc") * 100).alias("avg_discount_pct"),
    )


def monthly_sales_trend(df: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin per order month, ascending."""
    g = _money(df, ["order_yearmonth"], [F.countDistinct("order_id").alias("orders")])
    return g.select(
        "order_yearmonth",
        F.col("orders").cast("long"),
        round_half_up("_rev").alias("monthly_revenue"),
        round_half_up("_prof").alias("monthly_profit"),
        _margin().alias("profit_margin_pct"),
    ).orderBy(F.col("order_yearmonth").asc_nulls_last())


def _growth(cur: str, prev: Column) -> Column:
    return round_half_up(F.try_divide(F.col(cur) - prev, prev) * 100)


def _yoy(df: DataFrame, part: list[str]) -> DataFrame:
    g = _money(df, part + ["order_year"], [F.countDistinct("order_id").alias("total_orders")])
    g = g.select(
        *part,
        "order_year",
        round_half_up("_rev").alias("annual_revenue"),
        round_half_up("_prof").alias("annual_profit"),
        F.col("total_orders").cast("long"),
    )
    w = Window.orderBy(F.col("order_year").asc_nulls_last())
    if part:
        w = Window.partitionBy(*part).orderBy(F.col("order_year").asc_nulls_last())
    prev_rev = F.lag("annual_revenue").over(w)
    prev_prof = F.lag("annual_profit").over(w)
    return g.select(
        *part,
        F.col("order_year").cast("int"),
        "annual_revenue",
        "annual_profit",
        "total_orders",
        prev_rev.alias("prev_year_revenue"),
        _growth("annual_revenue", prev_rev).alias("revenue_growth_yoy_pct"),
        _growth("annual_profit", prev_prof).alias("profit_growth_yoy_pct"),
    ).orderBy(*[F.col(p).asc_nulls_last() for p in part], F.col("order_year").asc_nulls_last())


def yoy_growth(df: DataFrame) -> DataFrame:
    """Yearly revenue, profit and orders with growth over the previous year
    present in the data (a missing calendar year is skipped)."""
    return _yoy(df, [])


def yoy_growth_by_category(df: DataFrame) -> DataFrame:
    """yoy_growth within each category."""
    return _yoy(df, ["category"])


def region_performance(df: DataFrame) -> DataFrame:
    """Regions by orders, customers, revenue, profit, margin and discount,
    ranked by unrounded revenue."""
    g = _money(df, ["region"], [
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.avg("discount").alias("_disc"),
    ])
    rank = F.rank().over(Window.orderBy(F.col("_rev").desc_nulls_last()))
    return g.select(
        "region",
        F.col("orders").cast("long"),
        F.col("customers").cast("long"),
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        _margin().alias("profit_margin_pct"),
        round_half_up(F.col("_disc") * 100).alias("avg_discount_pct"),
        rank.cast("int").alias("revenue_rank"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_last())


def _states(df: DataFrame) -> DataFrame:
    g = _money(df, ["state"], [
        F.countDistinct("order_id").alias("orders"), F.avg("discount").alias("_disc"),
    ])
    return g.select(
        "state",
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        _margin().alias("profit_margin_pct"),
        F.col("orders").cast("long"),
        round_half_up(F.col("_disc") * 100).alias("avg_discount_pct"),
    )


def top_states_by_profit(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable states."""
    return (
        _states(df)
        .orderBy(F.col("profit").desc_nulls_last(), F.col("state").asc_nulls_last())
        .limit(k)
        .select("state", "revenue", "profit", "profit_margin_pct", "orders")
    )


def bottom_states_by_profit(df: DataFrame, k: int = 10) -> DataFrame:
    """The k least profitable states (no loss filter)."""
    return (
        _states(df)
        .orderBy(F.col("profit").asc_nulls_last(), F.col("state").asc_nulls_last())
        .limit(k)
        .select("state", "revenue", "profit", "profit_margin_pct", "avg_discount_pct")
    )


def category_performance(df: DataFrame) -> DataFrame:
    """Categories by distinct products, orders, revenue, profit and margin."""
    g = _money(df, ["category"], [
        F.countDistinct("product_id").alias("products"),
        F.countDistinct("order_id").alias("orders"),
    ])
    return g.select(
        "category",
        F.col("products").cast("long"),
        F.col("orders").cast("long"),
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        _margin().alias("profit_margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def subcategory_ranking(df: DataFrame) -> DataFrame:
    """Sub-categories ranked by unrounded revenue within their category."""
    g = _money(df, ["category", "sub_category"])
    w = Window.partitionBy("category").orderBy(F.col("_rev").desc_nulls_last())
    return g.select(
        "category",
        "sub_category",
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        _margin().alias("profit_margin_pct"),
        F.rank().over(w).cast("int").alias("rank_in_category"),
    ).orderBy(F.col("category").asc_nulls_last(), F.col("revenue").desc_nulls_last(),
              F.col("sub_category").asc_nulls_last())


def _products(df: DataFrame, keys: list[str]) -> DataFrame:
    g = _money(df, keys, [_sum("quantity").alias("units_sold")])
    return g.select(
        *keys,
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        F.col("units_sold").cast("double"),
    )


def top_products(df: DataFrame, k: int = 10) -> DataFrame:
    """The k products (name, category, sub-category) with the highest revenue."""
    keys = ["product_name", "category", "sub_category"]
    return (
        _products(df, keys)
        .orderBy(F.col("revenue").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys])
        .limit(k)
    )


def top_products_per_category(df: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue (product_name, sub_category) groups per category."""
    g = _products(df, ["category", "product_name", "sub_category"])
    ranked = top_k_per_group(
        g,
        ["category"],
        [F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last(),
         F.col("sub_category").asc_nulls_last()],
        k,
        "product_rank",
    )
    return ranked.select(
        "category", "product_rank", "product_name", "sub_category", "revenue", "profit",
        "units_sold",
    )


def _bucketed(df: DataFrame, keys: list) -> DataFrame:
    b = df.withColumn("discount_bucket", discount_bucket("discount"))
    g = _money(b, keys + ["discount_bucket"], [
        F.count("*").alias("transactions"), F.avg("profit").alias("_avgp"),
    ])
    return g.select(
        *keys,
        "discount_bucket",
        F.col("transactions").cast("long"),
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        _margin().alias("profit_margin_pct"),
        round_half_up("_avgp").alias("avg_profit_per_item"),
    )


def discount_bucket_impact(df: DataFrame) -> DataFrame:
    """Transactions, revenue, profit, margin and profit per line by discount band."""
    return _bucketed(df, []).orderBy("discount_bucket")


def discount_bucket_by_region(df: DataFrame) -> DataFrame:
    """discount_bucket_impact within each region."""
    return _bucketed(df, ["region"]).drop("avg_profit_per_item").orderBy(
        F.col("region").asc_nulls_last(), "discount_bucket"
    )


def discounted_vs_full_price(df: DataFrame) -> DataFrame:
    """Discounted against full-price lines, with each side's revenue share."""
    priced = df.withColumn(
        "pricing", F.when(F.col("has_discount") == 1, "Discounted").otherwise("Full Price")
    )
    g = _money(priced, ["pricing"], [F.count("*").alias("transactions")])
    total = F.sum("_rev").over(Window.partitionBy())
    return g.select(
        "pricing",
        F.col("transactions").cast("long"),
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        _margin().alias("profit_margin_pct"),
        round_half_up(F.try_divide(F.col("_rev") * 100, total)).alias("revenue_share_pct"),
    )


def segment_performance(df: DataFrame) -> DataFrame:
    """Segments by customers, orders, revenue, profit and average line value."""
    g = _money(df, ["segment"], [
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.avg("sales").alias("_avg"),
    ])
    return g.select(
        "segment",
        F.col("customers").cast("long"),
        F.col("orders").cast("long"),
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        round_half_up("_avg").alias("avg_order_value"),
        round_half_up(F.try_divide(F.col("_rev"), F.col("customers"))).alias("revenue_per_customer"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("segment").asc_nulls_last())


def shipping_performance(df: DataFrame) -> DataFrame:
    """Ship modes by transactions, shipping days, revenue, profit and margin."""
    g = _money(df, ["ship_mode"], [
        F.count("*").alias("transactions"), F.avg("shipping_days").alias("_days"),
    ])
    return g.select(
        "ship_mode",
        F.col("transactions").cast("long"),
        round_half_up("_days", 1).alias("avg_ship_days"),
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        _margin().alias("profit_margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("ship_mode").asc_nulls_last())


def region_quarter_performance(df: DataFrame) -> DataFrame:
    """Revenue, profit and orders per region, quarter and year (long form)."""
    g = _money(df, ["region", "order_quarter", "order_year"],
               [F.countDistinct("order_id").alias("orders")])
    return g.select(
        "region",
        F.col("order_quarter").cast("int"),
        F.col("order_year").cast("int"),
        round_half_up("_rev").alias("revenue"),
        round_half_up("_prof").alias("profit"),
        F.col("orders").cast("long"),
    ).orderBy(F.col("order_year").asc_nulls_last(), F.col("order_quarter").asc_nulls_last(),
              F.col("region").asc_nulls_last())


def monthly_trend_by_region(df: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin per region and order month."""
    g = _money(df, ["region", "order_yearmonth"], [F.countDistinct("order_id").alias("orders")])
    return g.select(
        "region",
        "order_yearmonth",
        F.col("orders").cast("long"),
        round_half_up("_rev").alias("monthly_revenue"),
        round_half_up("_prof").alias("monthly_profit"),
        _margin().alias("profit_margin_pct"),
    ).orderBy(F.col("region").asc_nulls_last(), F.col("order_yearmonth").asc_nulls_last())


def cumulative_revenue(df: DataFrame) -> DataFrame:
    """Monthly revenue with running revenue and profit since the first month.
    The window runs over one row per month."""
    g = _money(df, ["order_yearmonth"])
    w = Window.orderBy(F.col("order_yearmonth").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return g.select(
        "order_yearmonth",
        round_half_up("_rev").alias("monthly_revenue"),
        round_half_up(F.sum("_rev").over(w)).alias("cumulative_revenue"),
        round_half_up(F.sum("_prof").over(w)).alias("cumulative_profit"),
    ).orderBy(F.col("order_yearmonth").asc_nulls_last())


def rolling_revenue(df: DataFrame, months: int = 3) -> DataFrame:
    """Monthly revenue with its moving average over this and up to
    ``months - 1`` preceding months present in the data."""
    g = _money(df, ["order_yearmonth"]).select(
        "order_yearmonth", round_half_up("_rev").alias("revenue")
    )
    w = Window.orderBy(F.col("order_yearmonth").asc_nulls_last()).rowsBetween(
        -(months - 1), Window.currentRow
    )
    return g.select(
        "order_yearmonth",
        "revenue",
        round_half_up(F.avg("revenue").over(w)).alias(f"rolling_{months}m_avg"),
    ).orderBy(F.col("order_yearmonth").asc_nulls_last())


def _loss_columns() -> list:
    return [
        round_half_up("sales").alias("revenue"),
        round_half_up("profit").alias("profit"),
        F.col("discount"),
        round_half_up("profit_margin").alias("profit_margin_pct"),
    ]


def worst_loss_lines(df: DataFrame, k: int = 20) -> DataFrame:
    """The k single lines with the largest losses (a top-k, no full sort)."""
    losses = df.where(F.col("profit") < 0)
    return losses.orderBy(
        round_half_up("profit").asc(), F.col("row_id").asc(), F.col("ingested_at").asc()
    ).limit(k).select(
        "order_id", "customer_name", "segment", "region", "category", "sub_category",
        *_loss_columns(),
    )


def worst_loss_lines_per_region(df: DataFrame, k: int = 20) -> DataFrame:
    """The k largest single-line losses within each region. Spark applies a
    partial group limit before the shuffle, so even a region holding most
    lines sends at most k rows per task to its final ranking."""
    losses = df.where(F.col("profit") < 0).withColumn("_p2", round_half_up("profit"))
    ranked = top_k_per_group(
        losses, ["region"],
        [F.col("_p2").asc(), F.col("row_id").asc(), F.col("ingested_at").asc()],
        k, "loss_rank",
    )
    return ranked.select(
        "region", "loss_rank", "row_id", "order_id", "customer_name", "category",
        round_half_up("sales").alias("revenue"),
        F.col("_p2").alias("profit"),
        "discount",
        round_half_up("profit_margin").alias("profit_margin_pct"),
    )


ALL_REPORTS = {
    "executive_summary": executive_summary,
    "monthly_sales_trend": monthly_sales_trend,
    "yoy_growth": yoy_growth,
    "region_performance": region_performance,
    "top_states_by_profit": top_states_by_profit,
    "bottom_states_by_profit": bottom_states_by_profit,
    "category_performance": category_performance,
    "subcategory_ranking": subcategory_ranking,
    "top_products": top_products,
    "discount_bucket_impact": discount_bucket_impact,
    "discounted_vs_full_price": discounted_vs_full_price,
    "segment_performance": segment_performance,
    "shipping_performance": shipping_performance,
    "region_quarter_performance": region_quarter_performance,
    "cumulative_revenue": cumulative_revenue,
    "worst_loss_lines": worst_loss_lines,
    "rolling_revenue": rolling_revenue,
}
