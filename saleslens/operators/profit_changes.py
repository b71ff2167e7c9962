"""Why profit changes: from year to year, with discounts, and when lines
arrive late or are stated anew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.expressions import as_amount, nan_to_null, utc_date

_PRODUCT = ["category", "sub_category", "product_id"]


def _total(c: str | Column) -> Column:
    """Exact sum, 0 when there is nothing to add."""
    return F.coalesce(F.sum(as_amount(c)), F.lit(0))


def profit_bridge(lines: DataFrame) -> DataFrame:
    """Each sub-category's change in profit since the previous year present,
    split into four effects that add up to it.

    A product sold in both years changes profit by its volume (at the previous
    year's profit a unit), its prices and its costs. All other products, new
    or gone, make up the range effect.

    Lines are reduced to one row per product and year first. Each of these rows
    then counts once for its own year and once for the next, so that two years
    meet in one grouping, whatever is missing in either.
    """
    yearly = lines.where("order_year IS NOT NULL").groupBy("order_year", *_PRODUCT).agg(
        *[_total(c).cast("double").alias(c) for c in ("quantity", "sales", "profit")])
    in_order = Window.orderBy("order_year")  # one row a year
    years = lines.where("order_year IS NOT NULL").select("order_year").distinct().select(
        "order_year", F.lead("order_year").over(in_order).alias("next_year"),
        F.lag("order_year").over(in_order).isNull().alias("is_first"))
    seen = yearly.join(F.broadcast(years), "order_year").select(
        *_PRODUCT, "quantity", "sales", "profit", F.explode(F.array(
            F.struct(F.when(~F.col("is_first"), F.col("order_year")).alias("year"), F.lit(True).alias("now")),
            F.struct(F.col("next_year").alias("year"), F.lit(False).alias("now")))).alias("as"))
    of = lambda c, now: F.coalesce(F.max(F.when(F.col("as.now") == now, F.col(c))), F.lit(0.0))
    products = seen.where("as.year IS NOT NULL").groupBy(F.col("as.year").alias("order_year"), *_PRODUCT).agg(
        *[of(c, True).alias(c) for c in ("quantity", "sales", "profit")],
        *[of(c, False).alias(f"previous_{c}") for c in ("quantity", "sales", "profit")])

    growth = F.when((F.col("quantity") > 0) & (F.col("previous_quantity") > 0),
                    F.col("quantity") / F.col("previous_quantity"))
    cost, previous_cost = F.expr("sales - profit"), F.expr("previous_sales - previous_profit")
    change = F.expr("profit - previous_profit")
    effects = {
        "volume_effect": (F.col("g") - 1) * F.col("previous_profit"),
        "price_effect": F.col("sales") - F.col("g") * F.col("previous_sales"),
        "cost_effect": F.col("g") * previous_cost - cost,
        "range_effect": F.when(F.col("g").isNull(), change),
        "profit_change": change,
    }
    return products.withColumn("g", growth).groupBy("order_year", "category", "sub_category").agg(
        *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()])


def discount_payoff(lines: DataFrame) -> DataFrame:
    """Units and profit that each discount brings beyond what the same lines
    would bring if they sold like their product's full-price lines.

    Only lines of products that also sell at full price can be compared;
    ``matched_lines`` counts them. Lines are reduced to one row per product and
    discount first, so a best seller is as small as any other product.
    """
    sold = lines.where("discount IS NOT NULL").groupBy(*_PRODUCT, "discount").agg(
        F.count("*").alias("lines"),
        *[f for c in ("quantity", "profit") for f in (_total(c).cast("double").alias(c), F.count(c).alias(f"n_{c}"))])
    product = Window.partitionBy(*_PRODUCT)
    at_full_price = lambda c: F.max(F.when(F.col("discount") == 0, c)).over(product)
    compared = sold.select(
        "*", at_full_price(F.lit(True)).alias("matched"),
        *[at_full_price(F.try_divide(F.col(c), F.col(f"n_{c}"))).alias(f"usual_{c}") for c in ("quantity", "profit")])

    def extra(c: str) -> Column:
        beyond = F.coalesce(F.col(c) - F.col(f"n_{c}") * F.col(f"usual_{c}"), F.lit(0.0))
        return F.sum(F.when(F.col("matched"), beyond))

    return compared.where("discount <> 0").groupBy("category", "sub_category", "discount").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("lines"))), F.lit(0)).alias("matched_lines"),
        extra("quantity").alias("extra_units"), extra("profit").alias("extra_profit"))


def revenue_revisions(raw: DataFrame) -> DataFrame:
    """Lines, revenue and profit of every order month as they stood at the end
    of every month in which lines arrived.

    ``raw`` holds all versions of the lines, with order_date parsed. A version
    replaces the line's earlier one from its arrival on. Of versions that
    arrived at the same time, the one with the higher sales, then profit, then
    order date counts.

    A new version adds its figures to its order month and takes those of the
    version before from theirs. Only these changes are added up, exactly, so
    no load month reads the lines of earlier ones again.
    """
    version = F.struct("ingested_at", nan_to_null("sales").alias("sales"), nan_to_null("profit").alias("profit"), "order_date")
    last = (raw.groupBy("row_id", F.trunc(utc_date("ingested_at"), "month").alias("load"))
            .agg(F.max(version).alias("now")))
    before = F.lag("now").over(Window.partitionBy("row_id").orderBy("load"))

    def change(v: str, sign: int) -> Column:
        amount = lambda c: F.coalesce(as_amount(f"{v}.{c}"), F.lit(0)) * sign
        return F.struct(F.trunc(f"{v}.order_date", "month").alias("month"), F.lit(sign).alias("lines"),
                        amount("sales").alias("revenue"), amount("profit").alias("profit"))

    changes = (last.withColumn("before", before)
               .select("load", F.explode(F.array(change("now", 1), change("before", -1))).alias("change"))
               .where("change.month IS NOT NULL").groupBy("load", "change.month")
               .agg(*[F.sum(f"change.{c}").alias(c) for c in ("lines", "revenue", "profit")]))

    # From here on there is one row per load month and order month at most.
    loads = raw.select(F.trunc(utc_date("ingested_at"), "month").alias("load")).distinct()
    by_load = Window.partitionBy("month").orderBy("load")
    standing = changes.select(
        "month", "load", F.lead("load").over(by_load).alias("next_load"),
        *[F.sum(c).over(by_load).alias(c) for c in ("lines", "revenue", "profit")]
    ).crossJoin(F.broadcast(loads.agg(F.max("load").alias("last_load"))))  # one row
    until = F.coalesce(F.add_months("next_load", -1), "last_load")
    return (
        standing.where("lines > 0")
        .withColumn("load", F.explode(F.sequence("load", until, F.expr("INTERVAL 1 MONTH"))))
        .join(F.broadcast(loads), "load", "left_semi")
        .select(F.date_format("load", "yyyy-MM").alias("load_month"), F.date_format("month", "yyyy-MM").alias("order_yearmonth"),
                "lines", F.col("revenue").cast("double").alias("revenue"), F.col("profit").cast("double").alias("profit"))
    )


#: What the first two return, over a view of the cleaned lines.
PROFIT_CHANGES_SQL = {
    "profit_bridge": """
        WITH product_years AS (
            SELECT order_year, category, sub_category, product_id,
                   sum(quantity) AS q, sum(sales) AS s, sum(profit) AS p
            FROM cleaned_lines WHERE order_year IS NOT NULL GROUP BY ALL
        ), years AS (
            SELECT order_year, lag(order_year) OVER (ORDER BY order_year) AS previous_year
            FROM (SELECT DISTINCT order_year FROM product_years)
        ), this AS (
            SELECT y.order_year AS this_year, t.* FROM years y JOIN product_years t ON t.order_year = y.order_year
            WHERE y.previous_year IS NOT NULL
        ), previous AS (
            SELECT y.order_year AS this_year, t.* FROM years y JOIN product_years t ON t.order_year = y.previous_year
        ), both_years AS (
            SELECT coalesce(t.this_year, b.this_year) AS order_year,
                   coalesce(t.category, b.category) AS category, coalesce(t.sub_category, b.sub_category) AS sub_category,
                   coalesce(t.s, 0) AS s, coalesce(t.p, 0) AS p, coalesce(b.s, 0) AS ps, coalesce(b.p, 0) AS pp,
                   CASE WHEN t.q > 0 AND b.q > 0 THEN t.q / b.q END AS g
            FROM this t FULL JOIN previous b ON t.this_year = b.this_year AND t.product_id = b.product_id
                 AND t.category IS NOT DISTINCT FROM b.category AND t.sub_category IS NOT DISTINCT FROM b.sub_category
        )
        SELECT order_year, category, sub_category,
               coalesce(sum((g - 1) * pp), 0) AS volume_effect, coalesce(sum(s - g * ps), 0) AS price_effect,
               coalesce(sum(g * (ps - pp) - (s - p)), 0) AS cost_effect,
               coalesce(sum(p - pp) FILTER (g IS NULL), 0) AS range_effect, sum(p - pp) AS profit_change
        FROM both_years GROUP BY ALL""",
    "discount_payoff": """
        WITH full_price AS (
            SELECT category, sub_category, product_id, avg(quantity) AS q, avg(profit) AS p
            FROM cleaned_lines WHERE discount = 0 GROUP BY ALL
        )
        SELECT l.category, l.sub_category, l.discount, count(*) AS lines, count(f.product_id) AS matched_lines,
               sum(l.quantity - f.q) AS extra_units, sum(l.profit - f.p) AS extra_profit
        FROM cleaned_lines l LEFT JOIN full_price f ON l.product_id = f.product_id
             AND l.category IS NOT DISTINCT FROM f.category AND l.sub_category IS NOT DISTINCT FROM f.sub_category
        WHERE l.discount <> 0 GROUP BY ALL""",
}
