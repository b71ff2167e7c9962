"""What customers do over time and together: who comes back, which discounts
lose money, which products are bought in one order, what to offer next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.expressions import as_amount
from saleslens.workspace import stored


def customer_retention(lines: DataFrame) -> DataFrame:
    """Customers of each first-order month who buy again in later months, and
    what they spend there.

    Lines are reduced to one row per customer and month first, so an account
    with very many lines is as small as any other.
    """
    monthly = (lines.where(F.col("order_date").isNotNull())
               .groupBy("customer_id", "order_yearmonth").agg(F.sum(as_amount("sales")).alias("sales")))
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    cohorts = (
        monthly.withColumn("cohort_month", F.min("order_yearmonth").over(Window.partitionBy("customer_id")))
        .withColumn("months_since", number("order_yearmonth") - number("cohort_month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"), F.sum("sales").alias("sales"))
    )
    everyone = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers") * 100).alias("retention_pct"),
        F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("sales"))


def discount_leakage(lines: DataFrame) -> DataFrame:
    """Per sub-category the discount up to which selling earns most, and what
    the lines with higher discounts cost. Of equally good limits the highest
    is given."""
    group = ["category", "sub_category"]
    per_discount = lines.where(F.col("discount").isNotNull()).groupBy(*group, "discount").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum(as_amount("sales")), F.lit(0)).alias("sales"),
        F.coalesce(F.sum(as_amount("profit")), F.lit(0)).alias("profit"))
    so_far = Window.partitionBy(*group).orderBy("discount").rowsBetween(Window.unboundedPreceding, 0)
    running = per_discount.select(*group, "lines", "sales", "profit", F.struct(
        F.sum("profit").over(so_far).alias("profit"), "discount",
        F.sum("lines").over(so_far).alias("lines"), F.sum("sales").over(so_far).alias("sales")).alias("within"))
    best = running.groupBy(*group).agg(
        F.max("within").alias("within"), F.sum("lines").alias("lines"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    above = lambda c: F.col(c) - F.col(f"within.{c}")
    return best.select(
        *group, F.col("within.discount").alias("discount_limit"), above("lines").alias("lines_above"),
        above("sales").cast("double").alias("sales_above"), above("profit").cast("double").alias("profit_above"),
        F.col("within.profit").cast("double").alias("profit_within"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, the orders with both and with
    each, and the lift: how much more often they meet than by chance."""
    bought = lines.select("order_id", "product_id").distinct()
    orders = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    n_orders = bought.agg(F.countDistinct("order_id").alias("n"))
    a = bought.withColumnRenamed("product_id", "product_a")
    b = bought.withColumnRenamed("product_id", "product_b")
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    return (
        pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(n_orders))  # one row
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * F.col("n")
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def _numbered(lines: DataFrame, column: str, number: str) -> DataFrame:
    """A number for each id of a column; numbers rise in code-point order."""
    return stored(lines.select(column).distinct().orderBy(column).withColumn(number, F.monotonically_increasing_id()), "numbers")


def product_recommendations(lines: DataFrame, k: int = 10, block_cells: int = 16_000_000) -> DataFrame:
    """Up to ``k`` products for every customer that they have not bought, by
    how alike they are to all that they have.

    Two products are alike as far as they share orders: orders with both, over
    the root of the product of the orders with each. Scores that differ by less
    than 1e-9 are ties, which go by product id.

    Scores of all customers for all products are far more than the lines, so
    they are never rows. Groups of customers meet the likenesses of a block of
    products (``block_cells`` at most) in one task, which adds up the scores and
    hands on only the best of each customer.
    """
    products = _numbered(lines, "product_id", "product")
    bought = stored(lines.select("order_id", "product_id").distinct().join(products, "product_id")
                    .select("order_id", "product"), "bought")
    orders = bought.groupBy("product").agg(F.count("*").cast("double").alias("orders"))
    of = lambda name: orders.select(F.col("product").alias(name), F.col("orders").alias(f"orders_{name}"))
    pairs = (bought.withColumnRenamed("product", "a").join(bought.withColumnRenamed("product", "b"), "order_id")
             .where("a < b").groupBy("a", "b").agg(F.count("*").alias("together")))
    likeness = pairs.join(of("a"), "a").join(of("b"), "b").select(
        "a", "b", (F.col("together") / F.sqrt(F.col("orders_a") * F.col("orders_b"))).alias("likeness"))
    # Nothing is less like a product than itself, so what a customer has drops out of the sums.
    itself = products.select("product", "product", F.lit(float("-inf")))
    blocks = products.count() ** 2 // block_cells + 1
    alike = stored(likeness.select(F.explode(F.array(
        F.struct("a", "b", "likeness"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "likeness"))).alias("pair"))
        .select("pair.*").union(itself).groupBy("a", F.pmod(F.xxhash64("b"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("b", "likeness")).alias("to")), "likeness")

    has = stored(lines.where("customer_id is not null").select("customer_id", "product_id").join(products, "product_id")
                 .select("customer_id", "product").distinct(), "has")
    groups = has.count() // 1_000_000 + 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    customers = has.select("*", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).alias("group"), every(blocks, "block"))
    scores = customers.groupBy("group", "block").cogroup(
        alike.select("*", every(groups, "group")).groupBy("group", "block")
    ).applyInArrow(lambda has, alike: _best_scores(has, alike, k), f"customer_id {has.schema['customer_id'].dataType.simpleString()}, b long, score double")

    customer = Window.partitionBy("customer_id")
    by_score = customer.orderBy(F.desc("score"), "b")
    opens_tier = F.coalesce(F.lag("score").over(by_score) - F.col("score") >= 1e-9, F.lit(True))
    first_place = F.max(F.when(F.col("opens_tier"), F.col("place"))).over(by_score)
    best = (scores.select("*", opens_tier.alias("opens_tier"), F.row_number().over(by_score).alias("place"))
            .withColumn("tier", first_place).where(F.col("tier") <= k)
            .withColumn("recommendation_rank", F.row_number().over(customer.orderBy("tier", "b")))
            .where(F.col("recommendation_rank") <= k))
    return (best.join(products, best.b == products["product"])
            .select("customer_id", "product_id", "recommendation_rank", "score"))


def _best_scores(has: pa.Table, alike: pa.Table, k: int) -> pa.Table:
    """The scores of each customer's best products in a block: the k best and,
    of those tied with the last of them, the k with the smallest numbers."""
    found: list[tuple] = [(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
    owner = has["customer_id"].combine_chunks().dictionary_encode()
    if has.num_rows and alike.num_rows:
        to = alike["to"].combine_chunks()
        b, likeness = (to.flatten().field(name).to_numpy() for name in ("b", "likeness"))
        products, row = np.unique(alike["a"].to_numpy(), return_inverse=True)
        candidates, column = np.unique(b, return_inverse=True)
        matrix = np.zeros((len(products), len(candidates)))
        matrix[np.repeat(row, to.value_lengths().to_numpy()), column] = likeness
        own, product = owner.indices.to_numpy(), has["product"].to_numpy()
        order = np.lexsort((product, own))
        order = order[np.isin(product[order], products)]  # others are like nothing in this block
        own, at = own[order], np.searchsorted(products, product[order])
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        # Whole customers, some thousands of products at a time.
        parts = np.flatnonzero(np.diff(starts // max(1, 4_000_000 // len(candidates)), prepend=-1))
        for first, last in zip(parts, [*parts[1:], len(starts)], strict=True):
            begin, end = starts[first], starts[last] if last < len(starts) else len(own)
            score = np.add.reduceat(matrix[at[begin:end]], starts[first:last] - begin, axis=0)
            place = max(0, len(candidates) - k)
            least = np.partition(score, place, axis=1)[:, [place]]
            keep = (score > 0) & (score > least - 1e-9)
            tied = keep & (score < least + 1e-9)
            keep &= ~tied | (np.cumsum(tied, axis=1) <= k)
            customer, column = np.nonzero(keep)
            found.append((own[starts[first:last]][customer], candidates[column], score[customer, column]))
    customer, b, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"customer_id": owner.dictionary.take(pa.array(customer)), "b": b, "score": score})


#: What product_recommendations returns, over the table order_lines.
PRODUCT_RECOMMENDATIONS_SQL = """
    WITH bought AS (SELECT DISTINCT order_id, product_id FROM order_lines),
    has AS (SELECT DISTINCT customer_id, product_id FROM order_lines),
    orders AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL),
    together AS (
        SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
        FROM bought x JOIN bought y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL
    ), scores AS (
        SELECT h.customer_id, t.b AS product_id, sum(t.n / sqrt(oa.n * ob.n)) AS score
        FROM has h JOIN together t ON t.a = h.product_id
             JOIN orders oa ON oa.product_id = t.a JOIN orders ob ON ob.product_id = t.b
        WHERE NOT EXISTS (FROM has o WHERE o.customer_id = h.customer_id AND o.product_id = t.b) GROUP BY ALL
    )
    SELECT customer_id, product_id, CAST(row_number() OVER (
               PARTITION BY customer_id ORDER BY round(score, 8) DESC, product_id) AS INTEGER) AS recommendation_rank, score
    FROM scores QUALIFY recommendation_rank <= 10"""
