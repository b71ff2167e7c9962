"""Customer segmentation by recency, frequency and monetary value (RFM).

Per-customer metrics come from one grouped aggregation (partial aggregation
absorbs the hot account). Quintile scores need exact global ranks over all
customers; they come from ``saleslens.operators.ranking`` (range partitions,
checkpointed, with broadcast partition offsets), never from a window over
the whole customer table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslens.functions.expressions import as_amount, exact_sum, quintile_bin
from saleslens.operators.ranking import competition_rank, rank_within_groups, row_position
from saleslens.workspace import stored


def rfm_metrics(df: DataFrame) -> DataFrame:
    """recency (days before the day after the latest order date, at least 1),
    frequency (distinct orders) and monetary (total sales) per customer."""
    latest = df.agg(F.max("order_date").alias("d")).collect()[0]["d"]
    ref = F.date_add(F.lit(latest), 1) if latest is not None else F.lit(None).cast("date")
    per_customer = df.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").cast("long").alias("frequency"),
        F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(ref, F.col("_last")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def _score_by_value(rfm: DataFrame, value_col: str, out_col: str, reverse: bool) -> DataFrame:
    ranked, n = competition_rank(rfm, value_col, "_rank")
    b = quintile_bin(F.col("_rank"), F.lit(n))
    score = (F.lit(6) - b) if reverse else b
    return ranked.withColumn(out_col, score.cast("int")).drop("_rank")


def recency_score(rfm: DataFrame) -> DataFrame:
    """Recency quintile, reversed: the most recent customers score 5; equal
    recencies share a score."""
    return _score_by_value(rfm, "recency", "r_score", reverse=True)


def monetary_score(rfm: DataFrame) -> DataFrame:
    """Spend quintile: the biggest spenders score 5; equal spends share a score."""
    return _score_by_value(rfm, "monetary", "m_score", reverse=False)


def frequency_score(rfm: DataFrame) -> DataFrame:
    """Order-count quintile of the position in (frequency, customer_id) order,
    so equal frequencies are split by customer ID."""
    ranked, n = row_position(rfm, ["frequency", "customer_id"], "_pos")
    return ranked.withColumn(
        "f_score", quintile_bin(F.col("_pos"), F.lit(n)).cast("int")
    ).drop("_pos")


def segment_label(r="r_score", f="f_score", m="m_score"):
    """The first matching segment rule; a comparison with a null score is false."""
    r, f, m = F.col(r), F.col(f), F.col(m)

    def ok(c):
        return F.coalesce(c, F.lit(False))

    return (
        F.when(ok((r >= 4) & (f >= 4) & (m >= 4)), "Champions")
        .when(ok((f >= 4) & (m >= 3)), "Loyal Customers")
        .when(ok((r >= 4) & (f >= 2)), "Promising")
        .when(ok((r <= 2) & (f >= 3)), "At Risk")
        .when(ok((r <= 2) & (f <= 2)), "Hibernating")
        .otherwise("Need Attention")
    )


def with_segments(rfm: DataFrame, within: list[str]) -> DataFrame:
    """Add the three scores and the segment to customer metrics, each among
    the customers with equal ``within`` columns. All metrics are ranked
    together, in one range partitioning."""
    rfm = stored(rfm, "rfm")
    metric = lambda name, value, tie: F.struct(
        F.lit(name).alias("metric"), F.col(value).cast("double").alias("value"), tie.cast("string").alias("tie"))
    none = F.lit(None)
    metrics = F.array(metric("r", "recency", none), metric("f", "frequency", F.col("customer_id")),
                      metric("m", "monetary", none))
    ranked = rank_within_groups(
        rfm.select(*within, "customer_id", F.inline(metrics)).where("value is not null"),
        [*within, "metric"], ["value", "tie"], ["customer_id"])
    quintile = quintile_bin("rank", "group_size")
    scores = ranked.groupBy(*within, "customer_id").agg(
        F.max(F.when(F.col("metric") == "r", 6 - quintile)).cast("int").alias("r_score"),
        *[F.max(F.when(F.col("metric") == m, quintile)).cast("int").alias(f"{m}_score") for m in ("f", "m")])
    return rfm.join(scores, [*within, "customer_id"], "left").withColumn("rfm_segment", segment_label())


def rfm_segments(df: DataFrame) -> DataFrame:
    """One row per customer: metrics, the three scores and the segment."""
    return with_segments(rfm_metrics(df), []).select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_segment")


def yearly_metrics(df: DataFrame) -> DataFrame:
    """rfm_metrics as they stood at the end of each order year: one row per
    year and customer seen by then. Lines without a date don't count."""
    per_order = (
        df.where("order_date is not null").groupBy("customer_id", "order_id", F.year("order_date").alias("year"))
        .agg(F.sum(as_amount("sales")).alias("spent"), F.max("order_date").alias("last"))
        # An order counts in the first year that has a line of it.
        .withColumn("first", F.min("year").over(Window.partitionBy("customer_id", "order_id")))
    )
    new_order = (F.col("year") == F.col("first")) & F.col("order_id").isNotNull()
    per_year = stored(per_order.groupBy("customer_id", "year").agg(
        F.sum("spent").alias("spent"), F.max("last").alias("last"), F.count_if(new_order).alias("orders")), "rfm")
    # One row per order year reaches the driver.
    latest = per_year.groupBy("year").agg(F.max("last").alias("last")).orderBy("year").collect()
    years = [(r["year"], max(x["last"] for x in latest[: i + 1])) for i, r in enumerate(latest)]
    ends = df.sparkSession.createDataFrame(years, "year int, latest date")

    history = per_year.groupBy("customer_id").agg(
        F.min("year").alias("first"), F.collect_list(F.struct("year", "spent", "last", "orders")).alias("history"))
    all_years = F.array(*[F.lit(y) for y, _ in years]) if years else F.array().cast("array<int>")
    so_far = history.withColumn("year", F.explode(F.filter(all_years, lambda y: y >= F.col("first")))).withColumn(
        "history", F.filter("history", lambda x: x["year"] <= F.col("year")))
    total = lambda field, kind: F.aggregate(
        "history", F.lit(0).cast(kind), lambda acc, x: (acc + F.coalesce(x[field], F.lit(0).cast(kind))).cast(kind))
    return so_far.join(F.broadcast(ends), "year").select(
        "year", "customer_id",
        (F.datediff("latest", F.array_max(F.transform("history", lambda x: x["last"]))) + 1).alias("recency"),
        total("orders", "bigint").alias("frequency"), total("spent", "decimal(38,10)").cast("double").alias("monetary"))


def rfm_segment_transitions(df: DataFrame) -> DataFrame:
    """Customers per segment at the end of an order year and at the end of the
    next year present, stayers included."""
    per_year = with_segments(yearly_metrics(df), ["year"])
    later = Window.partitionBy("customer_id").orderBy("year")
    moves = per_year.select(
        F.col("year").alias("from_year"), F.lead("year").over(later).alias("to_year"),
        F.col("rfm_segment").alias("from_segment"), F.lead("rfm_segment").over(later).alias("to_segment"))
    return (moves.where("to_year is not null").groupBy("from_year", "to_year", "from_segment", "to_segment")
            .agg(F.count("*").alias("customers"))
            .orderBy("from_year", "from_segment", "to_segment"))


def rfm_segment_counts(customers: DataFrame) -> DataFrame:
    """Customers per segment, largest first; empty segments are absent."""
    return (
        customers.groupBy("rfm_segment")
        .agg(F.count("*").cast("long").alias("customers"))
        .orderBy(F.col("customers").desc(), "rfm_segment")
    )


def rfm_segment_revenue(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers, distinct orders, revenue and profit per segment.

    Lines are first reduced to one row per (customer, order) so the join with
    the customer table carries at most one row per order."""
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.sum("sales").alias("_s"), F.sum("profit").alias("_p")
    )
    seg = customers.select("customer_id", "rfm_segment")
    joined = per_order.join(seg, "customer_id")
    sums = joined.groupBy("rfm_segment").agg(
        F.countDistinct("order_id").cast("long").alias("orders"),
        F.coalesce(F.sum("_s"), F.lit(0.0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("_p"), F.lit(0.0)).cast("double").alias("profit"),
    )
    counts = rfm_segment_counts(customers)
    return counts.join(sums, "rfm_segment", "left").select(
        "rfm_segment",
        "customers",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("profit", F.lit(0.0)).alias("profit"),
    ).orderBy(F.col("customers").desc(), "rfm_segment")


def _approx_score(rfm: DataFrame, value_col: str, reverse: bool, accuracy: int) -> tuple:
    """Score from approximate quintile edges: bin = number of edges strictly
    below the value, plus one (edges at 20/40/60/80 %)."""
    edges = rfm.agg(
        F.percentile_approx(value_col, [0.2, 0.4, 0.6, 0.8], accuracy).alias("e")
    ).collect()[0]["e"]
    v = F.col(value_col)
    if not edges:
        return F.lit(None).cast("int")
    b = F.lit(1)
    for e in edges:
        b = b + F.when(v > F.lit(e), 1).otherwise(0)
    b = F.when(v.isNull(), F.lit(None)).otherwise(b)
    return (F.lit(6) - b) if reverse else b


def approx_rfm_scores(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """RFM scores with recency and spend quintiles cut at approximate edges
    (``percentile_approx``, rank error about 1/accuracy of the customers):
    one bounded-memory aggregation per metric instead of a global rank.

    The frequency score splits ties by customer ID, which a value sketch
    cannot see, so it keeps the exact distributed position (range partitions
    with partition offsets), which is already linear in the customers."""
    rfm = rfm_metrics(df)
    r = _approx_score(rfm, "recency", True, accuracy)
    m = _approx_score(rfm, "monetary", False, accuracy)
    scored = frequency_score(
        rfm.withColumn("r_score", r.cast("int")).withColumn("m_score", m.cast("int"))
    )
    return scored.select(
        "customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        segment_label().alias("rfm_segment"),
    )


# DuckDB statement of the customer metrics over a view named cleaned_lines.
RFM_METRICS_SQL = """
SELECT customer_id,
       CAST(date_diff('day', max(order_date),
            (SELECT max(order_date) FROM cleaned_lines) + INTERVAL 1 DAY) AS INTEGER) AS recency,
       count(DISTINCT order_id) AS frequency,
       coalesce(sum(sales), 0) AS monetary
FROM cleaned_lines GROUP BY customer_id
"""

# Quintile scores by the rank rule, for checking the distributed ranks.
RFM_SCORES_SQL = """
SELECT customer_id, recency, frequency, monetary,
       CAST(6 - CASE WHEN n_r <= 1 THEN 1
                     ELSE greatest(1, ceil(5.0 * (rank_r - 1) / (n_r - 1))) END AS INTEGER) AS r_score,
       CAST(CASE WHEN n_f <= 1 THEN 1
                 ELSE greatest(1, ceil(5.0 * (pos_f - 1) / (n_f - 1))) END AS INTEGER) AS f_score,
       CAST(CASE WHEN n_m <= 1 THEN 1
                 ELSE greatest(1, ceil(5.0 * (rank_m - 1) / (n_m - 1))) END AS INTEGER) AS m_score
FROM (
  SELECT *,
         rank() OVER (ORDER BY recency) AS rank_r, count(recency) OVER () AS n_r,
         row_number() OVER (ORDER BY frequency, customer_id) AS pos_f, count(*) OVER () AS n_f,
         rank() OVER (ORDER BY monetary) AS rank_m, count(monetary) OVER () AS n_m
  FROM (""" + RFM_METRICS_SQL + """) m
) r
"""
