"""What customers and products will do next: who buys again, and how many units
of every product will sell.

Both models learn from earlier dates of the same history, at which the outcome
is known by now, and see only what was known then. Customers and products are
reduced to one row each before anything is learned; a few coefficients are all
that reaches Spark's driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslens.functions.expressions import parse_order_date
from saleslens.operators.cleaning import row_keys
from saleslens.workspace import stored


#: Days after which seasons and weekdays come again.
_YEAR = 364


def repurchase_prediction(lines: DataFrame, cutoff: dt.date | None = None, horizon: int = 90) -> DataFrame:
    """The probability that a customer buys within ``horizon`` days after
    ``cutoff``, and whether they did. By default the cutoff lies that many days
    before the last order, so that outcomes are known.

    A logistic regression on how recently, how often and for how long a customer
    has bought, learned from up to four earlier cutoffs. One lies 52 weeks back and
    shows what the season does. All but the latest take part only when a year of
    history lies before them, so that customers look there as they do now.
    Customers with equal histories are learned from as one weighted row. Lines
    without a date are left out.
    """
    days = stored(lines.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct(), "days")
    first, last = days.agg(F.min("order_date"), F.max("order_date")).first()
    if first is None:
        return days.select("customer_id", F.lit(0).alias("bought_again"), F.lit(0.5).alias("probability"))
    cutoff = cutoff or last - dt.timedelta(days=horizon)
    age = F.datediff(F.lit(cutoff), "order_date")

    def seen_from(back: int) -> Column:
        """A customer as known ``back`` days before the cutoff, and what followed."""
        known = age >= back
        return F.struct(
            F.lit(back).alias("back"), F.lit(int(back in (0, _YEAR))).alias("same_season"),
            (F.min(F.when(known, age)) - back).alias("since_last"),
            F.least(F.max(age) - back, F.lit(365)).alias("since_first"),
            F.count_if(known & (age < back + 90)).alias("days_in_quarter"),
            F.count_if(known & (age < back + 365)).alias("days_in_year"),
            F.max(age.between(back - horizon, back - 1)).cast("int").alias("bought_again"))

    history = (cutoff - first).days
    earlier = {horizon} | {back for back in (2 * horizon, 3 * horizon, _YEAR) if back > horizon and history >= back + 365}
    customers = stored(
        days.groupBy("customer_id").agg(F.array(*[seen_from(back) for back in sorted({0} | earlier)]).alias("seen"))
        .select("customer_id", F.inline("seen")).where(F.col("since_last").isNotNull()), "customers")

    features = ["since_last", "since_first", "days_in_quarter", "days_in_year"] + ["same_season"] * (_YEAR in earlier)
    alike = (customers.where("back > 0").groupBy(*features, "bought_again").agg(F.count("*").cast("double").alias("weight"))
             .withColumns({c: F.log1p(c) for c in features}))
    sums = alike.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("bought_again"))).first()
    n, buyers = (total or 0.0 for total in sums)
    if 0 < buyers < n:
        model = LogisticRegression(labelCol="bought_again", weightCol="weight", regParam=1e-3).fit(
            VectorAssembler(inputCols=features, outputCol="features").transform(alike))
        score = _weighted_sum([F.log1p(c) for c in features], model.coefficients, model.intercept)
        chance = 1 / (1 + F.exp(-score))
    else:
        chance = F.lit(buyers / max(n, 1.0))
    # Half a buyer among one more customer: nothing is certain.
    return customers.where("back = 0").select(
        "customer_id", "bought_again", ((chance * n + 0.5) / (n + 1)).alias("probability"))


def _weighted_sum(columns: list[Column], weights, start: float) -> Column:
    total = F.lit(float(start))
    for column, weight in zip(columns, weights):
        total = total + column * float(weight)
    return total


#: Months that a forecast reaches, and months of history that it looks back on.
_AHEAD, _BACK = 3, 15
#: Earlier months from which the forecast is tried out, in months before the first one.
_TRIALS = range(_AHEAD, 10)


def product_demand_forecast(raw: DataFrame, first_month: str | None = None) -> DataFrame:
    """Expected and actual units of every product in ``first_month`` (yyyy-MM)
    and the two months after it; by default the last three months with orders.

    Copies of a raw line count once. A linear regression over all products weighs
    what each sold in the same month of the year before and around it, its level over a year,
    that level with the season of all products together, and its last three months
    beside the same three a year before. It learns the weights from forecasts
    for earlier months. Products that sell more vary more, and count less there.
    With under a year and a half of history, the forecast is the product's monthly mean.
    """
    day = parse_order_date("order_date")
    once = raw.select("product_id", "quantity", (F.year(day) * 12 + F.month(day) - 1).alias("month"), *row_keys(raw)).distinct()
    sold = stored(once.where(F.col("month").isNotNull()).groupBy("product_id", "month")
                  .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units")), "monthly_units")
    earliest, latest = sold.agg(F.min("month"), F.max("month")).first()
    if first_month:
        year, month = map(int, first_month.split("-"))
        start = year * 12 + month - 1
    else:
        start = (latest or 0) - _AHEAD + 1
    months = start - (start if earliest is None else earliest)

    # One row per product: its units from the last forecast month back to the oldest month needed.
    age = F.lit(start) - F.col("month")
    oldest = max(_TRIALS) + _BACK
    by_age = F.map_from_entries(F.collect_list(F.when(age <= oldest, F.struct(age, "units"))))
    products = stored(
        sold.groupBy("product_id").agg(by_age.alias("by_age"), F.max(age).alias("known_for")).where("known_for > 0")
        .select("product_id", "known_for", F.transform(
            F.sequence(F.lit(1 - _AHEAD), F.lit(oldest)), lambda a: F.coalesce(F.col("by_age")[a], F.lit(0))).alias("units")),
        "products")

    trials = [t for t in _TRIALS if months >= t + _BACK]
    cases = _forecast_cases(products, [0, *trials], max(1, min(months, 12)))
    features = ["year_before", "around_year_before", "level", "seasonal_level", "recent", "recent_year_before"]
    forecast = F.col("level")
    if trials:
        past = cases.where("origin > 0").withColumn("weight", 1 / (1 + F.col("level")))
        model = LinearRegression(labelCol="units", weightCol="weight", regParam=1e-3, solver="normal").fit(
            VectorAssembler(inputCols=features, outputCol="features").transform(past))
        forecast = _weighted_sum([F.col(c) for c in features], model.coefficients, model.intercept)
    month = F.lit(start) + F.col("ahead")
    return cases.where("origin = 0").select(
        "product_id", F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1).alias("order_yearmonth"),
        "units", F.greatest(forecast, F.lit(0.0)).alias("forecast"))


def _forecast_cases(products: DataFrame, origins: list[int], months_in_level: int) -> DataFrame:
    """Per product, origin (months before the first forecast month) and month
    ahead: the units sold, and what was known at the origin."""
    position = lambda age: (age + _AHEAD).cast("int")
    origin, ahead = F.col("origin"), F.col("ahead")
    at = lambda age: F.element_at("units", position(age))
    mean = lambda age, n: F.aggregate(F.slice("units", position(age), n), F.lit(0).cast("long"), lambda a, b: a + b) / n
    each = lambda values: F.explode(F.array(*[F.lit(v) for v in values]))
    cases = (
        products.withColumn("origin", each(origins)).where("known_for > origin").withColumn("ahead", each(range(_AHEAD)))
        .select("product_id", "origin", "ahead", at(origin - ahead).alias("units"), at(origin - ahead + 12).alias("year_before"),
                mean(origin - ahead + 11, 3).alias("around_year_before"),
                mean(origin + 1, months_in_level).alias("level"), mean(origin + 1, 3).alias("recent"),
                mean(origin + 13, 3).alias("recent_year_before")))
    season = cases.groupBy("origin", "ahead").agg(
        F.coalesce(F.try_divide(F.sum("year_before"), F.sum("level")), F.lit(1.0)).alias("season"))
    # At most one row per origin and month ahead.
    return cases.join(F.broadcast(season), ["origin", "ahead"]).withColumn("seasonal_level", F.col("level") * F.col("season"))
