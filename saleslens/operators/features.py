"""The twelve derived columns of a cleaned line.

All are row-local projections of built-in expressions; ``add_features``
applies them in one ``withColumns`` per step so Catalyst collapses them into
a single projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.functions.expressions import utc_date


def add_shipping_days(df: DataFrame) -> DataFrame:
    """Whole days from the order date (midnight UTC) to the ship timestamp,
    rounded down: the calendar days to the UTC date of shipment. Negative
    when shipped before the order; null when either date is null."""
    return df.withColumn(
        "shipping_days", F.datediff(utc_date("ship_date"), F.col("order_date")).cast("int")
    )


def add_revenue(df: DataFrame) -> DataFrame:
    """Revenue is a copy of sales; no discount is applied."""
    return df.withColumn("revenue", F.col("sales"))


def add_profit_margin(df: DataFrame) -> DataFrame:
    """profit / sales * 100, unrounded; 0 when sales is 0."""
    return df.withColumn(
        "profit_margin",
        F.when(F.col("sales") == 0, F.lit(0.0)).otherwise(
            F.col("profit") / F.col("sales") * F.lit(100.0)
        ),
    )


def add_cost(df: DataFrame) -> DataFrame:
    """Cost is sales minus profit."""
    return df.withColumn("cost", F.col("sales") - F.col("profit"))


def add_has_discount(df: DataFrame) -> DataFrame:
    """1 when the discount is positive, else 0 (null gives 0)."""
    return df.withColumn(
        "has_discount", F.when(F.col("discount") > 0, F.lit(1)).otherwise(F.lit(0))
    )


def add_calendar_parts(df: DataFrame) -> DataFrame:
    """Year, month, quarter, English weekday name and yyyy-MM of the order date."""
    d = F.col("order_date")
    return df.withColumns({
        "order_year": F.year(d).cast("int"),
        "order_month": F.month(d).cast("int"),
        "order_quarter": F.quarter(d).cast("int"),
        "order_dayofweek": F.date_format(d, "EEEE"),
        "order_yearmonth": F.date_format(d, "yyyy-MM"),
    })


def add_order_size(df: DataFrame, edges: tuple[float, ...] = (0, 2, 5, 10)) -> DataFrame:
    """Bin the line quantity, closed on the right: (0, 2] Small, (2, 5] Medium,
    (5, 10] Large, above 10 Bulk; null, zero or negative gives null."""
    q = F.col("quantity")
    e0, e1, e2, e3 = edges
    return df.withColumn(
        "order_size",
        F.when(q.isNull() | (q <= e0), F.lit(None).cast("string"))
        .when(q <= e1, "Small")
        .when(q <= e2, "Medium")
        .when(q <= e3, "Large")
        .otherwise("Bulk"),
    )


def add_profit_category(df: DataFrame) -> DataFrame:
    """Profitable above 0, Break-Even at 0, otherwise (null included) Loss."""
    p = F.col("profit")
    return df.withColumn(
        "profit_category",
        F.when(p > 0, "Profitable").when(p == 0, "Break-Even").otherwise("Loss"),
    )


FEATURE_STEPS = (
    add_shipping_days,
    add_revenue,
    add_profit_margin,
    add_cost,
    add_has_discount,
    add_calendar_parts,
    add_order_size,
    add_profit_category,
)


def add_features(df: DataFrame) -> DataFrame:
    """All twelve derived columns, in their documented order."""
    for step in FEATURE_STEPS:
        df = df.transform(step)
    return df
