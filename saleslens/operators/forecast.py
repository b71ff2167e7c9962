"""Monthly revenue forecast from the monthly history.

The history is first reduced to one row per month (a grouped aggregation),
so the model is fitted over a table of at most a few hundred rows: a linear
trend over the month index plus an additive calendar-month effect (the mean
residual of that calendar month), with an interval of +-1.96 standard
deviations of the remaining residuals. Only the fitted coefficients (a few
numbers) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def monthly_revenue_forecast(df: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after the last month with
    lines: order_yearmonth, month_index (months since year 0), fitted trend,
    seasonal effect, forecast_revenue, and a 95 % band (lower, upper)."""
    spark = df.sparkSession
    monthly = (
        df.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("revenue"))
        .withColumn("t", F.col("order_year") * 12 + F.col("order_month") - 1)
    )
    fit = monthly.agg(
        F.regr_slope("revenue", "t").alias("b"),
        F.regr_intercept("revenue", "t").alias("a"),
        F.avg("revenue").alias("mean"),
        F.max("t").alias("t_last"),
    ).collect()[0]
    schema = ("order_yearmonth string, month_index int, trend double, season double, "
              "forecast_revenue double, lower double, upper double")
    if fit["t_last"] is None:
        return spark.createDataFrame([], schema)
    a = fit["a"] if fit["a"] is not None else fit["mean"]
    b = fit["b"] if fit["b"] is not None else 0.0
    trend = F.lit(a) + F.lit(b) * F.col("t")
    resid = monthly.withColumn("res", F.col("revenue") - trend)
    season = resid.groupBy("order_month").agg(F.avg("res").alias("season"))
    sd = (
        resid.join(season, "order_month")
        .agg(F.stddev_samp(F.col("res") - F.col("season")).alias("sd"))
        .collect()[0]["sd"]
    ) or 0.0
    t_last = int(fit["t_last"])
    future = spark.createDataFrame(
        [(t,) for t in range(t_last + 1, t_last + horizon + 1)],
        T.StructType([T.StructField("t", T.IntegerType())]),
    ).withColumn("order_month", (F.col("t") % 12 + 1).cast("int"))
    out = future.join(F.broadcast(season), "order_month", "left").select(
        F.format_string("%04d-%02d", (F.col("t") / 12).cast("int"), F.col("order_month"))
        .alias("order_yearmonth"),
        F.col("t").alias("month_index"),
        trend.alias("trend"),
        F.coalesce(F.col("season"), F.lit(0.0)).alias("season"),
    ).withColumn("forecast_revenue", F.col("trend") + F.col("season"))
    return out.select(
        "order_yearmonth", "month_index", "trend", "season", "forecast_revenue",
        (F.col("forecast_revenue") - 1.96 * sd).alias("lower"),
        (F.col("forecast_revenue") + 1.96 * sd).alias("upper"),
    ).orderBy("order_yearmonth")
