"""Profiles and audits of a table, each computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslens.operators.cleaning import missing_flags
from saleslens.schema import DECIMAL_LIMITS, TEXT_WIDTHS


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, SQL type name, and the
    table's row and column counts (same on every row)."""
    cols = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ])
    return df.agg(F.count("*").alias("row_count")).select(
        F.explode(cols).alias("c"), "row_count"
    ).select(
        "c.column_name",
        F.col("c.position").cast("int").alias("position"),
        "c.data_type",
        F.col("row_count").cast("long"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by row key, then arrival (a top-n, not a full sort)."""
    order = [F.col("row_id").asc()]
    if "ingested_at" in df.columns:
        order.append(F.col("ingested_at").asc())
    return df.orderBy(*order).limit(n)


def missing_value_report(df: DataFrame) -> DataFrame:
    """Missing count and percentage of all rows (2 decimals, halves to even)
    for each column with at least one missing value; NaN counts as missing."""
    counts = df.agg(F.count("*").alias("_rows"), *missing_flags(df, df.columns))
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing_count"))
        for c in df.columns
    ])
    return (
        counts.select(F.explode(entries).alias("e"), "_rows")
        .where(F.col("e.missing_count") > 0)
        .select(
            "e.column_name",
            F.col("e.missing_count").cast("long").alias("missing_count"),
            F.bround(F.col("e.missing_count") / F.col("_rows") * 100.0, 2).alias("missing_pct"),
        )
    )


def validation_summary(df: DataFrame) -> DataFrame:
    """One row of final checks: rows, columns, null cells, revenue, profit and
    distinct customers."""
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    return df.agg(
        F.count("*").cast("long").alias("total_rows"),
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
        null_cells.cast("long").alias("null_cells"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("profit").cast("double").alias("total_profit"),
        F.countDistinct("customer_id").cast("long").alias("unique_customers"),
    )


def check_constraints(df: DataFrame) -> DataFrame:
    """Audit against the declared sales table: key nulls and repeats, text
    longer than its declared width, and decimals out of their declared range.
    One row per (column, rule), zero counts included."""
    checks = [("row_id", "not_null", None, F.count_if(F.col("row_id").isNull()))]
    for c, width in TEXT_WIDTHS.items():
        if c in df.columns:
            checks.append((c, "max_length", str(width),
                           F.count_if(F.length(F.col(c).cast("string")) > width)))
    for c, (limit, text) in DECIMAL_LIMITS.items():
        if c in df.columns:
            checks.append((c, "decimal_range", text,
                           F.count_if(F.round(F.abs(F.col(c)), 2) >= limit)))
    agg = df.agg(*[expr.alias(f"v{i}") for i, (_, _, _, expr) in enumerate(checks)])
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.lit(limit).cast("string").alias("limit_value"),
            F.col(f"v{i}").cast("long").alias("violations"),
        )
        for i, (c, rule, limit, _) in enumerate(checks)
    ])
    # Keys are counted apart: next to the other checks each would carry all their counters.
    spare = F.col("count") - F.col("row_id").isNotNull().cast("int")
    unique = df.groupBy("row_id").count().agg(F.coalesce(F.sum(spare), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("row_id").alias("column_name"), F.lit("unique").alias("rule"), F.lit(None).cast("string").alias("limit_value"),
        "violations")
    return unique.union(agg.select(F.explode(entries).alias("e")).select("e.*"))


# DuckDB statement over the raw order_lines view, used to check count_duplicates.
COUNT_DUPLICATES_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) d)
         AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) d) AS duplicate_rows
FROM order_lines
"""
