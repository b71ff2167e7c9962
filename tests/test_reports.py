"""Business reports: documented edge cases, and every report against figures
worked out by hand for five made-up lines."""

from __future__ import annotations

import pytest

from saleslens.operators import reports
from saleslens.plans.staging import cleaned_lines

LINE = ("row_id bigint, order_id string, customer_id string, sales double, profit double, "
        "discount double, order_year int, order_yearmonth string, region string")


def test_order_value_per_order_and_per_line(spark):
    df = spark.createDataFrame(
        [(1, "A", "c", 10.0, 1.0, 0.0, 2024, "2024-01", "W"),
         (2, "A", "c", 30.0, 1.0, 0.0, 2024, "2024-01", "W")], LINE,
    ).withColumn("segment", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("S"))
    assert reports.executive_summary(df).collect()[0].avg_order_value == 40.0
    assert reports.segment_performance(df).collect()[0].avg_order_value == 20.0


def test_growth_uses_signed_previous(spark):
    rows = [(i, f"O{i}", "c", 1.0, p, 0.0, y, f"{y}-01", "W")
            for i, (y, p) in enumerate([(2019, -100.0), (2020, 50.0), (2021, 0.0), (2022, 10.0)])]
    out = reports.yoy_growth(spark.createDataFrame(rows, LINE)).collect()
    assert [r.profit_growth_yoy_pct for r in out] == [None, -150.0, -100.0, None]


def test_rank_ties_skip(spark):
    rows = [(1, "a", "c", 30.0, 0.0, 0.0, 2024, "2024-01", "A"),
            (2, "b", "c", 30.0, 0.0, 0.0, 2024, "2024-01", "B"),
            (3, "c", "c", 10.0, 0.0, 0.0, 2024, "2024-01", "C")]
    out = {r.region: r.revenue_rank for r in reports.region_performance(spark.createDataFrame(rows, LINE)).collect()}
    assert out == {"A": 1, "B": 1, "C": 3}


def test_discount_buckets(spark):
    vals = [0.0, 0.1, 0.11, 0.4, 0.41, -0.1, None]
    rows = [(i, "o", "c", 1.0, 1.0, d, 2024, "2024-01", "W") for i, d in enumerate(vals)]
    out = {r.discount_bucket: r.transactions
           for r in reports.discount_bucket_impact(spark.createDataFrame(rows, LINE)).collect()}
    assert out == {"No Discount": 1, "1–10%": 2, "11–20%": 1, "31–40%": 1, "40%+": 2}


def test_rolling_skips_missing_months(spark):
    rows = [(1, "a", "c", 1.0, 0.0, 0.0, 2024, "2024-01", "W"),
            (2, "b", "c", 1.01, 0.0, 0.0, 2024, "2024-02", "W"),
            (3, "c", "c", 4.0, 0.0, 0.0, 2024, "2024-05", "W")]
    out = reports.rolling_revenue(spark.createDataFrame(rows, LINE)).collect()
    assert [r.rolling_3m_avg for r in out] == [1.0, 1.01, 2.0]


FIVE_LINES = """row_id bigint, order_id string, customer_id string, customer_name string, segment string, region string,
state string, category string, sub_category string, product_id string, product_name string, ship_mode string, sales double,
quantity double, discount double, profit double, shipping_days int, order_year int, order_quarter int,
order_yearmonth string, has_discount int, profit_margin double, ingested_at timestamp"""
PAD, PHONE, PEN = ("Stationery", "Paper", "P1", "Pad"), ("Electronics", "Phones", "P2", "Phone"), ("Stationery", "Pens", "P3", "Pen")


@pytest.fixture(scope="module")
def five_lines(spark):
    ann, bob, cy = ("c1", "Ann", "Consumer"), ("c2", "Bob", "Corporate"), ("c3", "Cy", "Corporate")
    return spark.createDataFrame([
        (1, "O1", *ann, "West", "WA", *PAD, "Standard", 100.0, 2.0, 0.0, 20.0, 4, 2023, 1, "2023-01", 0, 20.0, None),
        (2, "O1", *ann, "West", "WA", *PHONE, "Standard", 300.0, 1.0, 0.2, -30.0, 4, 2023, 1, "2023-01", 1, -10.0, None),
        (3, "O2", *bob, "East", "NY", *PAD, "Next Day", 50.0, 1.0, 0.0, 10.0, 1, 2023, 4, "2023-12", 0, 20.0, None),
        (4, "O3", *ann, "East", "NY", *PHONE, "Standard", 250.0, 1.0, 0.5, -50.0, 5, 2024, 1, "2024-01", 1, -20.0, None),
        (5, "O4", *cy, "West", "CA", *PEN, "Standard", 100.0, 10.0, 0.1, 80.0, 3, 2024, 2, "2024-05", 1, 80.0, None),
    ], FIVE_LINES)


FIGURES = {
    "executive_summary": [(4, 3, 800, 30, 3.75, 200, 16)],
    "monthly_sales_trend": [("2023-01", 1, 400, -10, -2.5), ("2023-12", 1, 50, 10, 20), ("2024-01", 1, 250, -50, -20),
                            ("2024-05", 1, 100, 80, 80)],
    "yoy_growth": [(2023, 450, 0, 2, None, None, None), (2024, 350, 30, 2, 450, -22.22, None)],
    "yoy_growth_by_category": [
        ("Electronics", 2023, 300, -30, 1, None, None, None), ("Electronics", 2024, 250, -50, 1, 300, -16.67, 66.67),
        ("Stationery", 2023, 150, 30, 2, None, None, None), ("Stationery", 2024, 100, 80, 1, 150, -33.33, 166.67)],
    "region_performance": [("West", 2, 2, 500, 70, 14, 10, 1), ("East", 2, 2, 300, -40, -13.33, 25, 2)],
    "top_states_by_profit": [("CA", 100, 80, 80, 1), ("WA", 400, -10, -2.5, 1), ("NY", 300, -40, -13.33, 2)],
    "bottom_states_by_profit": [("NY", 300, -40, -13.33, 25), ("WA", 400, -10, -2.5, 10), ("CA", 100, 80, 80, 10)],
    "category_performance": [("Electronics", 1, 2, 550, -80, -14.55), ("Stationery", 2, 3, 250, 110, 44)],
    "subcategory_ranking": [("Electronics", "Phones", 550, -80, -14.55, 1), ("Stationery", "Paper", 150, 30, 20, 1),
                            ("Stationery", "Pens", 100, 80, 80, 2)],
    "top_products": [("Phone", "Electronics", "Phones", 550, -80, 2), ("Pad", "Stationery", "Paper", 150, 30, 3),
                     ("Pen", "Stationery", "Pens", 100, 80, 10)],
    "top_products_per_category": [
        ("Electronics", 1, "Phone", "Phones", 550, -80, 2), ("Stationery", 1, "Pad", "Paper", 150, 30, 3),
        ("Stationery", 2, "Pen", "Pens", 100, 80, 10)],
    "discount_bucket_impact": [("No Discount", 2, 150, 30, 20, 15), ("1–10%", 1, 100, 80, 80, 80),
                               ("11–20%", 1, 300, -30, -10, -30), ("40%+", 1, 250, -50, -20, -50)],
    "discount_bucket_by_region": [
        ("East", "No Discount", 1, 50, 10, 20), ("East", "40%+", 1, 250, -50, -20), ("West", "No Discount", 1, 100, 20, 20),
        ("West", "1–10%", 1, 100, 80, 80), ("West", "11–20%", 1, 300, -30, -10)],
    "discounted_vs_full_price": [("Full Price", 2, 150, 30, 20, 18.75), ("Discounted", 3, 650, 0, 0, 81.25)],
    "segment_performance": [("Consumer", 1, 2, 650, -60, 216.67, 650), ("Corporate", 2, 2, 150, 90, 75, 75)],
    "shipping_performance": [("Standard", 4, 4, 750, 20, 2.67), ("Next Day", 1, 1, 50, 10, 20)],
    "region_quarter_performance": [("West", 1, 2023, 400, -10, 1), ("East", 4, 2023, 50, 10, 1), ("East", 1, 2024, 250, -50, 1),
                                   ("West", 2, 2024, 100, 80, 1)],
    "monthly_trend_by_region": [("West", "2023-01", 1, 400, -10, -2.5), ("East", "2023-12", 1, 50, 10, 20),
                                ("East", "2024-01", 1, 250, -50, -20), ("West", "2024-05", 1, 100, 80, 80)],
    "cumulative_revenue": [("2023-01", 400, 400, -10), ("2023-12", 50, 450, 0), ("2024-01", 250, 700, -50),
                           ("2024-05", 100, 800, 30)],
    "rolling_revenue": [("2023-01", 400, 400), ("2023-12", 50, 225), ("2024-01", 250, 233.33), ("2024-05", 100, 133.33)],
    "worst_loss_lines": [("O3", "Ann", "Consumer", "East", "Electronics", "Phones", 250, -50, 0.5, -20),
                         ("O1", "Ann", "Consumer", "West", "Electronics", "Phones", 300, -30, 0.2, -10)],
    "worst_loss_lines_per_region": [("East", 1, 4, "O3", "Ann", "Electronics", 250, -50, 0.5, -20),
                                    ("West", 1, 2, "O1", "Ann", "Electronics", 300, -30, 0.2, -10)],
}
ORDERED = {"monthly_sales_trend", "yoy_growth", "top_states_by_profit", "bottom_states_by_profit", "top_products",
           "cumulative_revenue", "rolling_revenue", "worst_loss_lines"}


@pytest.mark.parametrize("name", FIGURES)
def test_report_figures(five_lines, name):
    got = [tuple(r) for r in getattr(reports, name)(five_lines).collect()]
    assert got == FIGURES[name] if name in ORDERED else set(got) == set(FIGURES[name]) and len(got) == len(FIGURES[name])


@pytest.mark.parametrize("name", FIGURES)
def test_report_with_nothing_but_nulls(spark, name):
    line = spark.createDataFrame([(1, *[None] * 22)], FIVE_LINES)
    got = getattr(reports, name)(line).collect()
    assert len(got) == (0 if name.startswith("worst_loss") else 1)


def test_last_cumulative_equals_total(spark, small_dir):
    lines = cleaned_lines(spark, small_dir)
    cum = reports.cumulative_revenue(lines).collect()
    total = reports.executive_summary(lines).collect()[0].total_revenue
    assert abs(cum[-1].cumulative_revenue - total) <= 0.011
