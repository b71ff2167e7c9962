"""Retention, discount limits and product pairs against values worked out by
hand. The orders are made up for the tests."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows

from saleslens.operators import behaviour
from saleslens.plans import queries
from saleslens.sources.tables import read_order_lines


def test_customer_retention(spark):
    lines = spark.createDataFrame(
        [("a", "2023-11-02", 5.0), ("a", "2023-11-09", 1.0), ("a", "2024-02-01", 2.0), ("b", "2023-11-30", 4.0),
         ("c", "2024-02-03", 7.0), ("d", None, 9.0)], "customer_id string, order_date string, sales double",
    ).selectExpr("*", "substring(order_date, 1, 7) AS order_yearmonth")
    assert sorted(map(tuple, behaviour.customer_retention(lines).collect())) == [
        ("2023-11", 0, 2, 2, 100.0, 10.0), ("2023-11", 3, 2, 1, 50.0, 2.0), ("2024-02", 0, 1, 1, 100.0, 7.0)]


@pytest.mark.parametrize("last, expected", [(2.0, (0.0, 2, 2.0, -1.0, 10.0)), (3.0, (0.4, 0, 0.0, 0.0, 10.0)),
                                            (5.0, (0.4, 0, 0.0, 0.0, 12.0))])
def test_discount_leakage(spark, last, expected):
    lines = spark.createDataFrame(
        [("x", None, d, 1.0, p) for d, p in ((0.0, 10.0), (0.2, -3.0), (0.4, last), (None, 99.0))],
        "category string, sub_category string, discount double, sales double, profit double")
    assert [tuple(r)[2:] for r in behaviour.discount_leakage(lines).collect()] == [expected]


def test_products_bought_together(spark):
    lines = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "B"), (3, "A"), (4, "C")],
                                  "order_id int, product_id string")
    (row,) = behaviour.products_bought_together(lines).collect()
    assert tuple(row)[:5] == ("A", "B", 2, 3, 2) and row.lift == pytest.approx(4 / 3)


def test_product_recommendations(spark):
    lines = spark.createDataFrame([("1", 1, "A"), ("1", 1, "B"), ("2", 2, "A"), ("2", 2, "C"), ("2", 2, "C"), ("3", 3, "B")],
                                  "customer_id string, order_id int, product_id string")
    found = {tuple(r)[:3]: r.score for r in behaviour.product_recommendations(lines).collect()}
    assert found == {("1", "C", 1): pytest.approx(0.5 ** 0.5), ("2", "B", 1): pytest.approx(0.5), ("3", "A", 1): pytest.approx(0.5)}


def test_recommendations_break_ties_by_product(spark):
    lines = spark.createDataFrame([("1", 1, "A")] + [("2", 2, p) for p in "AZYX"], "customer_id string, order_id int, product_id string")
    found = behaviour.product_recommendations(lines, k=2).where("customer_id = '1'").collect()
    assert [(r.recommendation_rank, r.product_id) for r in sorted(found, key=lambda r: r.recommendation_rank)] == [(1, "X"), (2, "Y")]


def test_recommendations_are_ranked_across_blocks_of_products(spark, small_dir):
    lines = read_order_lines(spark, small_dir)
    whole, blocks = (sorted((r.customer_id, r.recommendation_rank, r.product_id) for r in
                            behaviour.product_recommendations(lines, block_cells=cells).collect()) for cells in (10**9, 10_000))
    assert whole == blocks


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recommendations_same_as_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(queries.product_recommendations(spark, data_dir), data_dir, behaviour.PRODUCT_RECOMMENDATIONS_SQL)
