"""Dashboard pages for many requests against hand-worked figures and against
each request's lines alone. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saleslens.operators import pages, slices
from saleslens.plans.staging import cleaned_lines
from saleslens.sources.tables import read_slice_requests

LINES = ("region string, category string, state string, order_id string, order_yearmonth string, product_name string, "
         "sales double, profit double, quantity double, discount double")
REQUESTS = "request_id bigint, regions array<string>, categories array<string>"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def cells(spark):
    lines = spark.createDataFrame(
        [("W", "x", "s", "o1", "2024-01", "P", 1.0, 10.0, 1.0, 0.0), ("E", "x", "t", "o1", "2024-01", "P", 2.0, 5.0, 2.0, 0.1),
         ("E", "x", "t", "o2", "2024-02", "Q", 4.0, 0.0, 3.0, 0.2), ("W", "y", None, "o3", None, None, 8.0, 3.0, None, 0.3),
         (None, "y", "s", "o3", "2024-02", "R", -15.0, None, 1.0, None)], LINES)
    return pages.dashboard_cells(lines)


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(
        [(1, None, None), (2, ["W", "W", None], None), (3, [], None), (4, None, ["x"]), (5, ["W"], None), (6, ["w"], ["x"])],
        REQUESTS)


def test_hand_worked_panels(cells, requests):
    assert rows(pages.slice_kpis_per_request(requests, cells)) == [
        (1, 0.0, 18.0, 0.0, 3, pytest.approx(15.0)), (2, 9.0, 13.0, pytest.approx(1300 / 9), 2, pytest.approx(15.0)),
        (3, 0.0, 0.0, 0.0, 0, None), (4, 7.0, 15.0, pytest.approx(1500 / 7), 2, pytest.approx(10.0)),
        (5, 9.0, 13.0, pytest.approx(1300 / 9), 2, pytest.approx(15.0)), (6, 0.0, 0.0, 0.0, 0, None)]
    months = rows(pages.slice_monthly_sales_per_request(requests, cells))
    assert months[:2] == [(1, "2024-01", 3.0), (1, "2024-02", -11.0)] and (2, "2024-01", 1.0) in months
    assert rows(pages.slice_state_profit_per_request(requests, cells)) == [
        (1, "s", 10.0), (1, "t", 5.0), (2, "s", 10.0), (4, "s", 10.0), (4, "t", 5.0), (5, "s", 10.0)]
    assert rows(pages.slice_category_totals_per_request(requests, cells))[:3] == [
        (1, "x", 7.0, 15.0), (1, "y", -7.0, 3.0), (2, "x", 1.0, 10.0)]
    assert [r[1:4] for r in rows(pages.slice_top_products_per_request(requests, cells, 2)) if r[0] == 1] == [
        (1, "Q", 4.0), (2, "P", 3.0)]
    trend = {r[:2]: r[2:] for r in rows(pages.discount_profit_trend_per_request(requests, cells))}
    assert trend[1, "x"] == trend[4, "x"] == pytest.approx((3, -50.0, 10.0, 1.0, 0.0, 0.2))
    assert trend[1, "y"] == trend[2, "y"] == (1, None, None, None, 0.3, 0.3)


def test_whole_pages(cells, requests):
    page = rows(pages.dashboard_pages(requests, cells))
    assert len({r[:4] for r in page}) == len(page)
    of = lambda i: [r[1:] for r in page if r[0] == i]
    # Nothing selected: the five headline figures. Equal selections: equal pages.
    assert of(3) == of(6) and len(of(3)) == 5 and {r[0] for r in of(3)} == {"kpis"}
    assert of(2) == of(5)
    assert ("trend", "y", "slope", None) in of(1) and ("products", "P", "product_rank", 2.0) in of(1)


def test_trend_of_nearly_equal_profits(spark):
    lines = spark.createDataFrame(
        [(r, "x", None, None, None, None, 1.0, 12345678.0 + p, 1.0, d) for r, p, d in
         (("W", 0.01, 0.1), ("E", 0.02, 0.2), ("E", 0.03, 0.3))], LINES)
    (trend,) = pages.discount_profit_trend_per_request(
        spark.createDataFrame([(1, None, None)], REQUESTS), pages.dashboard_cells(lines)).collect()
    assert (trend.slope, trend.r2) == (pytest.approx(0.1, rel=1e-5), pytest.approx(1, rel=1e-5))


def test_pages_match_each_request_alone(spark, odd_dir):
    lines, requests = cleaned_lines(spark, odd_dir), read_slice_requests(spark, odd_dir)
    cells = pages.DashboardCells(*(table.cache() for table in pages.dashboard_cells(lines)))
    page = {}
    for r in pages.dashboard_pages(requests, cells).collect():
        page.setdefault((r.request_id, r.panel), {})[r.item, r.measure] = r.value
    for req in requests.collect()[:8]:
        chosen = slices.filter_sales(lines, req.regions, req.categories)
        alone = {"kpis": (None, slices.slice_kpis(chosen)), "months": ("order_yearmonth", slices.slice_monthly_sales(chosen)),
                 "states": ("state", slices.slice_state_profit(chosen)),
                 "categories": ("category", slices.slice_category_totals(chosen)),
                 "trend": ("category", slices.discount_profit_trend(chosen)),
                 "products": ("product_name", slices.slice_top_products(chosen))}
        for panel, (item, df) in alone.items():
            expected = {(r[item] if item else "all", c): r[c] for r in df.collect() for c in df.columns if c != item}
            got = {k: v for k, v in page.get((req.request_id, panel), {}).items() if k[1] != "product_rank"}
            assert got == pytest.approx(expected, rel=1e-9, abs=1e-6), (req, panel)


def test_requests_for_the_same_cells_share_their_figures(spark, cells):
    asked = spark.createDataFrame([(1, ["W"], None), (2, ["W", "nowhere"], None), (3, ["W"], ["x", "y"])], REQUESTS)
    worked_out = []

    def panel(picked, cells):
        worked_out.append(picked.select("selection").distinct().count())
        return picked.groupBy("selection").count()

    assert rows(pages._per_request(asked, cells, panel)) == [(1, 2), (2, 2), (3, 2)] and worked_out == [1]


def test_products_are_dealt_by_the_sets_they_are_added_up_for(spark):
    figures = spark.range(4000).selectExpr("'W' AS region", "'x' AS category", "'product' AS part", "concat('P', id) AS item")
    dealt = pages.deal_products(figures, sets=10, most=1000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) * 10 < 2 * 1000
