"""Reasons for changes in profit against values worked out by hand and against
SQL. The lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows

from saleslens.operators import profit_changes
from saleslens.operators.cleaning import over_cleaned_lines
from saleslens.plans import queries

LINES = "order_year int, category string, sub_category string, product_id string, quantity double, sales double, profit double"


def test_profit_bridge(spark):
    lines = spark.createDataFrame([
        (2020, "x", "s", "A", 4.0, 40.0, 16.0), (2020, "x", "s", "A", 6.0, 60.0, 24.0),
        (2022, "x", "s", "A", 20.0, 180.0, 50.0),  # 2021 is missing
        (2020, "x", "s", "gone", 1.0, 9.0, 3.0), (2022, "x", "s", "new", 1.0, 9.0, 5.0),
        (2020, None, "t", "A", 0.0, 9.0, 7.0), (2022, None, "t", "A", 2.0, 9.0, 8.0),  # nothing to grow from
        (2020, "x", "ended", "B", 2.0, 9.0, 4.0), (None, "x", "s", "A", 99.0, 99.0, 99.0)], LINES)
    found = {tuple(r)[:3]: pytest.approx(tuple(r)[3:]) for r in profit_changes.profit_bridge(lines).collect()}
    assert found == {(2022, "x", "s"): (40.0, -20.0, -10.0, 2.0, 12.0), (2022, None, "t"): (0.0, 0.0, 0.0, 1.0, 1.0),
                     (2022, "x", "ended"): (0.0, 0.0, 0.0, -4.0, -4.0)}


def test_profit_bridge_needs_two_years(spark):
    assert profit_changes.profit_bridge(spark.createDataFrame([(2020, "x", "s", "A", 1.0, 1.0, 1.0)], LINES)).isEmpty()


def test_discount_payoff(spark):
    lines = spark.createDataFrame([
        ("x", "s", "A", 0.0, 2.0, 10.0), ("x", "s", "A", -0.0, 4.0, 20.0), ("x", "s", "A", 0.2, 5.0, 9.0),
        ("x", "s", "B", 0.2, 7.0, 1.0), ("x", "s", "B", 0.5, 7.0, 1.0), ("x", "t", "B", 0.0, 1.0, 1.0),
        ("x", "s", "A", None, 9.0, 9.0)],
        "category string, sub_category string, product_id string, discount double, quantity double, profit double")
    assert sorted(map(tuple, profit_changes.discount_payoff(lines).collect())) == [
        ("x", "s", 0.2, 2, 1, 2.0, -6.0), ("x", "s", 0.5, 1, 0, None, None)]


def test_revenue_revisions(spark):
    at = lambda month, day=5, hour=0: dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)
    may, june = dt.date(2023, 5, 9), dt.date(2023, 6, 9)
    first = [
        (1, may, 10.0, 1.0, at(1)), (1, may, 10.0, 1.0, at(1)),  # an exact copy
        (2, may, 5.0, float("nan"), at(1)),
        (1, june, 12.0, 2.0, at(3)),  # moves to June
        (2, may, 4.0, 1.0, at(3)), (2, may, 6.0, None, at(3)),  # arrive together: the higher sales count
        (3, None, 7.0, 7.0, at(4)),  # no date: only shows that April had a load
        (2, None, 1.0, 1.0, at(6)),  # loses its date
    ]
    raw = spark.createDataFrame(first, "row_id long, order_date date, sales double, profit double, ingested_at timestamp")
    assert sorted(map(tuple, profit_changes.revenue_revisions(raw).collect())) == [
        ("2024-01", "2023-05", 2, 15.0, 1.0),
        ("2024-03", "2023-05", 1, 6.0, 0.0), ("2024-03", "2023-06", 1, 12.0, 2.0),
        ("2024-04", "2023-05", 1, 6.0, 0.0), ("2024-04", "2023-06", 1, 12.0, 2.0),
        ("2024-06", "2023-06", 1, 12.0, 2.0)]


def test_last_revision_is_the_present_state(spark, odd_dir):
    """Against a plain walk over all versions in order of arrival."""
    raw = queries.coerce_dates(spark, odd_dir).select("row_id", "order_date", "sales", "profit", "ingested_at").toPandas()
    missing_last = lambda v: (v == v and v is not None, v if v == v and v is not None else 0)
    key = lambda r: (r.ingested_at, missing_last(r.sales), missing_last(r.profit), r.order_date is not None, r.order_date or dt.date.min)
    state = {r.row_id: r for r in sorted(raw.itertuples(), key=key)}
    expected: dict[str, list] = {}
    for r in state.values():
        if r.order_date is not None:
            month = expected.setdefault(f"{r.order_date:%Y-%m}", [0, 0.0, 0.0])
            month[0] += 1
            month[1] += r.sales if r.sales == r.sales else 0.0
            month[2] += r.profit if r.profit == r.profit else 0.0
    found = queries.revenue_revisions(spark, odd_dir).toPandas()
    last = found[found.load_month == found.load_month.max()]
    assert {r.order_yearmonth: [r.lines, pytest.approx(r.revenue, abs=1e-3), pytest.approx(r.profit, abs=1e-3)]
            for r in last.itertuples()} == expected


@pytest.mark.parametrize("name", profit_changes.PROFIT_CHANGES_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_same_as_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql = over_cleaned_lines(profit_changes.PROFIT_CHANGES_SQL[name])
    assert_same_rows(getattr(queries, name)(spark, data_dir), data_dir, sql, abs_tol=1e-3)
