"""Predictions against what happened afterwards. All orders are made up for the
tests, by stated habits and chance."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from saleslens.operators.predictions import product_demand_forecast, repurchase_prediction
from saleslens.plans import queries

CUTOFF = dt.date(2023, 9, 30)


def _log_loss(outcome, probability):
    return -np.mean(np.where(outcome == 1, np.log(probability), np.log(1 - probability)))


def _purchases(spark, days_per_customer):
    rows = [(f"c{i}", dt.date(2021, 1, 1) + dt.timedelta(days=int(d))) for i, days in enumerate(days_per_customer) for d in days]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["customer_id", "order_date"]), "customer_id string, order_date date")


def test_regular_customers_are_told_from_those_who_left(spark):
    monthly, once = [range(5, 1090, 30)] * 20, [[20 + i] for i in range(20)]
    found = repurchase_prediction(_purchases(spark, monthly + once)).toPandas()
    regular = found.customer_id.str[1:].astype(int) < 20
    assert list(found.bought_again[regular].unique()) == [1] and list(found.bought_again[~regular].unique()) == [0]
    assert found.probability[regular].min() > found.probability[~regular].max()
    assert found.probability.between(0, 1, inclusive="neither").all()


@pytest.mark.parametrize("shape", [0.5, 50.0])
def test_probabilities_are_as_good_as_the_true_share(spark, shape):
    """Customers with habits that differ much, and hardly at all."""
    chance = np.random.default_rng(7)
    rates = chance.gamma(shape, 0.004 / shape, 1500)
    lines = _purchases(spark, [np.flatnonzero(chance.random(1095) < rate) for rate in rates])
    found = repurchase_prediction(lines).toPandas()
    assert _log_loss(found.bought_again, found.probability) <= 1.02 * _log_loss(found.bought_again, found.bought_again.mean())


def test_later_orders_change_no_probability(spark):
    chance = np.random.default_rng(3)
    lines = _purchases(spark, [chance.integers(0, 1095, 8) for _ in range(60)])
    now, then = (repurchase_prediction(df, CUTOFF).toPandas().set_index("customer_id")
                 for df in (lines, lines.where(f"order_date <= '{CUTOFF}'")))
    pd.testing.assert_series_equal(now.probability, then.probability.reindex(now.index), rtol=1e-9)
    assert now.bought_again.sum() > then.bought_again.sum() == 0


def test_outcome_covers_the_days_after_the_cutoff(spark):
    day = lambda n: CUTOFF + dt.timedelta(days=n)
    lines = spark.createDataFrame(
        [("on the day", day(0)), ("next day", day(0)), ("next day", day(1)), ("last day", day(-9)), ("last day", day(90)),
         ("too late", day(-9)), ("too late", day(91)), ("new", day(1)), ("undated", None)], "customer_id string, order_date date")
    found = repurchase_prediction(lines, CUTOFF).collect()
    assert {r.customer_id: r.bought_again for r in found} == {"on the day": 0, "next day": 1, "last day": 1, "too late": 0}
    assert repurchase_prediction(lines.limit(0)).count() == 0


def _sales(spark, units):
    """Units per product and month from January 2021, as raw lines."""
    product, month = np.nonzero(units)
    return spark.createDataFrame(pd.DataFrame({
        "product_id": [f"p{p}" for p in product], "quantity": units[product, month],
        "order_date": [f"{2021 + m // 12}-{m % 12 + 1:02d}-15" for m in month]}))


@pytest.mark.parametrize("own_season", [False, True])
def test_forecast_beats_repeating_the_year_before(spark, own_season):
    chance = np.random.default_rng(5)
    n, months = 600, np.arange(27)
    level, growth = chance.lognormal(2, 1, (n, 1)), chance.normal(0.1, 0.2, (n, 1))
    peak = chance.uniform(0, 12, (n, 1)) if own_season else 0
    units = chance.poisson(level * np.maximum(0, 1 + growth * months / 12) * (1 + np.sin((months + peak) * np.pi / 6) / 2))
    found = product_demand_forecast(_sales(spark, units)).toPandas()
    place = found.product_id.str[1:].astype(int), found.order_yearmonth.map({"2023-01": 24, "2023-02": 25, "2023-03": 26})
    assert (found.units == units[place]).all() and (found.forecast >= 0).all()
    assert ((found.units - found.forecast) ** 2).sum() <= 0.8 * ((found.units - units[place[0], place[1] - 12]) ** 2).sum()


def test_later_lines_change_no_forecast(spark):
    lines = _sales(spark, np.random.default_rng(9).poisson(4, (40, 30)))
    now, then = (product_demand_forecast(df, "2023-04").toPandas().set_index(["product_id", "order_yearmonth"]).sort_index()
                 for df in (lines, lines.where("order_date < '2023-04'")))
    pd.testing.assert_series_equal(now.forecast, then.forecast, rtol=1e-9)


def test_forecast_counts_copies_once_and_keeps_rare_products(spark):
    lines = spark.createDataFrame(
        [(1, "a", 3, "2024-01-05"), (1, "a", 3, "2024-01-05"), (2, "a", 5, "1/9/2024"), (3, "a", None, "2024-02-01"),
         (4, "a", 2, "2024-03-31"), (5, "rare", 1, "2019-01-01"), (6, "new", 1, "2024-05-01"), (7, "a", 9, "soon")],
        "row_id int, product_id string, quantity long, order_date string")
    found = {(r.product_id, r.order_yearmonth): (r.units, r.forecast) for r in product_demand_forecast(lines, "2024-02").collect()}
    assert {key: units for key, (units, _) in found.items()} == {
        ("a", "2024-02"): 0, ("a", "2024-03"): 2, ("a", "2024-04"): 0,
        ("rare", "2024-02"): 0, ("rare", "2024-03"): 0, ("rare", "2024-04"): 0}
    short = product_demand_forecast(lines.where("product_id = 'a'"), "2024-02").first()
    assert short.forecast == 8.0
    assert product_demand_forecast(lines.limit(0)).count() == 0


def test_odd_tables(spark, odd_dir):
    for query, key in ((queries.repurchase_prediction, ["customer_id"]), (queries.product_demand_forecast, ["product_id", "order_yearmonth"])):
        found = query(spark, odd_dir).toPandas()
        assert len(found) and not found.isna().any(axis=None) and not found.duplicated(key).any()
