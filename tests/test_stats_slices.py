"""Exploratory statistics and dashboard slices: documented examples,
invariants and brute-force comparisons."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from saleslens.operators import slices, stats
from saleslens.operators.cleaning import over_cleaned_lines
from saleslens.operators.stats import STATS_SQL
from saleslens.plans.staging import cleaned_lines


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "sales double")
    out = stats.histogram(df, cols=("sales",), bins=2).collect()
    assert [r["count"] for r in out] == [1, 2]


def test_histogram_constant_column_widened(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "sales double")
    out = stats.histogram(df, cols=("sales",), bins=50).collect()
    assert out[0].lower == 2.5 and out[-1].upper == pytest.approx(3.5)
    assert sum(r["count"] for r in out) == 2


def test_histogram_counts_add_up(spark, small_dir):
    lines = cleaned_lines(spark, small_dir)
    h = stats.histogram(lines).groupBy("column_name").agg(F.sum("count").alias("c")).collect()
    n = lines.agg(F.count("sales").alias("s"), F.count("profit").alias("p")).collect()[0]
    assert {r.column_name: r.c for r in h} == {"sales": n.s, "profit": n.p}


def test_correlation_example_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 4.0), (2.0, None, 4.0), (3.0, 2.0, 4.0),
                                (None, 9.0, 4.0), (5.0, 7.0, 4.0)], "a double, b double, c double")
    out = {(r.column_x, r.column_y): r.correlation
           for r in stats.correlation_matrix(df, cols=("a", "b", "c")).collect()}
    assert out[("a", "b")] == pytest.approx(0.933257, abs=1e-6)
    assert out[("b", "a")] == out[("a", "b")]
    assert out[("a", "c")] is None and out[("c", "c")] is None
    assert out[("a", "a")] == 1.0


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(100, 20, 3000), 1)
    df = spark.createDataFrame([(float(v),) for v in vals], "sales double")
    out = stats.density_curve(df, cols=("sales",)).collect()
    n, sd = len(vals), vals.std(ddof=1)
    h = sd * n ** -0.2
    for r in out[::37]:
        expect = np.exp(-0.5 * ((r.x - vals) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(expect, rel=1e-9)
    assert len(out) == 200


@pytest.mark.parametrize("name", sorted(STATS_SQL))
def test_totals_match_statement(spark, odd_dir, name):
    assert_same_rows(getattr(stats, name)(cleaned_lines(spark, odd_dir)), odd_dir,
                     over_cleaned_lines(STATS_SQL[name]), rel=1e-9)


def test_sample_is_distinct_and_sized(spark, small_dir):
    lines = cleaned_lines(spark, small_dir)
    s = stats.sample_lines(lines, 100, 7)
    assert s.count() == 100
    assert stats.sample_lines(lines, 100, 7).collect() == s.collect()


def test_empty_selection(spark, small_dir):
    lines = cleaned_lines(spark, small_dir)
    k = slices.slice_kpis(slices.filter_sales(lines, regions=[])).collect()[0]
    assert (k.total_sales, k.total_profit, k.profit_margin_pct, k.orders, k.avg_discount_pct) == (
        0.0, 0.0, 0.0, 0, None)


def test_trend_line_example(spark):
    df = spark.createDataFrame([("A", 0.0, 10.0), ("A", 0.1, 5.0), ("A", 0.2, 0.0)],
                               "category string, discount double, profit double")
    r = slices.discount_profit_trend(df).collect()[0]
    assert (r.n, r.slope, r.intercept, r.r2) == (3, pytest.approx(-50.0), pytest.approx(10.0),
                                                 pytest.approx(1.0))


def test_correlation_of_large_nearly_equal_values(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    y = x + rng.normal(size=400)
    rows = [("a" if i % 3 else "b", float(1e8 + a), float(b) if i % 5 else None, 0.1) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "region string, u double, v double, w double").repartition(7)
    got = {(r.column_x, r.column_y): r.correlation for r in stats.correlation_matrix(df, ("u", "v", "w")).collect()}
    both = np.arange(400) % 5 > 0
    expect = np.corrcoef(1e8 + x[both], y[both])[0, 1]
    assert got["u", "v"] == got["v", "u"] == pytest.approx(expect, rel=1e-7)
    assert got["u", "u"] == 1 and got["w", "w"] is got["u", "w"] is None and len(got) == 9
    apart = {(r.region, r.column_x, r.column_y): r.correlation
             for r in stats.correlation_by_region(df, ("u", "v")).collect()}
    own = both & (np.arange(400) % 3 == 0)
    assert apart["b", "u", "v"] == pytest.approx(np.corrcoef(x[own], y[own])[0, 1], rel=1e-6) and len(apart) == 8


def test_density_far_from_all_values(spark):
    rng = np.random.default_rng(5)
    x = np.append(rng.normal(size=3000), 60.0)
    out = stats.density_curve(spark.createDataFrame([(float(v),) for v in x], "sales double").repartition(3), ("sales",)).collect()
    h = x.std(ddof=1) * len(x) ** -0.2
    for r in out:
        direct = np.exp(-0.5 * ((r.x - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(direct, rel=1e-9, abs=1e-290)
