"""Cleaning steps and derived columns: small edge cases and the whole
cleaned table against its DuckDB statement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from saleslens.operators import cleaning, features
from saleslens.operators.cleaning import over_cleaned_lines
from saleslens.plans.staging import cleaned_lines


def test_median_of_integers_is_fractional(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "q bigint")
    out = cleaning.impute_median(df).collect()
    assert [r.q for r in out] == [1.0, 2.0, 3.0, 4.0, 2.5]


def test_median_ignores_nan_and_fills_it(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (5.0,), (None,)], "x double")
    assert sorted(r.x for r in cleaning.impute_median(df).collect()) == [1.0, 3.0, 3.0, 5.0]


def test_mode_smallest_wins_tie(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert [r.s for r in cleaning.impute_mode(df).collect()] == ["b", "a", "b", "a", "a"]


def test_duplicates_need_every_column(spark):
    rows = [(1, "x"), (1, "x"), (1, "x"), (2, "x")]
    df = spark.createDataFrame(rows, "row_id bigint, v string")
    c = cleaning.count_duplicates(df).collect()[0]
    assert (c.rows, c.distinct_rows, c.duplicate_rows) == (4, 2, 2)
    assert cleaning.drop_duplicate_rows(df).count() == 2


def test_dates_parse_only_known_layouts(spark):
    texts = ["2024-02-29", "2024-02-30", "junk", "1/2/2024", "12/31/2020",
             "2020-01-05 00:00:00", "31/12/2020", " 2024-01-01", ""]
    df = spark.createDataFrame([(t,) for t in texts], "order_date string")
    got = [r.order_date for r in cleaning.coerce_dates(df).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 1, 2), dt.date(2020, 12, 31),
                   dt.date(2020, 1, 5), None, None, None]


def test_numbers_parse_plain_decimals(spark):
    texts = ["1e3", "3.0", "$5", "1,200", " 0.2 ", "20%", "unknown", "", ".5", "-0.1"]
    df = spark.createDataFrame(
        [(t, 1.0, 1, 1.0) for t in texts], "discount string, sales double, quantity bigint, profit double"
    )
    got = [r.discount for r in cleaning.coerce_numerics(df).collect()]
    assert got == [1000.0, 3.0, None, None, 0.2, None, None, None, 0.5, -0.1]


def test_postal_code_text(spark):
    df = spark.createDataFrame([(2134.0,), (50123.5,), (None,)], "postal_code double")
    assert [r.postal_code for r in cleaning.postal_code_to_text(df).collect()] == [
        "2134", "50123.5", None]


def test_feature_edges(spark):
    rows = [
        (dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 1, 0), 200.0, 50.0, 0.0, 0.0),
        (dt.date(2024, 1, 2), dt.datetime(2024, 1, 1, 3, 0), 0.0, 5.0, 0.01, 2.0),
        (dt.date(2024, 1, 2), None, None, 5.0, -0.1, 3.0),
        (None, None, 0.0, None, None, 11.0),
    ]
    df = spark.createDataFrame(
        rows, "order_date date, ship_date timestamp, sales double, profit double, "
              "discount double, quantity double")
    out = features.add_features(df).collect()
    assert [r.shipping_days for r in out] == [1, -1, None, None]
    assert [r.profit_margin for r in out] == [25.0, 0.0, None, 0.0]
    assert [r.has_discount for r in out] == [0, 1, 0, 0]
    assert [r.order_size for r in out] == [None, "Small", "Medium", "Bulk"]
    assert [r.profit_category for r in out] == ["Profitable", "Profitable", "Profitable", "Loss"]
    first = out[0]
    assert (first.order_year, first.order_month, first.order_quarter, first.order_dayofweek,
            first.order_yearmonth) == (2024, 1, 1, "Monday", "2024-01")


def test_order_size_bins(spark):
    df = spark.createDataFrame([(float(q),) for q in (0, 2, 3, 5, 6, 10, 11)], "quantity double")
    got = [r.order_size for r in features.add_order_size(df).collect()]
    assert got == [None, "Small", "Medium", "Medium", "Large", "Large", "Bulk"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cleaned_lines_match_statement(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(cleaned_lines(spark, d), d, over_cleaned_lines("SELECT * FROM cleaned_lines"))


def test_cleaned_lines_laws(spark, odd_dir):
    c = cleaned_lines(spark, odd_dir)
    assert c.count() == c.distinct().count()
    nulls = c.agg(*[F.count_if(F.col(x).isNull()).alias(x) for x in
                    ("sales", "quantity", "profit", "postal_code", "ship_mode", "segment")]).collect()[0]
    assert all(v == 0 for v in nulls)


@pytest.mark.parametrize("near", [None, "day"])
def test_copies_are_looked_for_only_where_they_meet(spark, capsys, near):
    rows = spark.range(2000).selectExpr("id div 100000 AS day", "id % 1000 AS n", "if(id % 2 = 0, null, 'x') AS s")
    kept = cleaning.drop_duplicate_rows(rows, **({"near": near} if near else {}))
    assert kept.count() == 1000 and kept.columns == rows.columns
    kept.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_rows_without_copies_are_not_shuffled(spark, capsys):
    # Half of the rows have copies; NaN, nulls and both zeros are equal to themselves.
    rows = spark.range(3000).selectExpr(
        "if(id < 2000, id % 1000, id) AS n", "if(id % 2 = 0, null, 'x') AS s",
        "CASE WHEN id % 5 = 0 THEN double('NaN') WHEN id < 1000 THEN -0.0D ELSE 0.0D END AS v")
    kept = cleaning.drop_duplicate_rows(rows, few=100)
    assert kept.columns == rows.columns
    assert kept.count() == 2000 and kept.exceptAll(rows.distinct()).isEmpty()
    kept.explain()
    single = capsys.readouterr().out.split("LeftAnti")[0]
    assert "Exchange hashpartitioning" not in single


def test_split_by_repeats(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "b"), (3, None)], "k int, v string")
    for most in (cleaning._MOST_SENT, 0):
        monkeypatch.setattr(cleaning, "_MOST_SENT", most)
        single, others = cleaning.split_by_repeats(rows, "k")
        assert sorted(r["k"] for r in single.collect()) == [2, 3]
        assert sorted(str(r["k"]) for r in others.collect()) == ["1", "1", "None", "None"]
