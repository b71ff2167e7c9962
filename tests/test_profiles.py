"""Profiles, audits and correlations against values worked out by hand. All
rows are made up for the tests."""

from __future__ import annotations

import math

import pytest

from saleslens.operators import profiling, stats


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([
        (3, "West", 1.0, 2.0), (1, "West", 2.0, float("nan")), (1, "Northern Isles", 3.0, None), (None, None, 4.0, 1e9)],
        "row_id bigint, region string, sales double, profit double")


def test_profile_and_preview(lines):
    got = [tuple(r) for r in profiling.profile_table(lines).collect()]
    assert got == [("row_id", 1, "bigint", 4, 4), ("region", 2, "string", 4, 4), ("sales", 3, "double", 4, 4),
                   ("profit", 4, "double", 4, 4)]
    assert [r["row_id"] for r in profiling.preview_rows(lines, 2).collect()] == [None, 1]


def test_missing_values(lines):
    got = {tuple(r) for r in profiling.missing_value_report(lines).collect()}
    assert got == {("row_id", 1, 25.0), ("region", 1, 25.0), ("profit", 2, 50.0)}


def test_constraints(lines):
    got = {(r["column_name"], r["rule"]): r["violations"] for r in profiling.check_constraints(lines).collect()}
    # NaN fits no decimal column either.
    assert got == {("row_id", "not_null"): 1, ("row_id", "unique"): 2, ("region", "max_length"): 1,
                   ("sales", "decimal_range"): 0, ("profit", "decimal_range"): 2}
    assert {r["violations"] for r in profiling.check_constraints(lines.where("false")).collect()} == {0}


def test_correlations(spark):
    rows = [("W", 1.0, 2.0, 5.0), ("W", 2.0, 4.0, 5.0), ("W", 3.0, 7.0, 5.0), ("W", None, 9.0, 5.0), ("E", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "region string, x double, y double, z double")
    got = {(r["region"], r["column_x"], r["column_y"]): r["correlation"]
           for r in stats.correlation_by_region(df.withColumn("y", -df["y"]), ("x", "y", "z")).collect()}
    # Deviations of x are -1, 0, 1, those of y are 7/3, 1/3, -8/3.
    assert got["W", "x", "y"] == got["W", "y", "x"] == pytest.approx(-5 / math.sqrt(2 * 114 / 9))
    assert got["W", "x", "x"] == 1 and got["W", "x", "z"] is None and got["W", "z", "z"] is None
    assert {v for (region, *_), v in got.items() if region == "E"} == {None}


def test_histogram_by_category(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 1.0), ("a", 4.0), ("b", 2.0), (None, 9.0)], "category string, sales double")
    got = [tuple(r) for r in stats.histogram_by_category(df, ("sales",), 2).collect()]
    assert got == [("a", "sales", 1, 0.0, 2.0, 2), ("a", "sales", 2, 2.0, 4.0, 1), ("b", "sales", 1, 1.5, 2.0, 0),
                   ("b", "sales", 2, 2.0, 2.5, 1)]
