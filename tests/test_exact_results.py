"""Cases where a rounding error, a stray character or a moved key would show.
All rows are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from saleslens.functions.expressions import exact_sum, parse_order_date
from saleslens.operators import reports, rfm, slices, stats
from saleslens.schema import RAW_SCHEMA, SALES_TABLE_SCHEMA
from saleslens.sources.csv_files import read_csv, write_csv
from saleslens.sources.sales_table import upsert_sales_table
from saleslens.streaming.jobs import new_distinct_rows, write_batch_rows
from saleslens.workspace import fresh_path


def _lines(spark):
    amounts = [("A", 0.1), ("A", 0.2), ("A", 0.3), ("B", 0.3), ("B", 0.3)]
    day = datetime.date(2024, 1, 5)
    return spark.createDataFrame([Row(
        row_id=i, region=k, category="c", sub_category=k, product_name=k, customer_id=k, order_id=str(i),
        order_date=day, sales=v, profit=1.0, discount=0.0, quantity=1.0) for i, (k, v) in enumerate(amounts)])


def test_equal_sums_tie(spark):
    lines = _lines(spark)
    assert {r["revenue_rank"] for r in reports.region_performance(lines).collect()} == {1}
    assert {r["rank_in_category"] for r in reports.subcategory_ranking(lines).collect()} == {1}
    assert len({r["m_score"] for r in rfm.monetary_score(rfm.rfm_metrics(lines)).collect()}) == 1
    assert [r["product_name"] for r in slices.slice_top_products(lines).collect()] == ["A", "B"]


def test_small_amounts_are_added_as_whole_numbers(spark, capsys):
    groups = {"small": [0.1, 0.2, -99999.9999], "other": [1e5, 123456789.125, 0.00001], "none": [None],
              "mixed": [0.1, None, 1e12, 0.1234567, -0.3, 0.0]}
    lines = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    sums = lines.groupBy("k").agg(exact_sum("v").alias("v"))
    expected = {k: float(sum(Decimal(repr(v)) for v in vs if v is not None)) for k, vs in groups.items()}
    assert {r["k"]: r["v"] for r in sums.collect()} == expected | {"none": None}
    sums.explain()
    assert "as bigint" in capsys.readouterr().out


def test_date_with_line_break_is_no_date(spark):
    got = spark.createDataFrame([("1/2/2024\n",), ("1/2/2024",)], "d string").select(parse_order_date("d")).collect()
    assert [r[0] for r in got] == [None, datetime.date(2024, 1, 2)]


def test_empty_string_survives_csv(spark):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", '""')], "k string, v string")
    path = write_csv(df, fresh_path(spark, "csv"))
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_sample_tells_lines_apart_by_any_column(spark):
    lines = spark.range(400).select(F.lit(1).alias("row_id"), F.lit(0.1).alias("discount"), F.lit(1.0).alias("profit"),
                                    F.col("id").cast("string").alias("category"))
    drawn = {r["category"] for r in stats.sample_lines(lines, 40).collect()}
    assert len(drawn) == 40 and max(map(int, drawn)) > 40


def test_copies_in_later_batches_count_once(spark):
    row = {f.name: None for f in RAW_SCHEMA.fields} | {"row_id": 1, "ingested_at": datetime.datetime(2024, 3, 1, 12)}
    batch = spark.createDataFrame([tuple(row[f.name] for f in RAW_SCHEMA.fields)], RAW_SCHEMA)
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            sink = fresh_path(spark, "sink")
            write_batch_rows(new_distinct_rows(spark, batch, sink, 0), sink, 0)
            assert new_distinct_rows(spark, batch, sink, 1).count() == 0
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_key_that_leaves_a_year_empty_is_there_once(spark):
    def load(year):
        row = {f.name: None for f in SALES_TABLE_SCHEMA.fields} | {"row_id": 7, "order_year": year}
        line = spark.createDataFrame([tuple(row[f.name] for f in SALES_TABLE_SCHEMA.fields)], SALES_TABLE_SCHEMA)
        return upsert_sales_table(spark, line.withColumn("ship_date", F.lit(None).cast("timestamp")), location)

    location = fresh_path(spark, "table")
    load(2019)
    assert [(r["row_id"], r["order_year"]) for r in load(2020).collect()] == [(7, 2020)]
