"""Tables that live on between runs: stops part way, grown input, late copies."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from saleslens.operators.cleaning import drop_duplicate_rows
from saleslens.operators.rfm import rfm_segments
from saleslens.plans import jobs
from saleslens.plans.staging import cleaned_lines
from saleslens.schema import RFM_SCHEMA
from saleslens.sources import sales_table
from saleslens.sources.csv_files import read_csv
from saleslens.sources.releases import current_release
from saleslens.sources.tables import read_order_lines, read_workbook_files
from saleslens.sources.workbooks import read_workbooks
from saleslens.streaming import jobs as streams
from saleslens.streaming import workbook_load
from saleslens.workspace import stored


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


def test_stopped_workbook_load_goes_on(spark, small_dir, monkeypatch):
    listing = read_workbook_files(spark, small_dir)
    first = listing.orderBy("path").limit(1)
    table = tempfile.mkdtemp(prefix="raw-") + "/sales"
    assert workbook_load.load_new_workbooks(first, table).count() == read_workbooks(first).count()
    with monkeypatch.context() as m:
        m.setattr(workbook_load, "read_workbooks", stop)
        with pytest.raises(Stopped):
            workbook_load.load_new_workbooks(listing, table)
    assert workbook_load.read_raw_sales(spark, table).count() == read_workbooks(first).count()
    for _ in range(2):
        loaded = workbook_load.load_new_workbooks(listing, table).drop("loaded_at")
        expected = read_workbooks(listing)
        assert loaded.exceptAll(expected).isEmpty() and expected.exceptAll(loaded).isEmpty()


def test_stopped_table_load_changes_nothing(spark, small_dir, monkeypatch):
    lines = cleaned_lines(spark, small_dir)
    location = tempfile.mkdtemp(prefix="table-") + "/sales"
    some = lines.where("row_id % 2 = 0")
    n_some = some.select("row_id").distinct().count()
    count = "SELECT count(*) AS n, count(DISTINCT ROW_ID) AS ids FROM Sales"
    assert tuple(sales_table.query_sales_table(spark, location, count).first()) == (0, 0)
    sales_table.upsert_sales_table(spark, some, location, "sales")
    before = spark.sql(count)
    with monkeypatch.context() as m:
        m.setattr(sales_table, "publish_release", stop)
        with pytest.raises(Stopped):
            sales_table.upsert_sales_table(spark, lines, location, "sales")
    assert tuple(spark.sql(count).first()) == (n_some, n_some)
    # The same table takes the grown input, and an earlier result stays as it was.
    sales_table.upsert_sales_table(spark, lines, location, "sales")
    n_all = lines.select("row_id").distinct().count()
    assert tuple(spark.newSession().sql(count).first()) == (n_all, n_all)
    assert tuple(before.first()) == (n_some, n_some)


def test_load_moves_rows_between_years(spark, small_dir):
    location = tempfile.mkdtemp(prefix="table-") + "/sales"
    lines = cleaned_lines(spark, small_dir).where("order_year in (2020, 2021)").dropDuplicates(["row_id"])
    sales_table.upsert_sales_table(spark, lines, location)
    moved = lines.where("order_year = 2020").withColumn("order_year", F.lit(2023))
    table = sales_table.upsert_sales_table(spark, moved, location)
    years = {r[0]: r[1] for r in table.groupBy("order_year").count().collect()}
    old = {r[0]: r[1] for r in lines.groupBy("order_year").count().collect()}
    assert years == {2021: old[2021], 2023: old[2020]}


def test_refresh_publishes_all_outputs_or_none(spark, small_dir, monkeypatch):
    listing, raw = read_workbook_files(spark, small_dir), read_order_lines(spark, small_dir)
    root = tempfile.mkdtemp(prefix="refresh-")
    run = lambda files: jobs.full_sales_refresh(spark, files, raw, root, "refreshed_sales")
    rows = lambda df: sorted(map(tuple, df.collect()))
    alone = run(listing.limit(0))
    # Without workbooks the customers are those of the order lines.
    assert rows(alone.output) == rows(rfm_segments(cleaned_lines(spark, small_dir)))
    before = rows(alone.output)
    with monkeypatch.context() as m:
        m.setattr(jobs, "write_years", stop)
        with pytest.raises(Stopped):
            run(listing)
    assert rows(read_csv(spark, f"{root}/{current_release(spark, root)['customers_csv']}", RFM_SCHEMA)) == before
    both = run(listing)
    ids = raw.select("customer_id").union(read_workbooks(listing).select("customer_id")).distinct().count()
    assert both.output.count() == both.output.select("customer_id").distinct().count()
    assert ids - 1 <= both.output.count() <= ids
    assert rows(both.output) == rows(run(listing.orderBy(F.col("path").desc()).repartition(3)).output)
    lines = both.reports["validation_summary"].first()["total_rows"]
    assert lines >= spark.sql("SELECT count(*) FROM refreshed_sales").first()[0] > 0
    assert rows(alone.output) == before


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_copies_in_later_batches_count_once(spark, odd_dir, ansi, monkeypatch):
    raw = read_order_lines(spark, odd_dir).where("row_id % 20 = 0")
    source, base = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="stream-")
    raw.coalesce(1).write.parquet(f"{source}/a")
    expected = {r.order_yearmonth: (r.lines, round(r.sales, 4))
                for r in streams.monthly_delta(drop_duplicate_rows(raw)).collect()}
    found = lambda df: {r.order_yearmonth: (r.lines, round(r.sales, 4)) for r in df.collect()}
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert found(streams.run_monthly_revenue(spark, source + "/*", base)) == expected
        # All lines arrive once more, and the job stops after storing the batch's lines.
        raw.coalesce(1).write.parquet(f"{source}/b")
        with monkeypatch.context() as m:
            m.setattr(streams, "add_to_totals", stop)
            with pytest.raises(Exception):
                streams.run_monthly_revenue(spark, source + "/*", base)
        assert found(streams.run_monthly_revenue(spark, source + "/*", base)) == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_rewritten_files_are_read_again(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="rewritten-")
    tables = {t: pq.read_table(f"{small_dir}/{t}.parquet") for t in ("order_lines", "slice_requests")}
    for n in (3, 8):
        for name, table in tables.items():
            pq.write_table(table.slice(0, n), f"{folder}/{name}.parquet")
        expected = streams.monthly_delta(drop_duplicate_rows(spark.read.parquet(f"{folder}/order_lines.parquet")))
        got = streams.stream_monthly_revenue(spark, folder)
        assert sorted((r[0], r[1]) for r in got.collect()) == sorted((r[0], r[1]) for r in expected.collect())
        answers = [r["request_id"] for r in streams.stream_slice_kpis(spark, folder).collect()]
        assert sorted(answers) == sorted(tables["slice_requests"]["request_id"].to_pylist()[:n])


def test_only_lines_with_a_shared_key_are_compared(spark, capsys):
    lines = spark.range(1000).selectExpr(
        "if(id < 900, id, id % 10) AS row_id", "timestamp_seconds(id) AS ingested_at", "id AS n")
    latest = sales_table.latest_per_row_id(lines)
    latest.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("LeftAnti") < plan.index("Exchange hashpartitioning")
    assert {r["row_id"]: r["n"] for r in latest.collect()} == {i: i if i >= 10 else 990 + i for i in range(900)}


def test_refresh_stores_order_lines_once(spark, small_dir, monkeypatch):
    listing, raw = read_workbook_files(spark, small_dir).limit(1), read_order_lines(spark, small_dir)
    sizes = []

    def noted(df, *args):
        copy = stored(df, *args)
        sizes.append(copy.count())
        return copy

    for module in (jobs, sales_table):
        monkeypatch.setattr(module, "stored", noted)
    jobs.full_sales_refresh(spark, listing, raw, tempfile.mkdtemp(prefix="refresh-"), "refreshed_sales")
    # The cleaned lines are the only stored copy as large as the order lines.
    assert sum(size > raw.count() // 2 for size in sizes) == 1
