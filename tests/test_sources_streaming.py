"""Sources, sinks and streaming jobs: workbooks built in the test, CSV
round trips, the upserted sales table and multi-batch streams."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from saleslens.operators.cleaning import drop_duplicate_rows
from saleslens.plans import jobs
from saleslens.plans.staging import cleaned_lines
from saleslens.schema import CLEAN_SCHEMA
from saleslens.sources.csv_files import read_csv, write_csv
from saleslens.sources.sales_table import upsert_sales_table
from saleslens.sources.tables import read_order_lines, read_slice_requests
from saleslens.sources.workbooks import WorkbookError, decode_workbook, read_workbooks
from saleslens.streaming import jobs as streams
from saleslens.operators.pages import dashboard_cells, slice_kpis_per_request

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows_xml: str, strings: list[str]) -> bytes:
    """A minimal spreadsheet file; the names and numbers in it are made up."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
                   f'<sheet name="Orders" sheetId="1" r:id="rId1"/>'
                   f'<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{_MAIN}"><sheetData>{rows_xml}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml",
                   f'<worksheet xmlns="{_MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   f'<is><t>not data</t></is></c></row></sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_decoding():
    header = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Order Date</t>'
              '</is></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c>'
              '<c r="E1" t="inlineStr"><is><t>Discount</t></is></c></row>')
    data = ('<row r="2"><c r="A2"><v>7</v></c><c r="B2"><v>45292</v></c><c r="C2"><v>45293.5</v></c>'
            '<c r="D2" t="s"><v>3</v></c><c r="E2"><v>0.2</v></c></row>'
            '<row r="3"><c r="A3"><v>8</v></c><c r="B3" t="s"><v>4</v></c>'
            '<c r="E3" t="inlineStr"><is><t> 0.1 </t></is></c></row>')
    content = _workbook(header + data, ["Row ID", "Ship Date", "Product Name",
                                        'Shelf 12" wide, oak ', "1/2/2024"])
    rows = decode_workbook("landing/a.xlsx", content)
    assert len(rows) == 2
    a, b = rows
    assert (a["row_id"], a["order_date"], a["product_name"], a["discount"]) == (
        7, "2024-01-01", 'Shelf 12" wide, oak ', "0.2")
    assert a["ship_date"] == dt.datetime(2024, 1, 2, 12, 0, tzinfo=dt.timezone.utc)
    assert (b["order_date"], b["ship_date"], b["product_name"], b["discount"]) == (
        "1/2/2024", None, None, " 0.1 ")


def test_unreadable_workbook_names_file(spark):
    df = spark.createDataFrame([("landing/bad.xlsx", bytearray(b"not a zip"))],
                               "path string, content binary")
    with pytest.raises(Exception, match="landing/bad.xlsx"):
        read_workbooks(df).collect()
    with pytest.raises(WorkbookError):
        decode_workbook("x.xlsx", b"nope")


def test_workbook_ingest_over_listing(spark, small_dir):
    rows = jobs.workbook_folder_ingest(
        spark.read.parquet(os.path.join(small_dir, "workbook_files.parquet")))
    assert rows.count() > 0
    assert rows.where(F.col("source_path").isNull()).count() == 0


def test_csv_round_trip_keeps_values(spark, odd_dir):
    lines = cleaned_lines(spark, odd_dir)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    back = jobs.cleaned_csv_roundtrip(spark, lines, path)
    assert back.schema == CLEAN_SCHEMA
    diff = lines.select(*CLEAN_SCHEMA.names).exceptAll(back)
    assert diff.count() == 0 and back.count() == lines.count()


def test_csv_files_stay_small(spark):
    rows = spark.range(0, 1000, 1, 1)
    path = write_csv(rows, tempfile.mkdtemp(prefix="csv-") + "/out", "gzip", file_rows=300)
    assert len(spark.read.format("binaryFile").load(path).where("path like '%.csv.gz'").collect()) == 4
    assert read_csv(spark, path, rows.schema).distinct().count() == 1000


def test_csv_header_must_match(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/bad"
    write_csv(spark.createDataFrame([(1, "a")], "x int, y string"), path)
    with pytest.raises(Exception):
        read_csv(spark, path, spark.createDataFrame([(1, "a")], "x int, z string").schema).collect()


def test_sales_table_upsert_is_idempotent(spark, small_dir):
    lines = cleaned_lines(spark, small_dir)
    loc = tempfile.mkdtemp(prefix="table-") + "/sales"
    first = upsert_sales_table(spark, lines, loc)
    rows1 = sorted(map(tuple, first.collect()), key=str)
    assert len(rows1) == lines.select("row_id").distinct().count()
    assert dict(first.dtypes)["sales"] == "decimal(10,2)"
    again = upsert_sales_table(spark, lines, loc)
    assert sorted(map(tuple, again.collect()), key=str) == rows1
    newer = lines.orderBy("row_id").limit(3).withColumn("sales", F.lit(1.005)).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))
    after = upsert_sales_table(spark, newer, loc)
    assert after.count() == len(rows1)
    ids = [r.row_id for r in newer.select("row_id").collect()]
    assert {float(r.sales) for r in after.where(F.col("row_id").isin(ids)).collect()} == {1.01}


def _split_files(spark, df, parts, order_col):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    ordered = df.withColumn("_b", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/p{b:03d}")
    return folder


def test_stream_dedup_and_monthly_over_batches(spark, odd_dir):
    raw = read_order_lines(spark, odd_dir)
    src = _split_files(spark, raw, 4, "ingested_at")
    base = tempfile.mkdtemp(prefix="stream-")
    got = streams.run_monthly_revenue(spark, src + "/*", base, max_files=1)
    distinct = streams.read_distinct_sink(spark, base + "/distinct_lines")
    assert distinct.exceptAll(drop_duplicate_rows(raw)).count() == 0
    assert distinct.count() == drop_duplicate_rows(raw).count()
    one = streams.monthly_delta(drop_duplicate_rows(raw))
    a = {r.order_yearmonth: (r.lines, round(r.sales, 4)) for r in got.collect()}
    b = {r.order_yearmonth: (r.lines, round(r.sales, 4)) for r in one.collect()}
    assert a == b
    # A second run finds nothing new and changes nothing.
    again = streams.run_monthly_revenue(spark, src + "/*", base, max_files=1)
    assert {r.order_yearmonth: (r.lines, round(r.sales, 4)) for r in again.collect()} == a


def test_stream_slice_kpis_answers_each_once(spark, small_dir):
    req = read_slice_requests(spark, small_dir)
    src = _split_files(spark, req, 3, "requested_at")
    base = tempfile.mkdtemp(prefix="stream-")
    cells = dashboard_cells(cleaned_lines(spark, small_dir))
    got = streams.run_slice_kpis(spark, src + "/*", cells, base, max_files=1)
    assert got.count() == req.count() == got.select("request_id").distinct().count()
    batch = slice_kpis_per_request(req, cells)
    assert got.select("request_id", "orders").exceptAll(batch.select("request_id", "orders")).count() == 0
