"""The cleaned table after every batch against a full cleaning of the lines
received so far. The added lines are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saleslens.plans.staging import clean_sales
from saleslens.schema import RAW_COLUMNS
from saleslens.sources.tables import read_order_lines
from saleslens.streaming.clean_lines import keep_sales_clean


def _same(found, expected):
    expected = expected.select(*found.columns)
    return found.count() == expected.count() and found.exceptAll(expected).isEmpty()


@pytest.fixture
def parts(spark, odd_dir):
    """Three parts of the lines. The second brings copies of lines of the first
    and much higher sales, so medians move; the last only repeats."""
    raw = read_order_lines(spark, odd_dir).select(*RAW_COLUMNS)
    early = F.pmod(F.xxhash64("row_id"), F.lit(2)) == 0
    first = raw.where(early)
    return [first, raw.where(~early).withColumn("sales", F.col("sales") + 1000).union(first.limit(30)), first.limit(5)]


def test_equals_full_cleaning_after_every_batch(spark, parts, tmp_path):
    source, base = f"{tmp_path}/in", f"{tmp_path}/out"
    before = None
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        found = keep_sales_clean(spark, source, base)
        assert _same(found, clean_sales(spark.read.parquet(source)))
        if before is not None:
            assert before[0].count() == before[1]  # what was read earlier can still be read
        before = found, found.count()
    assert _same(keep_sales_clean(spark, source, base), found)  # nothing new
    assert _same(keep_sales_clean(spark, source, f"{tmp_path}/at_once"), found)


def test_line_that_becomes_equal_to_another_counts_once(spark, odd_dir, tmp_path):
    source = f"{tmp_path}/in"
    line = read_order_lines(spark, odd_dir).select(*RAW_COLUMNS).dropna().limit(1).withColumn("sales", F.lit(5.0))
    line.withColumn("sales", F.lit(None).cast("double")).union(line.withColumn("sales", F.lit(7.0))).coalesce(1).write.parquet(source)
    assert keep_sales_clean(spark, source, f"{tmp_path}/out").count() == 1
    for _ in range(2):  # the median falls to 5, where another line is
        line.coalesce(1).write.mode("append").parquet(source)
    found = keep_sales_clean(spark, source, f"{tmp_path}/out", max_files=1)
    assert sorted(r.sales for r in found.collect()) == [5.0, 7.0]


def test_rewritten_input_is_read_afresh(spark, parts, tmp_path):
    source, base = f"{tmp_path}/lines.parquet", f"{tmp_path}/out"
    import pyarrow.parquet as pq

    for part in parts[:2]:
        pq.write_table(part.toArrow(), source)
        assert _same(keep_sales_clean(spark, source, base), clean_sales(spark.read.parquet(source)))


def test_complete_lines_are_stored_as_received_and_cleaned_only(spark, odd_dir, tmp_path):
    import pyarrow.parquet as pq

    source, base = f"{tmp_path}/in", f"{tmp_path}/out"
    lines = read_order_lines(spark, odd_dir).select(*RAW_COLUMNS).dropna().dropDuplicates().limit(50)
    lines.coalesce(1).write.parquet(source)
    assert keep_sales_clean(spark, source, base).count() == 50
    assert sum(pq.ParquetFile(file).metadata.num_rows for file in (tmp_path / "out").rglob("*.parquet")) == 100
