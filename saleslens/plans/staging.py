"""The cleaned lines of a data folder, computed once and reused.

Cleaning needs a few statistics passes and one deduplication shuffle. Every
report, statistic and slice of a folder reads the same cleaned lines, so the
first request writes them as Parquet in the session's checkpoint folder and
later requests scan that copy (with column pruning and filter pushdown).
The copy is keyed by the listing of the input files, so changed input is
cleaned again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saleslens.operators.cleaning import clean_lines
from saleslens.operators.features import add_features
from saleslens.operators.pages import DashboardCells
from saleslens.operators.pages import dashboard_cells as cells_of
from saleslens.schema import RAW_COLUMNS
from saleslens.sources.tables import read_order_lines, table_path
from saleslens.workspace import input_fingerprint, stage


def clean_sales(raw: DataFrame) -> DataFrame:
    """Raw lines to cleaned lines: fill, deduplicate, parse, derive features."""
    return add_features(clean_lines(raw))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines (34 columns) of the order lines in ``data_dir``."""
    path = table_path(data_dir, "order_lines")
    key = ("cleaned_lines", path, input_fingerprint(spark, path))
    return stage(spark, key, lambda: clean_sales(read_order_lines(spark, data_dir)))


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled, deduplicated and parsed lines of a folder, before features
    (the raw columns of the staged cleaned lines)."""
    return cleaned_lines(spark, data_dir).select(*RAW_COLUMNS)


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored customer table (RFM metrics, scores, segment) of a folder,
    staged like the cleaned lines."""
    from saleslens.operators.rfm import rfm_segments

    path = table_path(data_dir, "order_lines")
    key = ("customer_table", path, input_fingerprint(spark, path))
    return stage(spark, key, lambda: rfm_segments(cleaned_lines(spark, data_dir)))


def dashboard_cells(spark: SparkSession, data_dir: str) -> DashboardCells:
    """The figures behind all dashboard pages of a folder, staged like the
    cleaned lines, so that further requests don't read the lines again."""
    path = table_path(data_dir, "order_lines")
    content = input_fingerprint(spark, path)
    cells = cells_of(cleaned_lines(spark, data_dir))
    return DashboardCells(*(stage(spark, (f"dashboard_{name}", path, content), lambda table=table: table)
                            for name, table in cells._asdict().items()))
