"""Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines as they reached the landing area."""
    return read_table(spark, data_dir, "order_lines")


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook listing (path, modification_time, length, content), the
    shape of ``spark.read.format("binaryFile")``."""
    return read_table(spark, data_dir, "workbook_files")


def read_slice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard filter requests."""
    return read_table(spark, data_dir, "slice_requests")
