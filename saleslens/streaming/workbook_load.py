"""Append new workbooks to the raw sales table, each file exactly once.

A run takes the listed files that no finished run has loaded. It first notes
their paths, then writes their rows into a folder of its own; Spark's success
marker in that folder makes both count at once. What a stopped run left behind
has no marker, so readers skip it and the next run loads those files again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.sources.tables import read_workbook_files, table_path
from saleslens.sources.workbooks import INGEST_SCHEMA, read_workbooks
from saleslens.workspace import lasting_path


def finished_loads(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the runs that wrote all their rows."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/*/rows/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getParent().getParent().toString() for s in fs.globStatus(marker) or [])


def read_raw_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of all files loaded so far, with ``loaded_at``."""
    schema = T.StructType([*INGEST_SCHEMA.fields, T.StructField("loaded_at", T.TimestampType())])
    loads = finished_loads(spark, table_dir)
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{load}/rows" for load in loads])


def load_new_workbooks(listing: DataFrame, table_dir: str) -> DataFrame:
    """Append the rows of every listed workbook (``path``, ``content``) whose
    path was not loaded before, then return the whole table. ``loaded_at`` is
    the start time of the run that loaded the file."""
    spark = listing.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    paths = listing.select("path").distinct()
    loads = finished_loads(spark, table_dir)
    if loads:
        known = spark.read.schema("path string").parquet(*[f"{load}/paths" for load in loads])
        paths = paths.join(known, "path", "left_anti")
    own = f"{table_dir}/{uuid.uuid4().hex}"
    paths.write.parquet(f"{own}/paths")
    paths = spark.read.schema("path string").parquet(f"{own}/paths")
    if not paths.isEmpty():
        rows = read_workbooks(listing.join(paths, "path", "left_semi"))
        rows.withColumn("loaded_at", F.lit(started).cast("timestamp")).write.parquet(f"{own}/rows")
    return read_raw_sales(spark, table_dir)


def incremental_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the raw sales table up to date with the workbook listing."""
    table_dir = lasting_path(spark, "tables", "raw_sales", table_path(data_dir, "workbook_files"))
    return load_new_workbooks(read_workbook_files(spark, data_dir), table_dir)
