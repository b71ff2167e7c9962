"""The cleaned sales lines, kept current while order lines arrive.

After every batch the stored table equals a full cleaning of all lines
received so far. Only lines with missing values can change with later ones,
when a median or a most frequent value moves. So lines lie in two places:

* complete lines are cleaned once, in the batch that brings them, and stay;
* lines with gaps are filled anew after every batch, and leave out those that
  have become equal to another line.

What a batch costs beyond its own lines is the lines with gaps, the columns
that have gaps, which the fill values are taken from, and one hash per line, by
which copies are found.

Each batch publishes its files together with those of earlier complete lines
as the next release, so readers see it whole or not at all. A batch that is
repeated after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.operators.cleaning import fill_lines, fill_values, has_missing, parse_lines, split_by_repeats
from saleslens.operators.features import add_features
from saleslens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from saleslens.sources.releases import current_release, new_folder, publish_release
from saleslens.streaming import jobs
from saleslens.workspace import path_exists

_COMPLETE, _FILLED = "complete", "filled"


def read_clean_sales(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned lines after the latest batch."""
    folders = sorted(current_release(spark, base).values())
    if not folders:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return spark.read.schema(CLEAN_SCHEMA).parquet(*[f"{base}/{folder}" for folder in folders])


def _add_batch(batch: DataFrame, batch_id: int, base: str, reading: str) -> None:
    """``reading`` names the folder of everything received since the input was
    last read from its start."""
    spark = batch.sparkSession
    received = f"{base}/{reading}/received"
    lines = batch.select(*RAW_COLUMNS)
    (lines.withColumn("gaps", has_missing(lines)).write.mode("overwrite").option("compression", "zstd")
     .partitionBy("gaps").parquet(f"{received}/batch_id={batch_id}"))
    everything = (spark.read.schema(f"{_ddl()}, gaps boolean, batch_id bigint").parquet(received)
                  .where(F.col("batch_id") <= batch_id).withColumn("own", F.col("batch_id") == batch_id).drop("batch_id"))
    raw = everything.select(*RAW_COLUMNS)
    filled = fill_lines(everything, *fill_values(raw, everything.where("gaps").select(*RAW_COLUMNS)))
    # Whole lines are compared only where hashes say that there may be copies.
    single, others = split_by_repeats(filled, *RAW_COLUMNS)

    def one_each(wanted: str, known: str) -> DataFrame:
        """The wanted lines, one of each, without those equal to a known one."""
        pick = lambda rows, which: rows.where(which).select(*RAW_COLUMNS)
        return pick(single, wanted).unionByName(pick(others, wanted).subtract(pick(others, known)))

    release = {name: folder for name, folder in current_release(spark, base).items()
               if name.startswith(f"{reading}/{_COMPLETE}/")}
    for name, rows in ((f"{reading}/{_COMPLETE}/{batch_id}", one_each("own AND NOT gaps", "NOT own AND NOT gaps")),
                       (f"{reading}/{_FILLED}", one_each("gaps", "NOT gaps"))):
        release[name] = new_folder()
        (add_features(parse_lines(rows)).select(*CLEAN_COLUMNS)
         .write.option("compression", "zstd").parquet(f"{base}/{release[name]}"))
    publish_release(spark, base, release)


def _ddl() -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in RAW_SCHEMA.fields)


def keep_sales_clean(spark: SparkSession, source: str, base: str, max_files: int | None = None) -> DataFrame:
    """Take in what has arrived at ``source`` since the last run and return the
    stored table.

    Fill values count copies of lines, so no line may be taken in twice: when a
    file has been rewritten, everything is read afresh. Readers keep the table
    as it was until the first batch of that reading is done.
    """
    number = 0
    while path_exists(spark, f"{base}/reading_{number + 1}"):
        number += 1
    if jobs.rewritten(spark, source, f"{base}/reading_{number}/_checkpoint"):
        number += 1
    reading = f"reading_{number}"
    jobs.run_stream(jobs.line_stream(spark, source, max_files), lambda batch, batch_id: _add_batch(batch, batch_id, base, reading),
              source, f"{base}/{reading}")
    return read_clean_sales(spark, base)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    source, base = jobs.stream_base(spark, data_dir, "order_lines", "clean_sales")
    return keep_sales_clean(spark, source, base)
