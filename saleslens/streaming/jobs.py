"""Structured Streaming jobs over arriving order lines and dashboard requests.

Each job reads its table as a file stream (batches of any size, bounded by
``max_files_per_trigger``), keeps its progress in a streaming checkpoint and
writes through ``foreachBatch`` sinks that are idempotent per batch id, so a
restart that replays the last batch neither loses nor repeats rows:

* the distinct-lines sink stores each batch's new rows under its own
  ``batch_id=N`` folder (rewritten on replay); a row is new when no earlier
  batch holds an equal row. Exact copies share their arrival time, so a batch
  is only compared with earlier rows that arrived in its own time span;
* aggregate sinks hold one small table of totals per batch: those after the
  batch before, with the batch's own figures added. A batch costs the same
  however many came before it, readers see the totals of the last whole batch,
  and a replay writes the same ones again. Late lines simply add to their (old)
  month.

A file stream takes each path once. When a file that was read has been
rewritten, all files are read again as further batches under a progress of
their own; what earlier batches held is known and left out.

No watermark drops late lines: the state that grows with the data lives in
the sinks' Parquet files, not in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.functions.expressions import nan_to_null, parse_order_date
from saleslens.operators.cleaning import drop_duplicate_rows
from saleslens.operators.pages import DashboardCells, slice_kpis_per_request
from saleslens.plans.staging import dashboard_cells
from saleslens.schema import RAW_COLUMNS, RAW_SCHEMA
from saleslens.sources.tables import table_path
from saleslens.workspace import lasting_path, path_exists

BATCH_ROWS_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields) + [T.StructField("ingest_month", T.StringType())]
)

REQUEST_SCHEMA = (
    "request_id bigint, session_id string, requested_at timestamp, "
    "regions array<string>, categories array<string>"
)


def _names(spark: SparkSession, folder: str) -> list[str]:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(target)] if fs.exists(target) else []


def rewritten(spark: SparkSession, source: str, checkpoint: str) -> bool:
    """Whether a file has another time now than when the stream took it."""
    log = f"{checkpoint}/sources/0"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    if not found or not path_exists(spark, log):
        return False
    # The log has encoded paths, and the two differ in the slashes after the scheme.
    plain = lambda path: F.regexp_replace(path, "^([^:/]+):/+", "$1:/")
    taken = (
        spark.read.text(log).where(F.col("value").startswith("{"))
        .select(F.from_json("value", "path string, timestamp bigint").alias("file"))
        .groupBy(plain(F.url_decode(F.regexp_replace("file.path", r"\+", "%2B"))).alias("path"))
        .agg(F.max("file.timestamp").alias("taken"))
    )
    files = spark.read.format("binaryFile").load(source).select(
        plain("path").alias("path"), F.unix_millis("modificationTime").alias("time"))
    return not files.join(taken, "path").where("time <> taken").isEmpty()


def run_stream(stream: DataFrame, handler, source: str, base: str) -> None:
    """Hand all new input to ``handler`` with batch ids that go on rising. The
    progress lies in ``base``, in a folder named after its first batch id."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A stream's own session plans without looking at sizes. Batches are
        # ordinary queries, so their large months are split as elsewhere.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        handler(batch, batch_id)

    def run(first: int) -> str:
        checkpoint = f"{base}/_checkpoint_{first}" if first else f"{base}/_checkpoint"
        q = (
            stream.writeStream.foreachBatch(lambda batch, batch_id: handle(batch, first + batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return checkpoint

    first = max([0, *(int(n.rsplit("_", 1)[1]) for n in _names(spark, base) if n.startswith("_checkpoint_"))])
    # A batch that was stopped is finished before files are read again.
    checkpoint = run(first)
    if rewritten(spark, source, checkpoint):
        run(first + 1 + max(int(n) for n in _names(spark, f"{checkpoint}/offsets") if n.isdigit()))


def file_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file (its folder is
    then the base path)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    source = source.rstrip("/")
    if source.endswith(".parquet"):
        # A single file: watch it through a glob that matches only it, so the
        # source's base path is its folder.
        reader = reader.option("basePath", source.rsplit("/", 1)[0])
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def line_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    return file_stream(spark, source, RAW_SCHEMA, max_files)


# --- distinct lines --------------------------------------------------------------


def _ingest_month():
    """Arrival month (UTC) as yyyy-MM; exact copies share it."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def new_distinct_rows(spark: SparkSession, batch: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """Rows of the batch not equal (in every column) to a row of an earlier
    batch in the sink, one copy each."""
    rows = drop_duplicate_rows(batch.select(*RAW_COLUMNS), near="ingested_at").withColumn("ingest_month", _ingest_month())
    if not path_exists(spark, sink):
        return rows
    span = rows.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"),
                    F.min("ingest_month").alias("first_month"), F.max("ingest_month").alias("last_month")).first()
    prior = read_sink_rows(spark, sink).where(
        (F.col("batch_id") < batch_id)
        & (F.col("ingest_month").between(span["first_month"], span["last_month"]) | F.col("ingest_month").isNull())
        & (F.col("ingested_at").between(span["first"], span["last"]) | F.col("ingested_at").isNull()))
    cols = RAW_COLUMNS + ["ingest_month"]
    # Few files a month, large months in several.
    return rows.select(*cols).subtract(prior.select(*cols)).hint("rebalance", "ingest_month")


def write_batch_rows(rows: DataFrame, sink: str, batch_id: int) -> str:
    path = f"{sink}/batch_id={batch_id}"
    # Sorted by arrival, so that a later batch skips what is outside its span.
    (rows.sortWithinPartitions("ingest_month", "ingested_at")
     .write.mode("overwrite").partitionBy("ingest_month").parquet(path))
    return path


def read_sink_rows(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType(list(BATCH_ROWS_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(sink)


def read_distinct_sink(spark: SparkSession, sink: str) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], RAW_SCHEMA)
    return read_sink_rows(spark, sink).select(*RAW_COLUMNS)


def dedup_lines(
    spark: SparkSession, source: str, base: str, max_files: int | None = None, after=None
) -> DataFrame:
    """Run the distinct-lines stream from ``source`` into ``base``; ``after``
    (if given) receives each batch's new rows and batch id."""
    sink = f"{base}/distinct_lines"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_distinct_rows(spark, batch, sink, batch_id)
        path = write_batch_rows(fresh, sink, batch_id)
        if after is not None:
            after(spark.read.schema(BATCH_ROWS_SCHEMA).parquet(path), batch_id)

    run_stream(line_stream(spark, source, max_files), handle, source, base)
    return read_distinct_sink(spark, sink)


# --- aggregate sinks ---------------------------------------------------------------


def read_totals(spark: SparkSession, sink: str, schema, before: int | None = None) -> DataFrame:
    """The totals after the last whole batch (before batch ``before``)."""
    done = [int(name) for name in _names(spark, sink)
            if (before is None or int(name) < before) and path_exists(spark, f"{sink}/{name}/_SUCCESS")]
    return spark.read.schema(schema).parquet(f"{sink}/{max(done)}") if done else spark.createDataFrame([], schema)


def add_to_totals(figures: DataFrame, keys: list[str], sink: str, batch_id: int) -> None:
    """Store the totals after a batch from its own figures and those before.
    They have one row per key, a part of the calendar, so they stay small."""
    before = read_totals(figures.sparkSession, sink, figures.schema, batch_id)
    measures = [c for c in figures.columns if c not in keys]
    (before.unionByName(figures).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
     .write.mode("overwrite").parquet(f"{sink}/{batch_id}"))


def monthly_delta(rows: DataFrame) -> DataFrame:
    """Lines, sales and profit per order month of new distinct rows."""
    d = parse_order_date("order_date")
    return (
        rows.withColumn("_d", d)
        .where(F.col("_d").isNotNull())
        .groupBy(F.date_format("_d", "yyyy-MM").alias("order_yearmonth"))
        .agg(
            F.count("*").cast("long").alias("lines"),
            F.coalesce(F.sum(nan_to_null("sales")), F.lit(0.0)).alias("sales"),
            F.coalesce(F.sum(nan_to_null("profit")), F.lit(0.0)).alias("profit"),
        )
    )


def daily_region_delta(rows: DataFrame, lateness_days: int = 7) -> DataFrame:
    """On-time lines and sales and late lines per (order day, region)."""
    d = parse_order_date("order_date")
    deadline = F.timestamp_seconds(
        (F.unix_date(F.date_add(F.col("_d"), lateness_days + 1)).cast("long") * 86400)
    )
    on_time = F.col("ingested_at") < deadline
    return (
        rows.withColumn("_d", d)
        .where(F.col("_d").isNotNull())
        .groupBy(F.col("_d").alias("order_day"), "region")
        .agg(
            F.count_if(on_time).cast("long").alias("on_time_lines"),
            F.coalesce(F.sum(F.when(on_time, nan_to_null("sales"))), F.lit(0.0)).alias("on_time_sales"),
            F.count_if(~on_time).cast("long").alias("late_lines"),
        )
    )


def stream_base(spark: SparkSession, data_dir: str, table: str, job: str) -> tuple[str, str]:
    source = table_path(data_dir, table)
    return source, lasting_path(spark, "stream_jobs", job, source)


def run_monthly_revenue(spark: SparkSession, source: str, base: str,
                        max_files: int | None = None) -> DataFrame:
    sink = f"{base}/monthly_revenue"
    dedup_lines(spark, source, base, max_files,
                lambda rows, batch_id: add_to_totals(monthly_delta(rows), ["order_yearmonth"], sink, batch_id))
    return read_totals(spark, sink, "order_yearmonth string, lines bigint, sales double, profit double")


def run_daily_region_sales(spark: SparkSession, source: str, base: str,
                           max_files: int | None = None) -> DataFrame:
    sink = f"{base}/daily_region_sales"
    dedup_lines(spark, source, base, max_files,
                lambda rows, batch_id: add_to_totals(daily_region_delta(rows), ["order_day", "region"], sink, batch_id))
    return read_totals(
        spark, sink, "order_day date, region string, on_time_lines bigint, on_time_sales double, late_lines bigint")


def run_slice_kpis(spark: SparkSession, source: str, cells: DashboardCells, base: str,
                   max_files: int | None = None) -> DataFrame:
    """Answer each arriving request once from the (unchanging) dashboard cells,
    so a batch costs no pass over the lines."""
    sink, asked = f"{base}/answers", f"{base}/requests"
    stream = file_stream(spark, source, REQUEST_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, asked):
            prior = spark.read.schema(f"{REQUEST_SCHEMA}, batch_id bigint").parquet(asked).where(F.col("batch_id") < batch_id)
            same = [batch[c].eqNullSafe(prior[c]) for c in batch.columns]
            batch = batch.join(prior, same, "left_anti")
        own = f"{asked}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(own)
        answers = slice_kpis_per_request(spark.read.schema(REQUEST_SCHEMA).parquet(own), cells)
        answers.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    run_stream(stream, handle, source, base)
    if not path_exists(spark, sink):
        return spark.createDataFrame(
            [], "request_id bigint, total_sales double, total_profit double, "
                "profit_margin_pct double, orders bigint, avg_discount_pct double")
    return spark.read.parquet(sink).drop("batch_id")


# --- ready-to-run queries over a data folder ------------------------------------------


def stream_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    source, base = stream_base(spark, data_dir, "order_lines", "dedup_lines")
    return dedup_lines(spark, source, base)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    source, base = stream_base(spark, data_dir, "order_lines", "monthly_revenue")
    return run_monthly_revenue(spark, source, base)


def stream_daily_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    source, base = stream_base(spark, data_dir, "order_lines", "daily_region_sales")
    return run_daily_region_sales(spark, source, base)


def stream_slice_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    source, base = stream_base(spark, data_dir, "slice_requests", "slice_kpis")
    return run_slice_kpis(spark, source, dashboard_cells(spark, data_dir), base)
