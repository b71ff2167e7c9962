"""End-to-end jobs: cleaning and export, segmentation, exploratory
statistics, the report refresh and the sales table load.

Each job takes its input DataFrame or folder and explicit output locations,
runs its Spark steps and returns a ``JobResult`` with the main DataFrame and
the side reports it produced. Outputs are written with Spark writers, so
nothing larger than a one-line summary passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.operators import cleaning, profiling, reports, rfm, stats
from saleslens.operators.features import add_features
from saleslens.plans.staging import clean_sales
from saleslens.schema import CLEAN_SCHEMA, RAW_COLUMNS, RFM_SCHEMA
from saleslens.sources.csv_files import read_csv, write_csv, write_text_summary
from saleslens.sources.releases import current_release, new_folder, publish_release
from saleslens.sources.sales_table import name_sales_table, upsert_sales_table, write_years
from saleslens.sources.workbooks import read_workbooks
from saleslens.workspace import stored


@dataclass
class JobResult:
    """The job's main output and its named side outputs."""

    output: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def _summary_lines(summary_row) -> list[str]:
    return [
        f"records: {summary_row['total_rows']}",
        f"total revenue: {summary_row['total_revenue']:.2f}",
        f"total profit: {summary_row['total_profit']:.2f}",
    ]


def _export_cleaned(spark: SparkSession, cleaned: DataFrame, export_dir: str) -> JobResult:
    csv_path = write_csv(cleaned, f"{export_dir}/cleaned_lines", "gzip")
    summary = profiling.validation_summary(cleaned)
    row = summary.collect()[0]
    text_path = write_text_summary(spark, _summary_lines(row), f"{export_dir}/summary")
    return JobResult(
        output=cleaned,
        reports={"validation_summary": summary},
        paths={"cleaned_csv": csv_path, "summary": text_path},
    )


def clean_sales_export(
    spark: SparkSession, raw: DataFrame, export_dir: str, cleaned: DataFrame | None = None
) -> JobResult:
    """Profile raw lines, count exact copies, clean, derive features, validate
    and export the cleaned lines as CSV plus a text summary. ``cleaned`` may
    pass lines already cleaned from ``raw`` (a staged copy) to reuse them."""
    profile = profiling.profile_table(raw)
    missing = profiling.missing_value_report(raw)
    copies = cleaning.count_duplicates(raw)
    write_csv(profile, f"{export_dir}/profile")
    write_csv(missing, f"{export_dir}/missing_values")
    write_csv(copies, f"{export_dir}/duplicates")
    if cleaned is None:
        staged = f"{export_dir}/cleaned_parquet"
        clean_sales(raw).write.mode("overwrite").parquet(staged)
        cleaned = spark.read.parquet(staged)
    result = _export_cleaned(spark, cleaned, export_dir)
    result.reports.update({"profile": profile, "missing_values": missing, "duplicates": copies})
    return result


def workbook_folder_ingest(listing: DataFrame) -> DataFrame:
    """Order-line rows of every listed workbook (first sheet, header named)."""
    return read_workbooks(listing)


def clean_workbook_rows(rows: DataFrame) -> DataFrame:
    """Clean workbook rows as raw lines are cleaned. Copies are found over the
    workbook columns only (not the source path); the copy from the smallest
    source path is kept."""
    data_cols = [c for c in rows.columns if c != "source_path"]
    data = rows.select(*data_cols)
    medians, modes = cleaning.fill_values(data)
    numeric = [c for c in data_cols if c in ("row_id", "postal_code", "sales", "quantity", "profit")]
    filled = cleaning.impute_with_modes(cleaning.impute_with_medians(rows, medians, numeric), modes)
    deduped = filled.groupBy(*data_cols).agg(F.min("source_path").alias("source_path"))
    parsed = cleaning.postal_code_to_text(
        cleaning.coerce_numerics(cleaning.coerce_dates(deduped))
    )
    out = add_features(parsed)
    return out.select("source_path", *[c for c in out.columns if c != "source_path"])


def clean_workbooks_export(spark: SparkSession, listing: DataFrame, export_dir: str) -> JobResult:
    """Workbook files to cleaned CSV: ingest, clean, derive, validate, export."""
    rows = read_workbooks(listing)
    staged_rows = f"{export_dir}/workbook_rows"
    rows.write.mode("overwrite").parquet(staged_rows)
    cleaned = clean_workbook_rows(spark.read.parquet(staged_rows))
    staged = f"{export_dir}/cleaned_parquet"
    cleaned.write.mode("overwrite").parquet(staged)
    return _export_cleaned(spark, spark.read.parquet(staged), export_dir)


def customer_segmentation_job(
    spark: SparkSession, cleaned: DataFrame, export_dir: str
) -> JobResult:
    """Score every customer, assign segments, export the customer table as
    CSV and count customers per segment."""
    customers = rfm.rfm_segments(cleaned)
    csv_path = write_csv(customers, f"{export_dir}/customers")
    table = read_csv(spark, csv_path, RFM_SCHEMA)
    return JobResult(
        output=table,
        reports={"segment_counts": rfm.rfm_segment_counts(table)},
        paths={"customers_csv": csv_path},
    )


def exploratory_stats_job(cleaned: DataFrame) -> JobResult:
    """The data of the six exploratory charts in one run."""
    charts = {
        "monthly_totals": stats.monthly_totals(cleaned),
        "histogram": stats.histogram(cleaned),
        "density_curve": stats.density_curve(cleaned),
        "correlation_matrix": stats.correlation_matrix(cleaned),
        "category_totals": stats.category_totals(cleaned),
        "region_totals": stats.region_totals(cleaned),
        "sample_lines": stats.sample_lines(cleaned),
    }
    parts = []
    for name, df in charts.items():
        parts.append(
            df.select(F.lit(name).alias("chart"), F.to_json(F.struct(*df.columns)).alias("row"))
        )
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return JobResult(output=combined, reports=charts)


def sales_reports_refresh(table: DataFrame) -> JobResult:
    """The seventeen business reports over the loaded sales table, combined
    into one long result (report name, row as JSON)."""
    lines = table.select(
        *[F.col(c).cast("double").alias(c) if c in ("sales", "profit", "discount", "quantity",
                                                    "revenue", "cost", "profit_margin")
          else F.col(c) for c in table.columns]
    )
    if "ingested_at" not in lines.columns:
        lines = lines.withColumn("ingested_at", F.lit(None).cast("timestamp"))
    outputs = {name: fn(lines) for name, fn in reports.ALL_REPORTS.items()}
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in outputs.items()
    ]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return JobResult(output=combined, reports=outputs)


def sales_table_load(spark: SparkSession, cleaned: DataFrame, location: str, table_name: str = "sales") -> JobResult:
    """Create the sales table if absent, upsert the cleaned lines, and let SQL
    use it by name.
    The lines are audited as they come in, before a value too wide for its
    column can become null."""
    constraints = stored(profiling.check_constraints(cleaned), "constraints")
    table = upsert_sales_table(spark, cleaned, location, table_name)
    return JobResult(
        output=table,
        reports={"constraints": constraints},
        paths={"table": location},
    )


def landed_lines(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw order lines together with the rows of all listed workbooks, which
    arrived at their file's time. Workbooks are decoded once, and only their
    rows are stored for that."""
    times = listing.select(F.col("path").alias("source_path"), F.col("modification_time").alias("ingested_at"))
    rows = stored(read_workbooks(listing).join(times, "source_path").select(*RAW_COLUMNS), "workbook_rows")
    return raw.select(*RAW_COLUMNS).unionByName(rows)


def full_sales_refresh(spark: SparkSession, listing: DataFrame, raw: DataFrame, root: str,
                       table_name: str = "sales") -> JobResult:
    """Workbooks and raw order lines to cleaned lines, sales table and scored
    customers, which are published together.

    Below ``root`` the latest release names the exports (``cleaned_csv``,
    ``summary``, ``customers_csv``) and the folders of the sales table. A run
    that fails, for example at a file that can't be read, leaves the release
    before it in place.
    """
    release, new = current_release(spark, root), new_folder()
    cleaned = stored(clean_sales(landed_lines(listing, raw)), "cleaned_lines", "zstd")
    constraints = stored(profiling.check_constraints(cleaned), "constraints")
    export = _export_cleaned(spark, cleaned, f"{root}/{new}")
    customers = customer_segmentation_job(spark, cleaned, f"{root}/{new}")
    publish_release(spark, root, {
        "cleaned_csv": f"{new}/cleaned_lines", "summary": f"{new}/summary", "customers_csv": f"{new}/customers",
        **write_years(spark, cleaned, root, release)})
    name_sales_table(spark, root, table_name)
    return JobResult(
        output=customers.output,
        reports={**export.reports, **customers.reports, "constraints": constraints},
        paths={name: f"{root}/{folder}" for name, folder in current_release(spark, root).items()},
    )


def cleaned_csv_roundtrip(spark: SparkSession, cleaned: DataFrame, path: str) -> DataFrame:
    """Write cleaned lines as CSV and read them back with the fixed schema."""
    write_csv(cleaned.select(*CLEAN_SCHEMA.names), path, "gzip")
    return read_csv(spark, path, CLEAN_SCHEMA)
