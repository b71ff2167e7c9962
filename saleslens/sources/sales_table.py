"""The declared 33-column sales table: created if absent, upserted by row key,
and known to SQL by a name.

Each order year lies in Parquet folders of its own: one with the rows of the
load that last touched it and, if that load left others in place, one with those.
A load writes new folders for the years that it touches (an incoming row's year
and, if the key moved, its old one) and publishes them together with the
untouched ones as the next release. The table's name stands for the folders of one release: a query sees
a load whole or not at all, and a result taken before a load stays readable.
Loading the same lines again leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslens.functions.expressions import utc_date
from saleslens.operators.cleaning import split_by_repeats
from saleslens.schema import SALES_TABLE_COLUMNS, SALES_TABLE_SCHEMA
from saleslens.sources.releases import current_release, new_folder, publish_release
from saleslens.workspace import stored

_MONEY = ("sales", "profit", "revenue", "cost", "discount", "profit_margin")
#: Release entries of the table: this, the order year and which of its rows.
_YEAR = "sales_table/"


def latest_per_row_id(lines: DataFrame) -> DataFrame:
    """One line per row_id: the latest ingested_at wins (ties: any one). Only
    lines that may share their row_id are shuffled."""
    single, others = split_by_repeats(lines, "row_id")
    if "ingested_at" not in lines.columns:
        return single.unionByName(others.dropDuplicates(["row_id"]))
    w = Window.partitionBy("row_id").orderBy(F.col("ingested_at").desc_nulls_last())
    return single.unionByName(others.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n"))


def to_table_rows(lines: DataFrame) -> DataFrame:
    """Cleaned lines in the declared column types: money and rates rounded to
    2 places (halves away from zero, from the shortest decimal text of the
    double), quantity to a whole number, ship date as its UTC date. A value
    too wide for its declared decimal becomes null (the constraint audit
    reports it). Lines without a row key have no place in the table."""
    exprs = []
    for f in SALES_TABLE_SCHEMA.fields:
        c = F.col(f.name)
        if f.name in _MONEY:
            c = F.round(c, 2).try_cast(f.dataType)
        elif f.name == "quantity":
            c = F.round(c, 0).try_cast("int")
        elif f.name == "ship_date":
            c = utc_date(c)
        else:
            c = c.try_cast(f.dataType)
        exprs.append(c.alias(f.name))
    return latest_per_row_id(lines.where("row_id is not null")).select(*exprs)


def _select_table(root: str, release: dict[str, str]) -> str:
    """SQL text that reads the table as it is in a release: one scan over the
    folders of all years, which skips files of other years than asked for."""
    folders = sorted(folder for name, folder in release.items() if name.startswith(_YEAR))
    if not folders:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SALES_TABLE_SCHEMA.fields)
        return f"SELECT {nothing} WHERE false"
    return f"SELECT {', '.join(SALES_TABLE_COLUMNS)} FROM parquet.`{root}/{{{','.join(folders)}}}`"


def read_sales_table(spark: SparkSession, root: str, release: dict[str, str] | None = None) -> DataFrame:
    """The table of the latest release (or the given one); empty before the first."""
    return spark.sql(_select_table(root, current_release(spark, root) if release is None else release))


def name_sales_table(spark: SparkSession, root: str, table_name: str = "sales") -> None:
    """Let SQL use the latest release of the table by name, in this and, where
    the session's catalog lasts, in all later sessions."""
    spark.sql(f"CREATE OR REPLACE VIEW {table_name} AS {_select_table(root, current_release(spark, root))}")


def _write_by_year(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write table rows with a folder per order year and return a scan of them."""
    (rows.withColumn("year", F.coalesce(F.col("order_year").cast("string"), F.lit("none")))
     .write.partitionBy("year").option("compression", "zstd").parquet(path))
    return spark.read.schema(SALES_TABLE_SCHEMA).parquet(path).select(*SALES_TABLE_COLUMNS)


def _year_names(rows: DataFrame) -> set[str]:
    """Order years have at most four digits, so these are few."""
    return {str(r[0]) if r[0] is not None else "none" for r in rows.select("order_year").distinct().collect()}


def write_years(spark: SparkSession, lines: DataFrame, root: str, release: dict[str, str]) -> dict[str, str]:
    """Write the years that ``lines`` touch, with the rows that they replace or
    add, to new folders. Returns the table's entries for the next release."""
    new = new_folder()
    incoming = _write_by_year(spark, to_table_rows(lines), f"{root}/{new}/loaded")
    existing = read_sales_table(spark, root, release)
    keys = incoming.select("row_id")
    years = stored(incoming.select("order_year")
                   .union(existing.join(keys, "row_id", "left_semi").select("order_year")).distinct(), "sales_upsert")
    kept = _write_by_year(
        spark, existing.join(F.broadcast(years), existing["order_year"].eqNullSafe(years["order_year"]), "left_semi")
        .join(keys, "row_id", "left_anti"), f"{root}/{new}/kept")
    touched = _year_names(years)
    entries = {name: folder for name, folder in release.items()
               if name.startswith(_YEAR) and name.removeprefix(_YEAR).split("/")[0] not in touched}
    for part, rows in (("loaded", incoming), ("kept", kept)):
        entries |= {f"{_YEAR}{year}/{part}": f"{new}/{part}/year={year}" for year in _year_names(rows)}
    return entries


def upsert_sales_table(spark: SparkSession, lines: DataFrame, root: str, table_name: str | None = None) -> DataFrame:
    """Create the table if absent, then replace rows by row_id with the given
    cleaned lines and add new ones. Returns the table, under ``table_name`` too
    if given."""
    release = current_release(spark, root)
    publish_release(spark, root, write_years(spark, lines, root, release))
    if table_name:
        name_sales_table(spark, root, table_name)
    return read_sales_table(spark, root)


def query_sales_table(spark: SparkSession, root: str, statement: str, table_name: str = "sales") -> DataFrame:
    """Run one SQL query over the sales table, which it calls ``table_name``."""
    name_sales_table(spark, root, table_name)
    return spark.sql(statement)
