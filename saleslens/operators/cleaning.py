"""Profiling-driven repair of raw order lines.

The cleaning order matters and is kept: fill numeric nulls with exact
medians, fill text nulls with modes (both computed over all raw rows, copies
included), drop exact copies, then parse dates and numbers (new nulls made by
parsing stay null) and turn the postal code into text.

Fill values are computed only for columns that actually hold nulls, each in
one distributed pass; the fill itself is a literal ``coalesce`` inside one
projection. Copies are looked for by hashes, so whole rows are shuffled only
where they may have copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslens.functions.expressions import (
    nan_to_null,
    number_to_text,
    parse_decimal_text,
    parse_order_date,
)
from saleslens.operators.ranking import exact_medians
from saleslens.workspace import stored

#: Up to so many repeated keys are sent to every task. More of them meet their
#: rows in a shuffle.
_MOST_SENT = 5_000_000


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _is_fractional(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def missing_flags(df: DataFrame, cols: list[str]) -> list:
    """One count_if per column; NaN counts as missing for floating columns."""
    out = []
    for c in cols:
        cond = F.col(c).isNull()
        if _is_fractional(df, c):
            cond = cond | F.isnan(c)
        out.append(F.count_if(cond).alias(c))
    return out


def columns_with_missing(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns among ``cols`` with at least one missing value (one pass)."""
    if not cols:
        return []
    row = df.agg(*missing_flags(df, cols)).collect()[0]
    return [c for c in cols if row[c]]


def median_fill_values(df: DataFrame, cols: list[str] | None = None) -> dict[str, float | None]:
    """Exact medians of the numeric columns that have missing values."""
    cols = _numeric_columns(df) if cols is None else cols
    need = columns_with_missing(df, cols)
    return exact_medians(df, need)


def impute_with_medians(
    df: DataFrame, medians: dict[str, float | None], cols: list[str] | None = None
) -> DataFrame:
    """Fill nulls (and NaN) with the given medians. Integer columns other than
    ``row_id`` are widened to double because a median can be fractional;
    ``row_id`` keeps its integer type."""
    cols = _numeric_columns(df) if cols is None else cols
    exprs = {}
    for c in cols:
        value = F.col(c)
        if _is_fractional(df, c):
            value = nan_to_null(c)
        elif c != "row_id":
            value = value.cast("double")
        fill = medians.get(c)
        if fill is not None:
            lit = F.lit(fill)
            if c == "row_id":
                lit = F.lit(int(fill)).cast(df.schema[c].dataType)
            value = F.coalesce(value, lit)
        exprs[c] = value
    return df.withColumns(exprs)


def impute_median(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fill missing values of every numeric column with its exact median."""
    return impute_with_medians(df, median_fill_values(df, cols), cols)


def mode_fill_values(df: DataFrame, cols: list[str] | None = None) -> dict[str, str | None]:
    """Most frequent non-null value of each text column that has nulls; the
    smallest value in code-point order wins a tie.

    The columns are unpivoted to (column, value) and counted with a grouped
    aggregation, so hot values are absorbed by partial aggregation and no
    single buffer holds a column's distinct values; only one winner per
    column reaches the driver.
    """
    cols = _text_columns(df) if cols is None else cols
    return _mode_values(df, columns_with_missing(df, cols))


def _mode_values(df: DataFrame, need: list[str]) -> dict[str, str | None]:
    if not need:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in need])
    counted = (
        df.select(F.explode(pairs).alias("kv"))
        .select("kv.name", "kv.value")
        .where(F.col("value").isNotNull())
        .groupBy("name", "value")
        .count()
    )
    best = counted.groupBy("name").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("b")
    ).collect()
    found = {r["name"]: r["b"]["value"] for r in best}
    return {c: found.get(c) for c in need}


def impute_with_modes(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    exprs = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in modes.items() if v is not None}
    return df.withColumns(exprs) if exprs else df


def impute_mode(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Fill missing values of every text column with its most frequent value."""
    return impute_with_modes(df, mode_fill_values(df, cols))


def split_by_repeats(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose values of ``keys`` no other row has, and all others.

    To tell them apart, a shuffle carries one hash per row instead of the row.
    Different values with one hash count as repeated, so who treats the others
    has to compare the values themselves. ``df`` is read several times.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    parts = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // 250_000)
    repeated = stored(hashed.select("_hash").repartition(parts, "_hash").groupBy("_hash").agg(F.count("*").alias("n"))
                      .where("n > 1").select("_hash"), "repeated_keys")
    if repeated.count() <= _MOST_SENT:
        repeated = F.broadcast(repeated)
    return tuple(hashed.join(repeated, "_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def drop_duplicate_rows(df: DataFrame, near: str | None = None, few: int = 2_000_000) -> DataFrame:
    """Keep one copy of each row equal in every column (nulls equal, NaN equal).

    Up to ``few`` rows are dealt once, by all columns, which also spreads a
    small file over all tasks. Of more rows, only those that may have copies are
    dealt; the rest stay where they are. The number of tasks follows the number
    of rows, so each task holds few. With ``near``, all rows are dealt, and those
    of similar values in that column end up together.
    """
    rows = df.count()
    if near is None and rows > few:
        single, others = split_by_repeats(df, *df.columns)
        return single.unionByName(drop_duplicate_rows(others, few=rows))
    parts = max(df.sparkSession.sparkContext.defaultParallelism, rows // 200_000)
    if near is None:
        return df.repartition(parts, *df.columns).dropDuplicates()
    # The hash lets rows with one and the same value lie in several tasks.
    return (df.withColumn("_key", F.xxhash64(*df.columns)).repartitionByRange(parts, near, "_key")
            .dropDuplicates().drop("_key"))


def row_keys(df: DataFrame) -> list[Column]:
    """Two columns that tell rows apart by 128 bits of hashes, so that a shuffle
    carries those instead of whole rows. Hashes pass over nulls; flags say where
    they are."""
    content = [*df.columns, *[F.isnull(c) for c in df.columns]]
    return [F.xxhash64(F.lit(seed), *content).alias(f"_key{seed}") for seed in (1, 2)]


def count_duplicates(df: DataFrame) -> DataFrame:
    """rows, distinct_rows and duplicate_rows (rows equal to an earlier one)."""
    grouped = df.groupBy(*row_keys(df)).agg(F.count("*").alias("_copies"))
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
        F.count("*").cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def coerce_dates(df: DataFrame, cols: tuple[str, ...] = ("order_date",)) -> DataFrame:
    """Parse date text (yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, M/d/yyyy) into dates;
    unreadable text becomes null. Columns already typed as dates or
    timestamps are kept."""
    exprs = {}
    for c in cols:
        if isinstance(df.schema[c].dataType, T.StringType):
            exprs[c] = parse_order_date(c)
    return df.withColumns(exprs) if exprs else df


def coerce_numerics(
    df: DataFrame, cols: tuple[str, ...] = ("sales", "quantity", "discount", "profit")
) -> DataFrame:
    """Measures as doubles: text must be a plain decimal number (sign and
    exponent allowed) or becomes null; NaN becomes null."""
    exprs = {}
    for c in cols:
        dt = df.schema[c].dataType
        if isinstance(dt, T.StringType):
            exprs[c] = parse_decimal_text(c)
        elif isinstance(dt, (T.DoubleType, T.FloatType)):
            exprs[c] = nan_to_null(c).cast("double")
        else:
            exprs[c] = F.col(c).cast("double")
    return df.withColumns(exprs)


def postal_code_to_text(df: DataFrame, col: str = "postal_code") -> DataFrame:
    """The postal code as text with no padding or fraction added; text input
    is kept. A missing column is tolerated."""
    if col not in df.columns:
        return df
    if isinstance(df.schema[col].dataType, T.StringType):
        return df
    return df.withColumn(col, number_to_text(col))


def fill_values(raw: DataFrame, gaps: DataFrame | None = None) -> tuple[dict, dict]:
    """Median and mode fill values of raw lines, from one null-count pass, one
    selection per numeric column with nulls and one grouped count of the text
    columns with nulls. ``gaps`` are the lines with missing values, where they
    lie apart; the others then need no null count."""
    numeric, text = _numeric_columns(raw), _text_columns(raw)
    missing = set(columns_with_missing(raw if gaps is None else gaps, numeric + text))
    medians = exact_medians(raw, [c for c in numeric if c in missing])
    modes = _mode_values(raw, [c for c in text if c in missing])
    return medians, modes


def has_missing(raw: DataFrame) -> Column:
    """Whether a raw line has a value to be filled."""
    flags = [F.isnull(nan_to_null(c)) if _is_fractional(raw, c) else F.isnull(c)
             for c in _numeric_columns(raw) + _text_columns(raw)]
    return reduce(Column.__or__, flags)


def fill_lines(raw: DataFrame, medians: dict, modes: dict) -> DataFrame:
    return impute_with_modes(impute_with_medians(raw, medians, _numeric_columns(raw)), modes)


def parse_lines(filled: DataFrame) -> DataFrame:
    return postal_code_to_text(coerce_numerics(coerce_dates(filled)))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Filled, deduplicated and parsed lines, before features are derived."""
    return parse_lines(drop_duplicate_rows(fill_lines(raw, *fill_values(raw))))


def _read_sql(name: str) -> str:
    from pathlib import Path

    return (Path(__file__).with_name(name)).read_text()


# DuckDB statement of the cleaned lines over a view named order_lines.
CLEANED_LINES_SQL = _read_sql("cleaned_lines.sql")


def over_cleaned_lines(sql: str) -> str:
    """Prefix a statement that reads ``cleaned_lines`` with its definition."""
    body = "\n".join(
        line for line in CLEANED_LINES_SQL.splitlines() if not line.startswith("--")
    )
    head = f"WITH cleaned_lines AS (\n{body}\n)"
    stripped = sql.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"{head},\n{stripped[4:]}"
    return f"{head}\n{stripped}"
