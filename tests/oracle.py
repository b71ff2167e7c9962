"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("order_lines", "workbook_files", "slice_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def _close(a, b, rel, abs_tol=0.0):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        a, b = float(a), float(b)
        return abs(a - b) <= max(rel * max(1.0, abs(a), abs(b)), abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-6, ordered=False,
                     abs_tol: float = 0.0):
    names, drows = duck_rows(data_dir, sql)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(srows) == len(drows), (len(srows), len(drows))
    if not ordered:
        srows.sort(key=_key)
        drows.sort(key=_key)
    bad = [(s, d) for s, d in zip(srows, drows)
           if not all(_close(a, b, rel, abs_tol) for a, b in zip(s, d))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
