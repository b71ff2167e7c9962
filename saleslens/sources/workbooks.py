"""Order-line workbooks (Office Open XML spreadsheets) as a Spark source.

Spark has no spreadsheet reader, so each file is decoded inside the task that
holds it: ``mapInPandas`` over a binary file listing (the shape of
``spark.read.format("binaryFile")``: path, modification_time, length,
content). Parallelism is one file per row, spread over the listing's
partitions; a file's rows never pass through the driver. The decoder uses
only the standard library (``zipfile`` and an incremental XML parser).

Only the first sheet counts. Its first row is the header; header names are
normalised (lower case, runs of other characters than letters and digits
become one underscore) and matched to the workbook columns. Numbers become
the column's type; a number in a date column is a day serial counted from
1899-12-30 (the fraction is the time of day).
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from saleslens.schema import WORKBOOK_COLUMNS, WORKBOOK_SCHEMA, normalise_header

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_EPOCH = dt.datetime(1899, 12, 30, tzinfo=dt.timezone.utc)
_CELL_REF = re.compile(r"([A-Z]+)(\d*)")

INGEST_SCHEMA = T.StructType(
    [T.StructField("source_path", T.StringType())] + list(WORKBOOK_SCHEMA.fields)
)


class WorkbookError(ValueError):
    """A file that cannot be read as a workbook."""


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Text of an element and of its rich text runs, without phonetic guides."""
    return "".join(t.text or "" for path in (f"{_NS}t", f"{_NS}r/{_NS}t") for t in elem.findall(path))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = next(wb.iter(f"{_NS}sheet"), None)
    if sheet is None:
        raise WorkbookError("workbook has no sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise WorkbookError("first sheet has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_NS}si")]


def iter_sheet_rows(content: bytes):
    """Rows of the first sheet as lists of raw cell values (str, float,
    bool or None), in sheet order; absent cells are None."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    with z.open(_first_sheet_path(z)) as fh:
        for _event, elem in ElementTree.iterparse(fh, events=("end",)):
            if elem.tag != f"{_NS}row":
                continue
            cells: dict[int, object] = {}
            for pos, c in enumerate(elem.iter(f"{_NS}c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{_NS}v")
                if kind == "inlineStr":
                    is_ = c.find(f"{_NS}is")
                    value = _text_of(is_) if is_ is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = strings[int(v.text)]
                elif kind in ("str", "e"):
                    value = v.text
                elif kind == "b":
                    value = v.text.strip() == "1"
                else:
                    value = float(v.text)
                cells[idx] = value
            elem.clear()
            width = (max(cells) + 1) if cells else 0
            yield [cells.get(i) for i in range(width)]


def _serial_to_timestamp(x: float) -> dt.datetime:
    micros = round(x * 86400 * 1_000_000)
    return _EPOCH + dt.timedelta(microseconds=micros)


def _shortest_decimal(x: float) -> str:
    """Shortest round-trip decimal text with at least one fractional digit."""
    import numpy as np

    return np.format_float_positional(x, unique=True, trim="0")


def _to_int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, float):
        return int(round(v))
    try:
        return int(str(v).strip())
    except ValueError:
        return None


def _to_float(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, float):
        return v
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def _to_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(v)
    return v


def _convert(name: str, v):
    if name in ("row_id", "postal_code", "quantity"):
        return _to_int(v)
    if name in ("sales", "profit"):
        return _to_float(v)
    if name == "order_date":
        if isinstance(v, float):
            return _serial_to_timestamp(v).date().isoformat()
        return _to_text(v)
    if name == "ship_date":
        if isinstance(v, float):
            return _serial_to_timestamp(v)
        if isinstance(v, str):
            try:
                return dt.datetime.fromisoformat(v).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                return None
        return None
    if name == "discount":
        if isinstance(v, float):
            return _shortest_decimal(v)
        return _to_text(v)
    return _to_text(v)


def decode_workbook(path: str, content: bytes) -> list[dict]:
    """All data rows of a workbook's first sheet as dicts keyed by column."""
    try:
        rows = iter_sheet_rows(content)
        header = next(rows, None)
        if header is None:
            return []
        names = [normalise_header(str(h)) if h is not None else None for h in header]
        positions = {n: i for i, n in enumerate(names) if n in WORKBOOK_COLUMNS}
        out = []
        for raw in rows:
            rec = {"source_path": path}
            for col in WORKBOOK_COLUMNS:
                i = positions.get(col)
                v = raw[i] if i is not None and i < len(raw) else None
                rec[col] = _convert(col, v)
            out.append(rec)
        return out
    except WorkbookError as e:
        raise WorkbookError(f"cannot read workbook {path}: {e}") from e
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError, IndexError) as e:
        raise WorkbookError(f"cannot read workbook {path}: {type(e).__name__}: {e}") from e


def _decode_batches(batches):
    import pandas as pd

    cols = ["source_path"] + WORKBOOK_COLUMNS
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            records = decode_workbook(path, bytes(content) if content is not None else b"")
            out = pd.DataFrame.from_records(list(records), columns=cols)
            for c in ("row_id", "postal_code", "quantity"):
                out[c] = out[c].astype("Int64")
            for c in ("sales", "profit"):
                out[c] = out[c].astype("float64")
            out["ship_date"] = pd.to_datetime(out["ship_date"], utc=True)
            yield out


def read_workbooks(listing: DataFrame) -> DataFrame:
    """Rows of every listed workbook's first sheet, with ``source_path``.

    ``listing`` has at least ``path`` and ``content`` columns, as produced by
    ``spark.read.format("binaryFile").load(folder)``. A file that is not a
    readable workbook fails the job with its path in the error.
    """
    import sys

    from pyspark import cloudpickle

    import saleslens.schema

    # Ship the decoder by value so executors need no installed copy of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(saleslens.schema)
    # One task would otherwise decode all files of a listing.
    return listing.select("path", "content").repartition("path").mapInPandas(_decode_batches, INGEST_SCHEMA)
