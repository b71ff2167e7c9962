"""CSV exchange of cleaned lines and customer tables.

Written with a header and no index column, fields quoted where needed with
embedded quotes doubled, white space kept, a null as an empty field and
timestamps with microseconds, so that reading back with the fixed schema
loses no value. Reading checks the header against the schema first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": _TS_FORMAT,
    "encoding": "UTF-8",
}


# When writing, a null is an empty field and an empty string two quote marks.
# When reading, the marks are already off, so a null needs a name that no text has.
_READ_OPTIONS = _OPTIONS | {"nullValue": "\x00", "emptyValue": ""}


#: A CSV file is read by one task, since fields may hold line breaks.
_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, compression: str = "none", file_rows: int = _FILE_ROWS) -> str:
    """Write (replacing any earlier export at ``path``) and return the path.
    A file holds up to ``file_rows`` rows. ``compression`` may be ``gzip``, for
    exports that grow with the input; ``read_csv`` reads both."""
    (df.write.mode("overwrite").options(**_OPTIONS)
     .option("compression", compression).option("maxRecordsPerFile", file_rows).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export with a fixed schema. The header of every file must name
    the schema's columns in order, otherwise the read fails."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_text_summary(spark: SparkSession, lines: list[str], path: str) -> str:
    """A small text report as one text file."""
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)
    return path
