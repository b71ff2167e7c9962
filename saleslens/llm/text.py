"""Word expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Have the session send texts to Python a few megabytes at a time. Its
    default counts rows, and thousands of long texts fill a worker."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return docs


def words(text: Column) -> Column:
    """The runs of characters between white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def count_matches(text: Column, pattern: str) -> Column:
    """Characters of the text that lie in matches of the pattern."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row. A plain column
    that a lambda refers to may be computed again for every array element."""
    return F.transform(F.array(value), use)[0]
