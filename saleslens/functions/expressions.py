"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for an order date, as whole-text patterns.
_ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
_ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"

# A decimal number with optional sign and optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_or_name(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """A double with NaN turned into null (NaN counts as missing)."""
    c = col_or_name(c)
    return F.when(~F.isnan(c), c)


def round_half_up(c, places: int = 2) -> Column:
    """Round halves away from zero (SQL ROUND)."""
    return F.round(col_or_name(c), places)


def exact_sum(c) -> Column:
    """Exact sum of amounts, as a double. Sums of equal amounts are then equal
    whatever the order of the rows, so ranks and ties can rest on them.

    Amounts below 100,000 with at most four decimals are added as whole
    ten-thousandths, which takes a fraction of the time; a sum has room for
    billions of them. All others are added as decimals."""
    c = col_or_name(c)
    value = c.cast("double")
    small = F.when(F.abs(value) < 100_000, F.rint(value * 10_000))
    whole = F.when(small / 10_000 == value, small.cast("long"))
    short = F.sum(whole).cast("decimal(19,0)") * F.lit(Decimal("0.0001"))
    # Two digits below the widest decimal leave room for the last addition.
    other = F.sum(F.when(whole.isNull(), as_amount(c))).cast("decimal(37,10)")
    return F.coalesce(short + other, short, other).cast("double")


def as_amount(c) -> Column:
    """A double as an exact decimal, for sums."""
    return col_or_name(c).cast("decimal(28,10)")


def ratio_pct(numerator, denominator) -> Column:
    """numerator / denominator * 100; null when the denominator is 0 or null."""
    return F.try_divide(col_or_name(numerator), col_or_name(denominator)) * F.lit(100.0)


def parse_order_date(c) -> Column:
    """Whole-text yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or M/d/yyyy to a date.

    Anything else (other layouts, impossible dates or times, surrounding
    spaces, words, empty text) gives null.
    """
    c = col_or_name(c)
    iso = F.when(c.rlike(_ISO_DATE), c)
    dt = F.when(
        c.rlike(_ISO_DATETIME) & F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        F.substring(c, 1, 10),
    )
    us = F.when(
        c.rlike(_US_DATE),
        F.concat_ws(
            "-",
            F.regexp_extract(c, _US_DATE, 3),
            F.lpad(F.regexp_extract(c, _US_DATE, 1), 2, "0"),
            F.lpad(F.regexp_extract(c, _US_DATE, 2), 2, "0"),
        ),
    )
    canonical = F.coalesce(iso, dt, us)
    return F.try_to_date(canonical, "yyyy-MM-dd")


def parse_decimal_text(c) -> Column:
    """Text to double when, without surrounding white space, it is a decimal
    number with optional sign and exponent; otherwise null."""
    c = col_or_name(c)
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def number_to_text(c) -> Column:
    """A number as text with no padding: whole values as their digits (no
    '.0'), fractional doubles as their shortest decimal text."""
    c = col_or_name(c)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(9.0e18))
    return F.when(whole, c.cast("long").cast("string")).otherwise(c.cast("string"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_or_name(ts)) / 86400).cast("int"))


def discount_bucket(discount) -> Column:
    """Discount band, first match; a null discount falls in the last band."""
    d = col_or_name(discount)
    return (
        F.when(d == 0, "No Discount")
        .when(d <= 0.1, "1–10%")
        .when(d <= 0.2, "11–20%")
        .when(d <= 0.3, "21–30%")
        .when(d <= 0.4, "31–40%")
        .otherwise("40%+")
    )


def quintile_bin(rank, n, q: int = 5) -> Column:
    """Quantile bin of a 1-based rank among n values, as cut at linearly
    interpolated quantiles with right-closed bins: max(1, ceil(q (rank-1) / (n-1))),
    and 1 when n is 1. Integer arithmetic, so no floating-point edges."""
    rank, n = col_or_name(rank), col_or_name(n)
    num = F.lit(q) * (rank - 1)
    den = n - 1
    # ceil(num / den) for non-negative integers
    ceil_div = (num + den - 1).cast("long") / den
    return (
        F.when(rank.isNull(), F.lit(None).cast("int"))
        .when(n <= 1, F.lit(1))
        .otherwise(F.greatest(F.lit(1), F.floor(ceil_div)).cast("int"))
    )
