"""Column layouts of the order-line data as it moves through the library.

Raw order lines arrive with dates and the discount as typed text and with a
numeric postal code. Cleaning fills, deduplicates and parses them and then
derives twelve feature columns; the result is the "cleaned lines" table that
every report, statistic, segmentation and slice query reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 workbook columns, in workbook order.
WORKBOOK_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
]

# Display names of the workbook header row, in the same order.
WORKBOOK_HEADERS = [
    "Row ID", "Order ID", "Order Date", "Ship Date", "Ship Mode", "Customer ID",
    "Customer Name", "Segment", "Country", "City", "State", "Postal Code", "Region",
    "Product ID", "Category", "Sub-Category", "Product Name", "Sales", "Quantity",
    "Discount", "Profit",
]

_RAW_TYPES = {
    "row_id": T.LongType(), "order_date": T.StringType(), "ship_date": T.TimestampType(),
    "postal_code": T.LongType(), "sales": T.DoubleType(), "quantity": T.LongType(),
    "discount": T.StringType(), "profit": T.DoubleType(),
}


def _struct(names, types):
    return T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in names])


# Workbook rows as read from a file (no arrival stamp).
WORKBOOK_SCHEMA = _struct(WORKBOOK_COLUMNS, _RAW_TYPES)

# Raw order lines: the workbook columns plus the landing-area arrival stamp.
RAW_COLUMNS = WORKBOOK_COLUMNS + ["ingested_at"]
RAW_SCHEMA = _struct(RAW_COLUMNS, {**_RAW_TYPES, "ingested_at": T.TimestampType()})

# Columns that are measures or identifiers stored as numbers in raw lines.
RAW_NUMERIC_COLUMNS = ["row_id", "postal_code", "sales", "quantity", "profit"]

# The twelve derived feature columns, in the order they are added.
FEATURE_COLUMNS = [
    "shipping_days", "revenue", "profit_margin", "cost", "has_discount", "order_year",
    "order_month", "order_quarter", "order_dayofweek", "order_yearmonth", "order_size",
    "profit_category",
]

_CLEAN_TYPES = {
    "row_id": T.LongType(), "order_date": T.DateType(), "ship_date": T.TimestampType(),
    "postal_code": T.StringType(), "sales": T.DoubleType(), "quantity": T.DoubleType(),
    "discount": T.DoubleType(), "profit": T.DoubleType(), "ingested_at": T.TimestampType(),
    "shipping_days": T.IntegerType(), "revenue": T.DoubleType(),
    "profit_margin": T.DoubleType(), "cost": T.DoubleType(), "has_discount": T.IntegerType(),
    "order_year": T.IntegerType(), "order_month": T.IntegerType(),
    "order_quarter": T.IntegerType(),
}

# Cleaned lines: 22 parsed raw columns plus the 12 features (34 columns).
CLEAN_COLUMNS = RAW_COLUMNS + FEATURE_COLUMNS
CLEAN_SCHEMA = _struct(CLEAN_COLUMNS, _CLEAN_TYPES)

# The declared sales table: cleaned columns without the arrival stamp, with
# the declared decimal widths.
SALES_TABLE_TYPES = {
    **_CLEAN_TYPES,
    "ship_date": T.DateType(), "sales": T.DecimalType(10, 2), "quantity": T.IntegerType(),
    "discount": T.DecimalType(5, 2), "profit": T.DecimalType(10, 2),
    "revenue": T.DecimalType(10, 2), "profit_margin": T.DecimalType(8, 2),
    "cost": T.DecimalType(10, 2),
}
SALES_TABLE_COLUMNS = [c for c in CLEAN_COLUMNS if c != "ingested_at"]
SALES_TABLE_SCHEMA = _struct(SALES_TABLE_COLUMNS, SALES_TABLE_TYPES)

# Declared text widths of the sales table (characters).
TEXT_WIDTHS = {
    "order_id": 20, "ship_mode": 20, "customer_id": 10, "customer_name": 100,
    "segment": 20, "country": 50, "city": 50, "state": 50, "postal_code": 10,
    "region": 10, "product_id": 20, "category": 20, "sub_category": 20,
    "product_name": 200, "order_dayofweek": 15, "order_yearmonth": 10,
    "order_size": 10, "profit_category": 15,
}

# Declared decimal columns of the sales table: (limit on |value| rounded to
# 2 places, limit as written).
DECIMAL_LIMITS = {
    "sales": (1e8, "1e8"), "profit": (1e8, "1e8"), "revenue": (1e8, "1e8"),
    "cost": (1e8, "1e8"), "discount": (1e3, "1e3"), "profit_margin": (1e6, "1e6"),
}

# Customer table of the RFM segmentation.
RFM_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("recency", T.IntegerType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("r_score", T.IntegerType()),
    T.StructField("f_score", T.IntegerType()),
    T.StructField("m_score", T.IntegerType()),
    T.StructField("rfm_segment", T.StringType()),
])


def normalise_header(name: str) -> str:
    """Header text to column name: lower case, each run of characters other
    than letters and digits replaced by one underscore (Sub-Category ->
    sub_category)."""
    import re

    return re.sub(r"[^0-9a-z]+", "_", name.lower())
