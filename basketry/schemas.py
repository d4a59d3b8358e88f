"""Declared schemas and column names shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business columns of an invoice line, in export order.
BUSINESS_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

# Raw invoice lines as they land: the business columns plus load metadata.
RAW_LINES_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

# Clean purchase lines: CustomerID is text and TotalPrice is added.
CLEAN_LINES_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("TotalPrice", T.DoubleType()),
])

# Product categories with their keyword rules.  The first rule whose keyword
# occurs (case-insensitively, anywhere in the description) wins; anything
# else, a missing description included, is "Other".
CATEGORY_RULES = [
    ("Bags", ["bag", "wallet", "purse"]),
    ("Kitchen", ["mug", "cup", "plate", "bowl"]),
    ("HomeDecor", ["lamp", "candle", "lantern", "light"]),
    ("Toys", ["toy", "party", "game"]),
]
FALLBACK_CATEGORY = "Other"

# Every category in alphabetical order; each gets a CatShare_ column.
CATEGORIES = sorted([name for name, _ in CATEGORY_RULES] + [FALLBACK_CATEGORY])
SHARE_COLUMNS = [f"CatShare_{c}" for c in CATEGORIES]

# Country texts that mean "no real country" once white space is stripped.
# Matching is exact and case-sensitive.
COUNTRY_PLACEHOLDERS = ["", "nan", "NaN", "NONE", "None", "Unspecified", "UNSPECIFIED"]

HOME_COUNTRY = "United Kingdom"

# Clustering inputs, in order.  Lifetime value is deliberately not one.
CLUSTER_FEATURES = ["Recency", "Frequency", "Monetary", "IsUK"] + SHARE_COLUMNS

LABEL_COLUMNS = ["Cluster_KMeans", "Cluster_Hierarchical", "Cluster_GMM"]

# The stored customer segment table, in column order.
SEGMENT_SCHEMA = T.StructType([
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Recency", T.LongType()),
    T.StructField("Frequency", T.LongType()),
    T.StructField("Monetary", T.DoubleType()),
    *[T.StructField(c, T.DoubleType()) for c in SHARE_COLUMNS],
    T.StructField("PrimaryCountry", T.StringType()),
    T.StructField("IsUK", T.IntegerType()),
    T.StructField("CLV_6m", T.DoubleType()),
    *[T.StructField(c, T.IntegerType()) for c in LABEL_COLUMNS],
])
SEGMENT_COLUMNS = [f.name for f in SEGMENT_SCHEMA.fields]

# Repeat-purchase summary used by the lifetime-value models.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("recency", T.DoubleType()),
    T.StructField("T", T.DoubleType()),
    T.StructField("monetary_value", T.DoubleType()),
])
