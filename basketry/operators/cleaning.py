"""Cleaning of raw invoice lines.

The rules, in order: drop anonymous lines, keep positive quantity and
price, normalise customer number and country, remove repeated lines, add
line revenue.  Everything is one lazy chain with a single shuffle: the
de-duplication, which hash-partitions the lines by (CustomerID,
InvoiceNo).  Partitioning on that pair rather than on the customer alone
keeps a wholesale account that holds a large share of all lines spread
over many tasks, and the per-invoice aggregates downstream reuse the
partitioning without another exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import (
    customer_id_text,
    is_missing_number,
    is_positive_number,
    normalize_country,
)
from basketry.schemas import BUSINESS_COLUMNS

# Why a raw line is rejected; the first rule that applies wins.
REASON_MISSING_CUSTOMER = "missing_customer"
REASON_NON_POSITIVE = "non_positive"

# Raw lines from which one task removes the repeats; their distinct lines take about a quarter of a gigabyte of memory.
LINES_PER_TASK = 500_000


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing_customer(lines: DataFrame) -> Column:
    return is_missing_number(F.col("CustomerID")) if not isinstance(
        _field_type(lines, "CustomerID"), T.StringType) else F.col("CustomerID").isNull()


def positive_line() -> Column:
    return is_positive_number(F.col("Quantity")) & is_positive_number(F.col("UnitPrice"))


def drop_missing_customer(lines: DataFrame) -> DataFrame:
    """Lines that carry a customer number (neither null nor NaN)."""
    return lines.filter(~missing_customer(lines))


def filter_positive_lines(lines: DataFrame) -> DataFrame:
    """Lines with Quantity > 0 and UnitPrice > 0.

    Returns (negative quantities), adjustments (negative prices), free
    lines and lines with a missing or NaN value are dropped, not netted.
    """
    return lines.filter(positive_line())


def dedupe_transactions(lines: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight business columns.

    Load metadata does not count, so a line sent again in a later file is
    a repeat.  Values are compared as stored; nulls equal nulls and NaN
    equals NaN.
    """
    return lines.select(*BUSINESS_COLUMNS).distinct()


def reject_reason(lines: DataFrame) -> Column:
    """The first cleaning rule that rejects the line, or null if it passes."""
    return (F.when(missing_customer(lines), F.lit(REASON_MISSING_CUSTOMER))
            .when(~positive_line(), F.lit(REASON_NON_POSITIVE)))


def _normalized_pairs(lines: DataFrame) -> list[tuple[str, Column]]:
    date_type = _field_type(lines, "InvoiceDate")
    if isinstance(date_type, T.StringType):
        invoice_date = F.to_timestamp_ntz(F.col("InvoiceDate"))
    else:
        invoice_date = F.col("InvoiceDate").cast(T.TimestampNTZType())
    return [
        ("InvoiceNo", F.col("InvoiceNo")),
        ("StockCode", F.col("StockCode")),
        ("Description", F.col("Description")),
        ("Quantity", F.col("Quantity").cast("bigint")),
        ("InvoiceDate", invoice_date),
        ("UnitPrice", F.col("UnitPrice").cast("double")),
        ("CustomerID", customer_id_text(F.col("CustomerID"), _field_type(lines, "CustomerID"))),
        ("Country", normalize_country(F.col("Country"))),
    ]


def normalized_business_columns(lines: DataFrame) -> list[Column]:
    """The eight business columns with id, country and date normalised."""
    return [expr.alias(name) for name, expr in _normalized_pairs(lines)]


def clean_transactions(lines: DataFrame, tasks: int = 0) -> DataFrame:
    """Distinct valid purchase lines with ``TotalPrice``.

    Lines with no country stay (their Country is null).  Applying the
    function to its own output changes nothing.  At least ``tasks`` tasks
    share the removal of repeats.
    """
    valid = lines.filter(~missing_customer(lines) & positive_line())
    normalized = valid.select(*normalized_business_columns(lines))
    # Without a number Spark joins partitions until there are about as many as cores, however large those are.
    number = [max(tasks, lines.sparkSession.sparkContext.defaultParallelism)] if tasks > 1 else []
    distinct = normalized.repartition(*number, "CustomerID", "InvoiceNo").distinct()
    return distinct.withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice"))


def clean_stored_lines(lines: DataFrame) -> DataFrame:
    """``clean_transactions`` for a stored table, which is cheap to count: the memory of a task does not grow with it."""
    return clean_transactions(lines, math.ceil(lines.count() / LINES_PER_TASK))


def latest_clean_time(lines: DataFrame) -> Column:
    """The latest InvoiceDate among clean lines, as a scalar subquery over the raw lines.

    Removing repeats cannot change a maximum, so the subquery needs only
    the validity filter: one scan of three columns and a map-side partial
    aggregate, no shuffle of the lines.
    """
    invoice_date = dict(_normalized_pairs(lines))["InvoiceDate"]
    return lines.filter(~missing_customer(lines) & positive_line()).select(F.max(invoice_date)).scalar()


def quarantine_invalid_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that cleaning rejects, unchanged, each with its reason.

    Repeats appear as often as they occur; repeats of valid lines are not
    invalid and are not listed.
    """
    reason = reject_reason(lines)
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _line_status(lines: DataFrame) -> DataFrame:
    """Every raw line with its reject reason; key columns only for valid lines.

    Invalid lines get null keys, so grouping by (reason, keys) collapses
    them to two groups in the map-side partial aggregate instead of
    shuffling them.
    """
    reason = reject_reason(lines)
    keys = [F.when(reason.isNull(), expr).alias(name) for name, expr in _normalized_pairs(lines)]
    return lines.select(reason.alias("reason"), *keys)


def cleaning_counts(lines: DataFrame) -> DataFrame:
    """Per distinct (reason, normalised line): its number of raw copies.

    Shared by the cleaning report and the data overview: one scan and one
    shuffle give the raw count, the count per rejection rule, the number
    of duplicates and the clean lines themselves.
    """
    status = _line_status(lines)
    return (status.groupBy("reason", *BUSINESS_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("TotalPrice", F.col("Quantity") * F.col("UnitPrice")))


def cleaning_report(lines: DataFrame) -> DataFrame:
    """What cleaning removed at each rule and what remains, as one row.

    ``raw_rows = missing_customer + non_positive + duplicates + clean_rows``.
    """
    counts = cleaning_counts(lines)
    valid = F.col("reason").isNull()
    return counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("reason") == REASON_MISSING_CUSTOMER, F.col("copies"))),
                   F.lit(0)).cast("bigint").alias("missing_customer"),
        F.coalesce(F.sum(F.when(F.col("reason") == REASON_NON_POSITIVE, F.col("copies"))),
                   F.lit(0)).cast("bigint").alias("non_positive"),
        F.coalesce(F.sum(F.when(valid, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count(F.when(valid, F.lit(1))).cast("bigint").alias("clean_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("TotalPrice"))), F.lit(0.0)).alias("clean_revenue"),
        F.count_distinct(F.when(valid, F.col("CustomerID"))).cast("bigint").alias("customers"),
    )


def dataset_overview(lines: DataFrame) -> DataFrame:
    """Size and time span of the lines before and after cleaning, as one row."""
    counts = cleaning_counts(lines)
    valid = F.col("reason").isNull()
    return counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.when(valid, F.lit(1))).cast("bigint").alias("clean_rows"),
        F.count_distinct(F.when(valid, F.col("CustomerID"))).cast("bigint").alias("customers"),
        F.min(F.when(valid, F.col("InvoiceDate"))).alias("first_invoice_at"),
        F.max(F.when(valid, F.col("InvoiceDate"))).alias("last_invoice_at"),
    )


def approx_line_overview(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact clean row count and revenue with HyperLogLog++ distinct counts.

    The sketches merge map-side, so the job is a single scan and a
    one-row exchange at any scale; ``relative_sd`` of 1% keeps the
    estimates well inside 5% of the exact counts.
    """
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("clean_rows"),
        F.coalesce(F.sum("TotalPrice"), F.lit(0.0)).alias("clean_revenue"),
        F.approx_count_distinct("CustomerID", relative_sd).cast("bigint").alias("customers"),
        F.approx_count_distinct("InvoiceNo", relative_sd).cast("bigint").alias("invoices"),
        F.approx_count_distinct("StockCode", relative_sd).cast("bigint").alias("products"),
    )


def country_mapping(lines: DataFrame) -> DataFrame:
    """Each distinct raw country text with its normalised form."""
    return (lines.select(F.col("Country").alias("raw_country")).distinct()
            .withColumn("Country", normalize_country(F.col("raw_country"))))


def customer_id_mapping(lines: DataFrame) -> DataFrame:
    """Each distinct usable raw customer number with its text form."""
    ids = lines.filter(~is_missing_number(F.col("CustomerID")))
    return (ids.select(F.col("CustomerID").alias("raw_customer_id")).distinct()
            .withColumn("CustomerID", customer_id_text(F.col("raw_customer_id"), T.DoubleType())))
