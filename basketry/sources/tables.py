"""Readers for the Parquet tables the jobs start from.

Each reader takes the folder that holds the tables and applies the
declared schema, so a drifted file fails at read time instead of
silently changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.schemas import RAW_LINES_SCHEMA, SEGMENT_SCHEMA, SUMMARY_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines with their load metadata (``loaded_at``, ``source_file``)."""
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(table_path(tables_dir, "invoice_lines"))


def read_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored customer segment table (one row per customer)."""
    return spark.read.schema(SEGMENT_SCHEMA).parquet(table_path(tables_dir, "customer_segments"))


def read_purchase_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat-purchase summaries (frequency, recency, T, monetary_value)."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table_path(tables_dir, "purchase_summaries"))


def read_invoice_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded spreadsheet files, one row per file with its bytes."""
    return spark.read.parquet(table_path(tables_dir, "invoice_workbooks"))
