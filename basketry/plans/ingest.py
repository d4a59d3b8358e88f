"""Ingest of uploaded spreadsheet workbooks into a typed table of invoice lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.session import checkpoint_dir, cut_lineage, release
from basketry.sources import workbooks
from basketry.sources.tables import read_invoice_workbooks


def ingest(spark: SparkSession, uploads: DataFrame, output_dir: str) -> DataFrame:
    """Decode every upload once and write ``lines``, ``unreadable`` and ``unreadable_cells`` tables under ``output_dir``.

    Returns the decoded lines as written.  The decode result is written to
    shared storage before it is split, so no workbook is decoded twice.
    """
    decoded = cut_lineage(workbooks.decode_workbooks(uploads), spark)
    workbooks.decoded_lines(decoded).write.mode("overwrite").parquet(f"{output_dir}/lines")
    workbooks.unreadable_files(decoded).write.mode("overwrite").parquet(f"{output_dir}/unreadable")
    workbooks.unreadable_cells(decoded).write.mode("overwrite").parquet(f"{output_dir}/unreadable_cells")
    release(decoded)
    return spark.read.parquet(f"{output_dir}/lines")


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode ``invoice_workbooks`` into typed lines (output under the checkpoint folder)."""
    output_dir = f"{checkpoint_dir(spark).rstrip('/')}/workbook-ingest-{uuid.uuid4().hex}"
    return ingest(spark, read_invoice_workbooks(spark, tables_dir), output_dir)
