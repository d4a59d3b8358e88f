"""Segmentation of tables without customers, and of very few."""

import pytest
from pyspark.sql import functions as F

from basketry.operators.features import rfm
from basketry.plans import  segments


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """Folders with the first 0 and 3 rows of each table."""
    found = {}
    for rows in (0, 3):
        found[rows] = str(tmp_path_factory.mktemp(f"rows{rows}"))
        for name in ("customer_segments", "invoice_lines"):
            spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(rows).write.parquet(f"{found[rows]}/{name}.parquet")
    return found


def test_lines_without_invoice_number_are_no_invoice(spark):
    lines = spark.createDataFrame([("1", "a", 2.0), ("1", None, 3.0)], "CustomerID string, InvoiceNo string, TotalPrice double").select(
        "*", F.lit("France").alias("Country"), F.lit("BAG").alias("Description"), F.expr("timestamp_ntz'2025-05-01'").alias("InvoiceDate"))
    row = rfm(lines).first()
    assert (row.Frequency, row.Monetary) == (1, 5.0)
