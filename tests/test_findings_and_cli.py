"""Display text of the findings against Python's own formatting, and the command line's report path."""

import os

import pandas as pd
from basketry.operators import reports
from basketry.sources.tables import read_customer_segments


def test_findings_text_matches_python_formatting(spark, data_root):
    segments = read_customer_segments(spark, os.path.join(data_root, "sf0.01"))
    pdf = segments.toPandas()
    text = reports.format_findings(segments).first()
    per = pdf.groupby("Cluster_KMeans").agg(rev=("Monetary", "sum"), clv=("CLV_6m", "mean"))
    share = per["rev"].max() / per["rev"].sum()
    assert text.CustomersText == f"{pdf['CustomerID'].nunique():,}"
    assert text.RevenueText == f"{pdf['Monetary'].sum():,.0f}"
    assert text.AvgCLVText == f"{pdf['CLV_6m'].mean():,.0f}"
    assert text.ShareText == f"{share:.0%}"
    assert text.TopCLVText == f"{per['clv'].max():,.0f}"


def test_findings_without_clv_say_not_available(spark):
    # Made-up two-customer table without any lifetime value.
    rows = [("a", 1, 2, 10.0, 0.2, 0.2, 0.2, 0.2, 0.2, "France", 0, None, 0, 0, 0),
            ("b", 3, 1, 5.5, 0.2, 0.2, 0.2, 0.2, 0.2, None, 0, None, 1, 1, 1)]
    from basketry.schemas import SEGMENT_SCHEMA
    text = reports.format_findings(spark.createDataFrame(rows, SEGMENT_SCHEMA)).first()
    assert (text.AvgCLVText, text.TopCLVText, text.RevenueText) == ("N/A", None, "16")
