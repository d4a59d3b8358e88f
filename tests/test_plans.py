"""Physical-plan properties the jobs rely on to scale: one scan and shuffle of the lines, pruning, pushdown."""

import os
import re

from basketry.plans import lines, segments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(text: str) -> str:
    """The adaptive final plan (the top-level initial plan starts at column 0)."""
    return text.split("\n+- == Initial Plan ==")[0]


def test_customer_features_scan_and_shuffle_lines_once(spark, data_root):
    df = lines.customer_features(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = _final_plan(_plan(df))
    scans = [line for line in final.splitlines() if "FileScan parquet" in line]
    # The lines are read once in full; the only other scan is the pruned
    # latest-timestamp subquery, which reads no description and shuffles nothing.
    assert len([line for line in scans if "Description" in line]) == 1
    assert "Join" not in final
    assert len(re.findall(r"hashpartitioning\(CustomerID#\d+, InvoiceNo#\d+", final)) == 1


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    df = lines.rfm(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    text = _plan(df)
    assert "loaded_at" not in text and "source_file" not in text
    assert "PushedFilters: [IsNotNull(CustomerID)]" in text
    kpi = segments.kpis(spark, os.path.join(data_root, "sf0.01"))
    kpi.collect()
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", _plan(kpi)).group(1)
    assert set(c.split(":")[0] for c in read_schema.split(",")) == {"CustomerID", "Monetary", "CLV_6m"}
