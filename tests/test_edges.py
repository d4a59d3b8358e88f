"""Edge cases: empty tables, exact text in exports, reports on a filtered view, tied orders."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning, features, reports
from basketry.schemas import RAW_LINES_SCHEMA, SEGMENT_SCHEMA


def segment_row(customer, country, clv=1.5, label=0, spend=10.0):
    return (customer, 3, 2, spend, 0.2, 0.2, 0.2, 0.2, 0.2, country, 0, clv, label, 0, 0)


def test_empty_lines(spark):
    lines = spark.createDataFrame([], RAW_LINES_SCHEMA)
    clean = cleaning.clean_transactions(lines)
    assert cleaning.cleaning_report(lines).first().raw_rows == 0
    assert cleaning.dataset_overview(lines).first().raw_rows == 0
    assert [tuple(r) for r in features.retention_rates(clean).collect()] == [(90, 0, 0, None), (180, 0, 0, None)]
    for job in (features.cohort_retention, features.category_trends, features.reactivation_rates, features.time_to_second_order):
        assert job(clean).collect() == []


def test_dashboard_reports_use_the_view_alone(spark):
    rows = [segment_row("1", "France", 2.0, 0, 30.0), segment_row("2", "Spain", 4.0, 1, 10.0), segment_row("3", None, 9.0, 1, 99.0)]
    table = spark.createDataFrame(rows, SEGMENT_SCHEMA)
    found = {tuple(r)[:3]: r.Value for r in reports.dashboard_reports(table.where("PrimaryCountry IS NOT NULL")).collect()}
    assert found["kpis", "", "TotalRevenue"] == 40.0 and found["kpis", "", "AvgCLV"] == 3.0
    assert found["findings", "", "TopRevenueShare"] == 0.75
    assert found["segment_summary", "1", "TotalRevenue"] == 10.0
    assert found["clv_boxes", "0", "Median"] == 2.0
    assert {k[1] for k in found if k[0] == "country_revenue"} == {"France", "Spain"}
    empty = reports.dashboard_reports(table.limit(0)).collect()
    assert sorted((r.Report, r.Measure) for r in empty) == [("kpis", "AvgCLV"), ("kpis", "Customers"), ("kpis", "TotalRevenue")]


def test_second_order_at_the_same_time(spark):
    at = datetime(2025, 3, 1, 12)
    clean = spark.createDataFrame([("1", "a", at), ("1", "b", at), ("1", "c", datetime(2025, 3, 5, 12))],
                                  "CustomerID string, InvoiceNo string, InvoiceDate timestamp_ntz")
    assert features.time_to_second_order(clean).first().days_between == 0.0
    assert features.retention_rates(clean, windows=(2, 4), observation_end=F.lit(datetime(2026, 1, 1)).cast("timestamp_ntz")).select(
        "retained").collect() == [(0,), (1,)]


def test_few_orders_per_customer_reach_the_shuffle(spark):
    clean = spark.createDataFrame([("1", "a", datetime(2025, 3, 1))], "CustomerID string, InvoiceNo string, InvoiceDate timestamp_ntz")
    plan = features.time_to_second_order(clean)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Join" not in plan
