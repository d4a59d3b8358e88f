"""Hand-checkable cleaning, feature and report cases built inside the tests.

All rows below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning, features, profiling, reports
from basketry.plans import lines
from basketry.schemas import RAW_LINES_SCHEMA, SEGMENT_SCHEMA

T0 = dt.datetime(2024, 1, 1)
LOAD = dt.datetime(2024, 3, 1)


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Invented invoice lines: duplicates once stripped, rule order, substring
# matches, sentinels, a return, a zero price, a missing id and quantity.
DIRTY = [
    ("1001", "S1", "JUMBO BAG", 2, "2024-01-01 10:00:00", 5.0, 1.0, "United Kingdom"),
    ("1001", "S1", "JUMBO BAG", 2, "2024-01-01 10:00:00", 5.0, 1.0, " United Kingdom\t"),
    ("1001", "S2", "CUPCAKE LIGHTS", 4, "2024-01-01 10:00:00", 2.5, 1.0, "United Kingdom"),
    ("1002", "S3", "PARTY BAG", 1, "2024-01-11 09:00:00", 20.0, 1.0, "United Kingdom"),
    ("1003", "S4", "TURKISH DELIGHT TIN", 2, "2024-01-11 15:00:00", 5.0, 1.0, "France"),
    ("1004", "S5", "BOARD GAME", 5, "2024-01-31 12:00:00", 10.0, 1.0, "United Kingdom"),
    ("1005", "S6", None, 3, "2024-01-30 18:00:00", 4.0, 2.0, "Unspecified"),
    ("1006", "S7", "tea mug", 1, "2024-01-05 08:00:00", 8.0, 3.0, "Germany"),
    ("1007", "S7", "tea mug", 1, "2024-01-20 13:00:00", 8.0, 3.0, "France"),
    ("1008", "S8", "DESK LAMP", 1, "2024-01-10 09:00:00", 90.0, 4.0, "NONE"),
    ("1009", "S9", "NOTEBOOK", 1, "2024-01-10 11:00:00", 10.0, 4.0, "unspecified"),
    ("C1010", "S1", "JUMBO BAG", -2, "2024-02-15 10:00:00", 5.0, 1.0, "United Kingdom"),
    ("1011", "S9", "NOTEBOOK", 1, "2024-01-12 10:00:00", 0.0, 5.0, "Spain"),
    ("1012", "S9", "NOTEBOOK", 1, "2024-01-13 10:00:00", 10.0, None, "Spain"),
    ("1013", "S9", "NOTEBOOK", None, "2024-01-14 10:00:00", 10.0, 6.0, "Spain"),
    ("1014", "S9", "NOTEBOOK", 1, "2024-01-14 10:00:00", float("nan"), 7.0, "Spain"),
    ("1015", "S9", "NOTEBOOK", 1, "2024-01-14 10:00:00", 3.0, float("nan"), "Spain"),
]


@pytest.fixture
def dirty(spark):
    rows = [(a, b, c, d, _ts(e), f, g, h, LOAD, "export_1.xlsx") for a, b, c, d, e, f, g, h in DIRTY]
    return spark.createDataFrame(rows, RAW_LINES_SCHEMA)


def test_cleaning_keeps_ten_lines_with_revenue_228(dirty):
    clean = cleaning.clean_transactions(dirty)
    assert clean.count() == 10
    assert clean.agg(F.sum("TotalPrice")).first()[0] == pytest.approx(228.0)
    countries = {r[0] for r in clean.select("Country").distinct().collect()}
    assert countries == {"United Kingdom", "France", "Germany", "unspecified", None}
    assert {r[0] for r in clean.select("CustomerID").distinct().collect()} == {"1", "2", "3", "4"}


def test_cleaning_is_idempotent(dirty):
    once = cleaning.clean_transactions(dirty)
    twice = cleaning.clean_transactions(once.drop("TotalPrice"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_cleaning_report_adds_up(dirty):
    row = cleaning.cleaning_report(dirty).first()
    assert row.raw_rows == 17
    assert row.missing_customer == 2
    assert row.non_positive == 4
    assert row.duplicates == 1
    assert row.clean_rows == 10
    assert row.raw_rows == row.missing_customer + row.non_positive + row.duplicates + row.clean_rows
    assert row.customers == 4


def test_quarantine_lists_each_rejected_line_once_with_first_rule(dirty):
    rejected = cleaning.quarantine_invalid_lines(dirty)
    reasons = {r.InvoiceNo: r.reason for r in rejected.collect()}
    assert reasons == {"C1010": "non_positive", "1011": "non_positive", "1012": "missing_customer",
                       "1013": "non_positive", "1014": "non_positive", "1015": "missing_customer"}


def test_customer_features_follow_the_rules(dirty):
    clean = cleaning.clean_transactions(dirty)
    rows = {r.CustomerID: r for r in features.customer_features(clean).collect()}
    one, two, three, four = rows["1"], rows["2"], rows["3"], rows["4"]
    assert (one.Recency, one.Frequency, one.Monetary) == (1, 4, pytest.approx(100.0))
    assert one.CatShare_Bags == pytest.approx(0.3) and one.CatShare_Toys == pytest.approx(0.5)
    assert one.CatShare_HomeDecor == pytest.approx(0.1) and one.CatShare_Kitchen == pytest.approx(0.1)
    assert (one.PrimaryCountry, one.IsUK) == ("United Kingdom", 1)
    # 42 hours before the reference date count as one day.
    assert (two.Recency, two.Frequency, two.Monetary, two.CatShare_Other) == (1, 1, pytest.approx(12.0), 1.0)
    assert two.PrimaryCountry is None and two.IsUK == 0
    # Equal spend in two countries: the first name in code-point order wins.
    assert (three.Recency, three.PrimaryCountry, three.CatShare_Kitchen) == (11, "France", 1.0)
    assert (four.Recency, four.Frequency, four.PrimaryCountry) == (22, 2, "unspecified")
    assert four.CatShare_HomeDecor == pytest.approx(0.9)
    for r in rows.values():
        total = r.CatShare_Bags + r.CatShare_HomeDecor + r.CatShare_Kitchen + r.CatShare_Other + r.CatShare_Toys
        assert total == pytest.approx(1.0)


def test_purchase_summary_and_order_gaps(dirty):
    clean = cleaning.clean_transactions(dirty)
    summary = {r.CustomerID: r for r in features.purchase_summary(clean).collect()}
    assert set(summary) == {"1", "3"}
    assert (summary["1"].repeat_count, summary["1"].active_days, summary["1"].age_days,
            summary["1"].repeat_value) == (2, 30.0, 30.0, pytest.approx(40.0))
    assert (summary["3"].repeat_count, summary["3"].active_days, summary["3"].age_days,
            summary["3"].repeat_value) == (1, 15.0, 26.0, pytest.approx(8.0))
    gaps = {r.CustomerID: r for r in features.time_to_second_order(clean).collect()}
    assert gaps["2"].second_order_at is None and gaps["2"].days_between is None
    assert gaps["1"].days_between == pytest.approx((_ts("2024-01-11 09:00:00") - _ts("2024-01-01 10:00:00"))
                                                   .total_seconds() / 86400)


def test_reference_dates_ignore_returns(dirty):
    row = features.reference_dates(cleaning.clean_transactions(dirty)).first()
    assert row.observation_end == _ts("2024-01-31 12:00:00")
    assert row.reference_date == _ts("2024-02-01 12:00:00")


# Invented segment rows for the report checks.
SEGMENTS = [
    ("a", 1, 10, 500.0, "United Kingdom", 300.0, 0),
    ("b", 5, 6, 300.0, "France", 100.0, 0),
    ("c", 20, 2, 100.0, "United Kingdom", 250.0, 1),
    ("d", 90, 1, 40.0, "Germany", None, 1),
    ("e", 30, 3, 20.0, None, 50.0, 2),
    ("f", 60, 2, 40.0, "Spain", 10.006, 2),
]


@pytest.fixture
def segments(spark):
    rows = [(cid, r, f, m, 0.2, 0.2, 0.2, 0.2, 0.2, country, int(country == "United Kingdom"), clv, seg, seg, seg)
            for cid, r, f, m, country, clv, seg in SEGMENTS]
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def test_kpis_and_segment_summary(segments):
    k = reports.kpis(segments).first()
    assert (k.Customers, k.TotalRevenue) == (6, 1000.0)
    assert k.AvgCLV == pytest.approx(142.0012)
    rows = reports.segment_summary(segments).collect()
    assert [(r.Segment, r.Customers, r.TotalRevenue, r.AvgRecency, r.AvgFrequency) for r in rows] == [
        (0, 2, 800.0, 3.0, 8.0), (1, 2, 140.0, 55.0, 1.5), (2, 2, 60.0, 45.0, 2.5)]
    assert [r.AvgCLV for r in rows] == [pytest.approx(200.0), pytest.approx(250.0), pytest.approx(30.003)]


def test_insights_top_countries_and_bounds(segments):
    ins = reports.segment_insights(segments).first()
    assert (ins.TopRevenueSegment, ins.TopRevenueShare, ins.TopCLVSegment, ins.TopCLVValue) == (0, 0.8, 1, 250.0)
    top = [(r.PrimaryCountry, r.Revenue) for r in reports.top_countries_by_revenue(segments).collect()]
    assert top == [("United Kingdom", 600.0), ("France", 300.0), ("Germany", 40.0), ("Spain", 40.0)]
    b = reports.filter_bounds(segments).first()
    assert (b.MinCLV, b.MaxCLV, b.CLVStep, b.MinFrequency, b.MaxFrequency) == (10.01, 300.0, 1.0, 1, 10)
    view = {r.CustomerID for r in reports.default_view(segments).collect()}
    assert view == {"a", "b", "c"}


def test_empty_view_gives_zero_and_no_findings(segments):
    empty = reports.filter_customers(segments, min_frequency=11)
    k = reports.kpis(empty).first()
    assert (k.Customers, k.TotalRevenue, k.AvgCLV) == (0, 0.0, None)
    assert reports.segment_insights(empty).count() == 0


def test_rounding_for_display_uses_exact_binary_value(spark):
    df = spark.createDataFrame([(2.675,), (12.5,)], "v double")
    assert [r[0] for r in df.select(reports.round_half_even_2(F.col("v"))).collect()] == [2.67, 12.5]


def test_describe_box_and_histogram_on_known_values(spark):
    df = spark.createDataFrame([(float(v), 0) for v in list(range(1, 10)) + [101]], "x double, g int")
    d = profiling.describe(df, ["x"]).first()
    assert (d["count"], d.mean, d.p25, d.p50, d.p75) == (10, 14.6, 3.25, 5.5, 7.75)
    assert d.std == pytest.approx(30.467469, abs=1e-6)
    box = profiling.box_stats(df, "g", "x").first()
    assert (box.Q1, box.Median, box.Q3, box.WhiskerLow, box.WhiskerHigh, box.Outliers) == (3.25, 5.5, 7.75, 1.0, 9.0, 1)
    hist = profiling.equal_width_histograms(df, ["x"], 4).orderBy("Bin").collect()
    assert [h.Count for h in hist] == [9, 0, 0, 1]
    assert [h.Lower for h in hist] == [1.0, 26.0, 51.0, 76.0]


def test_correlation_is_null_for_a_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.X, r.Y): r.Correlation for r in profiling.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "a")] == 1.0 and rows[("b", "b")] is None and rows[("a", "b")] is None
    assert not any(isinstance(v, float) and math.isnan(v) for v in rows.values())


def test_exact_quantiles_match_numpy_with_ties_and_coarse_sketch(spark):
    import numpy as np

    rng = np.random.default_rng(9)
    groups = {
        "ties": rng.integers(0, 5, size=3000).astype(float),
        "spread": rng.lognormal(3, 1.5, size=2500),
        "single": np.array([42.0]),
        "pair": np.array([1.0, 2.0]),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("spread", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: r.q for r in profiling.exact_quantiles(df, "g", "v", probs, accuracy=20).collect()}
    for g, vals in groups.items():
        assert got[g] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12, abs=1e-12)


def test_day_arithmetic_ignores_the_session_time_zone(spark, data_root):
    import os
    from basketry.plans import lines

    tables_dir = os.path.join(data_root, "sf0.01")
    utc = sorted(lines.rfm(spark, tables_dir).collect())
    gaps_utc = sorted(lines.time_to_second_order(spark, tables_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(lines.rfm(spark, tables_dir).collect()) == utc
        assert sorted(lines.time_to_second_order(spark, tables_dir).collect()) == gaps_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_more_lines_are_cleaned_by_more_tasks(spark, dirty, tmp_path, monkeypatch):
    """The distinct lines that one task holds stay bounded, whatever the session's number of partitions."""
    dirty.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    few = lines.clean_transactions(spark, str(tmp_path))
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 1)
    many = lines.clean_transactions(spark, str(tmp_path))
    assert many.rdd.getNumPartitions() == len(DIRTY)
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_cleaning_tasks_are_not_joined_into_large_ones(spark, dirty, tmp_path, monkeypatch):
    """Lines for several tasks stay in several tasks, although the session has more partitions than that."""
    dirty.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 6)
    assert lines.clean_transactions(spark, str(tmp_path)).rdd.getNumPartitions() >= len(DIRTY) / 6
