"""Jobs over a stored customer segment table: dashboard and report tables.

Each job takes ``(spark, tables_dir)`` and reads ``customer_segments``
from that folder.  ``*_SQL`` constants hold the same result in DuckDB SQL
over a view named ``customer_segments``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cube, profiling, reports
from basketry.schemas import CLUSTER_FEATURES, SHARE_COLUMNS
from basketry.session import fresh_folder
from basketry.sources.tables import read_customer_segments

# The dashboard filter settings used by the filtered-view job.
EXAMPLE_COUNTRIES = ["United Kingdom", "Germany", "France", "EIRE"]
EXAMPLE_MIN_CLV = 50.0
EXAMPLE_MIN_FREQUENCY = 2

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]
DESCRIBED_COLUMNS = ["Recency", "Frequency", "Monetary", "CLV_6m"]


def _segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_customer_segments(spark, tables_dir)


def drop_incomplete_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment rows whose recency, frequency and spend are all present (clustering needs all three)."""
    return _segments(spark, tables_dir).na.drop(subset=RFM_COLUMNS)


def fill_missing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment rows with a missing home flag or category share read as 0; country and CLV stay null."""
    return _segments(spark, tables_dir).na.fill(0, subset=["IsUK"]).na.fill(0.0, subset=list(SHARE_COLUMNS))


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CustomerID and the nine clustering inputs, in order; lifetime value is not one of them."""
    return _segments(spark, tables_dir).select("CustomerID", *CLUSTER_FEATURES)


def select_segment_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CustomerID and the default segment labels (k-means)."""
    return reports.segment_labels(_segments(spark, tables_dir))


def filter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment rows for UK, Germany, France and EIRE with CLV >= 50 and at least 2 invoices."""
    return reports.filter_customers(_segments(spark, tables_dir), EXAMPLE_COUNTRIES,
                                    EXAMPLE_MIN_CLV, EXAMPLE_MIN_FREQUENCY)


def dashboard_default_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's opening view under its default filters."""
    return reports.default_view(_segments(spark, tables_dir))


def dashboard_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dashboard figures, computed on the opening view."""
    return reports.dashboard_reports(reports.default_view(_segments(spark, tables_dir)))


def recency_frequency_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recency_frequency_points(_segments(spark, tables_dir))


def monetary_clv_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monetary_clv_points(_segments(spark, tables_dir))


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpis(_segments(spark, tables_dir))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cube behind the dashboard's country filter: figures by country and segment."""
    return cube.figures(cube.store_cube(_segments(spark, tables_dir), fresh_folder(spark, "dashboard-cube")))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_summary(_segments(spark, tables_dir))


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_profile(_segments(spark, tables_dir))


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_revenue(_segments(spark, tables_dir))


def segment_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_insights(_segments(spark, tables_dir))


def format_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.format_findings(_segments(spark, tables_dir))


def country_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_options(_segments(spark, tables_dir))


def filter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filter_bounds(_segments(spark, tables_dir))


def category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_mix(_segments(spark, tables_dir))


def top_countries_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_by_revenue(_segments(spark, tables_dir), 10)


def top_countries_by_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_by_customers(_segments(spark, tables_dir), 10)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview_rows(_segments(spark, tables_dir))


def customer_table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_table_shape(_segments(spark, tables_dir))


def describe_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(_segments(spark, tables_dir), DESCRIBED_COLUMNS)


def approx_describe_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(_segments(spark, tables_dir), DESCRIBED_COLUMNS, approximate=True)


def rfm_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(_segments(spark, tables_dir), RFM_COLUMNS)


def rfm_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.equal_width_histograms(_segments(spark, tables_dir), RFM_COLUMNS, 40)


def clv_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean six-month value per k-means segment with its share of all value."""
    return reports.clv_by_segment(_segments(spark, tables_dir))


def clv_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = _segments(spark, tables_dir)
    chosen = reports.select_segment_column(labels)
    return profiling.box_stats(labels.withColumnRenamed(chosen, "Segment"), "Segment", "CLV_6m")


# --------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect, view ``customer_segments``), used by the tests
# --------------------------------------------------------------------------

SELECT_SEGMENT_COLUMN_SQL = "SELECT CustomerID, Cluster_KMeans AS Segment FROM customer_segments"

FILTER_CUSTOMERS_SQL = """
SELECT * FROM customer_segments
WHERE PrimaryCountry IN ('United Kingdom', 'Germany', 'France', 'EIRE')
  AND CLV_6m >= 50.0 AND Frequency >= 2
"""

RECENCY_FREQUENCY_POINTS_SQL = """
SELECT CustomerID, Recency, Frequency, Monetary, CLV_6m, PrimaryCountry, Cluster_KMeans AS Segment
FROM customer_segments
"""

MONETARY_CLV_POINTS_SQL = """
SELECT CustomerID, Monetary, CLV_6m, Recency, Frequency, Cluster_KMeans AS Segment
FROM customer_segments WHERE CLV_6m IS NOT NULL
"""

KPIS_SQL = """
SELECT CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       CAST(coalesce(sum(Monetary), 0) AS DOUBLE) AS TotalRevenue,
       avg(CLV_6m) AS AvgCLV
FROM customer_segments
"""

_SEGMENT_AGG_SQL = """
SELECT Cluster_KMeans AS Segment, CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers,
       sum(Monetary) AS TotalRevenue, avg(Recency) AS AvgRecency, avg(Frequency) AS AvgFrequency,
       avg(Monetary) AS AvgMonetary, avg(CLV_6m) AS AvgCLV
FROM customer_segments GROUP BY Cluster_KMeans
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT Segment, Customers, TotalRevenue, AvgRecency, AvgFrequency, AvgCLV
FROM ({_SEGMENT_AGG_SQL}) ORDER BY Segment
"""

SEGMENT_PROFILE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalRevenue DESC, Segment) AS INTEGER) AS rank,
       Segment, Customers, TotalRevenue, AvgRecency, AvgFrequency, AvgMonetary, AvgCLV
FROM ({_SEGMENT_AGG_SQL}) ORDER BY rank
"""

SEGMENT_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalRevenue DESC, Segment) AS INTEGER) AS rank,
       Segment, TotalRevenue AS Revenue
FROM ({_SEGMENT_AGG_SQL}) ORDER BY rank
"""

SEGMENT_INSIGHTS_SQL = f"""
WITH s AS ({_SEGMENT_AGG_SQL})
SELECT (SELECT Segment FROM s ORDER BY TotalRevenue DESC, Segment LIMIT 1) AS TopRevenueSegment,
       CASE WHEN sum(TotalRevenue) > 0 THEN max(TotalRevenue) / sum(TotalRevenue) ELSE 0.0 END AS TopRevenueShare,
       (SELECT Segment FROM s WHERE AvgCLV IS NOT NULL ORDER BY AvgCLV DESC, Segment LIMIT 1) AS TopCLVSegment,
       max(AvgCLV) AS TopCLVValue,
       CAST(sum(Customers) AS BIGINT) AS Customers,
       CAST(count(*) AS BIGINT) AS Segments
FROM s HAVING count(*) > 0
"""

COUNTRY_OPTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PrimaryCountry) AS INTEGER) AS position, PrimaryCountry
FROM (SELECT DISTINCT PrimaryCountry FROM customer_segments WHERE PrimaryCountry IS NOT NULL)
ORDER BY position
"""

CATEGORY_MIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS Feature, avg({c}) AS AvgShare FROM customer_segments" for c in SHARE_COLUMNS)
CATEGORY_MIX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY AvgShare DESC, Feature) AS INTEGER) AS rank, Feature, AvgShare
FROM ({CATEGORY_MIX_SQL}) ORDER BY rank
"""

TOP_COUNTRIES_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, PrimaryCountry) AS INTEGER) AS rank, PrimaryCountry, Revenue
FROM (SELECT PrimaryCountry, sum(Monetary) AS Revenue FROM customer_segments
      WHERE PrimaryCountry IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

TOP_COUNTRIES_BY_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CustomerCount DESC, PrimaryCountry) AS INTEGER) AS rank, PrimaryCountry, CustomerCount
FROM (SELECT PrimaryCountry, CAST(count(*) AS BIGINT) AS CustomerCount FROM customer_segments
      WHERE PrimaryCountry IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

PREVIEW_ROWS_SQL = "SELECT * FROM customer_segments ORDER BY CustomerID LIMIT 5"

CUSTOMER_TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(15 AS INTEGER) AS columns,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers
FROM customer_segments
"""

DESCRIBE_CUSTOMERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS Feature, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max
FROM customer_segments""" for c in DESCRIBED_COLUMNS)

RFM_CORRELATION_SQL = "\nUNION ALL\n".join(
    (f"SELECT '{x}' AS X, '{y}' AS Y, CASE WHEN min({x}) < max({x}) THEN 1.0 END AS Correlation "
     f"FROM customer_segments WHERE {x} IS NOT NULL"
     if x == y else
     f"SELECT '{x}' AS X, '{y}' AS Y, CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) "
     f"THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END AS Correlation "
     f"FROM customer_segments WHERE {x} IS NOT NULL AND {y} IS NOT NULL")
    for x in RFM_COLUMNS for y in RFM_COLUMNS)

CLV_BOX_STATS_SQL = """
WITH v AS (SELECT Cluster_KMeans AS Segment, CLV_6m AS v FROM customer_segments WHERE CLV_6m IS NOT NULL),
q AS (SELECT Segment, CAST(count(*) AS BIGINT) AS N, quantile_cont(v, 0.25) AS Q1, quantile_cont(v, 0.5) AS Median,
             quantile_cont(v, 0.75) AS Q3 FROM v GROUP BY Segment),
f AS (SELECT *, Q1 - 1.5 * (Q3 - Q1) AS lo, Q3 + 1.5 * (Q3 - Q1) AS hi FROM q)
SELECT f.Segment, f.N, f.Q1, f.Median, f.Q3,
       min(v.v) FILTER (WHERE v.v >= f.lo) AS WhiskerLow,
       max(v.v) FILTER (WHERE v.v <= f.hi) AS WhiskerHigh,
       CAST(count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS BIGINT) AS Outliers
FROM f JOIN v USING (Segment)
GROUP BY f.Segment, f.N, f.Q1, f.Median, f.Q3
"""


def histogram_sql(table: str, column: str, bins: int, source: str | None = None) -> str:
    """Equal-width histogram of one column in DuckDB SQL (``source`` overrides the FROM clause)."""
    source = source or table
    return f"""
SELECT * FROM (
WITH x AS (SELECT CAST({column} AS DOUBLE) AS x FROM {source}),
raw AS (SELECT min(x) AS a, max(x) AS b FROM x WHERE x IS NOT NULL),
sw AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo,
              ((CASE WHEN a = b THEN b + 0.5 ELSE b END) - (CASE WHEN a = b THEN a - 0.5 ELSE a END)) / {bins}.0 AS w
       FROM raw),
g AS (SELECT x.x, sw.lo, sw.w,
             least(greatest(CAST(floor((x.x - sw.lo) / sw.w) AS BIGINT) + 1, 1), {bins}) AS g
      FROM x, sw WHERE x.x IS NOT NULL),
binned AS (SELECT CASE WHEN x < lo + (g - 1) * w THEN g - 1
                       WHEN x >= lo + g * w AND g < {bins} THEN g + 1 ELSE g END AS bin FROM g),
c AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT '{column}' AS Feature, CAST(b.bin AS INTEGER) AS Bin,
       sw.lo + (b.bin - 1) * sw.w AS Lower, sw.lo + b.bin * sw.w AS Upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS Count
FROM sw CROSS JOIN range(1, {bins + 1}) b(bin) LEFT JOIN c ON c.bin = b.bin)
"""


RFM_HISTOGRAMS_SQL = "\nUNION ALL\n".join(histogram_sql("customer_segments", c, 40) for c in RFM_COLUMNS)


DASHBOARD_DEFAULT_VIEW_SQL = """
SELECT * FROM customer_segments
WHERE PrimaryCountry IS NOT NULL
  AND CLV_6m >= (SELECT round_even(min(CLV_6m), 2) FROM customer_segments)
  AND Frequency >= (SELECT min(Frequency) FROM customer_segments)
"""

FILTER_BOUNDS_SQL = """
SELECT round_even(min(CLV_6m), 2) AS MinCLV, round_even(max(CLV_6m), 2) AS MaxCLV,
       CASE WHEN max(CLV_6m) > 1000 THEN 10.0 ELSE 1.0 END AS CLVStep,
       CAST(min(Frequency) AS BIGINT) AS MinFrequency, CAST(max(Frequency) AS BIGINT) AS MaxFrequency
FROM customer_segments
"""


CLV_BY_SEGMENT_SQL = """
SELECT Cluster_KMeans AS Segment, CAST(count(CLV_6m) AS BIGINT) AS CustomersWithCLV,
       coalesce(sum(CLV_6m), 0.0) AS TotalCLV, avg(CLV_6m) AS AvgCLV,
       CASE WHEN (SELECT sum(CLV_6m) FROM customer_segments) > 0
            THEN coalesce(sum(CLV_6m), 0.0) / (SELECT sum(CLV_6m) FROM customer_segments) ELSE 0.0 END AS CLVShare
FROM customer_segments GROUP BY Cluster_KMeans ORDER BY Segment
"""


DROP_INCOMPLETE_RFM_SQL = """
SELECT * FROM customer_segments WHERE Recency IS NOT NULL AND Frequency IS NOT NULL AND Monetary IS NOT NULL
"""

FILL_MISSING_FEATURES_SQL = """
SELECT CustomerID, Recency, Frequency, Monetary,
       coalesce(CatShare_Bags, 0.0) AS CatShare_Bags, coalesce(CatShare_HomeDecor, 0.0) AS CatShare_HomeDecor,
       coalesce(CatShare_Kitchen, 0.0) AS CatShare_Kitchen, coalesce(CatShare_Other, 0.0) AS CatShare_Other,
       coalesce(CatShare_Toys, 0.0) AS CatShare_Toys, PrimaryCountry, coalesce(IsUK, 0) AS IsUK, CLV_6m,
       Cluster_KMeans, Cluster_Hierarchical, Cluster_GMM
FROM customer_segments
"""

SELECT_FEATURES_SQL = """
SELECT CustomerID, Recency, Frequency, Monetary, IsUK, CatShare_Bags, CatShare_HomeDecor, CatShare_Kitchen,
       CatShare_Other, CatShare_Toys
FROM customer_segments
"""
