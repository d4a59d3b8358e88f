"""Reports over the customer segment table: dashboard views, KPIs and findings.

The segment table has one row per customer.  Every report is either a
projection/filter of it or an aggregate whose size is bounded by the
number of segments or countries.  Figures that must be rounded the way
the dashboard displays them (from the exact binary value, halves to
even) are rounded by a small Python helper applied to the handful of
aggregated values only.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.profiling import box_stats
from basketry.schemas import SHARE_COLUMNS

KMEANS_LABEL = "Cluster_KMeans"
LABEL_PREFIX = "Cluster_"


def _round_exact(series: pd.Series, digits: int) -> pd.Series:
    quantum = Decimal(1).scaleb(-digits)
    return series.map(lambda v: None if v is None or pd.isna(v)
                      else float(Decimal(float(v)).quantize(quantum, rounding=ROUND_HALF_EVEN)))


@F.pandas_udf(T.DoubleType())
def _round2_exact(values: pd.Series) -> pd.Series:
    return _round_exact(values, 2)


def round_half_even_2(c: Column) -> Column:
    """Round to 2 decimals from the exact binary value, halves to even (2.675 -> 2.67).

    Spark's ``round``/``bround`` work from the shortest decimal text of a
    double (2.675 -> 2.68), which is not what the dashboard shows.
    """
    return _round2_exact(c)


# --------------------------------------------------------------------------
# Choosing the segment column and filtering
# --------------------------------------------------------------------------

def select_segment_column(segments: DataFrame, requested: str | None = None) -> str:
    """Name of the label column the reports use.

    A requested name must exist.  Otherwise the k-means column in any
    letter case, else the first column starting with 'Cluster_'; a table
    with no label column is an error.
    """
    columns = segments.columns
    if requested is not None:
        if requested not in columns:
            raise ValueError(f"segment column {requested!r} not in table")
        return requested
    for name in columns:
        if name.lower() == KMEANS_LABEL.lower():
            return name
    for name in columns:
        if name.startswith(LABEL_PREFIX):
            return name
    raise ValueError("the segment table has no Cluster_ column")


def segment_labels(segments: DataFrame, requested: str | None = None) -> DataFrame:
    """CustomerID with the chosen labels as ``Segment``."""
    chosen = select_segment_column(segments, requested)
    return segments.select("CustomerID", F.col(chosen).cast("int").alias("Segment"))


def filter_customers(segments: DataFrame, countries=None, min_clv: float | None = None,
                     min_frequency: int | None = None) -> DataFrame:
    """The dashboard filters, applied together.

    An empty or missing country list means no country filter; a non-empty
    list drops null countries.  A minimum CLV drops null CLV.  Loosening
    any filter never removes a row.
    """
    cond = F.lit(True)
    if countries:
        cond = cond & F.col("PrimaryCountry").isin(list(countries))
    if min_clv is not None:
        cond = cond & (F.col("CLV_6m") >= F.lit(float(min_clv)))
    if min_frequency is not None:
        cond = cond & (F.col("Frequency") >= F.lit(int(min_frequency)))
    return segments.filter(F.coalesce(cond, F.lit(False)))


def default_view(segments: DataFrame) -> DataFrame:
    """The dashboard's opening view under its default filters.

    Countries default to every known country (null countries go), minimum
    CLV to the smallest CLV rounded to cents (null CLV goes, and so does
    the lowest customer when rounding went up), minimum frequency to the
    smallest frequency.  The defaults are scalar subqueries, so the view
    stays one lazy plan.
    """
    min_clv = round_half_even_2(F.min("CLV_6m"))
    threshold = segments.select(min_clv).scalar()
    min_freq = segments.select(F.min("Frequency")).scalar()
    return segments.filter(F.col("PrimaryCountry").isNotNull()
                           & (F.col("CLV_6m") >= threshold)
                           & (F.col("Frequency") >= min_freq))


def recency_frequency_points(segments: DataFrame, label: str | None = None) -> DataFrame:
    chosen = select_segment_column(segments, label)
    return segments.select("CustomerID", "Recency", "Frequency", "Monetary", "CLV_6m", "PrimaryCountry",
                           F.col(chosen).cast("int").alias("Segment"))


def monetary_clv_points(segments: DataFrame, label: str | None = None) -> DataFrame:
    chosen = select_segment_column(segments, label)
    return (segments.filter(F.col("CLV_6m").isNotNull())
            .select("CustomerID", "Monetary", "CLV_6m", "Recency", "Frequency",
                    F.col(chosen).cast("int").alias("Segment")))


# --------------------------------------------------------------------------
# Headline figures and per-segment summaries
# --------------------------------------------------------------------------

def kpis(segments: DataFrame) -> DataFrame:
    """Customers, total revenue (0 when empty) and mean non-null CLV (null when none)."""
    return segments.agg(
        F.count_distinct("CustomerID").cast("bigint").alias("Customers"),
        F.coalesce(F.sum("Monetary"), F.lit(0.0)).alias("TotalRevenue"),
        F.avg("CLV_6m").alias("AvgCLV"))


def _segment_aggregates(segments: DataFrame, label: str | None) -> DataFrame:
    chosen = select_segment_column(segments, label)
    return (segments.groupBy(F.col(chosen).cast("int").alias("Segment"))
            .agg(F.count_distinct("CustomerID").cast("bigint").alias("Customers"),
                 F.sum("Monetary").alias("TotalRevenue"),
                 F.avg("Recency").alias("AvgRecency"),
                 F.avg("Frequency").alias("AvgFrequency"),
                 F.avg("Monetary").alias("AvgMonetary"),
                 F.avg("CLV_6m").alias("AvgCLV")))


def segment_summary(segments: DataFrame, label: str | None = None) -> DataFrame:
    return (_segment_aggregates(segments, label)
            .select("Segment", "Customers", "TotalRevenue", "AvgRecency", "AvgFrequency", "AvgCLV")
            .orderBy("Segment"))


def _revenue_rank() -> Column:
    return F.row_number().over(Window.orderBy(F.desc("TotalRevenue"), F.asc("Segment"))).cast("int")


def segment_profile(segments: DataFrame, label: str | None = None) -> DataFrame:
    """Segment summary plus mean spend, ranked by revenue (window over a few rows)."""
    return (_segment_aggregates(segments, label)
            .select(_revenue_rank().alias("rank"), "Segment", "Customers", "TotalRevenue",
                    "AvgRecency", "AvgFrequency", "AvgMonetary", "AvgCLV")
            .orderBy("rank"))


def segment_revenue(segments: DataFrame, label: str | None = None) -> DataFrame:
    """Absolute revenue per segment, largest first."""
    chosen = select_segment_column(segments, label)
    per = segments.groupBy(F.col(chosen).cast("int").alias("Segment")).agg(F.sum("Monetary").alias("TotalRevenue"))
    return (per.select(_revenue_rank().alias("rank"), "Segment", F.col("TotalRevenue").alias("Revenue"))
            .orderBy("rank"))


def segment_insights(segments: DataFrame, label: str | None = None) -> DataFrame:
    """Top-revenue segment and share, top mean-CLV segment, customer and segment counts.

    Computed from the per-segment summary (a handful of rows); an empty
    table gives no row.
    """
    summary = _segment_aggregates(segments, label)
    total = F.sum("TotalRevenue")
    top_rev = F.min_by("Segment", F.struct(-F.col("TotalRevenue"), F.col("Segment")))
    top_rev_value = F.max("TotalRevenue")
    clv_key = F.struct(-F.col("AvgCLV"), F.col("Segment"))
    return (summary.agg(
        top_rev.alias("TopRevenueSegment"),
        F.when(total > 0, top_rev_value / total).otherwise(F.lit(0.0)).alias("TopRevenueShare"),
        F.min_by(F.when(F.col("AvgCLV").isNotNull(), F.col("Segment")),
                 F.when(F.col("AvgCLV").isNotNull(), clv_key)).alias("TopCLVSegment"),
        F.max("AvgCLV").alias("TopCLVValue"),
        F.sum("Customers").cast("bigint").alias("Customers"),
        F.count(F.lit(1)).cast("bigint").alias("Segments"))
        .filter(F.col("Segments") > 0))


def _whole_with_commas(c: Column) -> Column:
    # Rounding to a whole number: every double with a .5 fraction is exact in
    # binary, so Spark's half-even bround already works on the exact value.
    return F.format_number(F.bround(c, 0), 0)


def format_findings(segments: DataFrame, label: str | None = None) -> DataFrame:
    """Display text for the KPIs and findings: thousands separators, whole numbers, whole percent."""
    figures = kpis(segments)
    insights = segment_insights(segments, label)
    customers = figures.select("Customers").scalar()
    revenue = figures.select("TotalRevenue").scalar()
    avg_clv = figures.select("AvgCLV").scalar()
    share = insights.select("TopRevenueShare").scalar()
    top_clv = insights.select("TopCLVValue").scalar()
    spark = segments.sparkSession
    return spark.range(1).select(
        F.format_number(customers, 0).alias("CustomersText"),
        _whole_with_commas(revenue).alias("RevenueText"),
        F.coalesce(_whole_with_commas(avg_clv), F.lit("N/A")).alias("AvgCLVText"),
        F.concat(F.format_number(F.bround(share * 100.0, 0), 0), F.lit("%")).alias("ShareText"),
        _whole_with_commas(top_clv).alias("TopCLVText"))


# --------------------------------------------------------------------------
# Countries, filters and category mix
# --------------------------------------------------------------------------

def country_options(segments: DataFrame) -> DataFrame:
    """Distinct known primary countries, numbered in code-point order."""
    countries = segments.filter(F.col("PrimaryCountry").isNotNull()).select("PrimaryCountry").distinct()
    return (countries.select(F.row_number().over(Window.orderBy("PrimaryCountry")).cast("int").alias("position"),
                             "PrimaryCountry")
            .orderBy("position"))


def filter_bounds(segments: DataFrame) -> DataFrame:
    """Ranges and step of the dashboard's CLV and frequency sliders."""
    stats = segments.agg(F.min("CLV_6m").alias("lo"), F.max("CLV_6m").alias("hi"),
                         F.min("Frequency").alias("MinFrequency"), F.max("Frequency").alias("MaxFrequency"))
    return stats.select(
        round_half_even_2(F.col("lo")).alias("MinCLV"),
        round_half_even_2(F.col("hi")).alias("MaxCLV"),
        F.when(F.col("hi") > 1000, F.lit(10.0)).otherwise(F.lit(1.0)).alias("CLVStep"),
        F.col("MinFrequency").cast("bigint"), F.col("MaxFrequency").cast("bigint"))


def category_mix(segments: DataFrame, columns=tuple(SHARE_COLUMNS)) -> DataFrame:
    """Unweighted mean of each category share over customers, highest first."""
    means = segments.agg(*[F.avg(c).alias(c) for c in columns])
    long = means.select(F.inline(F.array(*[F.struct(F.lit(c).alias("Feature"), F.col(c).alias("AvgShare"))
                                           for c in columns])))
    return (long.select(F.row_number().over(Window.orderBy(F.desc("AvgShare"), F.asc("Feature"))).cast("int").alias("rank"),
                        "Feature", "AvgShare")
            .orderBy("rank"))


def top_countries_by_revenue(segments: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with most spend, each customer's whole spend credited to its primary country."""
    per = (segments.filter(F.col("PrimaryCountry").isNotNull())
           .groupBy("PrimaryCountry").agg(F.sum("Monetary").alias("Revenue")))
    ranked = per.orderBy(F.desc("Revenue"), F.asc("PrimaryCountry")).limit(n)
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("Revenue"), F.asc("PrimaryCountry")))
                         .cast("int").alias("rank"), "PrimaryCountry", "Revenue").orderBy("rank")


def top_countries_by_customers(segments: DataFrame, n: int = 10) -> DataFrame:
    """The n most common known primary countries."""
    per = (segments.filter(F.col("PrimaryCountry").isNotNull())
           .groupBy("PrimaryCountry").agg(F.count(F.lit(1)).cast("bigint").alias("CustomerCount")))
    ranked = per.orderBy(F.desc("CustomerCount"), F.asc("PrimaryCountry")).limit(n)
    return ranked.select(F.row_number().over(Window.orderBy(F.desc("CustomerCount"), F.asc("PrimaryCountry")))
                         .cast("int").alias("rank"), "PrimaryCountry", "CustomerCount").orderBy("rank")


def preview_rows(segments: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest CustomerID (top-k, not a full sort)."""
    return segments.orderBy("CustomerID").limit(n)


def customer_table_shape(segments: DataFrame) -> DataFrame:
    """Rows, columns and distinct customers; rows == customers means one row per customer."""
    return segments.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                        F.lit(len(segments.columns)).cast("int").alias("columns"),
                        F.count_distinct("CustomerID").cast("bigint").alias("customers"))


def clv_by_segment(segments: DataFrame, label: str | None = None) -> DataFrame:
    """Six-month value per segment: customers with a value, its total and mean, and the share of all value."""
    chosen = select_segment_column(segments, label)
    per = (segments.groupBy(F.col(chosen).cast("int").alias("Segment"))
           .agg(F.count("CLV_6m").cast("bigint").alias("CustomersWithCLV"),
                F.coalesce(F.sum("CLV_6m"), F.lit(0.0)).alias("TotalCLV"),
                F.avg("CLV_6m").alias("AvgCLV")))
    total = segments.select(F.sum("CLV_6m")).scalar()
    return (per.withColumn("CLVShare", F.when(total > 0, F.col("TotalCLV") / total).otherwise(F.lit(0.0)))
            .orderBy("Segment"))


def dashboard_reports(view: DataFrame, label: str | None = None, countries: int = 15) -> DataFrame:
    """Every figure of the dashboard over one filtered view, as (Report, Item, Measure, Value).

    ``view`` is a segment table after any filters.  Item names the segment
    or country that a figure belongs to and is empty for figures of the
    whole view.  An empty view has headline figures only.
    """
    chosen = select_segment_column(view, label)
    summary = segment_summary(view, label)
    boxes = box_stats(view.withColumn("Segment", F.col(chosen).cast("int")), "Segment", "CLV_6m")

    def long(report: str, table: DataFrame, item: Column, measures: list[str]) -> DataFrame:
        figures = F.array(*[F.struct(F.lit(m).alias("Measure"), F.col(m).cast("double").alias("Value")) for m in measures])
        return table.select(F.lit(report).alias("Report"), item.cast("string").alias("Item"), F.inline(figures))

    headline, findings = kpis(view), segment_insights(view, label)
    parts = [long("kpis", headline, F.lit(""), headline.columns),
             long("findings", findings, F.lit(""), findings.columns),
             long("segment_summary", summary, F.col("Segment"), summary.columns[1:]),
             long("clv_boxes", boxes, F.col("Segment"), boxes.columns[1:]),
             long("country_revenue", top_countries_by_revenue(view, countries), F.col("PrimaryCountry"), ["Revenue"])]
    return reduce(DataFrame.unionByName, parts)
