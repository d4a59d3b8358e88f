"""Jobs over raw invoice lines about customers' habits: returns, reorders, discounts, monthly history and stored segments.

Each job takes ``(spark, tables_dir)``.  Beside each that plain SQL can
state stands that SQL (``*_SQL``, DuckDB dialect), which the tests compare
with the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, clustering, features, habits
from basketry.plans.lines import CLEAN_TRANSACTIONS_SQL, CUSTOMER_FEATURES_SQL
from basketry.schemas import CLUSTER_FEATURES
from basketry.session import cut_lineage, fresh_folder, release
from basketry.sources.tables import read_customer_segments, read_invoice_lines


def trace_returns(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``purchases`` and ``unmatched_returns`` under ``output_dir`` and return the purchases as written."""
    spark = lines.sparkSession
    traced = cut_lineage(habits.returns_by_purchase(cleaning.clean_stored_lines(lines), habits.returned_lines(lines)))
    habits.purchases_after_returns(traced).write.mode("overwrite").parquet(f"{output_dir}/purchases")
    habits.unmatched_returns(traced).write.mode("overwrite").parquet(f"{output_dir}/unmatched_returns")
    release(traced)
    return spark.read.parquet(f"{output_dir}/purchases")


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the units that were returned later (tables under the checkpoint folder)."""
    return trace_returns(read_invoice_lines(spark, tables_dir), fresh_folder(spark, "returns"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly snapshots of every customer with their next 90 days, as training data for churn models."""
    lines = read_invoice_lines(spark, tables_dir)
    return habits.customer_history(cleaning.clean_stored_lines(lines), cleaning.latest_clean_time(lines))


def discount_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the share of their spend at reduced prices, for clearance campaigns."""
    return habits.discount_shoppers(cleaning.clean_stored_lines(read_invoice_lines(spark, tables_dir)))


def replenishment_reminders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers buy again and again, and how far the next purchase is overdue."""
    lines = read_invoice_lines(spark, tables_dir)
    return habits.replenishment_reminders(cleaning.clean_stored_lines(lines), cleaning.latest_clean_time(lines))


def place_in_segments(customers: DataFrame, stored: DataFrame, label: str = "Cluster_KMeans") -> DataFrame:
    """The stored segment whose centre is nearest to each customer, without fitting anything again.

    Both tables are standardised with the stored table's means and
    deviations.  Ties go to the lower segment number; without stored
    customers, segment and distance are null.
    """
    dims = len(CLUSTER_FEATURES)
    scaler = clustering.fit_scaler(stored, CLUSTER_FEATURES)
    names = clustering.feature_columns(dims)
    members = clustering.scaled_points(stored.withColumn("CustomerID", F.col(label)), scaler).withColumnRenamed("CustomerID", "segment")
    centres = members.groupBy("segment").agg(*[F.avg(name).alias(name) for name in names]).collect()
    distances = [F.struct(F.sqrt(sum((F.col(name) - F.lit(centre[name])) ** 2 for name in names)).alias("distance"),
                          F.lit(centre["segment"]).cast("int").alias("segment")) for centre in centres]
    nearest = F.array_min(F.array(*distances)) if distances else F.lit(None).cast("struct<distance: double, segment: int>")
    return (clustering.scaled_points(customers, scaler).withColumn("nearest", nearest)
            .select("CustomerID", F.col("nearest.segment").alias("Segment"), F.col("nearest.distance").alias("Distance")))


def assign_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's customers placed in the segments of the stored segment table."""
    lines = read_invoice_lines(spark, tables_dir)
    customers = features.customer_features(cleaning.clean_stored_lines(lines))
    return place_in_segments(customers, read_customer_segments(spark, tables_dir))


CUSTOMER_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
ends AS (SELECT min(InvoiceDate) AS earliest, max(InvoiceDate) AS latest FROM clean),
grid AS (SELECT unnest(generate_series(date_trunc('month', earliest) + INTERVAL 1 MONTH, date_trunc('month', latest), INTERVAL 1 MONTH)) AS s FROM ends),
per AS (
  SELECT s, CustomerID, max(InvoiceDate) FILTER (WHERE InvoiceDate < s) AS last_at,
         count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceDate < s) AS Frequency,
         sum(TotalPrice) FILTER (WHERE InvoiceDate < s) AS Monetary,
         count(DISTINCT InvoiceNo) FILTER (WHERE InvoiceDate >= s AND InvoiceDate < s + INTERVAL 90 DAY) AS orders,
         coalesce(sum(TotalPrice) FILTER (WHERE InvoiceDate >= s AND InvoiceDate < s + INTERVAL 90 DAY), 0) AS revenue
  FROM grid CROSS JOIN clean GROUP BY ALL)
SELECT CAST(s AS DATE) AS snapshot, CustomerID,
       CAST(floor(date_diff('microsecond', last_at, s) / 86400000000.0) AS BIGINT) AS Recency, Frequency, Monetary,
       CASE WHEN s + INTERVAL 90 DAY <= latest THEN orders END AS OrdersNext90,
       CASE WHEN s + INTERVAL 90 DAY <= latest THEN revenue END AS RevenueNext90
FROM per, ends WHERE last_at IS NOT NULL
"""

DISCOUNT_SHOPPERS_SQL = f"""
WITH line AS (SELECT *, median(UnitPrice) OVER (PARTITION BY StockCode) AS usual
              FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE regexp_matches(StockCode, '^[0-9]')),
per AS (SELECT CustomerID, coalesce(sum(TotalPrice) FILTER (WHERE UnitPrice < usual), 0) AS DiscountRevenue, sum(TotalPrice) AS spent,
               coalesce(sum(Quantity * (usual - UnitPrice)) FILTER (WHERE UnitPrice < usual), 0) AS Saved
        FROM line GROUP BY CustomerID)
SELECT CustomerID, DiscountRevenue, DiscountRevenue / spent AS DiscountShare, Saved, DiscountRevenue / spent > 0.5 AS DiscountDriven FROM per
"""

REPLENISHMENT_REMINDERS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
bought AS (SELECT DISTINCT CustomerID, StockCode, CAST(InvoiceDate AS DATE) AS day FROM clean WHERE regexp_matches(StockCode, '^[0-9]')),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY CustomerID, StockCode ORDER BY day) AS gap FROM bought)
SELECT CustomerID, StockCode, count(*) AS PurchaseDates, max(day) AS LastBought, median(gap) AS TypicalGap,
       (SELECT CAST(max(InvoiceDate) AS DATE) FROM clean) - max(day) - median(gap) AS DaysOverdue
FROM gaps GROUP BY CustomerID, StockCode HAVING count(*) >= 3
"""


def _assign_segments_sql() -> str:
    def each(template: str, joint: str = ", ") -> str:
        return joint.join(template.format(c=name) for name in CLUSTER_FEATURES)

    scaled = each("coalesce((t.{c} - m_{c}) / s_{c}, 0) AS {c}")
    squares = each("(p.{c} - c.{c}) ** 2", " + ")
    return f"""
WITH stats AS (SELECT {each("avg({c}) AS m_{c}, CASE WHEN min({c}) < max({c}) THEN stddev_pop({c}) END AS s_{c}")} FROM customer_segments),
centre AS (SELECT Segment, {each("avg({c}) AS {c}")} FROM (SELECT Cluster_KMeans AS Segment, {scaled} FROM customer_segments t, stats) GROUP BY Segment),
point AS (SELECT CustomerID, {scaled} FROM ({CUSTOMER_FEATURES_SQL}) t, stats)
SELECT CustomerID, CAST(Segment AS INTEGER) AS Segment, sqrt({squares}) AS Distance
FROM point p LEFT JOIN centre c ON true
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY Distance, Segment) = 1
"""


ASSIGN_SEGMENTS_SQL = _assign_segments_sql()
