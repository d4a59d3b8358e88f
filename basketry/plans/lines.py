"""Jobs over raw invoice lines: cleaning, its audit tables and customer features.

Each job takes ``(spark, tables_dir)``, reads ``invoice_lines`` from that
folder and returns a lazy DataFrame.  Beside each job that has an exact
relational definition sits the same computation in plain SQL
(``*_SQL``), written for DuckDB over a view named ``invoice_lines``; the
test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, features, products, profiling
from basketry.session import cut_lineage
from basketry.sources.tables import read_invoice_lines


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_stored_lines(read_invoice_lines(spark, tables_dir))


def _clean_and_latest(spark: SparkSession, tables_dir: str):
    """Clean lines and their latest timestamp (a cheap scalar over the raw lines)."""
    lines = read_invoice_lines(spark, tables_dir)
    return cleaning.clean_stored_lines(lines), cleaning.latest_clean_time(lines)


# --------------------------------------------------------------------------
# Cleaning rules one at a time
# --------------------------------------------------------------------------

def drop_missing_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that carry a customer number."""
    return cleaning.drop_missing_customer(read_invoice_lines(spark, tables_dir))


def filter_positive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with a positive quantity and a positive unit price."""
    return cleaning.filter_positive_lines(read_invoice_lines(spark, tables_dir))


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct business lines, ignoring which file delivered them."""
    return cleaning.dedupe_transactions(read_invoice_lines(spark, tables_dir))


def normalize_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw customer numbers with their whole-number text."""
    return cleaning.customer_id_mapping(read_invoice_lines(spark, tables_dir))


def normalize_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw country texts with their cleaned value."""
    return cleaning.country_mapping(read_invoice_lines(spark, tables_dir))


def categorize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product descriptions with their keyword category."""
    return features.categorize_products(read_invoice_lines(spark, tables_dir))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid purchase lines with line revenue."""
    return _clean(spark, tables_dir)


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule and what remains."""
    return cleaning.cleaning_report(read_invoice_lines(spark, tables_dir))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw lines with the rule that rejected them, stored for review and returned as read back."""
    return cut_lineage(cleaning.quarantine_invalid_lines(read_invoice_lines(spark, tables_dir)), spark)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and time span before and after cleaning."""
    return cleaning.dataset_overview(read_invoice_lines(spark, tables_dir))


def approx_line_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact clean size and revenue with sketched distinct counts."""
    return cleaning.approx_line_overview(_clean(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and present-value count of every raw column."""
    return profiling.column_profile(read_invoice_lines(spark, tables_dir))


def line_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of clean Quantity and UnitPrice."""
    lines = read_invoice_lines(spark, tables_dir)
    # Repeated lines do not change the extremes, so only the counts need deduplicated lines.
    valid = cleaning.filter_positive_lines(cleaning.drop_missing_customer(lines))
    return profiling.equal_width_histograms(cleaning.clean_stored_lines(lines), ["Quantity", "UnitPrice"], 50, bounds_from=valid)


# --------------------------------------------------------------------------
# Customer features
# --------------------------------------------------------------------------

def reference_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation end and recency reference date."""
    lines = read_invoice_lines(spark, tables_dir)
    latest = cleaning.latest_clean_time(lines)
    return spark.range(1).select(latest.alias("observation_end"),
                                 features.reference_from_latest(latest).alias("reference_date"))


def rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer."""
    clean, latest = _clean_and_latest(spark, tables_dir)
    return features.rfm(clean, features.reference_from_latest(latest))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer and product category."""
    return features.category_revenue(_clean(spark, tables_dir))


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of spend per category, one wide row per customer."""
    return features.category_shares(_clean(spark, tables_dir))


def customer_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer and known country."""
    return features.customer_country_revenue(_clean(spark, tables_dir))


def primary_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main country per customer and the home flag."""
    return features.primary_country(_clean(spark, tables_dir))


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide feature row per customer used by CLV and clustering."""
    clean, latest = _clean_and_latest(spark, tables_dir)
    return features.customer_features(clean, reference=features.reference_from_latest(latest))


def purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat-buyer summary feeding the lifetime-value models."""
    clean, latest = _clean_and_latest(spark, tables_dir)
    return features.purchase_summary(clean, end_day=F.to_date(latest))


def time_to_second_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between first and second order per customer."""
    return features.time_to_second_order(_clean(spark, tables_dir))


def retention_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90- and 180-day repeat-order rates."""
    clean, latest = _clean_and_latest(spark, tables_dir)
    return features.retention_rates(clean, observation_end=latest)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly repeat rates of each first-order month."""
    return features.cohort_retention(_clean(spark, tables_dir))


def category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and share of each product category."""
    return features.category_trends(_clean(spark, tables_dir))


def reactivation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers quiet for 90 days at the start of each month, and how many came back in it."""
    return features.reactivation_rates(_clean(spark, tables_dir))


# --------------------------------------------------------------------------
# Products
# --------------------------------------------------------------------------

def also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often found in the same basket as each product."""
    return products.also_bought(_clean(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought and that go best with what they have."""
    return products.recommend_products(_clean(spark, tables_dir))


# --------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect, view ``invoice_lines``), used by the tests
# --------------------------------------------------------------------------

# Leading/trailing white space of any Unicode kind, in RE2 syntax.
_EDGE_SPACE_RE2 = r"^[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]+$"

_COUNTRY_SQL = (
    f"CASE WHEN regexp_replace(Country, '{_EDGE_SPACE_RE2}', '', 'g') "
    "IN ('', 'nan', 'NaN', 'NONE', 'None', 'Unspecified', 'UNSPECIFIED') THEN NULL "
    f"ELSE regexp_replace(Country, '{_EDGE_SPACE_RE2}', '', 'g') END"
)

_CLEAN_CTE = f"""
clean AS (
  SELECT d.*, d.Quantity * d.UnitPrice AS TotalPrice FROM (
    SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
           CAST(CAST(CustomerID AS HUGEINT) AS VARCHAR) AS CustomerID,
           {_COUNTRY_SQL} AS Country
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
      AND Quantity IS NOT NULL AND Quantity > 0
      AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
  ) d
)"""

_CATEGORY_SQL = """CASE
    WHEN lower(Description) LIKE '%bag%' OR lower(Description) LIKE '%wallet%' OR lower(Description) LIKE '%purse%' THEN 'Bags'
    WHEN lower(Description) LIKE '%mug%' OR lower(Description) LIKE '%cup%' OR lower(Description) LIKE '%plate%' OR lower(Description) LIKE '%bowl%' THEN 'Kitchen'
    WHEN lower(Description) LIKE '%lamp%' OR lower(Description) LIKE '%candle%' OR lower(Description) LIKE '%lantern%' OR lower(Description) LIKE '%light%' THEN 'HomeDecor'
    WHEN lower(Description) LIKE '%toy%' OR lower(Description) LIKE '%party%' OR lower(Description) LIKE '%game%' THEN 'Toys'
    ELSE 'Other' END"""

DROP_MISSING_CUSTOMER_SQL = """
SELECT * FROM invoice_lines WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
"""

FILTER_POSITIVE_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE Quantity > 0 AND UnitPrice > 0 AND NOT isnan(UnitPrice)
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines
"""

NORMALIZE_CUSTOMER_ID_SQL = """
SELECT DISTINCT CustomerID AS raw_customer_id, CAST(CAST(CustomerID AS HUGEINT) AS VARCHAR) AS CustomerID
FROM invoice_lines WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)
"""

NORMALIZE_COUNTRY_SQL = f"""
SELECT raw_country, {_COUNTRY_SQL.replace('Country', 'raw_country')} AS Country
FROM (SELECT DISTINCT Country AS raw_country FROM invoice_lines)
"""

CATEGORIZE_PRODUCTS_SQL = f"""
SELECT Description, {_CATEGORY_SQL} AS Category FROM (SELECT DISTINCT Description FROM invoice_lines)
"""

CLEAN_TRANSACTIONS_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean"

CLEANING_REPORT_SQL = f"""
WITH {_CLEAN_CTE},
counts AS (
  SELECT count(*) AS raw_rows,
         count(*) FILTER (WHERE CustomerID IS NULL OR isnan(CustomerID)) AS missing_customer,
         count(*) FILTER (WHERE NOT (CustomerID IS NULL OR isnan(CustomerID))
                          AND NOT (coalesce(Quantity > 0, false)
                                   AND coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false))) AS non_positive
  FROM invoice_lines
),
kept AS (SELECT count(*) AS clean_rows, coalesce(sum(TotalPrice), 0) AS clean_revenue,
                count(DISTINCT CustomerID) AS customers FROM clean)
SELECT CAST(raw_rows AS BIGINT) AS raw_rows, CAST(missing_customer AS BIGINT) AS missing_customer,
       CAST(non_positive AS BIGINT) AS non_positive,
       CAST(raw_rows - missing_customer - non_positive - clean_rows AS BIGINT) AS duplicates,
       CAST(clean_rows AS BIGINT) AS clean_rows, CAST(clean_revenue AS DOUBLE) AS clean_revenue,
       CAST(customers AS BIGINT) AS customers
FROM counts, kept
"""

QUARANTINE_INVALID_LINES_SQL = """
SELECT *, CASE WHEN CustomerID IS NULL OR isnan(CustomerID) THEN 'missing_customer'
               ELSE 'non_positive' END AS reason
FROM invoice_lines
WHERE (CustomerID IS NULL OR isnan(CustomerID))
   OR NOT (coalesce(Quantity > 0, false) AND coalesce(UnitPrice > 0 AND NOT isnan(UnitPrice), false))
"""

DATASET_OVERVIEW_SQL = f"""
WITH {_CLEAN_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM invoice_lines) AS raw_rows,
       CAST(count(*) AS BIGINT) AS clean_rows,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers,
       min(InvoiceDate) AS first_invoice_at, max(InvoiceDate) AS last_invoice_at
FROM clean
"""

REFERENCE_DATES_SQL = f"""
WITH {_CLEAN_CTE}
SELECT max(InvoiceDate) AS observation_end, max(InvoiceDate) + INTERVAL 24 HOUR AS reference_date FROM clean
"""

RFM_SQL = f"""
WITH {_CLEAN_CTE},
ref AS (SELECT max(InvoiceDate) + INTERVAL 24 HOUR AS reference_date FROM clean)
SELECT CustomerID,
       CAST(floor(date_diff('microsecond', max(InvoiceDate), (SELECT reference_date FROM ref)) / 86400000000.0) AS BIGINT) AS Recency,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
       sum(TotalPrice) AS Monetary
FROM clean GROUP BY CustomerID
"""

CATEGORY_REVENUE_SQL = f"""
WITH {_CLEAN_CTE}
SELECT CustomerID, {_CATEGORY_SQL} AS Category, sum(TotalPrice) AS Revenue
FROM clean GROUP BY 1, 2
"""

_SHARES_SQL = ",\n       ".join(
    f"coalesce(sum(TotalPrice) FILTER (WHERE {_CATEGORY_SQL} = '{name}') / nullif(sum(TotalPrice), 0), 0.0) AS CatShare_{name}"
    for name in ["Bags", "HomeDecor", "Kitchen", "Other", "Toys"])

CATEGORY_SHARES_SQL = f"""
WITH {_CLEAN_CTE}
SELECT CustomerID,
       {_SHARES_SQL}
FROM clean GROUP BY CustomerID
"""

CUSTOMER_COUNTRY_REVENUE_SQL = f"""
WITH {_CLEAN_CTE}
SELECT CustomerID, Country, sum(TotalPrice) AS Revenue FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2
"""

PRIMARY_COUNTRY_SQL = f"""
WITH {_CLEAN_CTE},
cc AS (SELECT CustomerID, Country, sum(TotalPrice) AS Revenue FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY round(Revenue, 6) DESC, Country) AS rn FROM cc)
SELECT CustomerID, Country AS PrimaryCountry, CAST(Country = 'United Kingdom' AS INTEGER) AS IsUK
FROM ranked WHERE rn = 1
"""

CUSTOMER_FEATURES_SQL = f"""
WITH {_CLEAN_CTE},
ref AS (SELECT max(InvoiceDate) + INTERVAL 24 HOUR AS reference_date FROM clean),
base AS (
  SELECT CustomerID,
         CAST(floor(date_diff('microsecond', max(InvoiceDate), (SELECT reference_date FROM ref)) / 86400000000.0) AS BIGINT) AS Recency,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
         sum(TotalPrice) AS Monetary,
         {_SHARES_SQL}
  FROM clean GROUP BY CustomerID),
cc AS (SELECT CustomerID, Country, sum(TotalPrice) AS Revenue FROM clean WHERE Country IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY round(Revenue, 6) DESC, Country) AS rn FROM cc)
SELECT b.*, r.Country AS PrimaryCountry, CAST(coalesce(r.Country = 'United Kingdom', false) AS INTEGER) AS IsUK
FROM base b LEFT JOIN ranked r ON b.CustomerID = r.CustomerID AND r.rn = 1
"""

PURCHASE_SUMMARY_SQL = f"""
WITH {_CLEAN_CTE},
days AS (SELECT CustomerID, CAST(InvoiceDate AS DATE) AS day, sum(TotalPrice) AS spend FROM clean GROUP BY 1, 2),
firsts AS (SELECT *, min(day) OVER (PARTITION BY CustomerID) AS first_day FROM days),
s AS (
  SELECT CustomerID, count(*) - 1 AS repeat_count,
         CAST(max(day) - min(day) AS DOUBLE) AS active_days,
         CAST((SELECT CAST(max(InvoiceDate) AS DATE) FROM clean) - min(day) AS DOUBLE) AS age_days,
         coalesce(avg(spend) FILTER (WHERE day > first_day), 0.0) AS repeat_value
  FROM firsts GROUP BY CustomerID)
SELECT CustomerID, CAST(repeat_count AS BIGINT) AS repeat_count, active_days, age_days, repeat_value
FROM s WHERE repeat_value > 0
"""

TIME_TO_SECOND_ORDER_SQL = f"""
WITH {_CLEAN_CTE},
orders AS (SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS order_at FROM clean GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY order_at, InvoiceNo) AS rn FROM orders)
SELECT CustomerID,
       max(order_at) FILTER (WHERE rn = 1) AS first_order_at,
       max(order_at) FILTER (WHERE rn = 2) AS second_order_at,
       date_diff('microsecond', max(order_at) FILTER (WHERE rn = 1), max(order_at) FILTER (WHERE rn = 2)) / 86400000000.0 AS days_between
FROM ranked GROUP BY CustomerID
"""

RETENTION_RATES_SQL = f"""
WITH {_CLEAN_CTE},
orders AS (SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS order_at FROM clean GROUP BY 1, 2),
firsts AS (SELECT CustomerID, min(order_at) AS first_order_at FROM orders GROUP BY 1),
nexts AS (SELECT o.CustomerID, min(o.order_at) AS next_order_at FROM orders o JOIN firsts f USING (CustomerID)
          WHERE o.order_at > f.first_order_at GROUP BY 1),
per AS (SELECT f.CustomerID, f.first_order_at, n.next_order_at FROM firsts f LEFT JOIN nexts n USING (CustomerID)),
w AS (SELECT * FROM (VALUES (90), (180)) t(window_days))
SELECT CAST(w.window_days AS INTEGER) AS window_days,
       CAST(count(*) FILTER (WHERE first_order_at <= (SELECT max(InvoiceDate) FROM clean) - w.window_days * INTERVAL 1 DAY) AS BIGINT) AS eligible,
       CAST(count(*) FILTER (WHERE first_order_at <= (SELECT max(InvoiceDate) FROM clean) - w.window_days * INTERVAL 1 DAY
                              AND next_order_at <= first_order_at + w.window_days * INTERVAL 1 DAY) AS BIGINT) AS retained,
       CAST(count(*) FILTER (WHERE first_order_at <= (SELECT max(InvoiceDate) FROM clean) - w.window_days * INTERVAL 1 DAY
                              AND next_order_at <= first_order_at + w.window_days * INTERVAL 1 DAY) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE first_order_at <= (SELECT max(InvoiceDate) FROM clean) - w.window_days * INTERVAL 1 DAY), 0) AS rate
FROM per, w GROUP BY w.window_days
"""

COHORT_RETENTION_SQL = f"""
WITH {_CLEAN_CTE},
active AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m FROM clean),
firsts AS (SELECT CustomerID, min(m) AS c FROM active GROUP BY 1),
sizes AS (SELECT c, count(*) AS customers FROM firsts GROUP BY 1),
grid AS (SELECT c, customers, CAST(unnest(generate_series(c, (SELECT max(m) FROM active), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes),
hits AS (SELECT c, m, count(*) AS n FROM active JOIN firsts USING (CustomerID) GROUP BY 1, 2)
SELECT c AS cohort_month, m AS order_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, customers,
       coalesce(n, 0) AS ordered, coalesce(n, 0) / customers AS rate
FROM grid LEFT JOIN hits USING (c, m)
"""

CATEGORY_TRENDS_SQL = f"""
WITH {_CLEAN_CTE},
lines AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, {_CATEGORY_SQL} AS Category, TotalPrice FROM clean),
grid AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM lines), (SELECT max(month) FROM lines), INTERVAL 1 MONTH)) AS DATE) AS month),
sums AS (SELECT month, Category, coalesce(sum(TotalPrice), 0.0) AS Revenue
         FROM grid CROSS JOIN (VALUES ('Bags'), ('HomeDecor'), ('Kitchen'), ('Other'), ('Toys')) c(Category)
         LEFT JOIN lines USING (month, Category) GROUP BY 1, 2)
SELECT *, coalesce(Revenue / nullif(sum(Revenue) OVER (PARTITION BY month), 0), 0.0) AS Share FROM sums
"""

REACTIVATION_RATES_SQL = f"""
WITH {_CLEAN_CTE},
grid AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(InvoiceDate) FROM clean)) + INTERVAL 1 MONTH,
                                            date_trunc('month', (SELECT max(InvoiceDate) FROM clean)), INTERVAL 1 MONTH)) AS DATE) AS month),
per AS (SELECT month, CustomerID, max(InvoiceDate) FILTER (WHERE InvoiceDate < month) AS latest,
               sum(TotalPrice) FILTER (WHERE InvoiceDate >= month AND InvoiceDate < month + INTERVAL 1 MONTH) AS spent
        FROM grid CROSS JOIN clean GROUP BY 1, 2),
quiet AS (SELECT * FROM per WHERE latest <= month - INTERVAL 90 DAY)
SELECT month, count(CustomerID) AS dormant, count(spent) AS reactivated,
       count(spent) / nullif(count(CustomerID), 0) AS rate, coalesce(sum(spent), 0.0) AS revenue
FROM grid LEFT JOIN quiet USING (month) GROUP BY 1
"""

COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'InvoiceNo', 'string', (SELECT CAST(count(InvoiceNo) AS BIGINT) FROM invoice_lines)),
  (2, 'StockCode', 'string', (SELECT CAST(count(StockCode) AS BIGINT) FROM invoice_lines)),
  (3, 'Description', 'string', (SELECT CAST(count(Description) AS BIGINT) FROM invoice_lines)),
  (4, 'Quantity', 'bigint', (SELECT CAST(count(Quantity) AS BIGINT) FROM invoice_lines)),
  (5, 'InvoiceDate', 'timestamp_ntz', (SELECT CAST(count(InvoiceDate) AS BIGINT) FROM invoice_lines)),
  (6, 'UnitPrice', 'double', (SELECT CAST(count(*) FILTER (WHERE UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)) AS BIGINT) FROM invoice_lines)),
  (7, 'CustomerID', 'double', (SELECT CAST(count(*) FILTER (WHERE CustomerID IS NOT NULL AND NOT isnan(CustomerID)) AS BIGINT) FROM invoice_lines)),
  (8, 'Country', 'string', (SELECT CAST(count(Country) AS BIGINT) FROM invoice_lines)),
  (9, 'loaded_at', 'timestamp_ntz', (SELECT CAST(count(loaded_at) AS BIGINT) FROM invoice_lines)),
  (10, 'source_file', 'string', (SELECT CAST(count(source_file) AS BIGINT) FROM invoice_lines))
) t(position, "column", data_type, present)
"""


def _line_histogram_sql() -> str:
    from basketry.plans.segments import histogram_sql
    source = f"(WITH {_CLEAN_CTE} SELECT * FROM clean) cleaned"
    return "\nUNION ALL\n".join(histogram_sql("clean", c, 50, source) for c in ["Quantity", "UnitPrice"])


LINE_HISTOGRAMS_SQL = _line_histogram_sql()

_BASKETS_CTE = f"""{_CLEAN_CTE},
item AS (SELECT DISTINCT CustomerID, InvoiceNo, StockCode FROM clean WHERE regexp_matches(StockCode, '^[0-9]')),
pair AS (
  SELECT a.StockCode, b.StockCode AS AlsoBought, count(*) AS BasketsTogether
  FROM item a JOIN item b ON a.CustomerID = b.CustomerID AND a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode
  GROUP BY ALL)"""

ALSO_BOUGHT_SQL = f"""
WITH {_BASKETS_CTE}
SELECT StockCode, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY BasketsTogether DESC, AlsoBought) AS INTEGER) AS rank,
       AlsoBought, BasketsTogether
FROM pair QUALIFY rank <= 10
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH {_BASKETS_CTE},
total AS (SELECT StockCode, count(*) AS n FROM item GROUP BY StockCode),
bought AS (SELECT DISTINCT CustomerID, StockCode FROM item),
score AS (
  SELECT b.CustomerID, p.AlsoBought AS StockCode, round(sum(p.BasketsTogether / sqrt(CAST(t.n AS DOUBLE) * o.n)), 6) AS Score
  FROM bought b JOIN pair p USING (StockCode) JOIN total t USING (StockCode) JOIN total o ON o.StockCode = p.AlsoBought
  GROUP BY ALL)
SELECT CustomerID, CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY Score DESC, StockCode) AS INTEGER) AS rank, StockCode, Score
FROM score ANTI JOIN bought USING (CustomerID, StockCode) WHERE Score > 0 QUALIFY rank <= 10
"""
