"""Per-customer features from clean invoice lines.

Shape of the plan.  Clean lines arrive hash-partitioned by (CustomerID,
InvoiceNo).  Line-level work is first reduced to one row per (customer,
invoice, country) without another exchange; those rows are rolled up to
(customer, country) and then to the customer, each step shuffling only
map-side partial aggregates.  Spend, categories, invoice counts and the
primary country all come out of that one chain, with no join.
No step ever groups all lines of one customer into one task, which keeps
a wholesale account with a large share of the lines from becoming a
straggler.

Global scalars (the latest clean timestamp) are scalar subqueries over
the per-customer aggregates, so Spark reuses that exchange rather than
re-scanning the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import category_of, micros_between, whole_days_between
from basketry.schemas import CATEGORIES, HOME_COUNTRY


def one_day():
    """A 24-hour interval (built lazily: Column literals need an active session)."""
    return F.make_dt_interval(F.lit(1))


def with_category(clean: DataFrame) -> DataFrame:
    return clean.withColumn("Category", category_of(F.col("Description")))


def categorize_products(lines: DataFrame) -> DataFrame:
    """Each distinct description (null included) with its category."""
    return lines.select("Description").distinct().withColumn("Category", category_of(F.col("Description")))


def reference_dates(clean: DataFrame) -> DataFrame:
    """Observation end (latest clean timestamp) and the recency reference date, 24 hours later."""
    return (clean.agg(F.max("InvoiceDate").alias("observation_end"))
            .withColumn("reference_date", F.col("observation_end") + one_day()))


def reference_from_latest(latest: Column) -> Column:
    """The recency reference date for a given latest clean timestamp."""
    return latest + one_day()


def invoice_country_totals(clean: DataFrame) -> DataFrame:
    """One row per (customer, invoice, country): latest time, revenue and revenue per category.

    The grouping keys contain the (CustomerID, InvoiceNo) partitioning of
    the clean lines, so this aggregate runs without an exchange, and every
    customer-level result below starts from it, letting Spark reuse one
    shuffle of the lines for all of them.
    """
    category = category_of(F.col("Description"))
    per_category = [F.sum(F.when(category == F.lit(name), F.col("TotalPrice")).otherwise(F.lit(0.0)))
                    .alias(f"rev_{name}") for name in CATEGORIES]
    return (clean.groupBy("CustomerID", "InvoiceNo", "Country")
            .agg(F.max("InvoiceDate").alias("last_at"),
                 F.sum("TotalPrice").alias("revenue"),
                 *per_category))


def customer_country_rollup(clean: DataFrame) -> DataFrame:
    """Per (customer, country): latest time, revenue, revenue per category and invoices first seen there.

    An invoice whose lines carry two countries is counted once, under
    the first of them: a window over each (customer, invoice) marks one
    row, and it needs no exchange because the rows are already
    partitioned by (customer, invoice).  Lines without a number belong to
    no invoice.
    """
    once = F.col("InvoiceNo").isNotNull() & (F.row_number().over(
        Window.partitionBy("CustomerID", "InvoiceNo").orderBy(F.col("Country").asc_nulls_first())) == 1)
    rows = invoice_country_totals(clean).withColumn("invoice_once", once.cast("long"))
    return (rows.groupBy("CustomerID", "Country")
            .agg(F.max("last_at").alias("last_at"), F.sum("revenue").alias("revenue"),
                 F.sum("invoice_once").alias("invoices"),
                 *[F.sum(f"rev_{name}").alias(f"rev_{name}") for name in CATEGORIES]))


def customer_totals(clean: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Per customer: last purchase, distinct invoices, spend, spend per category and primary country.

    One chain of aggregates over a single shuffle of the lines: no join,
    and the country ranking happens in the same customer-level aggregate
    (null countries are kept out by a null ranking key).  Revenues are
    ranked after rounding to 6 decimals, so the order of partial sums
    cannot flip a tie; ties go to the name first in code-point order.
    """
    return roll_up_countries(customer_country_rollup(clean), home_country)


def roll_up_countries(sums: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """``customer_totals`` from the rows of ``customer_country_rollup``."""
    rank_key = F.when(F.col("Country").isNotNull(), F.struct(-F.round(F.col("revenue"), 6), F.col("Country")))
    return (sums.groupBy("CustomerID")
            .agg(F.max("last_at").alias("last_purchase"),
                 F.sum("invoices").cast("bigint").alias("Frequency"),
                 F.sum("revenue").alias("Monetary"),
                 F.min_by("Country", rank_key).alias("PrimaryCountry"),
                 *[F.sum(f"rev_{name}").alias(f"rev_{name}") for name in CATEGORIES])
            .withColumn("IsUK", F.coalesce((F.col("PrimaryCountry") == F.lit(home_country)).cast("int"), F.lit(0))))


def _with_recency(totals: DataFrame, reference=None) -> DataFrame:
    if reference is None:
        reference = totals.select(F.max("last_purchase") + one_day()).scalar()
    elif not isinstance(reference, Column):
        reference = F.lit(reference)
    return totals.withColumn("Recency", whole_days_between(F.col("last_purchase"), reference))


def _shares(total: Column) -> list[Column]:
    return [F.coalesce(F.try_divide(F.col(f"rev_{name}"), total), F.lit(0.0)).alias(f"CatShare_{name}")
            for name in CATEGORIES]


def rfm(clean: DataFrame, reference=None) -> DataFrame:
    """Recency (whole days to the reference date), Frequency (distinct invoices), Monetary (spend)."""
    return _with_recency(customer_totals(clean), reference).select("CustomerID", "Recency", "Frequency", "Monetary")


def category_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per customer and category for the pairs that occur."""
    return (with_category(clean).groupBy("CustomerID", "Category")
            .agg(F.sum("TotalPrice").alias("Revenue")))


def category_shares(clean: DataFrame) -> DataFrame:
    """Each customer's share of spend in each category, all five columns; 0/0 gives 0."""
    totals = customer_totals(clean)
    total = sum((F.col(f"rev_{name}") for name in CATEGORIES), F.lit(0.0))
    return totals.select("CustomerID", *_shares(total))


def customer_country_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per customer and known (non-null) country."""
    return (customer_country_rollup(clean).filter(F.col("Country").isNotNull())
            .select("CustomerID", "Country", F.col("revenue").alias("Revenue")))


def primary_country(clean: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Country of highest spend per customer and the home-country flag; customers with no known country get no row."""
    return (customer_totals(clean, home_country).filter(F.col("PrimaryCountry").isNotNull())
            .select("CustomerID", "PrimaryCountry", "IsUK"))


def customer_features(clean: DataFrame, home_country: str = HOME_COUNTRY, reference=None) -> DataFrame:
    """One wide row per customer: RFM, five category shares, primary country, home flag.

    ``reference`` overrides the recency reference date (by default the
    latest clean timestamp of ``clean`` plus 24 hours), for scoring a
    subset of customers against the whole table's date.
    """
    return features_of_totals(customer_totals(clean, home_country), reference)


def features_of_totals(totals: DataFrame, reference=None) -> DataFrame:
    """``customer_features`` from the rows of ``customer_totals``."""
    totals = _with_recency(totals, reference)
    return totals.select("CustomerID", "Recency", "Frequency", "Monetary",
                         *_shares(F.col("Monetary")), "PrimaryCountry", F.col("IsUK").cast("int").alias("IsUK"))


def purchase_summary(clean: DataFrame, end_day=None) -> DataFrame:
    """Repeat-purchase summary of the customers who bought on two or more days.

    repeat_count = purchase days - 1; active_days = days from first to last
    purchase day; age_days = days from first purchase day to the date of
    the latest clean line; repeat_value = mean day spend after the first
    day.  Day spend is summed per (customer, date) first, so the window
    that finds each customer's first day sees at most one row per day.
    """
    days = (clean.groupBy("CustomerID", F.to_date("InvoiceDate").alias("day"))
            .agg(F.sum("TotalPrice").alias("spend")))
    if end_day is None:
        end_day = days.select(F.max("day")).scalar()
    elif not isinstance(end_day, Column):
        end_day = F.lit(end_day)
    first_day = F.min("day").over(Window.partitionBy("CustomerID"))
    summary = (days.withColumn("first_day", first_day)
               .groupBy("CustomerID")
               .agg(F.count(F.lit(1)).alias("days"),
                    F.min("first_day").alias("first_day"),
                    F.max("day").alias("last_day"),
                    F.avg(F.when(F.col("day") > F.col("first_day"), F.col("spend"))).alias("later_mean")))
    return (summary
            .select("CustomerID",
                    (F.col("days") - 1).cast("bigint").alias("repeat_count"),
                    F.datediff("last_day", "first_day").cast("double").alias("active_days"),
                    F.datediff(end_day, F.col("first_day")).cast("double").alias("age_days"),
                    F.coalesce(F.col("later_mean"), F.lit(0.0)).alias("repeat_value"))
            .filter(F.col("repeat_value") > 0))


def order_times(clean: DataFrame) -> DataFrame:
    """One row per order (distinct invoice of a customer) with its earliest line time."""
    return clean.groupBy("CustomerID", "InvoiceNo").agg(F.min("InvoiceDate").alias("order_at"))


def time_to_second_order(clean: DataFrame) -> DataFrame:
    """First and second order time per customer and the gap in fractional days.

    The second order is the next one in (time, invoice) order, so two
    orders at the same instant give a gap of 0.  Each task keeps at most
    two orders per customer before the shuffle, however many there are.
    """
    place = F.row_number().over(Window.partitionBy("CustomerID").orderBy("order_at", "InvoiceNo"))
    return (order_times(clean).withColumn("place", place).filter(F.col("place") <= 2)
            .groupBy("CustomerID")
            .agg(F.min("order_at").alias("first_order_at"),
                 F.max(F.when(F.col("place") == 2, F.col("order_at"))).alias("second_order_at"))
            .withColumn("days_between", micros_between(F.col("first_order_at"), F.col("second_order_at"))
                        / F.lit(86_400_000_000.0)))


def retention_rates(clean: DataFrame, windows=(90, 180), observation_end=None) -> DataFrame:
    """Share of customers, observed long enough, who order again within each window.

    eligible: first order at least ``window`` days before the observation
    end.  retained: an order strictly after the first and at most
    ``window`` days after it.  Only the two earliest order times of a
    customer matter, so no more are shuffled.  Every window has a row,
    also without customers.
    """
    if observation_end is None:
        observation_end = clean.select(F.max("InvoiceDate")).scalar()
    times = order_times(clean).select("CustomerID", "order_at").distinct()
    place = F.row_number().over(Window.partitionBy("CustomerID").orderBy("order_at"))
    per_customer = (times.withColumn("place", place).filter(F.col("place") <= 2)
                    .groupBy("CustomerID")
                    .agg(F.min("order_at").alias("first_order_at"),
                         F.max(F.when(F.col("place") == 2, F.col("order_at"))).alias("next_order_at")))
    counts = []
    for days in windows:
        span = F.make_dt_interval(F.lit(int(days)))
        eligible = F.col("first_order_at") <= observation_end - span
        retained = eligible & (F.col("next_order_at") <= F.col("first_order_at") + span)
        counts.append(F.struct(F.lit(int(days)).alias("window_days"),
                               F.count(F.when(eligible, F.lit(1))).cast("bigint").alias("eligible"),
                               F.count(F.when(retained, F.lit(1))).cast("bigint").alias("retained")))
    return (per_customer.agg(F.array(*counts).alias("windows")).select(F.inline("windows"))
            .withColumn("rate", F.try_divide(F.col("retained").cast("double"), F.col("eligible"))))


def _month(time: Column) -> Column:
    return F.trunc(time, "month")


def _months(first: Column, last: Column) -> Column:
    """One row per calendar month from ``first`` to ``last``; none if ``last`` is earlier."""
    return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and the share who order in each later month.

    Every cohort has a row for each month up to the latest one, also for
    months without orders.
    """
    active = clean.select("CustomerID", _month(F.col("InvoiceDate")).alias("order_month")).distinct()
    cohort = F.min("order_month").over(Window.partitionBy("CustomerID"))
    ordered = (active.withColumn("cohort_month", cohort)
               .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("ordered")))
    latest = clean.select(_month(F.max("InvoiceDate"))).scalar()
    cohorts = (ordered.filter(F.col("cohort_month") == F.col("order_month"))
               .select("cohort_month", F.col("ordered").alias("customers"), _months(F.col("cohort_month"), latest).alias("order_month")))
    return (cohorts.join(ordered, ["cohort_month", "order_month"], "left")
            .select("cohort_month", "order_month",
                    F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
                    "customers", F.coalesce("ordered", F.lit(0)).alias("ordered"),
                    (F.coalesce("ordered", F.lit(0)) / F.col("customers")).alias("rate")))


def category_trends(clean: DataFrame) -> DataFrame:
    """Revenue per month and category, and each category's share of its month; empty months and categories have 0."""
    revenue = (with_category(clean).groupBy(_month(F.col("InvoiceDate")).alias("month"), "Category")
               .agg(F.sum("TotalPrice").alias("Revenue")))
    grid = (clean.agg(_month(F.min("InvoiceDate")).alias("first"), _month(F.max("InvoiceDate")).alias("last"))
            .select(_months(F.col("first"), F.col("last")).alias("month"))
            .select("month", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("Category")))
    total = F.sum("Revenue").over(Window.partitionBy("month"))
    return (grid.join(revenue, ["month", "Category"], "left")
            .select("month", "Category", F.coalesce("Revenue", F.lit(0.0)).alias("Revenue"))
            .withColumn("Share", F.coalesce(F.try_divide(F.col("Revenue"), total), F.lit(0.0))))


def reactivation_rates(clean: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Per month: customers who had been quiet for ``quiet_days`` at its start, and those of them who came back.

    A customer is dormant from the first month that starts at least that
    long after a purchase up to and including the month of the next one.
    """
    per_month = (clean.groupBy("CustomerID", _month(F.col("InvoiceDate")).alias("bought"))
                 .agg(F.max("InvoiceDate").alias("latest"), F.sum("TotalPrice").alias("spent")))
    in_time = Window.partitionBy("CustomerID").orderBy("bought")
    last_month = clean.select(_month(F.max("InvoiceDate"))).scalar()
    gaps = per_month.select("latest", F.add_months("bought", 1).alias("after"),
                            F.lead("bought").over(in_time).alias("back"), F.lead("spent").over(in_time).alias("spent"))
    quiet = (gaps.select("latest", "back", "spent", _months(F.col("after"), F.coalesce("back", last_month)).alias("month"))
             .filter(F.col("latest") + F.make_dt_interval(F.lit(quiet_days)) <= F.col("month").cast("timestamp_ntz"))
             .groupBy("month")
             .agg(F.count(F.lit(1)).alias("dormant"), F.count_if(F.col("back") == F.col("month")).alias("reactivated"),
                  F.sum(F.when(F.col("back") == F.col("month"), F.col("spent"))).alias("revenue")))
    months = (clean.agg(F.add_months(_month(F.min("InvoiceDate")), 1).alias("first"), _month(F.max("InvoiceDate")).alias("last"))
              .select(_months(F.col("first"), F.col("last")).alias("month")))
    return (months.join(quiet, "month", "left")
            .select("month", F.coalesce("dormant", F.lit(0)).alias("dormant"), F.coalesce("reactivated", F.lit(0)).alias("reactivated"),
                    F.try_divide(F.col("reactivated").cast("double"), F.col("dormant")).alias("rate"),
                    F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
