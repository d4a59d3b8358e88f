"""What customers do after and between purchases: returns, reorders, discounts, and how they looked each month.

All functions take clean invoice lines and stay in built-in expressions.
Lines are summed per customer, product or month before any window runs,
so a busy customer or a best-seller leaves few rows to order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import whole_days_between
from basketry.operators.cleaning import missing_customer, normalized_business_columns

PURCHASE = ["CustomerID", "StockCode", "InvoiceDate"]


def returned_lines(lines: DataFrame) -> DataFrame:
    """Distinct raw lines of known customers with a negative quantity, at any price, normalised like clean lines."""
    return lines.filter(~missing_customer(lines) & (F.col("Quantity") < 0)).select(*normalized_business_columns(lines)).distinct()


def returns_by_purchase(clean: DataFrame, returned: DataFrame) -> DataFrame:
    """One row per customer, product and time, with units bought, units given back later, and returns without a purchase.

    A return takes its units from the latest purchases made until then
    that still have some, as from a stack.  The stack is never built: its
    height after every event follows from running sums, and a purchase
    keeps the units below the lowest height that comes after it.
    """
    bought = clean.select(*PURCHASE, "Quantity", F.col("TotalPrice").alias("Revenue"), F.lit(0).cast("bigint").alias("back"))
    back = returned.select(*PURCHASE, F.lit(0).cast("bigint").alias("Quantity"), F.lit(0.0).alias("Revenue"), (-F.col("Quantity")).alias("back"))
    events = bought.unionByName(back).groupBy(*PURCHASE).agg(*[F.sum(name).alias(name) for name in ("Quantity", "Revenue", "back")])

    in_order = Window.partitionBy("CustomerID", "StockCode").orderBy("InvoiceDate")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # Running backwards, "so far" means "from here on".
    from_here = Window.partitionBy("CustomerID", "StockCode").orderBy(F.desc("InvoiceDate")).rowsBetween(Window.unboundedPreceding, 0)
    return (events.withColumn("net", F.sum(F.col("Quantity") - F.col("back")).over(so_far))
            # Returns that found an empty stack, up to this time.
            .withColumn("missed", -F.least(F.lit(0), F.min("net").over(so_far)))
            .withColumn("height", F.col("net") + F.col("missed"))
            .withColumns({"below": F.lag("height", 1, 0).over(in_order),
                          "Unmatched": F.col("missed") - F.lag("missed", 1, 0).over(in_order)})
            .withColumn("lowest", F.min("height").over(from_here))
            .withColumn("Returned", F.col("Quantity") - F.greatest(F.lit(0), F.least("Quantity", F.col("lowest") - F.col("below"))))
            .select(*PURCHASE, "Quantity", "Returned", "Revenue", "Unmatched"))


def purchases_after_returns(traced: DataFrame) -> DataFrame:
    """Every purchase of ``returns_by_purchase``, returned or not, with what is left of its revenue."""
    kept = F.col("Revenue") * (F.col("Quantity") - F.col("Returned")) / F.col("Quantity")
    return traced.filter(F.col("Quantity") > 0).select(*PURCHASE, "Quantity", "Returned", "Revenue", kept.alias("NetRevenue"))


def unmatched_returns(traced: DataFrame) -> DataFrame:
    """Returned units of ``returns_by_purchase`` for which no purchase was left, by time of return."""
    return traced.filter(F.col("Unmatched") > 0).select(*PURCHASE, "Unmatched")


def customer_history(clean: DataFrame, latest: Column, horizon_days: int = 90) -> DataFrame:
    """Recency, frequency and spend of every customer as known on the first of each month, and what they bought next.

    ``latest`` is the time of the latest clean line.  What came next is
    null where the horizon ends after it.
    """
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    invoices = (clean.groupBy("CustomerID", "InvoiceNo", month.alias("month"))
                .agg(F.max("InvoiceDate").alias("last_at"), F.sum("TotalPrice").alias("spent")))
    first = F.row_number().over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("month")) == 1
    months = (invoices.withColumn("new", first.cast("bigint")).groupBy("CustomerID", "month")
              .agg(F.max("last_at").alias("last_at"), F.sum("new").alias("new"), F.sum("spent").alias("spent")))
    in_order = Window.partitionBy("CustomerID").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # A month's totals hold from the next month's snapshot to the one that ends the customer's next active month.
    known = (months.withColumn("final", F.trunc(F.to_date(latest), "month"))
             .select("CustomerID", F.max("last_at").over(so_far).alias("last_at"), F.sum("new").over(so_far).alias("Frequency"),
                     F.sum("spent").over(so_far).alias("Monetary"), F.add_months("month", 1).alias("since"),
                     F.coalesce(F.lead("month").over(in_order), "final").alias("until"))
             .filter(F.col("since") <= F.col("until"))
             .withColumn("snapshot", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH")))))

    # A line lies within the horizon of the few snapshots before it.
    back = -(horizon_days // 28)
    ahead = (clean.select("CustomerID", "InvoiceNo", "TotalPrice", F.to_date("InvoiceDate").alias("day"),
                          F.explode(F.sequence(F.add_months(month, back), month, F.expr("INTERVAL 1 MONTH"))).alias("snapshot"))
             .filter(F.col("day") < F.date_add("snapshot", horizon_days))
             .groupBy("CustomerID", "snapshot", "InvoiceNo").agg(F.sum("TotalPrice").alias("spent"))
             .groupBy("CustomerID", "snapshot").agg(F.count(F.lit(1)).alias("orders"), F.sum("spent").alias("revenue")))
    complete = F.date_add("snapshot", horizon_days).cast("timestamp_ntz") <= latest
    return (known.join(ahead, ["CustomerID", "snapshot"], "left")
            .select("snapshot", "CustomerID", whole_days_between("last_at", F.col("snapshot").cast("timestamp_ntz")).alias("Recency"),
                    "Frequency", "Monetary",
                    F.when(complete, F.coalesce("orders", F.lit(0))).alias(f"OrdersNext{horizon_days}"),
                    F.when(complete, F.coalesce("revenue", F.lit(0.0))).alias(f"RevenueNext{horizon_days}")))


def product_lines(clean: DataFrame) -> DataFrame:
    """Lines of products; service codes, which begin with no digit, are left out."""
    return clean.filter(F.col("StockCode").rlike("^[0-9]"))


def usual_prices(clean: DataFrame) -> DataFrame:
    """The median unit price of every product over its lines, from counts per price instead of all lines."""
    prices = product_lines(clean).groupBy("StockCode", "UnitPrice").agg(F.count(F.lit(1)).alias("lines"))
    product = Window.partitionBy("StockCode")
    placed = prices.select("StockCode", "UnitPrice", F.sum("lines").over(product.orderBy("UnitPrice")).alias("place"),
                           F.sum("lines").over(product).alias("total"))

    def price_at(place: Column) -> Column:
        return F.min(F.when(F.col("place") >= place, F.col("UnitPrice")))

    middle = (price_at(F.floor((F.col("total") + 1) / 2)) + price_at(F.floor(F.col("total") / 2) + 1)) / 2
    return placed.groupBy("StockCode").agg(middle.alias("usual_price"))


def discount_shoppers(clean: DataFrame, driven_above: float = 0.5) -> DataFrame:
    """Per customer: spend below products' usual prices, its share of all product spend, and the money saved."""
    priced = product_lines(clean).join(usual_prices(clean), "StockCode")
    reduced = F.col("UnitPrice") < F.col("usual_price")
    spent = F.sum(F.when(reduced, F.col("TotalPrice")).otherwise(0.0))
    saved = F.sum(F.when(reduced, F.col("Quantity") * (F.col("usual_price") - F.col("UnitPrice"))).otherwise(0.0))
    return (priced.groupBy("CustomerID")
            .agg(spent.alias("DiscountRevenue"), (spent / F.sum("TotalPrice")).alias("DiscountShare"), saved.alias("Saved"))
            .withColumn("DiscountDriven", F.col("DiscountShare") > driven_above))


def replenishment_reminders(clean: DataFrame, latest: Column, least_dates: int = 3) -> DataFrame:
    """Products that a customer bought on ``least_dates`` or more days, the usual days between, and how far the next purchase is overdue."""
    days = product_lines(clean).select("CustomerID", "StockCode", F.to_date("InvoiceDate").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("CustomerID", "StockCode").orderBy("day"))
    return (days.withColumn("gap", F.datediff("day", before)).groupBy("CustomerID", "StockCode")
            .agg(F.count(F.lit(1)).alias("PurchaseDates"), F.max("day").alias("LastBought"), F.median("gap").alias("TypicalGap"))
            .filter(F.col("PurchaseDates") >= least_dates)
            .withColumn("DaysOverdue", F.datediff(F.to_date(latest), "LastBought") - F.col("TypicalGap")))
