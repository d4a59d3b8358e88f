"""Per-customer figures kept current by merging each load into keyed state.

A Structured Streaming query reads load files as they land.  Its state
store holds two things:

1. every distinct clean line and every (customer, invoice) pair seen so
   far, so a re-sent line or a known invoice never counts twice;
2. running sums per (customer, country): latest purchase, invoices,
   revenue and revenue per category.

A micro-batch looks up and updates only the keys of its own lines and
writes only the sums it changed, as ``changes/batch=<id>``.  The current
table is the latest row of each key.  Every ``FOLD_EVERY`` batches the
changes so far are folded into one table, so a reader opens at most that
many batches.

The state is versioned in the query's checkpoint folder and a batch
overwrites its own folder, so a batch that runs again after a failure, or
a file that lands a second time, changes nothing.  The number of state
partitions is ``spark.sql.shuffle.partitions`` of the first start.

Recency is derived when the table is read, because the reference date
moves with every load.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, features
from basketry.schemas import BUSINESS_COLUMNS, CATEGORIES
from basketry.session import settings
from basketry.streaming.landing import landed_lines, listing_settings

# Batches whose changes a reader puts together at most.
FOLD_EVERY = 32
KEYS = ["CustomerID", "Country"]
SUMS_SCHEMA = ("CustomerID string, Country string, last_at timestamp_ntz, revenue double, invoices bigint, "
               + ", ".join(f"rev_{name} double" for name in CATEGORIES))
# State larger than memory, of which each batch uploads only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def running_sums(raw_lines: DataFrame) -> DataFrame:
    """Sums per (customer, country) over all distinct clean lines of a stream of raw lines.

    Each line enters twice: as itself and as its invoice, which has only a
    customer and a number.  One removal of repeats then serves both.  The
    invoices of a customer are counted in the row without a country.
    """
    valid = cleaning.filter_positive_lines(cleaning.drop_missing_customer(raw_lines))
    clean = valid.select(*cleaning.normalized_business_columns(raw_lines))
    types = {field.name: field.dataType for field in clean.schema}
    line = F.struct(F.lit(False).alias("is_invoice"), *BUSINESS_COLUMNS)
    invoice = F.struct(F.lit(True).alias("is_invoice"), *[
        F.col(name) if name in ("CustomerID", "InvoiceNo") else F.lit(None).cast(types[name]).alias(name)
        for name in BUSINESS_COLUMNS])
    # A line without a number belongs to no invoice.
    entries = F.when(F.col("InvoiceNo").isNull(), F.array(line)).otherwise(F.array(line, invoice))
    first_seen = clean.select(F.inline(entries)).dropDuplicates(["is_invoice", *BUSINESS_COLUMNS])
    priced = features.with_category(first_seen).withColumn(
        "TotalPrice", F.coalesce(F.col("Quantity") * F.col("UnitPrice"), F.lit(0.0)))
    return priced.groupBy(*KEYS).agg(
        F.max("InvoiceDate").alias("last_at"), F.sum("TotalPrice").alias("revenue"),
        F.sum(F.col("is_invoice").cast("bigint")).alias("invoices"),
        *[F.sum(F.when(F.col("Category") == name, F.col("TotalPrice")).otherwise(0.0)).alias(f"rev_{name}")
          for name in CATEGORIES])


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table, empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_sums(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest sums of every (customer, country), with the ``batch`` that wrote them."""
    folded = _read(spark, f"{state_dir}/folds", "batch bigint").agg(F.max("batch")).first()[0]
    rows = _read(spark, f"{state_dir}/changes", f"{SUMS_SCHEMA}, batch bigint")
    if folded is not None:
        rows = rows.where(F.col("batch") > folded).unionByName(
            spark.read.schema(f"{SUMS_SCHEMA}, batch bigint").parquet(f"{state_dir}/folded-{folded}"))
    values = [name for name in rows.columns if name not in KEYS]
    return (rows.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
            .select(*KEYS, "latest.*"))


def _store_changes(changed: DataFrame, state_dir: str, batch_id: int) -> None:
    spark = changed.sparkSession
    changed.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch_id}")
    if (batch_id + 1) % FOLD_EVERY == 0:
        done = _read(spark, f"{state_dir}/folds", "batch bigint").where(F.col("batch") == batch_id)
        if done.isEmpty():
            current_sums(spark, state_dir).write.mode("overwrite").parquet(f"{state_dir}/folded-{batch_id}")
            # Readers use a folded table only once it is listed here.
            spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("append").parquet(f"{state_dir}/folds")


def customer_rfm(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current CustomerID, Recency, Frequency and Monetary."""
    return customer_features(spark, state_dir).select("CustomerID", "Recency", "Frequency", "Monetary")


def customer_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current feature rows, equal to ``features.customer_features`` over all lines merged so far."""
    return features.features_of_totals(features.roll_up_countries(current_sums(spark, state_dir)))


def start_rfm_upsert(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_location: str,
                     files_per_batch: int | None = None, available_now: bool = True):
    """Start the merging stream over the landing folder, oldest file first; returns the StreamingQuery."""
    writer = (running_sums(landed_lines(spark, landing_dir, files_per_batch)).writeStream.outputMode("update")
              .foreachBatch(lambda changed, batch_id: _store_changes(changed, state_dir, batch_id))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A query keeps the settings that its session had when it started.
    with settings(spark, STATE_STORE):
        return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_location: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Merge every file currently in the landing folder, then return the current table."""
    with settings(spark, listing_settings(spark)):
        query = start_rfm_upsert(spark, landing_dir, state_dir, checkpoint_location, files_per_batch)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return customer_rfm(spark, state_dir)
