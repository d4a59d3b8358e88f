"""A small stored cube that answers the dashboard's country filter without reading customers again.

One row per country and segment holds what can be added up later: counts,
sums, and a quantile sketch of the lifetime values.  Its size follows the
number of countries, not of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.reports import select_segment_column

# Sketch size.  Ranks are off by well under 1% of the values; up to about this many values they are exact.
SKETCH_SIZE = 1024
QUARTILES = {"Q1": 0.25, "Median": 0.5, "Q3": 0.75}


def build_cube(segments: DataFrame, label: str | None = None) -> DataFrame:
    """The cube of a segment table.  Customers without a country have rows of their own."""
    return (segments.groupBy("PrimaryCountry", F.col(select_segment_column(segments, label)).cast("int").alias("Segment"))
            .agg(F.count_distinct("CustomerID").alias("Customers"), F.sum("Monetary").alias("TotalRevenue"),
                 F.sum("Recency").alias("RecencySum"), F.count("Recency").alias("RecencyCount"),
                 F.sum("Frequency").alias("FrequencySum"), F.count("Frequency").alias("FrequencyCount"),
                 F.sum("CLV_6m").alias("CLVSum"), F.count("CLV_6m").alias("CLVCustomers"),
                 F.kll_sketch_agg_double("CLV_6m", F.lit(SKETCH_SIZE)).alias("CLVSketch")))


def store_cube(segments: DataFrame, path: str, label: str | None = None) -> DataFrame:
    """Write the cube of ``segments`` to ``path``, replacing an earlier one, and read it back."""
    build_cube(segments, label).write.mode("overwrite").parquet(path)
    return read_cube(segments.sparkSession, path)


def read_cube(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def figures(cube: DataFrame) -> DataFrame:
    """Means and quartiles of every row of a cube; those of the lifetime value are null where no customer has one."""
    quartiles = [F.when(F.col("CLVCustomers") > 0, F.kll_sketch_get_quantile_double("CLVSketch", F.lit(rank))).alias(name)
                 for name, rank in QUARTILES.items()]
    return cube.select(
        *[column for column in ("PrimaryCountry", "Segment") if column in cube.columns], "Customers", "TotalRevenue",
        F.try_divide(F.col("RecencySum").cast("double"), "RecencyCount").alias("AvgRecency"),
        F.try_divide(F.col("FrequencySum").cast("double"), "FrequencyCount").alias("AvgFrequency"),
        "CLVCustomers", F.try_divide("CLVSum", F.col("CLVCustomers").cast("double")).alias("AvgCLV"), *quartiles)


def report_countries(cube: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """The figures per segment for any choice of countries (all customers if None), from the cube alone."""
    chosen = cube if countries is None else cube.where(F.col("PrimaryCountry").isin(countries))
    sums = [name for name in cube.columns if name not in ("PrimaryCountry", "Segment", "CLVSketch")]
    merged = chosen.groupBy("Segment").agg(*[F.sum(name).alias(name) for name in sums],
                                           F.kll_merge_agg_double("CLVSketch", F.lit(SKETCH_SIZE)).alias("CLVSketch"))
    return figures(merged).orderBy("Segment")
