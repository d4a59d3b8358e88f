"""Reader for the text tables of this subpackage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` (documents, labels, embeddings, conversations or pages)."""
    return spark.read.parquet(table_path(tables_dir, name))
