"""Load files that land in a folder, as a stream of micro-batches.

What a micro-batch costs beside its lines is much the same for any number
of lines, so small files are taken together up to ``BATCH_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.schemas import RAW_LINES_SCHEMA

BATCH_BYTES = 1 << 30


def landed_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the raw lines in ``folder``, oldest file first, by ``files_per_batch`` files if given."""
    limit = {"maxBytesPerTrigger": BATCH_BYTES} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(RAW_LINES_SCHEMA).options(**limit).parquet(folder)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Settings with which each core lists some files of a batch; otherwise every file is a task with a result of its own.

    The session needs them for as long as the stream runs.
    """
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)}
