"""Follow an upload area: decode workbooks as they arrive and keep one clean purchase table from all of them.

Each micro-batch decodes its new files and hands their lines to the line
store, which keeps every distinct clean line once.  Files that cannot be
read are listed and hold up no other.  Every folder written belongs to one
micro-batch and is rewritten if that batch runs again, so a stopped or
failed job goes on from its checkpoint without losing or doubling a line.

    <store>/lines/batch=<id>/        clean lines first seen in that batch
    <store>/unreadable/batch=<id>/   path and error of its unreadable files
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.schemas import CLEAN_LINES_SCHEMA
from basketry.session import cut_lineage, release
from basketry.sources import workbooks
from basketry.streaming.line_store import read_store, store_batch

UPLOADED_FILE = "path string, modificationTime timestamp, length long, content binary"


def watch_folder(spark: SparkSession, folder: str, files_per_batch: int = 50) -> DataFrame:
    """A stream of the files in ``folder``, oldest first, as ``path`` and ``content``."""
    files = spark.readStream.format("binaryFile").schema(UPLOADED_FILE).option("maxFilesPerTrigger", files_per_batch)
    return files.load(folder).select("path", "content")


def store_uploads(uploads: DataFrame, store_dir: str, batch_id: int) -> None:
    """Decode one micro-batch of uploads; store its new clean lines and list its unreadable files."""
    decoded = cut_lineage(workbooks.decode_workbooks(uploads))
    store_batch(workbooks.decoded_lines(decoded), f"{store_dir}/lines", batch_id)
    workbooks.unreadable_files(decoded).write.mode("overwrite").parquet(f"{store_dir}/unreadable/batch={batch_id}")
    release(decoded)


def follow_uploads(uploads: DataFrame, store_dir: str, checkpoint_location: str, available_now: bool = True):
    """Start following a stream of uploads with ``path`` and ``content``; returns the StreamingQuery.

    With ``available_now`` it takes every file present at start and then
    stops; otherwise it keeps watching.
    """
    writer = (uploads.writeStream.foreachBatch(lambda batch, batch_id: store_uploads(batch, store_dir, batch_id))
              .option("checkpointLocation", checkpoint_location))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def purchases(spark: SparkSession, store_dir: str) -> DataFrame:
    """The clean purchase lines of all workbooks so far."""
    return read_store(spark, f"{store_dir}/lines").select(*CLEAN_LINES_SCHEMA.fieldNames())


def unreadable_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """``path`` and ``error`` of every file that could not be read."""
    return spark.read.schema("path string, error string, batch long").parquet(f"{store_dir}/unreadable").select("path", "error")
