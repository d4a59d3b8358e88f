"""Token counts of documents in flat token files.

A flat token file holds the ids of many documents one after another, with
a separator id at the end of each and no index.  Its blocks are searched
for separators independently; a prefix scan over one summary row per block
then joins the parts of documents that lie across block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.session import cut_lineage

BLOCK_SCHEMA = "path string, block long, tokens binary"
# Bytes of token files that one task reads, about.
TASK_BYTES = 1 << 27


def _store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path with a scheme, and the path inside it."""
    scheme, rest = path.split(":", 1)
    host, _, name = rest[2:].partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    store, root = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return store, f"{root.rstrip('/')}/{name}"


def read_token_files(spark: SparkSession, folder: str, token_type: str = "<u2", block_tokens: int = 1 << 20) -> DataFrame:
    """The blocks (``path``, ``block``, ``tokens``) of all token files in a folder.

    Every block is read by itself, so one large file is spread over many
    tasks.  Bytes after the last whole token are left out.  Where PyArrow
    has no file system for the folder's scheme, Spark reads each file whole
    in one task, which it refuses above 2 GB.
    """
    step = block_tokens * np.dtype(token_type).itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                view = memoryview(content.as_buffer())
                for block, start in enumerate(range(0, len(view), step)):
                    yield row(path, block, bytes(view[start:start + step]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                store, name = _store_of(path)
                with store.open_input_file(name) as file:
                    yield row(path, block, file.read_at(step, block * step))

    def row(path: str, block: int, tokens: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([block], pa.int64()), pa.array([tokens], pa.binary())],
                                          ["path", "block", "tokens"])

    files = spark.read.format("binaryFile").load(folder)
    some = files.select("path").first()
    try:
        if some:
            _store_of(some.path)
    except (pa.ArrowException, OSError):
        return files.select("path", "content").mapInArrow(cut, BLOCK_SCHEMA)
    sized = files.where("length > 0").select("path", F.expr(f"(length + {step - 1}) div {step}").alias("blocks"))
    total = sized.agg(F.sum("blocks")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, total * step // TASK_BYTES)
    return (sized.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
            .repartition(tasks).mapInArrow(read, BLOCK_SCHEMA))


def count_tokens(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """One row per document: ``path``, ``document`` (from 0 in its file), ``n_tokens`` without the separator, ``ended``.

    ``blocks`` has ``path``, ``block`` (its order in the file) and
    ``tokens``, whole tokens of ``token_type``; blocks may be empty or null
    and their numbers may have gaps.  Two separators in a row enclose an
    empty document.  Tokens after the last separator of a file are a
    document with ``ended`` false.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype(token_type).itemsize
        for batch in batches:
            for path, block, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                content = content.as_py() or b""
                tokens = np.frombuffer(content, token_type, len(content) // width)
                ends = np.flatnonzero(tokens == separator)
                # Parts between separators; the last one is still open.
                lengths = np.diff(np.concatenate([[-1], ends, [len(tokens)]])) - 1
                count = len(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * count, pa.string()), pa.array(np.full(count, block)), pa.array(np.arange(count)),
                    pa.array(lengths.astype(np.int64)), pa.array(np.arange(count) < count - 1)],
                    ["path", "block", "part", "tokens", "closed"])

    parts = cut_lineage(blocks.select("path", F.col("block").cast("long").alias("block"), "tokens")
                        .mapInArrow(scan, "path string, block long, part long, tokens long, closed boolean"))
    summaries = parts.groupBy("path", "block").agg(
        F.count_if("closed").alias("ends"), F.sum(F.when(~F.col("closed"), F.col("tokens"))).alias("open_tokens"))

    in_file = Window.partitionBy("path").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    scanned = (summaries
               .withColumn("documents_before", F.coalesce(F.sum("ends").over(before), F.lit(0)))
               .withColumn("open_before", F.coalesce(F.sum("open_tokens").over(before), F.lit(0)))
               # Open tokens before the latest block with a separator belong to documents that ended there.
               .withColumn("used_before", F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("open_before"))).over(before), F.lit(0)))
               .withColumn("carried", F.col("open_before") - F.col("used_before"))
               .withColumn("is_last", F.lead("block").over(in_file).isNull()))
    stitched = (parts.join(scanned.select("path", "block", "documents_before", "carried", "is_last"), ["path", "block"])
                .withColumn("n_tokens", F.col("tokens") + F.when(F.col("part") == 0, F.col("carried")).otherwise(0)))
    return (stitched.where(F.col("closed") | (F.col("is_last") & (F.col("n_tokens") > 0)))
            .select("path", (F.col("documents_before") + F.col("part")).alias("document"), "n_tokens", F.col("closed").alias("ended")))
