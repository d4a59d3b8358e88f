"""Vector codes: each part of a vector is replaced by the number of its nearest codebook entry.

Most entries are far from most points.  Points are sorted into the cells
of a coarse grid; for a cell, the smallest and largest distance from its
box to every entry tell which entries can be nearest to any point in it.
These are remembered, and only they are measured exactly.  All arithmetic
is on integers, so codes do not depend on the order or place of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.joins import join_facts
from basketry.llm.tables import read_table
from basketry.session import cut_lineage, release

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components are multiplied by this and rounded down.
SCALE = 4096
# Cells that one task remembers per part; a new cell takes the place of an old one.
REMEMBERED_CELLS = 1 << 13
LARGEST = 2 ** 63 - 1

Codebooks = dict[int, np.ndarray]  # length of the vectors -> entries by part, entry, position


class CellMemo:
    """Finds the nearest of a few entries for many points of one part."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Cells about half as wide as the entries' spread in one dimension: wider boxes exclude hardly any entry.
        self.shift = max(int(entries.std(0).mean() / 2).bit_length() - 1, 0)
        self.mix = np.random.default_rng(1).integers(1, 2 ** 62, entries.shape[1]) | 1
        self.cells = np.full((REMEMBERED_CELLS, entries.shape[1]), np.iinfo(np.int64).min)
        self.worth = np.ones((REMEMBERED_CELLS, len(entries)), bool)
        self.measured = self.points = 0

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, the entries whose smallest distance is no larger than every entry's largest one."""
        low = (cells << self.shift)[:, None]
        high = low + (1 << self.shift) - 1
        smallest = ((np.clip(self.entries, low, high) - self.entries) ** 2).sum(2)
        largest = (np.maximum(abs(low - self.entries), abs(high - self.entries)) ** 2).sum(2)
        return smallest <= largest.min(1, keepdims=True)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (ties: the lower one) and its squared distance, for each point."""
        cells = points >> self.shift
        slots = ((cells * self.mix).sum(1) >> 20) & (REMEMBERED_CELLS - 1)
        new = np.flatnonzero((self.cells[slots] != cells).any(1))
        new = new[np.unique(slots[new], return_index=True)[1]]
        self.cells[slots[new]] = cells[new]
        self.worth[slots[new]] = self._not_dominated(cells[new])
        worth = self.worth[slots]
        # Two cells of this batch may want the same place; points of the one that lost it are measured against all entries.
        worth[(self.cells[slots] != cells).any(1)] = True
        distance = np.full(worth.shape, LARGEST)
        point, entry = np.nonzero(worth)
        distance[worth] = ((points[point] - self.entries[entry]) ** 2).sum(1)
        self.measured += len(point)
        self.points += len(points)
        best = distance.argmin(1)
        return best, distance[np.arange(len(points)), best]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``values``, the scaled whole components; vectors without a distance are left out.

    Left out are null vectors and those with null or non-finite components.
    Components so large that squared distances would not fit 64 bits count
    as the largest that does (about 46,000 before scaling, at 64 dimensions).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = F.floor(F.sqrt(F.lit(2.0 ** 61) / F.greatest(F.size("embedding"), F.lit(PARTS))))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, limit), -limit)).cast("int"))
    return (vectors.where(F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", scaled.alias("values")))


def _parts(values: pa.ListArray, length: int) -> np.ndarray:
    """Vectors of one length by row, part and position; the last part is filled up with zeros."""
    width = max(1, -(-length // PARTS))
    flat = np.zeros((len(values), PARTS * width), np.int64)
    flat[:, :length] = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), length)
    return flat.reshape(len(values), PARTS, width)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch.column("values").value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), batch.take(pa.array(np.flatnonzero(lengths == length)))


def fit_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks after ``rounds`` rounds over all vectors of ``whole_vectors``.

    They start with the parts of the vectors with the smallest ids.  Each
    round takes every part to its nearest entry and moves the entry to the
    mean, rounded down; an entry without parts stays.  Vectors of another
    length have codebooks of their own.  Tasks send one sum per entry and
    position, so what reaches the driver does not grow with the vectors.
    """
    smallest = Window.partitionBy(F.size("values")).orderBy(F.col("vec_id").asc_nulls_last(), "values")
    first = vectors.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= entries).orderBy("place").toArrow()
    books = {length: _parts(rows.column("values"), length).transpose(1, 0, 2).copy()
             for batch in first.combine_chunks().to_batches() for length, rows in _by_length(batch)}

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            memos = {length: [CellMemo(part) for part in book] for length, book in books.items()}
            sums = {length: np.zeros((*book.shape[:2], book.shape[2] + 1), np.int64) for length, book in books.items()}
            for batch in batches:
                for length, rows in _by_length(batch):
                    parts = _parts(rows.column("values"), length)
                    for part, memo in enumerate(memos[length]):
                        nearest, _ = memo.nearest(parts[:, part])
                        np.add.at(sums[length][part], nearest, np.pad(parts[:, part], ((0, 0), (0, 1)), constant_values=1))
            for length, added in sums.items():
                place = np.flatnonzero(added)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), length)), pa.array(place), pa.array(added.ravel()[place])],
                                                 ["length", "place", "added"])

        added = (vectors.select("values").mapInArrow(add_up, "length long, place long, added long")
                 .groupBy("length", "place").agg(F.sum(F.col("added").cast("decimal(38,0)")).alias("added")).collect())
        totals = {length: np.zeros((*book.shape[:2], book.shape[2] + 1), object) for length, book in books.items()}
        for row in added:
            totals[row.length].reshape(-1)[row.place] = int(row.added)
        books = {length: np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), books[length]).astype(np.int64)
                 for length, total in totals.items()}
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits per part), ``error`` (squared distance to the entries) and ``codebooks_sha256``."""
    digests = {length: hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest() for length, book in books.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = {length: [CellMemo(part) for part in book] for length, book in books.items()}
        for batch in batches:
            for length, rows in _by_length(batch):
                parts = _parts(rows.column("values"), length)
                found = [memo.nearest(parts[:, part]) for part, memo in enumerate(memos[length])]
                codes = np.stack([nearest for nearest, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                     pa.array(sum(error for _, error in found)), pa.array([digests[length]] * len(rows))],
                    ["vec_id", "label", "code", "error", "codebooks_sha256"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id long, label {label}, code string, error long, codebooks_sha256 string")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors with codebooks fitted on all of them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  Returns the columns of ``encode_vectors`` without the
    label, and ``label_error``, the error summed over equal labels (those
    without a label together), at most the largest 64-bit number.  Repeated
    rows are coded one by one, and no usable vector gives no rows.
    """
    whole = cut_lineage(whole_vectors(vectors))
    codes = cut_lineage(encode_vectors(whole, fit_codebooks(whole)).withColumn("label_key", F.to_json(F.struct("label"))))
    release(whole)
    errors = cut_lineage(codes.groupBy("label_key").agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST)).cast("long").alias("label_error"), F.count("*").alias("rows")))
    return (join_facts(codes, errors, ["label_key"], "rows")
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors of the table, eight parts with sixteen entries each."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
