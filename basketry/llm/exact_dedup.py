"""Exact deduplication with counting quotient filters.

Every document is reduced to a 64-bit fingerprint of its normalised text.
Each partition packs its fingerprints into counting quotient filters; the
filters of all partitions are merged slice by slice without loss, because
a filter keeps the whole fingerprint (quotient and remainder) and its
count.  Only documents whose fingerprint occurs more than once are then
compared byte by byte, so the texts of unique documents never take part
in the comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.tables import read_table
from basketry.session import cut_lineage

# Fingerprints that one filter takes in before it is emitted; bounds a task's memory.
FILTER_CAPACITY = 1 << 21


def normalise(text: bytes | None) -> bytes:
    """UTF-8 text with A-Z lower-cased and every other byte unchanged; null is empty."""
    return (text or b"").lower()


def _as_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _fingerprints(texts: list[bytes]) -> pa.Array:
    return pa.array(np.fromiter((xxhash.xxh3_64_intdigest(t) for t in texts), np.uint64, len(texts)).view(np.int64))


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [normalise(t) for t in _as_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            _fingerprints(texts),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        ], ["doc_id", "fingerprint", "text_sha256"])


def _normalised_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [normalise(t) for t in _as_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(texts, pa.binary()),
            pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
        ], ["doc_id", "body", "text_sha256"])


@F.arrow_udf(T.StringType())
def text_hash(texts: pa.Array) -> pa.Array:
    """SHA-256 of each normalised text, the ``text_sha256`` of ``find_exact_copies``."""
    # One text at a time, so a task holds no second copy of a whole batch.
    return pa.array([hashlib.sha256(normalise(t.as_py())).hexdigest() for t in texts.cast(pa.binary())], pa.string())


def _pack(places: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[places] = True
    return np.packbits(bits).tobytes()


def _places(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


@dataclass(frozen=True)
class QuotientFilter:
    """A counting quotient filter over the 64-bit fingerprints that share their top ``shared_bits`` bits.

    The next ``quotient_bits`` bits of a fingerprint, its quotient, name the
    slot where it belongs; a slot holds the remaining bits.  Remainders of
    one quotient form a sorted run, moved to later slots if earlier runs
    need the room.  ``occupied`` marks quotients that have a run and
    ``run_ends`` the last slot of each run.  A fingerprint that occurs more
    than once is followed by as many counter slots, marked in ``counters``,
    as its further occurrences need.  Nothing of a fingerprint is lost.
    """

    shared: int
    shared_bits: int
    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes  # one bit plane for each bit of a remainder

    @property
    def remainder_bits(self) -> int:
        return 64 - self.shared_bits - self.quotient_bits

    @classmethod
    def from_sorted(cls, fingerprints: np.ndarray, counts: np.ndarray, shared_bits: int = 0) -> QuotientFilter:
        """The filter of sorted distinct fingerprints, at least one, with their counts."""
        quotient_bits = max(1, int(1.1 * (len(counts) + (counts > 1).sum())).bit_length())
        width = 64 - shared_bits - quotient_bits
        mask = np.uint64((1 << width) - 1)
        further = (counts - 1).astype(np.uint64)
        digits = [further >> np.uint64(shift) for shift in range(0, 64, width)]
        needed = sum((digit > 0).astype(np.int64) for digit in digits)
        quotients = (fingerprints >> np.uint64(width) & np.uint64((1 << quotient_bits) - 1)).astype(np.int64)
        before = np.cumsum(1 + needed) - 1 - needed
        first = np.maximum.accumulate(quotients - before) + before
        last = first + needed
        # Runs pushed beyond the last quotient get slots of their own.
        size = -(-max(1 << quotient_bits, int(last[-1]) + 1) // 8) * 8
        slots = np.zeros(size, np.uint64)
        slots[first] = fingerprints & mask
        counters = []
        for number, digit in enumerate(digits):
            place = first[needed > number] + 1 + number
            slots[place] = digit[needed > number] & mask
            counters.append(place)
        ends = last[np.append(quotients[1:] != quotients[:-1], True)]
        planes = b"".join(np.packbits((slots >> np.uint64(bit) & np.uint64(1)).astype(bool)).tobytes() for bit in range(width))
        shared = int(fingerprints[0]) >> 64 - shared_bits
        return cls(shared, shared_bits, quotient_bits, _pack(quotients, size), _pack(ends, size), _pack(np.concatenate(counters), size), planes)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted distinct fingerprints and their counts."""
        width = self.remainder_bits
        planes = np.frombuffer(self.slots, np.uint8).reshape(width, -1)
        slots = np.zeros(planes.shape[1] * 8, np.uint64)
        for bit, plane in enumerate(planes):
            slots |= np.unpackbits(plane).astype(np.uint64) << np.uint64(bit)
        quotients, ends = _places(self.occupied), _places(self.run_ends)
        starts = np.maximum(quotients, np.append(0, ends[:-1] + 1))
        lengths = ends - starts + 1
        used = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        is_counter = np.zeros(len(slots), bool)
        is_counter[_places(self.counters)] = True
        counter = is_counter[used]
        first = used[~counter]
        top = np.uint64(self.shared << 64 - self.shared_bits)
        fingerprints = top | np.repeat(quotients, lengths)[~counter].astype(np.uint64) << np.uint64(width) | slots[first]
        counts = np.ones(len(first), np.uint64)
        owner = np.cumsum(~counter)[counter] - 1
        digit = (used[counter] - first[owner] - 1).astype(np.uint64)
        np.add.at(counts, owner, slots[used[counter]] << digit * np.uint64(width))
        return fingerprints, counts.astype(np.int64)

    @classmethod
    def build(cls, fingerprints: np.ndarray, shared_bits: int = 0) -> list[QuotientFilter]:
        """Filters of unsigned 64-bit fingerprints, one for each value of their top ``shared_bits`` bits that occurs."""
        values, counts = np.unique(fingerprints, return_counts=True)
        top = values >> np.uint64(64 - shared_bits) if shared_bits else np.zeros(len(values), np.uint64)
        cuts = np.flatnonzero(top[1:] != top[:-1]) + 1
        return [cls.from_sorted(v, c, shared_bits) for v, c in zip(np.split(values, cuts), np.split(counts, cuts), strict=True) if len(v)]

    @staticmethod
    def merge(filters: list[QuotientFilter]) -> tuple[np.ndarray, np.ndarray]:
        """The sorted fingerprints of all ``filters`` with their summed counts.

        Every filter gives its fingerprints in order, so the stable sort
        only merges sorted runs.
        """
        values, counts = (np.concatenate(side) for side in zip(*(f.entries() for f in filters), strict=True))
        order = np.argsort(values, kind="stable")
        values = values[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        return values[first], np.add.reduceat(counts[order], first)


_FILTER_SCHEMA = "shared long, shared_bits int, quotient_bits int, occupied binary, run_ends binary, counters binary, slots binary"


def repeated_fingerprints(fingerprints: DataFrame, slice_bits: int) -> DataFrame:
    """The fingerprints that occur more than once, with their counts.

    ``fingerprints`` has one long column.  Filters are built per partition
    and merged per slice of the fingerprint range, ``2 ** slice_bits`` slices
    in all; a slice holds each fingerprint once per filter however often it
    occurs, so frequent texts do not make one slice larger than another.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit() -> pa.RecordBatch:
            filters = QuotientFilter.build(np.concatenate(held), slice_bits)
            return pa.RecordBatch.from_pylist([vars(f) for f in filters], schema)

        schema = pa.schema([("shared", pa.int64()), ("shared_bits", pa.int32()), ("quotient_bits", pa.int32()),
                            *[(name, pa.binary()) for name in ("occupied", "run_ends", "counters", "slots")]])
        held: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            if sum(map(len, held)) >= FILTER_CAPACITY:
                yield emit()
                held = []
        if held:
            yield emit()

    def merge(table: pa.Table) -> pa.Table:
        values, counts = QuotientFilter.merge([QuotientFilter(**row) for row in table.to_pylist()])
        often = counts > 1
        return pa.table({"fingerprint": values[often].view(np.int64), "occurrences": counts[often]})

    return (fingerprints.mapInArrow(build, _FILTER_SCHEMA)
            .groupBy("shared").applyInArrow(merge, "fingerprint long, occurrences long"))


def _slice_bits(spark: SparkSession) -> int:
    """Bits that cut the fingerprints into some slices for each shuffle partition."""
    return min(32, (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id
    of its group), ``group_size``, ``kept`` and ``text_sha256``.  A null
    text counts as empty.  Rows are counted as they come, so a repeated row
    is a copy of itself; rows that share the surviving id are all kept.  In
    a group whose ids are all null, ``keep_id`` is null and every row is
    kept.  An empty table gives an empty result.  Other columns of ``docs``
    are not read.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    prints = cut_lineage(source.mapInArrow(_fingerprint_batches, "doc_id long, fingerprint long, text_sha256 string"))
    repeated = repeated_fingerprints(prints.select("fingerprint"), _slice_bits(spark))

    # Byte verification: texts with a repeated fingerprint are grouped by their bytes.
    suspects = prints.join(repeated, "fingerprint", "left_semi").select(F.col("doc_id").alias("suspect"))
    same_text = (source.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect")), "left_semi")
                 .mapInArrow(_normalised_batches, "doc_id long, body binary, text_sha256 string")
                 .groupBy("body", "text_sha256")
                 .agg(F.max("doc_id").alias("largest_id"), F.count(F.lit(1)).alias("copies"))
                 .where("copies > 1")
                 .select("text_sha256", "largest_id", "copies"))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("largest_id"))
    return (prints.join(same_text, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row for each different text, after lower-casing A-Z: the one with the largest id.

    Rows are told apart by their texts alone, so ids may repeat or be null.
    Among rows that share the largest id the other columns decide, the text
    first; all columns must have an order.  A null text counts as empty.
    Texts whose fingerprint occurs once are kept without being compared.
    ``docs`` is read more than once, so it should be a stored table.
    """
    order = [id_col, text_col, *(name for name in docs.columns if name not in (id_col, text_col))]
    # Equal texts stay equal when letters beyond A-Z are lower-cased too; texts that only then agree are told apart below.
    fingerprint = F.xxhash64(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    rows = docs.select(fingerprint.alias("fingerprint"), F.struct(*order).alias("document"))
    repeated = cut_lineage(repeated_fingerprints(rows.select("fingerprint"), _slice_bits(docs.sparkSession)).select("fingerprint"))
    compared = (rows.join(repeated, "fingerprint", "left_semi")
                .groupBy(text_hash(F.col("document").getField(text_col)).alias("text_sha256")).agg(F.max("document").alias("document")))
    single = rows.join(repeated, "fingerprint", "left_anti")
    return single.select("document").unionByName(compared.select("document")).select("document.*").select(docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, one row per document."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
