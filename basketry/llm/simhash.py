"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them.  Two
fingerprints within ``radius`` bits of each other agree completely on all
but ``radius`` of eight bytes, so every choice of agreeing bytes forms a
bucket key and no linked pair escapes.  With radius 2 a key fixes 48 bits:
a bucket holds at most 65,536 different fingerprints however large the
corpus is.  Inside a bucket the fingerprints are stored as bit planes and
compared 64 at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.components import connected_components
from basketry.llm.exact_dedup import normalise
from basketry.llm.tables import read_table
from basketry.session import cut_lineage, release

HASH_SEED = 42
# Shingles hashed before their bits are added up; bounds the memory of a long text.
HASH_BLOCK = 1 << 16
# Fingerprints of a bucket that are compared with all others at once.
QUERY_BLOCK = 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text over shingles of ``shingle_words`` words, repeats included.

    Words are what white space (space and the control characters tab to
    carriage return) separates, with A-Z lower-cased.  A shorter text is one
    shingle; a text without words has fingerprint 0.  A bit is set if it is
    set in more than half of the shingles' XXH64 hashes.
    """
    words = normalise(text).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count].tolist(), ends[len(words) - count:].tolist()
    hash64 = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for block in range(0, count, HASH_BLOCK):
        hashes = np.array([hash64(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[block:block + HASH_BLOCK], ends[block:block + HASH_BLOCK], strict=True)], np.uint64)
        for byte, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[8 * byte:8 * byte + 8] += np.bincount(column, minlength=256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the SimHash ``fingerprint`` (a long with the same 64 bits) of every document."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(1).cast(pa.binary())
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in bodies), np.uint64, len(bodies))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return texts.mapInArrow(compute, T.StructType([texts.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


class BitPlanes:
    """Fingerprints stored vertically: plane ``k`` holds bit ``k`` of every fingerprint, 64 to a word."""

    def __init__(self, values: np.ndarray):
        varying = int(np.bitwise_or.reduce(values ^ values[0]))
        self.size = len(values)
        # Bits that are the same everywhere cannot add to a distance.
        self.bits = ((values[:, None] >> np.array([k for k in range(64) if varying >> k & 1], np.uint64)) & np.uint64(1)).astype(bool)
        self.planes = self._pack(self.bits.T)

    @staticmethod
    def _pack(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), -(-rows.shape[1] // 64) * 64), bool)
        padded[:, :rows.shape[1]] = rows
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """For every lane, whether it is within ``radius`` bits of any of the lanes in ``queries``.

        Each lane has a carry-save counter made of one bit per counter
        plane.  It starts so that the carry out of its top plane says that
        the distance is above the radius.  Words whose lanes are all beyond
        it are dropped from the remaining planes.
        """
        width = (radius + 1).bit_length()
        start = (1 << width) - (radius + 1)
        near = np.zeros(self.planes.shape[1], np.uint64)
        words = np.arange(self.planes.shape[1])
        counters = [np.full((len(queries), len(words)), _FULL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        beyond = np.zeros((len(queries), len(words)), np.uint64)
        flips = np.where(self.bits[queries], _FULL, np.uint64(0))
        for k, plane in enumerate(self.planes):
            carry = plane[words] ^ flips[:, k, None]
            for counter in counters:
                held = counter & carry
                counter ^= carry
                carry = held
            beyond |= carry
            if k % 4 == 3:
                open_words = (beyond != _FULL).any(axis=0)
                if not open_words.all():
                    words, beyond = words[open_words], beyond[:, open_words]
                    counters = [counter[:, open_words] for counter in counters]
        near[words] = np.bitwise_or.reduce(~beyond, axis=0)
        return np.unpackbits(near.view(np.uint8), bitorder="little")[:self.size].astype(bool)


def link_bucket(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the distinct fingerprints of one bucket as all pairs within ``radius`` bits would.

    Each fingerprint is linked to one representative of its group, so the
    number of links never exceeds the number of fingerprints.
    """
    varying = int(np.bitwise_or.reduce(values ^ values[0])).bit_count()
    if varying <= radius:
        return [(int(values[0]), int(v)) for v in values[1:]]
    if len(values) == 2:
        return []
    planes, waiting, links = BitPlanes(values), np.ones(len(values), bool), []
    for seed in range(len(values)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        frontier = np.array([seed])
        while len(frontier):
            found = planes.within(frontier[:QUERY_BLOCK], radius) & waiting
            waiting &= ~found
            reached = np.flatnonzero(found)
            links += [(int(values[seed]), int(v)) for v in values[reached]]
            frontier = np.concatenate([frontier[QUERY_BLOCK:], reached])
    return links


def _link_batches(radius: int):
    """Link the buckets of a partition that is sorted by ``choice`` and ``agreed``."""
    def links_of(columns: list[np.ndarray]) -> list[tuple[int, int]]:
        choice, agreed, values = columns
        change = np.flatnonzero((choice[1:] != choice[:-1]) | (agreed[1:] != agreed[:-1])) + 1
        starts, ends = np.concatenate([[0], change]), np.concatenate([change, [len(values)]])
        shared = ends - starts > 1
        return [link for a, b in zip(starts[shared], ends[shared], strict=True)
                for link in link_bucket(values[a:b].view(np.uint64), radius)]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            held = columns if held is None else [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
            # The last bucket may go on in the next batch.
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
            cut = len(last) - int(last.sum())
            if cut:
                yield as_batch(links_of([column[:cut] for column in held]))
                held = [column[cut:] for column in held]
        if held is not None:
            yield as_batch(links_of(held))

    def as_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return compute


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints that connect the same groups as all pairs within ``radius`` bits."""
    if not 0 <= radius <= 4:
        raise ValueError("the bucket keys serve distances from 0 to 4 bits")
    keys = []
    for choice, bytes_kept in enumerate(combinations(range(8), 8 - radius)):
        mask = int.from_bytes(bytes(255 * (k in bytes_kept) for k in range(8)), "little", signed=True)
        keys.append(F.struct(F.lit(choice).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("agreed")))
    return (distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
            .select("key.choice", "key.agreed", "fingerprint")
            .repartition("choice", "agreed").sortWithinPartitions("choice", "agreed")
            .mapInArrow(_link_batches(radius), "a long, b long"))


def find_near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most ``radius`` differing bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    lowercase hexadecimal digits) and ``component_id``, the smallest id in
    the group.  Null and empty texts have fingerprint zero and are linked
    like any other.  Ids may have any type with an order, structs too.  A
    group whose ids are all null has a null ``component_id``.  An empty
    table gives an empty result.  Other columns of ``docs`` are not read.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest_id")))
    links = cut_lineage(link_fingerprints(distinct.select("fingerprint"), radius))
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = cut_lineage(distinct.join(groups, "fingerprint", "left")
                          .select("fingerprint", "smallest_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = members.groupBy("component").agg(F.min("smallest_id").alias("component_id"))
    named = cut_lineage(members.join(smallest, "component").select("fingerprint", "component_id"))
    release(distinct, links, members)
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, at most two differing bits."""
    return find_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
