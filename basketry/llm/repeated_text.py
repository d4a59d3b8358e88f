"""Removes passages that an earlier document already has, byte by byte.

A passage is repeated if a string of ``LENGTH`` bytes in it also starts in
a document with a smaller id.  Equal strings hold the same anchor, the
substring with the smallest hash, so they can be brought together without
comparing documents.  Anchors that only one document has rule out most of
the text.  The rest is cut into short pieces around its anchors, and
suffix arrays over the distinct pieces with one anchor show which strings
are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.joins import join_facts
from basketry.llm.suffix_array import suffix_array
from basketry.llm.tables import read_table
from basketry.session import cut_lineage, release

LENGTH = 50
ANCHOR = 16
# Text is scanned in stretches whose places fit this many bits: they stay in the processor's cache, however long a document is.
PLACE_BITS = 17
STRETCH = (1 << PLACE_BITS) - LENGTH
# Strings of a piece that are compared together; a divisor of the number of strings that one anchor can have.
RANGE = 5
# Distinct pieces sorted at once.
SORTED_PIECES = 20_000
# An anchor with more distinct pieces than this is left; its strings are compared whole.
CROWDED_ANCHOR = 100_000
LAST_ID = 2 ** 63 - 1


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on; ``size`` is a power of two."""
    value, base, width = text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < size:
        value = value[:-width] * np.uint64(pow(base, width, 2 ** 64)) + value[width:]
        width *= 2
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = np.minimum(values[:-step], values[step:])
        reached += step
    return values


def _stretches(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Offset, bytes and usable string starts of stretches of the joined texts; no string crosses two texts."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([*map(len, texts)])
    for start in range(0, len(joined) - LENGTH + 1, STRETCH):
        text = joined[start:start + STRETCH + LENGTH - 1]
        size = len(text) - LENGTH + 1
        # Strings that begin less than their length before the end of a text would go on into the next one.
        near = np.unique(ends[np.searchsorted(ends, start, "right"):np.searchsorted(ends, start + len(text), "left")]) - start
        change = np.zeros(size + 1, np.int32)
        np.add.at(change, np.clip(near - LENGTH + 1, 0, size), 1)
        np.add.at(change, np.minimum(near, size), -1)
        yield start, text, np.cumsum(change, dtype=np.int32)[:-1] == 0


def _anchors(text: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of usable strings with the same anchor: first string, place of the anchor, and its hash.

    The last run ends where the next one or an unusable string begins.
    """
    hashes = _hashes(text, ANCHOR)
    # The low bits give way to the place, so the smallest value also says where it is; of equal hashes the first one counts.
    places = _smallest(hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64), LENGTH - ANCHOR + 1)
    places = (places & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    new = np.append(True, places[1:] != places[:-1]) | np.append(True, usable[1:] != usable[:-1])
    starts = np.flatnonzero(new & usable)
    return starts, places[starts], hashes[places[starts]].view(np.int64)


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of every document: ``anchor``, ``owner``, ``text_key``."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        ends = np.cumsum([*map(len, texts)])
        for offset, text, usable in _stretches(texts):
            starts, _, anchors = _anchors(text, usable)
            document = np.searchsorted(ends, starts + offset, "right")
            # A text that repeats itself has the same anchor many times in a row.
            first = np.append(True, (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1]))[:len(anchors)]
            document = pa.array(document[first])
            yield pa.RecordBatch.from_arrays([pa.array(anchors[first]), batch.column("owner").take(document),
                                              batch.column("text_key").take(document)], ["anchor", "owner", "text_key"])


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts around their anchors, where ``anchors`` says that other documents may have the same."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        ends = np.cumsum([*map(len, texts)])
        begins = np.append(0, ends[:-1])
        shared = np.unique(batch.column("anchors").flatten().to_numpy(zero_copy_only=False))
        for offset, text, usable in _stretches(texts):
            starts, places, anchors = _anchors(text, usable)
            # A run of strings ends with the next run, or at the last string that begins in its document.
            bad = np.append(np.flatnonzero(~usable), len(usable))
            stops = np.minimum(np.append(starts[1:], len(usable)), bad[np.searchsorted(bad, starts)])
            found = shared[np.minimum(np.searchsorted(shared, anchors), len(shared) - 1)] == anchors
            starts, stops, places, anchors = starts[found], stops[found] + LENGTH - 1, places[found], anchors[found]
            raw = text.tobytes()
            document = np.searchsorted(ends, starts + offset, "right")
            owner = pa.array(document)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors), pa.array((places - starts).astype(np.int32)),
                 pa.array([raw[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.binary()),
                 batch.column("owner").take(owner), batch.column("text_key").take(owner), pa.array(starts + offset - begins[document])],
                ["anchor", "lead", "piece", "owner", "text_key", "start"])


def _numbered(rows: np.ndarray) -> np.ndarray:
    """A number from 0 for each row, equal for equal rows, in order of appearance."""
    width = rows.shape[1] * rows.itemsize
    values = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))])
    return values.dictionary_encode().indices.to_numpy()


def _least_of_equal_strings(parts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner of each run of ``RANGE`` symbols in ``parts``, by row and first symbol; a 0 is no symbol."""
    kept = np.flatnonzero((parts != 0) | (np.arange(2 * RANGE) == 2 * RANGE - 1))
    symbols = parts.ravel()[kept]
    row, column = np.divmod(kept, 2 * RANGE)
    is_start = np.zeros(len(symbols), bool)
    is_start[:-RANGE] = (column[:-RANGE] < RANGE) & (column[RANGE - 1:-1] == column[:-RANGE] + RANGE - 1)
    order = suffix_array(symbols)
    order = order[is_start[order]]
    new = np.zeros(len(order), bool)
    new[0] = True
    for step in range(RANGE):
        symbol = symbols[order + step]
        new[1:] |= symbol[1:] != symbol[:-1]
    firsts = np.flatnonzero(new)
    least = np.repeat(owners[:, None], RANGE, axis=1)
    least[row[order], column[order]] = np.repeat(np.minimum.reduceat(owners[row[order]], firsts), np.diff(np.append(firsts, len(order))))
    return least


def first_owners(pieces: list[bytes], leads: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For every string in ``pieces``, one piece after another, the smallest owner of an equal string.

    The anchor, which all strings of a piece hold, starts at ``leads``.
    Strings are told apart by how many bytes they have before it, in ranges
    of ``RANGE`` numbers.  All strings of a piece in one range have a long
    middle in common, which counts as one symbol.  Only where it occurs
    again between other bytes do suffix arrays have to show which strings
    are equal.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([*map(len, pieces)])
    begins, strings = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    least = np.repeat(owners, strings)
    middle = LENGTH - RANGE + 1
    windows = np.lib.stride_tricks.sliding_window_view(text, middle)
    around = np.concatenate([np.arange(1 - RANGE, 1), np.arange(middle, middle + RANGE - 1)])
    for low in range(0, LENGTH - ANCHOR + 1, RANGE):
        row = np.flatnonzero((leads >= low) & (sizes >= leads - low + middle))
        at = begins[row] + leads[row] - low
        number = _numbered(windows[at])
        again = np.bincount(number)[number] > 1
        row, at, number = row[again], at[again], number[again]
        if not len(row):
            continue
        # The bytes before the middle, the middle, the bytes after it, and an end.
        places = at[:, None] + around
        inside = (places >= begins[row, None]) & (places < (begins + sizes)[row, None])
        parts = np.zeros((len(row), 2 * RANGE), np.int32)
        parts[:, :-1] = np.where(inside, text[np.clip(places, 0, len(text) - 1)].astype(np.int32) + 1, 0)
        parts[:, RANGE - 1] = 257 + number
        part = _numbered(parts)
        _, example = np.unique(part, return_index=True)
        first = np.full(len(example), LAST_ID)
        np.minimum.at(first, part, owners[row])
        found = np.repeat(first[:, None], RANGE, axis=1)
        unclear = np.bincount(number[example])[number[example]] > 1
        if unclear.any():
            found[unclear] = _least_of_equal_strings(parts[example[unclear]], first[unclear])
        which, column = np.nonzero(inside[:, :RANGE] & inside[:, RANGE - 1:])
        string = (np.cumsum(strings) - strings + leads - low - RANGE + 1)[row[which]] + column
        least[string] = found[part[which], column]
    return least


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings with one first owner: ``piece_key``, ``from_start``, ``to_start``, ``first_owner``.

    Rows come sorted by anchor.
    """
    def compare(table: pa.Table) -> pa.RecordBatch:
        pieces, leads = table.column("piece").to_pylist(), table.column("lead").to_numpy()
        first, last = table.column("first_owner").to_numpy(), table.column("last_owner").to_numpy()
        strings = np.array([*map(len, pieces)]) - LENGTH + 1
        row, least = np.repeat(np.arange(len(pieces)), strings), first_owners(pieces, leads, first)
        new = np.append(True, row[1:] != row[:-1])
        begins = np.flatnonzero(new)
        spot = np.arange(len(row)) - np.repeat(begins, np.diff(np.append(begins, len(row))))
        run = np.flatnonzero(new | np.append(True, least[1:] != least[:-1]))
        until = spot[np.append(run[1:], len(row)) - 1]
        # Where no owner of the piece comes after the first owner of the string, nothing is removed.
        used = least[run] < last[row[run]]
        run, until = run[used], until[used]
        owner = pa.array(row[run])
        return pa.RecordBatch.from_arrays(
            [table.column("anchor").combine_chunks().take(owner), table.column("piece_key").combine_chunks().take(owner), pa.array(spot[run].astype(np.int32)),
             pa.array(until.astype(np.int32)), pa.array(least[run]), table.column("times").combine_chunks().take(owner)],
            ["anchor", "piece_key", "from_start", "to_start", "first_owner", "times"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(some.num_rows for some in held) >= SORTED_PIECES:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            # The last anchor may go on in the next batch.
            whole = int(np.searchsorted(anchors, anchors[-1]))
            for start in _anchor_cuts(anchors[:whole]):
                yield compare(table.slice(start[0], start[1] - start[0]))
            held = table.slice(whole).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        for start in _anchor_cuts(table.column("anchor").to_numpy()):
            yield compare(table.slice(start[0], start[1] - start[0]))


def _anchor_cuts(anchors: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of sorted rows with about ``SORTED_PIECES`` rows each and whole anchors."""
    start = 0
    while start < len(anchors):
        end = int(np.searchsorted(anchors, anchors[min(start + SORTED_PIECES, len(anchors)) - 1], "right"))
        yield start, end
        start = end


def _compare_strings(pieces: DataFrame) -> DataFrame:
    """The result of ``_compare_pieces`` for crowded anchors: each string is a row and meets its equals by itself."""
    strings = pieces.select("anchor", "piece", "piece_key", "first_owner", "last_owner", "times",
                            F.explode(F.sequence(F.lit(0), F.length("piece") - LENGTH)).alias("from_start"))
    strings = strings.withColumn("string", F.expr(f"substring(piece, from_start + 1, {LENGTH})"))
    firsts = strings.groupBy("string").agg(F.min("first_owner").alias("least"))
    return (strings.join(firsts, "string").where("least < last_owner")
            .select("anchor", "piece_key", "from_start", F.col("from_start").alias("to_start"), F.col("least").alias("first_owner"), "times"))


def find_repeated_spans(texts: DataFrame) -> DataFrame:
    """``owner``, ``text_key`` and ``spans`` (``begin`` and ``end`` in bytes, in any order, overlapping) of text that smaller owners have.

    ``texts`` has ``owner``, ``text_key`` and ``text`` as bytes, and is read
    twice.
    """
    listed = cut_lineage(texts.mapInArrow(_list_anchors, "anchor long, owner long, text_key long"))
    shared = cut_lineage(listed.groupBy("anchor").agg(F.min("owner").alias("least"), F.max("owner").alias("most"), F.count("*").alias("times"))
                         .where("least < most").select("anchor", "times"))
    candidates = cut_lineage(join_facts(listed.select("anchor", "owner", "text_key"), shared, ["anchor"], "times")
                             .groupBy("owner", "text_key").agg(F.collect_list("anchor").alias("anchors")))
    release(listed, shared)
    pieces = cut_lineage(texts.join(candidates, ["owner", "text_key"]).select("owner", "text_key", "text", "anchors")
                         .mapInArrow(_cut_pieces, "anchor long, lead int, piece binary, owner long, text_key long, start long"))
    release(candidates)
    distinct = cut_lineage(pieces.groupBy("anchor", "lead", "piece").agg(
        F.min("owner").alias("first_owner"), F.max("owner").alias("last_owner"), F.count("*").alias("times"))
        .withColumn("piece_key", F.xxhash64("piece")))
    crowded = cut_lineage(distinct.groupBy("anchor").count().where(F.col("count") > CROWDED_ANCHOR).select("anchor"))
    compared = (distinct.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
                .select("anchor", "lead", "piece", "piece_key", "first_owner", "last_owner", "times")
                .mapInArrow(_compare_pieces, "anchor long, piece_key long, from_start int, to_start int, first_owner long, times long"))
    repeated = cut_lineage(compared.unionByName(_compare_strings(distinct.join(crowded, "anchor"))))
    release(distinct, crowded)
    # From here on a piece goes by the hashes of its anchor and of its bytes, 128 bits.
    named = pieces.select("anchor", F.xxhash64("piece").alias("piece_key"), "owner", "text_key", "start")
    spans = cut_lineage(join_facts(named, repeated, ["anchor", "piece_key"], "times")
                        .where("first_owner < owner").groupBy("owner", "text_key")
                        .agg(F.collect_list(F.struct((F.col("start") + F.col("from_start")).alias("begin"),
                                                     (F.col("start") + F.col("to_start") + LENGTH).alias("end"))).alias("spans")))
    release(pieces, repeated)
    return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            text, removed, kept, at = text.as_py(), [], hashlib.sha256(), 0
            if spans.is_valid:
                values = spans.values
                begins, ends = (values.field(name).to_numpy(zero_copy_only=False) for name in ("begin", "end"))
                order = np.argsort(begins, kind="stable")
                begins, ends = begins[order], np.maximum.accumulate(ends[order])
                first = np.append(True, begins[1:] > ends[:-1])
                removed = [*zip(begins[first].tolist(), ends[np.append(first[1:], True)].tolist(), strict=True)]
            for begin, end in removed:
                kept.update(text[at:begin])
                at = end
            kept.update(text[at:])
            rows.append((len(text), sum(end - begin for begin, end in removed), len(removed), kept.hexdigest()))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(column, kind) for column, kind in
                                                                  zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """What is left of each document of ``docs`` (``doc_id``, ``text``) without text that earlier ones have.

    Every byte covered by a string of ``LENGTH`` bytes that also starts in a
    document with a smaller id is removed; strings are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept_sha256``.  A null text counts as empty.  Documents
    with the same id do not remove each other's text; those without an id
    come last.  Other columns are ignored, and ``docs`` is read three times.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    # An id and the hash of its text name a document, as equal rows have equal results.
    texts = texts.withColumn("owner", F.coalesce("doc_id", F.lit(LAST_ID))).withColumn("text_key", F.xxhash64("text"))
    spans = find_repeated_spans(texts.select("owner", "text_key", "text"))
    return (texts.join(spans, ["owner", "text_key"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of the table without text that earlier documents have."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents"))
