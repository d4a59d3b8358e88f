"""Links between the tokens of two tokenizers, learned from the texts that both have cut.

Two tokens are linked where their bytes overlap.  How well a pair of ids
belongs together is how often it is linked in the whole corpus.  The
corpus is indexed the other way round: every id pair has compressed
bitmaps of the documents that link it, and further bit planes say how
often.  Counting the bits gives document and link counts, and the same
bitmaps then carry each pair's count back to its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.joins import join_facts
from basketry.llm.tables import read_table
from basketry.llm.tokenizing import load_encoder, read_ranks
from basketry.session import cut_lineage

# A block of documents, the range of one bitmap, ends at either bound.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_PAIRS = 3_000_000
# Longer texts are handed to the piece tokenizer in parts.
PART_CHARS = 1 << 17
PIECE_SPACE = "▁"

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING = "id_a int, id_b int, plane int, documents int, dense boolean, bitmap binary"


class Tokenizers:
    """A byte-level BPE (A) and a piece BPE (B) with the bytes of all their tokens."""

    def __init__(self, ranks_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor

        self.encode_a = load_encoder(ranks_path, read_special=False)
        self.pieces = SentencePieceProcessor(model_file=pieces_path)
        ranks = read_ranks(ranks_path)
        self.bytes_a = [b""] * len(ranks)
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace(PIECE_SPACE, " ").encode()
                        for number, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        # Every id as text, followed by the mark after it: inside and at the end of a group, first for A, then for B.
        self.written = np.array([f"{number}{mark}" for size, marks in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                                 for mark in marks for number in range(size)], object)

    def encode_b(self, text: str) -> list[int]:
        """Piece ids.  No piece has a space after another character, so cutting there changes nothing."""
        ids, start = [], 0
        while len(text) - start > PART_CHARS and (cut := re.compile(f"[^ {PIECE_SPACE}] ").search(text, start + PART_CHARS)):
            ids += self.pieces.encode(text[start:cut.end() - 1])
            start = cut.end()  # The tokenizer itself puts a space before each part.
        return ids + self.pieces.encode(text[start:])


@lru_cache(maxsize=1)
def load_tokenizers(ranks_path: str, pieces_path: str) -> Tokenizers:
    return Tokenizers(ranks_path, pieces_path)


def align(tokenizers: Tokenizers, text: str | None) -> tuple[int, int, int, np.ndarray, np.ndarray, str]:
    """Counts of A tokens, B tokens and groups, the two ids of every link, and the hash of the groups.

    Groups end where a token of A and one of B end at the same byte.  A text
    that is null or empty, or that one tokenizer does not give back, has no
    tokens.
    """
    nothing = 0, 0, 0, np.empty(0, np.int64), np.empty(0, np.int64), ""
    if not text:
        return nothing
    a, b = tokenizers.encode_a(" " + text), tokenizers.encode_b(text)
    bytes_a, bytes_b = [tokenizers.bytes_a[i] for i in a], [tokenizers.bytes_b[i] for i in b]
    whole = (" " + text).encode()
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return nothing
    a, b = np.array(a), np.array(b)
    ends_a, ends_b = np.cumsum([*map(len, bytes_a)]), np.cumsum([*map(len, bytes_b)])
    # Between two neighbouring ends there is one token of A and one of B, and no link has two such stretches.
    ends = np.union1d(ends_a, ends_b)
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    shared = (ends_a[at_a] == ends) & (ends_b[at_b] == ends)
    last_a, last_b, ends = at_a[shared], at_b[shared], ends[shared]

    written = np.empty(len(a) + len(b), np.int64)
    size_a, size_b = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
    marked_a, marked_b = a.copy(), b + 2 * size_a
    marked_a[last_a] += size_a
    marked_b[last_b] += size_b
    written[np.arange(len(a)) + np.append(0, last_b + 1)[np.searchsorted(ends, ends_a)]] = marked_a
    written[np.arange(len(b)) + (last_a + 1)[np.searchsorted(ends, ends_b)]] = marked_b
    groups = "".join(tokenizers.written[written].tolist())[:-1]
    return len(a), len(b), len(ends), a[at_a], b[at_b], hashlib.sha256(groups.encode()).hexdigest()


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``data`` with the given sizes in bytes."""
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def make_postings(pairs: np.ndarray, places: np.ndarray, times: np.ndarray, documents: int) -> Iterator[dict[str, pa.Array]]:
    """Bitmaps of a block from its (pair, place of the document, number of links), sorted by document.

    Plane 0 has every document with the pair.  Plane k has those whose
    further links, after the first, have bit k - 1 set in their number.  A
    bitmap is kept as a list of 16-bit places unless the bits take less.
    """
    order = np.argsort(pairs, kind="stable")
    pairs, places, further = pairs[order], places[order].astype("<u2"), times[order] - 1
    for plane in range(int(further.max(initial=0)).bit_length() + 1):
        present = (further >> plane - 1 & 1).astype(bool) if plane else np.ones(len(pairs), bool)
        own, spots = pairs[present], places[present]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(own)])
        counts = np.diff(np.append(first, len(own)))
        dense = counts * 2 > -(-documents // 8)
        bits = np.zeros((int(dense.sum()), documents), np.uint8)
        in_dense = np.repeat(dense, counts)
        bits[np.repeat(np.arange(len(bits)), counts[dense]), spots[in_dense]] = 1
        packed = np.packbits(bits, axis=1)
        for is_dense, bitmaps in ((False, _binary(spots[~in_dense], counts[~dense] * 2)),
                                  (True, _binary(packed, np.full(len(packed), packed.shape[1])))):
            some = dense == is_dense
            if some.any():
                keys = own[first[some]]
                yield {"id_a": pa.array((keys >> 32).astype(np.int32)), "id_b": pa.array((keys & 0xFFFFFFFF).astype(np.int32)),
                       "plane": pa.array(np.full(len(keys), plane, np.int32)), "documents": pa.array(counts[some].astype(np.int32)),
                       "dense": pa.array(np.full(len(keys), is_dense)), "bitmap": bitmaps}


def index_links(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """One row per document and one per posting, told apart by ``id_a``, which documents lack.

    Both name their ``block``; a document also has its ``place`` there.
    """
    schema = f"block long, place int, {DOCUMENT}, {POSTING}"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [(name, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}[kind])
                  for name, kind in (field.split() for field in schema.split(", "))]

        def rows(block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            columns = {**columns, "block": pa.array(np.full(size, block))}
            return pa.RecordBatch.from_arrays([columns[name] if name in columns else pa.nulls(size, kind) for name, kind in fields],
                                              [name for name, _ in fields])

        def finish() -> Iterator[pa.RecordBatch]:
            if found:
                columns = zip(*found, strict=True)
                yield rows(block, {"place": pa.array(range(len(found)), pa.int32())} | {
                    name: pa.array(column, kind) for (name, kind), column in zip(fields[2:8], columns, strict=True)})
            if links:
                sizes = [len(pairs) for pairs, _ in links]
                places = np.repeat(np.arange(len(links)), sizes)
                pairs, times = (np.concatenate(column) for column in zip(*links, strict=True))
                for columns in make_postings(pairs, places, times, len(links)):
                    yield rows(block, columns)

        tokenizers = load_tokenizers(ranks_path, pieces_path)
        block, found, links, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                n_a, n_b, n_groups, a, b, digest = align(tokenizers, text.as_py())
                found.append((doc_id, n_a, n_b, n_groups, len(a), digest))
                links.append(np.unique(a.astype(np.int64) << 32 | b, return_counts=True))
                held += len(links[-1][0])
                if held >= BLOCK_PAIRS or len(found) == BLOCK_DOCUMENTS:
                    yield from finish()
                    block, found, links, held = block + 1, [], [], 0
        yield from finish()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, schema)


def count_pairs(postings: DataFrame) -> DataFrame:
    """``id_a``, ``id_b``, ``documents`` with the pair, its ``links``, ``size`` of its bitmaps and whether it is ``best``.

    A pair is best if no other has more links with the same id of B.
    Blocks hold different documents, so bits counted per block add up.
    """
    links = F.col("documents").cast("long") * F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    counts = cut_lineage(postings.groupBy("id_a", "id_b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("documents"))).alias("documents"), F.sum(links).alias("links"),
        F.sum(F.length("bitmap")).alias("size")))
    # One row per id of the vocabulary.
    highest = counts.groupBy("id_b").agg(F.max("links").alias("highest"))
    return counts.join(F.broadcast(highest), "id_b").select(*counts.columns, (F.col("links") == F.col("highest")).alias("best"))


def _return_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """Each document of a block with the sums over its links, as its bits in the postings say."""
    size = documents.num_rows
    sums, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    if postings.num_rows:
        times = 1 << np.maximum(postings.column("plane").to_numpy() - 1, 0).astype(np.int64)
        scores, is_best = postings.column("links").to_numpy() * times, postings.column("best").to_numpy() * times
        dense = postings.column("dense").to_numpy()
        listed = postings.filter(pa.array(~dense))
        spots = np.frombuffer(b"".join(listed.column("bitmap").to_pylist()), "<u2")
        counts = listed.column("documents").to_numpy()
        np.add.at(sums, spots, np.repeat(scores[~dense], counts))
        np.add.at(best, spots, np.repeat(is_best[~dense], counts))
        for row in np.flatnonzero(dense):
            bits = np.unpackbits(np.frombuffer(postings.column("bitmap")[row].as_py(), np.uint8), count=size)
            sums += bits * scores[row]
            best += bits * is_best[row]
    places = documents.column("place").to_numpy()
    kept = documents.drop_columns(["block", "place"])
    return kept.append_column("n_best", pa.array(best[places])).append_column("count_sum", pa.array(sums[places]))


def align_tokens(docs: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Link the tokens of both tokenizers in every document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``groups_sha256``, ``n_best`` (links whose pair is the most
    frequent one of its B id) and ``count_sum`` (corpus-wide counts summed
    over links).  Repeated rows and ids count one by one; texts without
    tokens have zeros and no hash; an empty table gives no rows.  The
    vocabulary files default to those in the folder named by TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    index = cut_lineage(index_links(docs, ranks_path or os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                    pieces_path or os.path.join(folder, "piece_bpe_32k.model")))
    postings = index.where("id_a is not null").select("block", *(field.split()[0] for field in POSTING.split(", ")))
    documents = index.where("id_a is null").select("block", "place", *(field.split()[0] for field in DOCUMENT.split(", ")))
    pairs = cut_lineage(count_pairs(postings))
    scored = join_facts(postings, pairs.select("id_a", "id_b", "links", "size", "best"), ["id_a", "id_b"], "size").select(
        F.col("block").alias("home"), "plane", "documents", "dense", "bitmap", "links", "best")
    return (documents.groupBy("block").cogroup(scored.groupBy("home"))
            .applyInArrow(_return_scores, f"{DOCUMENT}, n_best long, count_sum long")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token links of all documents of the table."""
    return align_tokens(read_table(spark, tables_dir, "documents"))
