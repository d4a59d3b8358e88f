"""Packing documents into training sequences.

Best fit runs over the histogram of lengths, not over documents: it says
how many pieces of each length go into sequences of which fill.  The plan
has a few rows per length whatever the size of the corpus.  Pieces then
take the planned slots by their rank among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.tables import read_table
from basketry.llm.tokenizing import default_vocabulary, tokenize
from basketry.session import cut_lineage

SEQUENCE_TOKENS = 2048
TERMINATOR = 0


class Slots(NamedTuple):
    """Pieces of one length with ranks from ``first_rank`` up to ``last_rank`` (exclusive) fill consecutive sequences."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    offset: int


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best fit over counts, longest pieces first.

    Sequences with the same free space stand together in groups.  Pieces go
    to the group with the least space that still takes them; a group that
    is only partly used is split.  Pieces that fit nowhere open new
    sequences, as many pieces to each as it holds.
    """
    plan: list[Slots] = []
    groups: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, sequences)
    spaces: list[int] = []
    opened = 0

    def add(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in groups:
                insort(spaces, space)
            groups.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"length {length} is outside 1 to {capacity}")
        rank, total = 0, histogram[length]
        while rank < total and (at := bisect_left(spaces, length)) < len(spaces):
            space = spaces[at]
            first, count = groups[space].pop()
            if not groups[space]:
                del groups[space], spaces[at]
            used = min(count, total - rank)
            plan.append(Slots(length, rank, rank + used, first, capacity - space))
            add(space - length, first, used)
            add(space, first + used, count - used)
            rank += used
        each = capacity // length
        full, rest = divmod(total - rank, each)
        for sequences, pieces in ((full, each), (1, rest)):
            if sequences and pieces:
                for k in range(pieces):
                    plan.append(Slots(length, rank, rank + sequences, opened, k * length))
                    rank += sequences
                add(capacity - pieces * length, opened, sequences)
                opened += sequences
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with the columns ``doc_id``, ``piece`` and ``length``.

    The pieces of a sequence lie one after another from offset 0 and hold at
    most ``capacity`` tokens.  Lengths must be between 1 and ``capacity``.
    Repeated rows are pieces of their own; an empty table stays empty.
    ``pieces`` is read more than once, so pass a stored table.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A frequent length is ranked in groups, so no task sorts all pieces of one length.
    ranked_in = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    grouped = pieces.withColumn("rank_group", ranked_in)
    counts = cut_lineage(grouped.groupBy("length", "rank_group").count())
    histogram = {row.length: row.pieces for row in counts.groupBy("length").agg(F.sum("count").alias("pieces")).collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity),
                                 "slot_length long, first_rank long, last_rank long, first_sequence long, offset long")

    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "rank_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ranks_before"))
    order = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    # The bases grow with the groups and compress well on disk, so their file size must not make Spark broadcast them.
    ranked = (grouped.withColumn("rank_in_group", F.row_number().over(order) - 1)
              .join(bases.hint("merge"), ["length", "rank_group"]).withColumn("rank", F.col("ranks_before") + F.col("rank_in_group")))
    # The plan is bounded by the number of different lengths, not by the corpus.
    slot = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank"))
    return (ranked.join(F.broadcast(plan), slot)
            .select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and place every piece in a training sequence.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (checksum of its ids as little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset``.  Null texts count as empty and
    give one piece with the terminator alone.
    """
    pieces = (tokenize(docs, vocabulary or default_vocabulary(), capacity, TERMINATOR)
              .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return pack(cut_lineage(pieces), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
