"""Mixing sources to target weights.

Each source gets a share of the mix by weight, limited by how often its
documents may repeat.  The mix is handed out in blocks of equally many
words by the highest quotients (Sainte-Laguë), first to sources and then
to the shards of each source, so every shard has an integer quota.  A
shard lines up its documents in a seeded order and takes its quota as
whole passes plus one run of blocks from a seeded place; all but the two
documents at the ends of that run are taken whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.tables import read_table
from basketry.session import cut_lineage

# What separates words: space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
# Shards per source at most, a power of two, and the words a shard should hold.
MAX_SHARDS = 1 << 16
SHARD_WORDS = 1 << 18
# The plan holds one row per source; a table with more sources than this is refused.
MAX_SOURCES = 100_000
# Blocks are so small that the smallest source still gets about this many, and hold at most MAX_BLOCK words.
BLOCKS_OF_SMALLEST = 1000
MAX_BLOCK = 1024


@dataclass(frozen=True)
class MixRecipe:
    """Weights repeat over the sources in code point order, with a missing source last."""

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    max_repeats: int = 2
    seed: int = 17


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], recipe: MixRecipe) -> list[float]:
    """Words that each source should give.

    The sources share ``recipe.share`` times all words by weight.  A source
    stops at ``max_repeats`` times its own size and the rest is shared again
    among the others, until none is above its limit.
    """
    weights = [recipe.weights[k % len(recipe.weights)] for k in range(len(sizes))]
    limits = [float(recipe.max_repeats * size) for size in sizes]
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(recipe.share * sum(sizes), sum(limits))
    while open_sources:
        total = sum(weights[k] for k in sorted(open_sources))
        shares = {k: left * weights[k] / total for k in sorted(open_sources)}
        full = [k for k, share in shares.items() if share >= limits[k]]
        if not full:
            for k, share in shares.items():
                targets[k] = share
            break
        for k in full:
            targets[k] = limits[k]
            left = max(0.0, left - limits[k])
            open_sources.discard(k)
    return targets


def apportion(claims: Sequence[float], seats: int, limits: Sequence[int]) -> list[int]:
    """Hand out ``seats`` by the highest quotients claim / (2 * seats held + 1), none above its limit.

    The division by the average claim per seat gives all but a few seats at
    once; the rest follow one by one.  Ties go to the earlier claim.
    """
    seats = min(seats, sum(limits))
    claims, limits = np.asarray(claims, float), np.asarray(limits, np.int64)
    total = claims.sum()
    held = np.minimum(np.floor(claims * seats / total + 0.5).astype(np.int64) if total else np.zeros(len(claims), np.int64), limits)
    while (missing := seats - int(held.sum())) != 0:
        if missing > 0:
            held[np.argmax(np.where(held < limits, claims / (2 * held + 1), -1.0))] += 1
        else:
            lowest = np.where(held > 0, claims / np.maximum(2 * held - 1, 1), np.inf)
            held[len(held) - 1 - np.argmin(lowest[::-1])] -= 1
    return held.tolist()


def _shards_of(size: int) -> int:
    return min(MAX_SHARDS, 1 << max(0, -(-size // SHARD_WORDS) - 1).bit_length())


def mix_sources(docs: DataFrame, size: Column, recipe: MixRecipe = MixRecipe(), id_col: str = "doc_id",
                source_col: str = "source") -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``size`` gives a document's words.  Returns one row per row of
    ``docs``: ``document`` (the whole row as a struct, so its column names
    cannot clash), ``size``, ``source_size``, ``target`` (of its source),
    ``taken`` and ``excerpts``, the word ranges taken (``first`` inclusive,
    ``last`` exclusive), one for every time the document is used.  A missing
    source is a source of its own; documents without words and empty tables
    take nothing.  The same rows give the same mix on every run.
    """
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64(F.col(id_col), F.lit(recipe.seed)), F.lit(MAX_SHARDS)).cast("int")
    sized = docs.select(F.struct("*").alias("document"), F.col(source_col).cast("string").alias("source"), cell.alias("cell"),
                        F.xxhash64(F.lit(recipe.seed + 1), F.col(id_col)).alias("place"), size.cast("long").alias("size"))
    cells = cut_lineage(sized.groupBy("source", "cell").agg(F.sum("size").alias("size")))
    totals = {row.source: row.size for row in cells.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()}
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")

    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    targets = source_targets(sizes, recipe)
    smallest = min((target for target in targets if target > 0), default=0)
    block = int(max(1, min(MAX_BLOCK, smallest // BLOCKS_OF_SMALLEST)))
    quotas = apportion(targets, round(sum(targets) / block), [recipe.max_repeats * -(-size // block) for size in sizes])

    layout = _small_table(spark, [(name, _shards_of(total)) for name, total in totals.items()], "source string, shards int")
    shard_sizes: dict[str | None, dict[int, int]] = {name: {} for name in names}
    for row in (_with_source(cells, layout).groupBy("source", F.expr("cell % shards").alias("shard"))
                .agg(F.sum("size").alias("size")).collect()):
        shard_sizes[row.source][row.shard] = row.size

    plan = []
    for name, total, target, quota in zip(names, sizes, targets, quotas, strict=True):
        shards = [shard_sizes[name].get(k, 0) for k in range(_shards_of(total))]
        blocks = [-(-words // block) for words in shards]
        runs = []
        for k, (count, part) in enumerate(zip(blocks, apportion(shards, quota, [recipe.max_repeats * n for n in blocks]), strict=True)):
            passes, rest = divmod(part, count) if count else (0, 0)
            start = xxhash.xxh64_intdigest(f"{name}/{k}", recipe.seed) % count if count else 0
            # The run goes round the end of the line; its second part starts at word 0.
            runs.append((passes, start * block, (start + rest) * block, max(0, start + rest - count) * block))
        plan.append((name, len(shards), total, float(target), runs))
    plan = _small_table(spark, plan, "source string, shards int, source_size long, target double, "
                                     "runs array<struct<passes: int, first: long, last: long, wrapped: long>>")

    line = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (_with_source(sized, plan.select("source", "shards")).withColumn("shard", F.expr("cell % shards"))
              .withColumn("end", F.sum("size").over(line)).drop("shards"))
    run = F.element_at("runs", F.col("shard") + 1)
    whole = F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last"))
    begin = F.col("end") - F.col("size")

    def overlap(first: Column, last: Column) -> Column:
        return F.struct((F.greatest(begin, first) - begin).alias("first"), (F.least(F.col("end"), last) - begin).alias("last"))

    excerpts = F.filter(F.concat(F.array_repeat(whole, run["passes"]), F.array(
        overlap(run["first"], run["last"]), overlap(F.lit(0).cast("long"), run["wrapped"]))), lambda part: part["last"] > part["first"])
    return (_with_source(placed, plan).withColumn("excerpts", excerpts)
            .withColumn("taken", F.aggregate("excerpts", F.lit(0).cast("long"), lambda sum_, part: sum_ + part["last"] - part["first"]))
            .select("document", "size", "source_size", "target", "taken", "excerpts"))


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def _with_source(table: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns by source; the plan has at most MAX_SOURCES rows."""
    named = plan.withColumnRenamed("source", "planned")
    return table.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def write_out(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of a mix as it takes them: one row for each use, with the original columns.

    A document that is used twice appears twice.  One that is used in part
    keeps the words of that part and the white space between them.
    """
    text = F.col("document")[text_col]
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), WORD_START)
    part = F.array_join(F.slice(words, F.col("part.first").cast("int") + 1, (F.col("part.last") - F.col("part.first")).cast("int")), "")
    used = F.when((F.col("part.first") == 0) & (F.col("part.last") == F.col("size")), text).otherwise(part)
    return (mixed.select("document", "size", F.explode("excerpts").alias("part"))
            .select(F.col("document").withField(text_col, used).alias("document")).select("document.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents: words taken from each, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return (mix_sources(sized, F.col("words"))
            .select("document.doc_id", "size", "source_size", "target", "taken"))
