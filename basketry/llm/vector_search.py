"""Approximate nearest neighbours with an adaptive dimension scan.

Vectors are assigned to the lists of an inverted file.  A query first scans
its nearest list, which bounds how far its nearest neighbours can be, and
takes that bound to the other lists it probes.  In a list its distance to
every vector grows block by block of rotated dimensions.  After a random
rotation a few dimensions already tell much about the whole distance, so a
hypothesis test can abandon a candidate early.  What survives all blocks is
measured on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketry.llm.tables import read_table
from basketry.session import cut_lineage, release

# Vectors that the lists are fitted on at most, chosen by a hash of their ids.
MAX_SAMPLE = 20_000
# Sampled vectors whose neighbours tell how many lists a query has to probe, and the share of neighbours wanted there.
TRIAL_QUERIES = 256
TRIAL_NEIGHBOURS = 10
TRIAL_RECALL = 0.97
# A list above this size is scanned in parts, so a crowded one is shared by many tasks.
PART_BYTES = 32 << 20
# Queries that meet a part of a list in one task, about.
GROUP_QUERIES = 100_000
# Width of the test: larger values abandon fewer candidates by mistake.
TEST_WIDTH = 2.5
DIMENSION_BLOCK = 16
ROTATED_TOGETHER = 1024
# Pairs of a query and a vector that are compared at once.
PAIRS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class Lists:
    """The lists of all vectors of one length."""

    centroids: np.ndarray
    sizes: np.ndarray
    probes: int

    def parts(self) -> np.ndarray:
        """Number of parts that each list is scanned in."""
        return np.maximum(1, -(-self.sizes * self.centroids.shape[1] * 8 // PART_BYTES))


@dataclass(frozen=True)
class VectorIndex:
    """Stored vectors with their list and part, and the lists of each vector length."""

    vectors: DataFrame  # row, vec_id, embedding, length, list, part
    lists: dict[int, Lists]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have a distance.

    Null, empty and zero vectors and those with null or non-finite
    components take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def _by_length(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in the column, matrix) of the vectors of each length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        some = column if len(places) == len(column) else column.take(pa.array(places))
        yield int(length), places, some.flatten().to_numpy(zero_copy_only=False).reshape(len(places), length)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


@lru_cache(maxsize=4)
def _rotation(length: int) -> tuple[np.ndarray, list[np.ndarray]]:
    random = np.random.default_rng(length)
    widths = np.diff([*range(0, length, ROTATED_TOGETHER), length])
    return random.permutation(length), [np.linalg.qr(random.normal(size=(width, width)))[0] for width in widths]


def _rotate(points: np.ndarray) -> np.ndarray:
    """Shuffle the dimensions, then rotate up to ``ROTATED_TOGETHER`` of them at a time; distances stay."""
    order, turns = _rotation(points.shape[1])
    return np.hstack([points[:, order[k * ROTATED_TOGETHER:][:len(turn)]] @ turn for k, turn in enumerate(turns)])


def _fit_centroids(sample: np.ndarray, lists: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centroids = sample[random.choice(len(sample), lists, replace=False)].copy()
    for _ in range(rounds):
        nearest = _squared(sample, centroids).argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _needed_probes(sample: np.ndarray, centroids: np.ndarray) -> int:
    """Lists that sampled queries have to probe to meet ``TRIAL_RECALL`` of their neighbours in the sample.

    Among all vectors the neighbours are nearer than in a sample, so there
    the same number of lists holds at least about as many of them.
    """
    queries = sample[:TRIAL_QUERIES]
    distances = _squared(queries, sample)
    np.fill_diagonal(distances, np.inf)
    wanted = min(TRIAL_NEIGHBOURS, len(sample) - 1)
    neighbours = np.argpartition(distances, wanted - 1, axis=1)[:, :wanted]
    home = _squared(sample, centroids).argmin(1)
    place = _squared(queries, centroids).argsort(1).argsort(1)
    return 1 + int(np.quantile(np.take_along_axis(place, home[neighbours], 1), TRIAL_RECALL, method="higher"))


def build_index(vectors: DataFrame, seed: int = 3) -> VectorIndex | None:
    """Index all usable vectors; None if there are none.

    Vectors of different lengths have no distance, so each length has
    lists of its own.  The lists, as many as the square root of the number
    of vectors but at least ten sampled vectors each, are fitted on at
    most ``MAX_SAMPLE`` vectors; a length that the sample hardly holds has
    one list.  Every vector is assigned to a list.  Ids may repeat or be
    null: ``row`` names a vector.
    """
    usable = cut_lineage(usable_vectors(vectors).withColumn("row", F.monotonically_increasing_id()))
    total = usable.count()
    if not total:
        return None
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id", "row").limit(MAX_SAMPLE).toArrow().column("embedding")
    random = np.random.default_rng(seed)
    centroids, probes = {}, {}
    for length, places, points in _by_length(sample):
        lists = min(round((total * len(places) / len(sample)) ** 0.5), len(places) // 10)
        if lists > 1:
            centroids[length] = _fit_centroids(points, lists, random)
            probes[length] = _needed_probes(points, centroids[length])

    def assign(batches):
        for batch in batches:
            lengths, nearest = np.zeros((2, batch.num_rows), np.int32)
            for length, places, points in _by_length(batch.column(2)):
                lengths[places] = length
                if length in centroids:
                    nearest[places] = _squared(points, centroids[length]).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths), pa.array(nearest)], ["row", "vec_id", "embedding", "length", "list"])

    assigned = cut_lineage(usable.select("row", "vec_id", "embedding")
                           .mapInArrow(assign, "row long, vec_id long, embedding array<double>, length int, list int"))
    release(usable)
    sizes: dict[int, np.ndarray] = {}
    for row in assigned.groupBy("length", "list").count().collect():
        sizes.setdefault(row.length, np.zeros(len(centroids.get(row.length, [0])), np.int64))[row.list] = row["count"]
    found = {length: Lists(centroids.get(length, np.zeros((1, length))), held, probes.get(length, 1)) for length, held in sizes.items()}
    # One row per list: at most MAX_SAMPLE / 10 and one for each further length.
    parts = vectors.sparkSession.createDataFrame(
        [(length, k, int(n)) for length, lists in found.items() for k, n in enumerate(lists.parts())], "length int, list int, parts int")
    placed = (assigned.join(F.broadcast(parts), ["length", "list"])
              .withColumn("part", F.pmod(F.xxhash64("row"), "parts").cast("int")))
    return VectorIndex(placed.select("row", "vec_id", "embedding", "length", "list", "part"), found)


def _abandoning_scan(queries: np.ndarray, vectors: np.ndarray, known: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that the test leaves after all blocks of rotated dimensions.

    The ``wanted`` vectors that lead after the first block are measured in
    full; the largest of their squared distances, or the ``known`` bound of
    the query if that is smaller, bounds what can still be among the
    nearest.  After ``t`` of ``d`` dimensions any other pair is abandoned if
    its partial squared distance is above
    ``bound * t / d * (1 + width / sqrt(t)) ** 2``.
    """
    dimensions = queries.shape[1]
    query, vector = (side.ravel() for side in np.indices((len(queries), len(vectors))))
    if len(vectors) <= wanted:
        return query, vector
    partial = _squared(queries[:, :DIMENSION_BLOCK], vectors[:, :DIMENSION_BLOCK])
    leaders = np.argpartition(partial, wanted - 1, axis=1)[:, :wanted]
    bounds = np.minimum(known, ((queries[:, None] - vectors[leaders]) ** 2).sum(2).max(1))
    leads = np.zeros(partial.shape, bool)
    np.put_along_axis(leads, leaders, True, axis=1)
    leads, partial = leads.ravel(), partial.ravel()
    for start in range(0, dimensions, DIMENSION_BLOCK):
        block = slice(start, start + DIMENSION_BLOCK)
        if start:
            difference = queries[query, block] - vectors[vector, block]
            partial = partial + np.einsum("ij,ij->i", difference, difference)
        seen = min(start + DIMENSION_BLOCK, dimensions)
        slack = (1 + TEST_WIDTH / seen ** 0.5) ** 2 if seen < dimensions else 1 + 1e-9
        stays = leads | ~(partial > bounds[query] * seen / dimensions * slack + 1e-12)
        query, vector, partial, leads = query[stays], vector[stays], partial[stays], leads[stays]
    return query, vector


def _scan_lists(index: VectorIndex, queries: DataFrame, groups: int, neighbours: int, nearest_lists: bool) -> DataFrame:
    """The nearest vectors of each query in its nearest lists, or in the others that it probes.

    The nearest lists are as few as hold more than ``neighbours`` vectors.
    """
    lists = index.lists

    def probe(batches):
        """One row for each query and part of a probed list."""
        for batch in batches:
            for length, places, points in _by_length(batch.column(2)):
                if length not in lists:
                    continue
                own = lists[length]
                parts = own.parts()
                for first in range(0, len(places), 64):
                    order = _squared(points[first:first + 64], own.centroids).argsort(1)
                    home = np.minimum(1 + (np.cumsum(own.sizes[order], axis=1) <= neighbours).sum(1), len(parts))
                    rows = [(places[first + k], probed, part) for k, enough in enumerate(home)
                            for probed in (order[k, :enough] if nearest_lists else order[k, enough:own.probes])
                            for part in range(parts[probed])]
                    if rows:
                        row, probed, part = np.array(rows, np.int32).T
                        sent = batch.take(pa.array(row))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(row), length, np.int32)), pa.array(probed), pa.array(part), *sent.columns],
                            ["length", "list", "part", "query_row", "query_id", "query", "bound", "query_group"])

    def scan(vectors: pa.Table, probing: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and probing.num_rows:
            (_, _, points), = _by_length(vectors.column("embedding"))
            (_, _, asked), = _by_length(probing.column("query"))
            rows, ids = vectors.column("row").to_numpy(), vectors.column("vec_id").fill_null(2 ** 63 - 1).to_numpy()
            query_rows, bounds = probing.column("query_row").to_numpy(), probing.column("bound").to_numpy()
            rotated, turned = _rotate(points), _rotate(asked)
            step = max(1, PAIRS_AT_ONCE // len(rows))
            for first in range(0, len(query_rows), step):
                block = slice(first, first + step)
                # One more than asked for, as the query may find itself.
                query, vector = _abandoning_scan(turned[block], rotated, bounds[block] ** 2, neighbours + 1)
                query = query + first
                score = np.sqrt(((asked[query] - points[vector]) ** 2).sum(1))
                candidate = (query_rows[query] != rows[vector]) & ~(score > bounds[query])
                query, vector, score = query[candidate], vector[candidate], score[candidate]
                order = np.lexsort((rows[vector], ids[vector], score, query))
                query, vector, score = query[order], vector[order], score[order]
                near = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
                found.append((query[near], vector[near], score[near]))
        query, vector, score = [np.concatenate(v) for v in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table({"query_row": probing.column("query_row").take(pa.array(query)), "query_id": probing.column("query_id").take(pa.array(query)),
                         "row": vectors.column("row").take(pa.array(vector)), "vec_id": vectors.column("vec_id").take(pa.array(vector)), "score": score})

    key = ["length", "list", "part", "query_group"]
    probes = queries.mapInArrow(probe, "length int, list int, part int, query_row long, query_id long, query array<double>, bound double, query_group int")
    vectors = index.vectors.withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return (vectors.groupBy(*key).cogroup(probes.groupBy(*key))
            .applyInArrow(scan, "query_row long, query_id long, row long, vec_id long, score double"))


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    nearest = Window.partitionBy("query_row").orderBy("score", F.col("vec_id").asc_nulls_last(), "row")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)


def search(index: VectorIndex, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The nearest vectors found for each query, its own row excluded.

    ``queries`` are rows of ``index.vectors``, or other usable vectors with
    ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``, the Euclidean distance in double precision, and
    ``query_row``, which tells queries with equal ids apart.  Equal
    distances go to the smaller id, missing ids last.  Only vectors as long
    as the query are candidates.  Without queries the result is empty.
    """
    row = F.col("row") if "row" in queries.columns else -1 - F.monotonically_increasing_id()
    asked = cut_lineage(queries.select(row.alias("row"), "vec_id", "embedding"))
    groups = max(1, -(-asked.count() // GROUP_QUERIES))
    group = F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("query_group")
    unbounded = asked.select("row", "vec_id", "embedding", F.lit(float("inf")).alias("bound"), group)
    first = cut_lineage(_ranked(_scan_lists(index, unbounded, groups, neighbours, nearest_lists=True), neighbours).drop("rank"))
    bounds = first.groupBy(F.col("query_row").alias("row")).agg(F.max("score").alias("bound"), F.count("*").alias("found"))
    bounded = (asked.join(bounds.where(F.col("found") == neighbours), "row", "left")
               .select("row", "vec_id", "embedding", F.coalesce("bound", F.lit(float("inf"))).alias("bound"), group))
    found = first.unionByName(_scan_lists(index, bounded, groups, neighbours, nearest_lists=False))
    return _ranked(found, neighbours).select("query_id", "rank", "vec_id", "score", "query_row")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    index = build_index(read_table(spark, tables_dir, "embeddings"))
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, query_row long")
    return search(index, index.vectors.where(F.col("vec_id") % 100 == 0), neighbours=10)
