"""Products bought together, and what to recommend to each customer.

A basket is the set of different products on one invoice of a customer.
Recommendations are a product of two matrices, purchases (customers by
products) and likeness (products by products).  Likeness is cut into
blocks of bounded size; each is sent to all executors once and meets every
customer there, so neither table has to fit on one machine and no table of
all customers by all products is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import cut_lineage, release

# Customers scored together, likeness entries per block, and products multiplied at a time: they bound a task's memory.
GROUP_CUSTOMERS = 4096
BLOCK_ENTRIES = 1 << 20
PRODUCT_STEP = 1024
SCORED = "CustomerID string, StockCode string, Score double"


def basket_products(clean: DataFrame) -> DataFrame:
    """The different products of every basket; service codes, which begin with no digit, are left out."""
    return clean.filter(F.col("StockCode").rlike("^[0-9]")).select("CustomerID", "InvoiceNo", "StockCode").distinct()


def bought_together(baskets: DataFrame) -> DataFrame:
    """``StockCode``, ``AlsoBought`` and the number of baskets with both, in both directions.

    A basket holds each product once, so its size is bounded by the
    catalogue.  Its pairs are counted in the task that holds it; only
    counts are shuffled.
    """
    codes = (baskets.groupBy("CustomerID", "InvoiceNo").agg(F.array_sort(F.collect_set("StockCode")).alias("codes"))
             .select("codes", F.posexplode("codes").alias("place", "first")))
    counts = (codes.select("first", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("second"))
              .groupBy("first", "second").agg(F.count(F.lit(1)).alias("baskets")))
    both_ways = F.array(F.struct(F.col("first").alias("StockCode"), F.col("second").alias("AlsoBought")),
                        F.struct(F.col("second").alias("StockCode"), F.col("first").alias("AlsoBought")))
    return (counts.select(F.explode(both_ways).alias("pair"), "baskets")
            .select("pair.StockCode", "pair.AlsoBought", F.col("baskets").alias("BasketsTogether")))


def also_bought(clean: DataFrame, companions: int = 10) -> DataFrame:
    """The products most often found in the same basket as each product; ties go to the code first in code-point order."""
    place = F.row_number().over(Window.partitionBy("StockCode").orderBy(F.desc("BasketsTogether"), "AlsoBought"))
    return (bought_together(basket_products(clean)).withColumn("rank", place).filter(F.col("rank") <= companions)
            .select("StockCode", "rank", "AlsoBought", "BasketsTogether"))


def product_likeness(baskets: DataFrame) -> DataFrame:
    """Cosine likeness of every two products found together: shared baskets over the root of the product of their baskets."""
    totals = baskets.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets"))
    others = totals.select(F.col("StockCode").alias("AlsoBought"), F.col("baskets").alias("other_baskets"))
    return (bought_together(baskets).join(totals, "StockCode").join(others, "AlsoBought")
            .select("StockCode", "AlsoBought",
                    (F.col("BasketsTogether") / F.sqrt(F.col("baskets").cast("double") * F.col("other_baskets"))).alias("likeness")))


def _numbered(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct strings in code-point order, and the place of every value among them."""
    encoded = pa.chunked_array(column.chunks if isinstance(column, pa.ChunkedArray) else [column], pa.string()).combine_chunks()
    encoded = encoded.dictionary_encode()
    names = np.array(encoded.dictionary.to_pylist(), object)
    order = np.argsort(names)
    places = np.empty(len(names), np.int64)
    places[order] = np.arange(len(names))
    return names[order], places[encoded.indices.to_numpy()]


class LikenessBlock:
    """Likeness entries (``StockCode``, ``AlsoBought``, ``likeness``) in the order in which customers are scored against them."""

    def __init__(self, likeness: pa.Table):
        self.products, known = _numbered(likeness.column("StockCode"))
        self.offers, offer = _numbered(likeness.column("AlsoBought"))
        order = np.argsort(known, kind="stable")
        self.known, self.offer, self.values = known[order], offer[order], likeness.column("likeness").to_numpy()[order]


def _places(codes: pa.ChunkedArray, names: np.ndarray) -> np.ndarray:
    """The place of every code among ``names``, -1 if it is not there."""
    return pc.fill_null(pc.index_in(codes, value_set=pa.array(names, pa.string())), -1).to_numpy()


def score_products(bought: pa.Table, likeness: pa.Table | LikenessBlock, limit: int) -> pa.Table:
    """The best ``limit`` new products per customer from one block of likeness columns.

    ``bought`` has ``CustomerID`` and ``StockCode``.  To score many groups
    of customers, arrange ``likeness`` once as a ``LikenessBlock``.
    """
    likeness = likeness if isinstance(likeness, LikenessBlock) else LikenessBlock(likeness)
    customers, buyer = _numbered(bought.column("CustomerID"))
    item, own = (_places(bought.column("StockCode"), names) for names in (likeness.products, likeness.offers))

    by_item = np.argsort(item)
    scores = np.zeros((len(customers), len(likeness.offers)))
    for start in range(0, len(likeness.products), PRODUCT_STEP):
        edges = [start, start + PRODUCT_STEP]
        purchases = by_item[slice(*np.searchsorted(item, edges, sorter=by_item))]
        entries = slice(*np.searchsorted(likeness.known, edges))
        has = np.zeros((len(customers), PRODUCT_STEP))
        has[buyer[purchases], item[purchases] - start] = 1
        like = np.zeros((PRODUCT_STEP, len(likeness.offers)))
        like[likeness.known[entries] - start, likeness.offer[entries]] = likeness.values[entries]
        scores += has @ like

    scores[buyer[own >= 0], own[own >= 0]] = 0
    scores = np.round(scores, 6)
    # Offers stand in code-point order, so a stable sort settles ties.
    best = np.argsort(-scores, axis=1, kind="stable")[:, :limit]
    top = np.take_along_axis(scores, best, axis=1)
    row, place = np.nonzero(top > 0)
    return pa.table({"CustomerID": pa.array(customers[row], pa.string()), "StockCode": pa.array(likeness.offers[best[row, place]], pa.string()),
                     "Score": pa.array(top[row, place], pa.float64())})


def _scorer(likeness: Broadcast, limit: int):
    """A function for ``mapInArrow`` that scores customers, rows of ``CustomerID`` and ``codes``, against one likeness block."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = LikenessBlock(likeness.value)
        for batch in batches:
            for start in range(0, len(batch), GROUP_CUSTOMERS):
                some = batch.slice(start, GROUP_CUSTOMERS)
                codes = some.column("codes")
                bought = pa.table({"CustomerID": some.column("CustomerID").take(pc.list_parent_indices(codes)), "StockCode": pc.list_flatten(codes)})
                yield from score_products(bought, block, limit).to_batches()
    return score


def recommend_products(clean: DataFrame, limit: int = 10) -> DataFrame:
    """The products a customer has not bought that are most like those they have.

    A score is the sum of a product's likeness to each different product
    the customer bought, rounded to 6 decimals; only scores above 0 count
    and ties go to the code first in code-point order.
    """
    spark = clean.sparkSession
    baskets = cut_lineage(basket_products(clean))
    likeness = cut_lineage(product_likeness(baskets))
    # A customer's different products are bounded by the catalogue, so one row can hold them.
    customers = cut_lineage(baskets.groupBy("CustomerID").agg(F.collect_set("StockCode").alias("codes")))
    release(baskets)
    blocks = math.ceil(likeness.count() / BLOCK_ENTRIES)
    block_of = F.pmod(F.xxhash64("AlsoBought"), F.lit(max(1, blocks)))
    best = [spark.createDataFrame([], SCORED)]
    for block in range(blocks):
        # A block holds about BLOCK_ENTRIES entries, whatever the size of the table.
        held = spark.sparkContext.broadcast(likeness.filter(block_of == block).toArrow())
        best.append(cut_lineage(customers.mapInArrow(_scorer(held, limit), SCORED)))
        held.destroy()
    release(customers, likeness)
    place = F.row_number().over(Window.partitionBy("CustomerID").orderBy(F.desc("Score"), "StockCode"))
    return reduce(DataFrame.union, best).withColumn("rank", place).filter(F.col("rank") <= limit).select("CustomerID", "rank", "StockCode", "Score")
