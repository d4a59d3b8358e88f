"""Joins that stay balanced when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], weight: str, most: int = 50_000) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which hold one row per key.

    ``weight`` names the column of ``facts`` that says how many rows (or
    bytes of them) have the key.  Keys with more than one part in ``most``
    of the whole are broadcast, so their rows stay where they are; there
    can be no more than ``most`` such keys.  All others meet in a shuffle,
    where no key is large.  Both tables are read more than once, so pass
    stored ones.  Null keys match nothing.
    """
    total = facts.agg(F.sum(F.col(weight).cast("double")).alias("total")).first().total or 0.0
    is_frequent = F.col(weight).cast("double") * most > total
    frequent, rare = facts.where(is_frequent), facts.where(~is_frequent)
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(frequent), keys).unionByName(others.join(rare.hint("merge"), keys))
