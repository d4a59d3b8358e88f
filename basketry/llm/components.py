"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import cut_lineage, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with the smallest node it can reach.

    Each round a node takes the smallest label among itself and its
    neighbours, then the label of that label, so labels travel at least one
    edge and usually twice as far as in the round before.  Every round is a
    written table; only the number of changed labels reaches the driver.
    Returns ``node`` and ``component``.
    """
    both_ways = cut_lineage(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                            .where("a <> b").distinct())
    labels = cut_lineage(both_ways.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        offered = both_ways.join(labels, both_ways.b == labels.node).select(F.col("a").alias("node"), "component")
        nearest = cut_lineage(labels.select("node", "component", F.col("component").alias("before"))
                              .union(offered.select("node", "component", F.lit(None).cast("long")))
                              .groupBy("node").agg(F.min("component").alias("component"), F.max("before").alias("before")))
        onward = nearest.select(F.col("node").alias("via"), F.col("component").alias("further"))
        jumped = cut_lineage(nearest.join(onward, nearest.component == onward.via)
                             .select("node", F.col("further").alias("component"), "before"))
        changed = jumped.where("component <> before").limit(1).count()
        release(labels, nearest)
        labels = jumped
        if not changed:
            release(both_ways)
            return labels.select("node", "component")
