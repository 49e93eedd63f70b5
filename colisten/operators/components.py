"""Connected components of a link table by star contraction.

Each round applies two steps to the links.  The *large* step points every
larger neighbour of a node at the smallest node around it; the *small* step
does the same for the smaller neighbours.  Chains halve at every round, so
the rounds grow with the logarithm of the longest chain, not with its length.

No group is ever gathered: a node's smallest neighbour is an aggregation with
map-side combining, and the links are pointed at it by a join whose hot keys
adaptive execution splits.  Every step is written below the shared checkpoint
folder, so lineage stays short and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colisten.session import materialize, remove_materialized


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("m"))
    return (both.join(lowest, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("m", "high").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = (links.join(lowest, "high").where(F.col("low") != F.col("m"))
             .select(F.col("low").alias("high"), F.col("m").alias("low")))
    return moved.unionByName(lowest.select("high", F.col("m").alias("low"))).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)),
                    F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another node.

    ``links`` holds one undirected link per row in columns ``a`` and ``b`` of
    the same orderable type; repeated links, both directions and self-links
    are fine, and rows with a null end are ignored.  ``component`` is the
    smallest node reachable.  The rounds go on until nothing changes.
    """
    spark = links.sparkSession
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    edges, path = materialize(edges, "components")
    before = _state(edges)
    while before[0]:
        for step in (_large_star, _small_star):
            edges, new_path = materialize(step(edges), "components")
            remove_materialized(spark, path)
            path = new_path
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node")).distinct()
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
