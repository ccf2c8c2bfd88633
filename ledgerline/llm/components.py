"""Connected components of a link table, computed with joins alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edges(hi: Column, lo: Column) -> list[Column]:
    return [hi.alias("hi"), lo.alias("lo")]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) per linked node.

    ``links`` has two columns of one orderable type; direction, repeats, null
    ends and links from a node to itself don't matter.  Nodes without a link
    to another node are not returned.

    Every round first ties each node's larger neighbours to its smallest
    neighbour, then does the same for its smaller ones.  Both steps keep the
    components and shrink their height, so a few rounds leave one star per
    component.  A round is two aggregations and two joins; nothing is gathered
    on one task or on the driver, and each round is checkpointed.  Stored links
    are packed so well that Spark takes them for few; the joins name their
    method so that links are never broadcast.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = (links.where(a != b).select(*_edges(F.greatest(a, b), F.least(a, b)))
             .distinct().checkpoint())
    seen = _summary(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(*_edges(F.col("lo"), F.col("hi"))))
        smallest = both.groupBy("hi").agg(F.min("lo").alias("least"))
        smallest = smallest.select(F.col("hi").alias("node"),
                                   F.least("hi", "least").alias("least"))
        tied = (edges.join(smallest.hint("merge"), edges.lo == smallest.node)
                .select(*_edges(F.col("hi"), F.col("least")))
                .unionByName(smallest.where("node != least")
                             .select(*_edges(F.col("node"), F.col("least"))))
                .distinct())
        smallest = tied.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = (tied.join(smallest.withColumnRenamed("hi", "node").hint("merge"), F.col("hi") == F.col("node"))
                 .where("lo != least").select(*_edges(F.col("lo"), F.col("least"))))
        edges = (moved.unionByName(smallest.select(*_edges(F.col("hi"), F.col("least"))))
                 .distinct().checkpoint())
        before, seen = seen, _summary(edges)
        if seen == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _summary(edges: DataFrame) -> tuple[int, int]:
    """Row count and an order-free hash sum, equal only for equal edge sets."""
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
                    .alias("sum")).first()
    return row.n, int(row.sum or 0)
