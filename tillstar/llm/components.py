"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep the
    components and shorten all paths, so the number of rounds grows with the
    logarithm of the size, and the links end as stars around the smallest node.
    A node with very many links is reduced to a minimum before it moves.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        "links",
    )
    while True:
        # Larger neighbours: link them to the smallest node around.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Smaller neighbours and the node itself: the same among them.
        small = wide.groupBy("a").agg(F.min("b").alias("least"))
        to_least = F.array(F.col("a"), F.col("b"))
        near = (
            wide.join(small, "a")
            .select(F.explode(to_least).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        following = stored(near, "links")
        if following.count() == edges.count() and following.exceptAll(edges).isEmpty():
            break
        edges = following
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
