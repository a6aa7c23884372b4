"""Connected components of a graph given as links, by repeated joins of nodes with their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a link ``a``, ``b`` joins to a smaller one.

    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to the smallest neighbour. The number of
    rounds grows with the logarithm of the longest path, and neighbours are
    only ever reduced to their minimum, so nodes with many links are no burden.
    """
    edges = materialise(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialise(small.union(smallest).distinct())
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.toDF("node", "component")
        before = state
