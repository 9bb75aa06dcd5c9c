"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach.

    Links are rewired towards smaller nodes (the alternating large-star and
    small-star steps) until nothing changes, in a number of passes that grows
    with the logarithm of the graph.  No node's links are gathered in one
    place: each pass needs only the smallest neighbour.  Null ends, loops and
    repeated links are ignored.
    """
    edges = stored(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    before, now = None, _mark(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("least"))
        large = (both.join(least, "hi").where("lo > hi")
                     .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(least, "hi").where("lo != least")
                      .select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
                      .unionByName(least.select("hi", F.col("least").alias("lo"))).distinct())
        edges = stored(small, "links")
        before, now = now, _mark(edges)
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
