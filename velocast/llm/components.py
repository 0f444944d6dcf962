"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.batches import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node id) of every node but the
    smallest of each component, from edges with columns ``a`` and ``b``.

    Alternates two steps that link neighbours to their smallest neighbour,
    until every component is a star around its smallest node. Rounds grow with
    the logarithm of the nodes. Each round's edges are written, so no round
    repeats the earlier ones, and a lost executor costs one round at most.
    """
    def directed(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    edges, mark = written(directed(edges), "edges"), None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.hash("b", "a"))).first()
        if found[0] == 0 or found == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = found
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(directed(small.union(smallest)), "edges")
