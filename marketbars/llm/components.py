"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal tables of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every node with an edge.

    ``edges`` has two columns of node ids.  Each round hooks every node below
    the smallest neighbour of its neighbourhood (large star, then small
    star), which keeps connectivity, never adds more than one edge per old
    edge, and ends in stars around the smallest nodes after a number of
    rounds that grows with the logarithm of the component size.  No group of
    edges is gathered in one task.  An empty table gives an empty result;
    loops and repeated edges change nothing, and edges with a null are ignored.
    """
    a, b = edges.columns
    current = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "edges"
    )
    seen = _fingerprint(current)
    while True:
        both = current.unionAll(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        hooked = large.join(lowest, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        current = stored(hooked.where("u > v").distinct(), "edges")
        before, seen = seen, _fingerprint(current)
        if seen == before:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        current.select("v", "v").distinct()
    )
