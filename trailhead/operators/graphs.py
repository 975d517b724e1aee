"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.session import stored


def connected_components(links: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """Label each linked vertex with the smallest vertex of its component.

    Returns (v, label).  Links are undirected; repeated links, links of a
    vertex to itself and links with a null end add nothing.

    Alternating star contraction: every vertex passes its larger neighbours on
    to its smallest one, then its smaller neighbours and itself, until only
    stars around the smallest vertices remain.  Distances shrink by half or
    more each round, so long chains need few rounds, and the loop ends only at
    that fixed point.  Each step sends a minimum per vertex and task, never a
    vertex's whole neighbourhood, and each round starts from a written table.
    """
    edges = _written(links.select(F.greatest(src, dst).alias("v"), F.least(src, dst).alias("u"))
                     .filter(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("v") > F.col("u"))))
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.min("u").alias("low"))
        large = (both.join(lowest, "v").filter(F.col("u") > F.col("v"))
                 .select(F.col("u").alias("v"), F.least("low", "v").alias("u")).distinct())
        lowest = large.groupBy("v").agg(F.min("u").alias("low"))
        small = (large.join(lowest, "v").filter(F.col("u") > F.col("low"))
                 .select(F.col("u").alias("v"), F.col("low").alias("u")))
        edges = _written(small.unionByName(lowest.withColumnRenamed("low", "u")))
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("u").alias("v"), F.col("u").alias("label")).distinct()
    return edges.select("v", F.col("u").alias("label")).unionByName(roots)


def _written(edges: DataFrame) -> DataFrame:
    return stored(edges.distinct(), "links")


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal link tables: their size and a combined hash of the rows."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "u"))).first())
