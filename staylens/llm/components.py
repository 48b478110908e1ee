"""Connected components of a link table by alternating star contractions.

Every step moves each node's links to the smallest node it knows, first for its
larger neighbours, then for its smaller ones (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).  The links end as one star per
component after a number of rounds that grows with the logarithm of its size.
Links stay in Spark; only a count and a checksum per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import join_spread, saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Links of a node to
    itself, repeated links and either direction are all fine.
    """
    edges = saved(_downward(links.select("a", "b")), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = join_spread(both.filter("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(_downward(larger), "larger-star")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = join_spread(edges, least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = saved(_downward(smaller), "smaller-star")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
