"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanctionlens.workspace import checkpointed


def _smallest_neighbour(arcs: DataFrame) -> DataFrame:
    """Add to each arc ``u -> v`` the smallest node among ``u`` and all it points to."""
    smallest = arcs.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return arcs.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (columns ``u, v``).

    ``component`` is the smallest node that can be reached.  Loops, repeated
    edges and edges with a null end are ignored, and no edges give no rows.

    Alternates the large-star and small-star steps of Kiveris and others (2014):
    every node hands its neighbours over to the smallest one, until each
    component is a star around its smallest node.  A step is an aggregation and a
    join, so a node with very many neighbours is combined before the shuffle and
    split by adaptive execution after it.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = checkpointed(edges)
    state = None
    while True:
        both_ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest_neighbour(both_ways).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = _smallest_neighbour(large.distinct())
        edges = checkpointed(
            small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u <> v").distinct()
        )
        # The edges are a set, so equal counts and checksums mean that nothing moved.
        found = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.sum(F.xxhash64("v", "u") % (1 << 20))).first()
        if found == state:
            break
        state = found
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
