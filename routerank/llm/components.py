"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routerank.llm.tables import write_table


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Add ``least``, the smallest of each node and its listed neighbours."""
    least = neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return neighbours.join(write_table(least, "least"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` has two long columns. Each round points every node's larger neighbours, then its
    smaller ones, at the smallest node in sight, until only stars are left. That takes a number of
    rounds in the order of the logarithm of the longest chain. Links are written between rounds.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    )
    pairs = write_table(pairs.distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select("other", "node"))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), "least")
        # A node that is the smallest of its own neighbourhood keeps no link to itself.
        large = write_table(large.where("node != least").distinct().toDF("node", "other"), "links")
        small = _to_smallest(large)
        small = small.select(F.col("other").alias("node"), "least").union(small.select("node", "least"))
        pairs = write_table(small.where("node != least").distinct().toDF("node", "other"), "links")
        reached = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if reached == state:
            return pairs.toDF("node", "component")
        state = reached
