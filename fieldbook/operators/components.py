"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.session import cut_lineage


def _star(links: DataFrame) -> DataFrame:
    """Link each ``node`` and its ``other`` nodes to the smallest among them."""
    centres = links.groupBy("node").agg(F.min("other").alias("least"))
    centres = centres.select("node", F.least("node", "least").alias("centre"))
    return links.join(centres, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``component``, for every node that is
    linked and is not the smallest itself.

    ``links`` has two columns of one type with an order, ``a`` and ``b``; order, repeats and links of a node to
    itself don't matter, nulls are ignored. Two steps alternate until nothing changes: link
    every larger neighbour of a node to the smallest neighbour, then do so with the smaller
    ones. Both group by node with partial minima, and a node with very many links is only
    joined to one row, so adaptive execution can split it. The number of rounds grows with
    the logarithm of the component sizes.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    links, before = cut_lineage(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("other").alias("component"))
        before = state
        both = links.union(links.select("other", "node"))
        large = _star(both).where("other > node").select(F.col("other").alias("node"), F.col("centre").alias("other"))
        small = _star(large.distinct())
        small = small.select(F.col("other").alias("node"), F.col("centre").alias("other")).union(
            small.select("node", F.col("centre").alias("other"))
        )
        links = cut_lineage(small.where("node <> other").distinct())
