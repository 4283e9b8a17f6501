"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of node numbers. Each turn hangs every node's larger
    neighbours, then its smaller ones, on the smallest node next to it, until all
    links are stars. Minima are combined before they are shuffled, so a node with
    very many links is no burden, and every turn's links are stored.
    """
    a, b = links.columns
    stars = staged(_ordered(links.select(F.col(a).alias("hi"), F.col(b).alias("lo"))), "links")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or not mark[0]:
            return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                stars.select("lo", "lo").distinct()
            )
        seen = mark
        both = stars.union(stars.select("lo", "hi"))
        nearest = both.groupBy("hi").agg(F.least(F.col("hi"), F.min("lo")).alias("least"))
        wide = _ordered(both.join(nearest, "hi").filter("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
        smallest = wide.groupBy("hi").agg(F.min("lo").alias("least"))
        narrow = wide.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        stars = staged(_ordered(narrow.union(smallest)), "links")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once, the larger node first."""
    return links.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).filter("hi > lo").distinct()
