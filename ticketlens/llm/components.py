"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """node and component (smallest node reachable) for every node of ``links`` (a, b: bigint).

    Alternating star contraction: links of a node are moved to its smallest
    neighbour until every component is a star. Rounds grow with the logarithm of
    a component's width; links are tables throughout, so one huge component needs
    no more memory than many small ones.
    """
    edges = written(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        # Every larger neighbour of a node moves to the node's smallest neighbour, or to the node itself.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        # Then every node and its smaller neighbours move to the smallest of them.
        large = written(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u <> v")
        edges = written(small.unionByName(least.select("u", F.col("least").alias("v"))).distinct(), "links")
