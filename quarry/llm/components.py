"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them.

    With ``both_ways`` each node's greater neighbours are tied to its least
    neighbour; without, its lesser neighbours and the node itself are.
    """
    if both_ways:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links
    least = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = sides.join(least, "a")
    if both_ways:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return tied.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the least node of its component.

    ``links`` has long columns a and b. Returns (node, component). Two star
    steps alternate until nothing changes, which takes a number of rounds that
    grows with the logarithm of the component size; a node with very many
    links is only ever aggregated or joined, never gathered.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = staged(links.distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = staged(_stars(_stars(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
