"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import materialise


def _stars(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node, and then every node, to the least node it sees."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    near = large.join(least, "a")
    small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", F.col("m").alias("b")))
    return small.where("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component, as rows (node, root).

    ``links`` has two long columns, ``a`` and ``b``; rows with a NULL end or the same
    node twice say nothing. Alternating large and small stars, the links of each round
    written out, end in about log(n) rounds with every node tied to its root.
    A root has no row of its own.
    """
    links = materialise(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = materialise(_stars(links), "links")
