"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.steps import written


def _towards_least(links: DataFrame) -> DataFrame:
    """Tie each node's greater neighbours, then all its neighbours, to the least node it sees."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = links.unionByName(turned)
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    greater = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    nearest = greater.groupBy("a").agg(F.min("b").alias("least"))
    down = greater.join(nearest, "a").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
    return down.unionByName(nearest.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component, as rows (node, root); a root has no row.

    ``links`` has columns ``a`` and ``b`` of one sortable type; rows with a NULL end, or the same
    node twice, say nothing. The number of passes grows with the logarithm of the longest
    chain, and a node of many links is never gathered in one place.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, links = now, written(_towards_least(links), "links")
