"""Connected components of links between documents, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantgrid.llm.texts import written


def joined_to_least(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the least ``other`` of its node."""
    least = written(edges.groupBy("node").agg(F.min("other").alias("least")), "component-least")
    return edges.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbered nodes: node and the least node it is connected with.

    Alternates the large-star and small-star steps, which shorten every path until each node
    hangs on the least of its component; the number of rounds grows with the logarithm of the
    longest path. Nodes without links are left out.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node != other").distinct()
    edges, state = written(edges, "component-links"), None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = joined_to_least(both).where("other > node").select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
        large = written(large.distinct(), "component-links")
        small = joined_to_least(large)
        small = small.select(F.explode(F.expr("array(struct(node, least), struct(other as node, least))")).alias("e"))
        edges = written(small.select("e.node", F.col("e.least").alias("other")).where("node != other").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now
