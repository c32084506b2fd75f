"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored


def connect(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b), named by its smallest node.

    Each round hangs every component on its smallest neighbour and then points
    all members at the end of such chains, so the number of rounds grows with
    the logarithm of the longest chain. Only tables of counts reach the driver.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = stored(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("node")).alias("component")), "components")
    while True:
        # Follow pointers until every node points at a root.
        while True:
            up = nodes.select(F.col("node").alias("component"), F.col("component").alias("above"))
            moved = stored(nodes.join(up, "component").select("node", F.col("above").alias("component"),
                                                              (F.col("above") != F.col("component")).alias("new")), "components")
            changed = moved.where("new").limit(1).count()
            nodes = moved.drop("new")
            if not changed:
                break
        ends = nodes.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        others = nodes.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        crossing = links.join(ends, "a").join(others, "b").where("ca != cb")
        hooks = stored(crossing.select(F.greatest("ca", "cb").alias("component"), F.least("ca", "cb").alias("to"))
                       .groupBy("component").agg(F.min("to").alias("to")), "components")
        if not hooks.limit(1).count():
            return nodes
        nodes = stored(nodes.join(hooks, "component", "left")
                       .select("node", F.coalesce("to", "component").alias("component")), "components")
