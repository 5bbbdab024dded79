"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The component of every node in links (a, b): columns node and component, its smallest
    node.  Nodes are numbers; NULLs are ignored.

    Every node points to a smaller neighbour.  In each round its other links move on to that
    neighbour, and the neighbour is replaced by the one that it points to itself, so the
    distance to the smallest node halves.  All steps work on links, never on whole components,
    and a node with very many followers is split by adaptive execution."""
    checkpoint_root(links.sparkSession)
    down = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
        .checkpoint()
    )
    while True:
        # A node has few smaller neighbours: at most one for each block it was found in.
        own = down.withColumn("first", F.min("to").over(Window.partitionBy("node")))
        parents = own.where(F.col("to") == F.col("first")).select("node", "to").checkpoint()
        moved = own.where(F.col("to") != F.col("first")).select(F.col("to").alias("node"), F.col("first").alias("to"))
        upper = parents.select(F.col("node").alias("to"), F.col("to").alias("next")).hint("rebalance")
        jumped = parents.join(upper, "to", "left").select("node", F.coalesce("next", "to").alias("to"), "next")
        jumped = jumped.checkpoint()
        rest = moved.count()
        if not rest and not jumped.where(F.col("next").isNotNull()).count():
            tops = parents.select(F.col("to").alias("node")).distinct().withColumn("component", F.col("node"))
            return parents.withColumnRenamed("to", "component").unionByName(tops)
        down = jumped.select("node", "to").unionByName(moved).distinct().checkpoint()
