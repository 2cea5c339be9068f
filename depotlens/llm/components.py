"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import save


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    In each round a node joins its smallest neighbour, a step is skipped on
    the way to the root, and linked groups become single nodes, so a chain
    takes a number of rounds that grows with the logarithm of its length.
    """
    links = save(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                 "links")
    labels = None
    while True:
        both = links.union(links.select("b", "a"))
        parents = save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")).select(
            F.col("a").alias("node"), "parent"), "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        parents = save(parents.join(above, "parent").select("node", F.col("grandparent").alias("parent")), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            labels = save(labels.join(moved, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")), "components")
        for end in ("a", "b"):
            links = links.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
        links = save(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                     "links")
        if links.isEmpty():
            return labels
