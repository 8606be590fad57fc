"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (``a``, ``b``); a component shares one label.

    Each round merges every node into its smallest neighbour and renames the
    links accordingly, until none is left. With node names that are hashes, as
    here, the rounds grow with the logarithm of the largest component. A node
    with very many links costs one partial minimum per task.
    """
    links = keep(links.where("a != b").select("a", "b").distinct(), "component-links")
    labels = keep(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node")), "component-labels")
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        merged = keep(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to")), "component-merges")
        left, right = merged.select("a", F.col("to").alias("x")), merged.select(F.col("a").alias("b"), F.col("to").alias("y"))
        renamed = links.join(left, "a").join(right, "b").where("x != y")
        links = keep(renamed.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-links")
        moved = merged.select(F.col("a").alias("label"), "to")
        labels = keep(labels.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label")), "component-labels")
    return labels
