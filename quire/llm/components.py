"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; a component
    is named by its smallest node.

    Each round gives a node the smallest label around it and then that label's
    own label, so labels cover distances that double from round to round.
    """
    both = stored(edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
                      .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other"))))
    labels = stored(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")))
    while True:
        around = (both.join(labels.withColumnRenamed("node", "other"), "other")
                  .groupBy("node").agg(F.min("component").alias("near")))
        nearer = labels.join(around, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = nearer.select(F.col("node").alias("component"), F.col("component").alias("jumped"))
        after = stored(nearer.join(jump, "component").select(
            "node", "before", F.least("component", "jumped").alias("component")))
        labels = after.select("node", "component")
        if after.where("component < before").isEmpty():
            return labels
