"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loanlens.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node of its component: node, component.

    Every round, nodes take the smallest label among their neighbours and then the
    label of their label, so the rounds grow with the logarithm of the longest path.
    Rounds end in checkpoints; only the number of changes reaches the driver.
    """
    both = materialize(links.select(F.col(a).alias("node"), F.col(b).alias("other"))
                       .union(links.select(b, a)).where("node <> other").distinct())
    labels = materialize(both.groupBy("node").agg(F.min("other").alias("other"))
                         .select("node", F.least("node", "other").alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        taken = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        taken = materialize(taken.join(jump, "component").select(
            "node", "old", F.least("component", "next").alias("component")))
        labels = taken.select("node", "component")
        if taken.where("component <> old").isEmpty():
            return labels
