"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woodshop.llm.storage import written


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Each node of `edges` (`a`, `b`) with the smallest node it reaches:
    `node`, `component`.

    Every round gives a node the smallest label among itself and its
    neighbours, then the label of that label, and stops when nothing changes.
    Minimums are aggregated before the shuffle, so a node with very many
    neighbours is no burden."""
    both = written(
        edges.where("a != b").select("a", "b").union(edges.where("a != b").select("b", "a")).distinct(), f"{name}-edges"
    )
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), name)
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        heads = labels.select(F.col("node").alias("component"), F.col("component").alias("head"))
        step = written(
            lower.join(heads, "component").select("node", "was", F.least("component", "head").alias("component")), name
        )
        labels = step.select("node", "component")
        if step.where("component != was").isEmpty():
            return labels
