"""Connected components of a table of links, found without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of links (a, b); the least node names it.

    Each round gives a node the least label among its neighbours and then the
    label of that label, so a chain of n links takes about log n rounds.
    """
    both = scratch.keep(links.select("a", "b")
                        .unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = scratch.keep(both.groupBy(F.col("a").alias("node"))
                          .agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node"))
                .groupBy("a").agg(F.min("component").alias("near")))
        lowered = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"),
            F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("_node"), F.col("component").alias("_further"))
        after = scratch.keep(lowered.join(jump, F.col("component") == F.col("_node")).select(
            "node", "before", F.least("component", "_further").alias("component")))
        changed = after.where("component != before").limit(1).count()
        scratch.drop(labels)
        labels = after.select("node", "component")
        if not changed:
            scratch.drop(both)
            return labels
