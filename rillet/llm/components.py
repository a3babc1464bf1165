"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: columns node, component.

    ``links`` has two bigint columns, src and dst; direction and repeats do
    not matter, and a link from a node to itself makes a single node. Each
    round takes the smallest label among a node's neighbours (pre-aggregated
    in every task, so a node with very many links is no hot spot) and then
    follows the label's own label, which halves the remaining distances.
    Labels are staged after each round; only a flag reaches the driver.

    First, every node keeps the link to its smallest neighbour alone, and its
    other smaller neighbours are linked to that one instead. Where many nodes
    share the same neighbours, few distinct links are left.
    """
    down = staged(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "links")
    least = down.groupBy("src").agg(F.min("dst").alias("least"))
    short = least.union(down.join(least, "src").select(F.col("dst").alias("src"), "least")).toDF("src", "dst").distinct()
    both = staged(short.union(short.select("dst", "src")).distinct(), "links")
    labels = staged(both.groupBy(F.col("src").alias("node"))
                    .agg(F.least(F.min("dst"), F.first("src")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both.dst == labels.node).groupBy(F.col("src").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("lower"),
            (F.col("near") < F.col("component")).alias("moved"))
        above = labels.select(F.col("node").alias("lower"), F.col("component").alias("above"))
        new = staged(lower.join(above, "lower").select(
            "node", F.least("lower", "above").alias("component"),
            (F.col("moved") | (F.col("above") < F.col("lower"))).alias("moved")), "labels")
        labels = new.select("node", "component")
        if new.filter("moved").isEmpty():
            return labels
