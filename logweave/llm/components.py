"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links(a, b)``: component is the smallest
    node reachable.

    Each pass takes the smallest component among a node and its neighbours and then
    follows it one step further, so long chains shorten quickly.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    known = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (
            both.join(known.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = known.join(near, "node").select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("was")
        )
        roots = known.select(F.col("node").alias("next"), F.col("component").alias("root"))
        found = stored(
            lower.join(roots, "next").select("node", F.least("next", "root").alias("component"), "was"), "labels"
        )
        known = found.select("node", "component")
        if found.where("component <> was").isEmpty():
            return known
