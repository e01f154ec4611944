"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.llm.storage import stored


def components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Every round gives each node the smallest label next to it and then that
    label's own label, so a chain of n links takes about log(n) rounds. With
    ``rounds`` it stops after so many: nodes of one label are always connected,
    but connected nodes may then have different labels.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    done = 0
    while done != rounds:
        known = labels.select(F.col("node").alias("b"), F.col("component").alias("_next"))
        offers = both.join(known, "b").select(F.col("a").alias("node"), F.col("_next").alias("component"))
        # The label's node also hears of what its followers found.
        upward = offers.join(labels.withColumnRenamed("component", "_old"), "node").select(F.col("_old").alias("node"), "component")
        best = labels.unionByName(offers).unionByName(upward).groupBy("node").agg(F.min("component").alias("component"))
        jump = best.select(F.col("node").alias("component"), F.col("component").alias("_further"))
        new = best.join(jump, "component", "left").select("node", F.coalesce("_further", "component").alias("component"))
        new = stored(new, "labels")
        done += 1
        settled = rounds is None and new.join(labels.withColumnRenamed("component", "_old"), "node").where("component <> _old").isEmpty()
        labels = new
        if settled:
            break
    return labels
