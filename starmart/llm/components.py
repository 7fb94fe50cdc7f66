"""Connected components of a table of links, by label spreading and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import write_relation


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``node`` and ``component`` (its least node) of all nodes in ``links`` (``a``, ``b``).

    Each round every node takes the least label among its neighbours', then its label's own label, so the rounds grow
    with the logarithm of the longest path. Each round is stored below ``work``, which must be new. No node's links are
    gathered in one place; only minima are.
    """
    both = write_relation(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{work}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
    labels, turn = write_relation(labels, f"{work}/labels0"), 0
    while True:
        turn += 1
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        spread = labels.join(near.agg(F.min("component").alias("near")), "node").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before")
        )
        spread = write_relation(spread, f"{work}/spread{turn}")
        if spread.where("component != before").isEmpty():
            return labels
        jumps = spread.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = write_relation(
            spread.join(jumps, "component").select("node", F.least("component", "further").alias("component")),
            f"{work}/labels{turn}",
        )
