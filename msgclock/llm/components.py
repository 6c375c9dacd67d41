"""Connected components of a large graph, as joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgclock.session import cut_lineage


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links (node, other) of each node's neighbours with the smallest node around it."""
    low = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return links.join(low, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches.

    ``links`` has two columns of one ordered type; direction, repeats, nulls and
    links to oneself don't matter.  Two steps alternate: every node links its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    A node with many links is aggregated before the shuffle and its join can be
    split.  Every step is stored in the checkpoint folder.
    """
    links = cut_lineage(links.toDF("node", "other").where("node <> other").distinct())
    before = None
    while True:
        both = links.union(links.select("other", "node"))
        large = (_towards_smallest(both).where("other > node and other > low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        near = _towards_smallest(large)
        links = cut_lineage(near.where("other > low").select("other", "low")
                            .union(near.select("node", "low")).toDF("node", "other").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            centres = links.select("other", "other").distinct()
            return links.union(centres).toDF("node", "component")
        before = now
