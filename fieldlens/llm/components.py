"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Name each node's component by its smallest node.

    ``links`` has integer columns ``a`` and ``b``, in any order, repeats allowed; rows with a
    null are ignored. Returns ``node`` and ``component``, one row per node that has a link.

    Every node keeps the smallest node it knows of. Each pass it learns what its neighbours know
    (a minimum, combined before the shuffle, so a node with very many links is no burden) and then
    asks that node what it knows, which doubles the reach per pass. Passes end when none learns more.
    """
    # Both directions come from one reading of the links, which may come out otherwise the next time.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.where("a is not null and b is not null and a <> b").select(F.inline(ways))
    edges = checkpointed(both.distinct())
    known = checkpointed(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        told = (
            edges.join(known, edges.b == known.node)
            .groupBy(F.col("a").alias("_a"))
            .agg(F.min("component").alias("_near"))
        )
        near = known.join(told, known.node == told._a).select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new")
        )
        root = known.select(F.col("node").alias("_root"), F.col("component").alias("_further"))
        after = checkpointed(
            near.join(root, near._new == root._root).select("node", "_old", F.least("_new", "_further").alias("component"))
        )
        known = after.select("node", "component")
        if after.where("_old <> component").isEmpty():
            return known
