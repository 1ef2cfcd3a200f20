"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.sources.storage import cut_lineage


#: A node with more than one in so many of all links is a hub, so there are at most twice as many hubs.
HUB_SHARE = 1000


def beside_smallest(edges: DataFrame, links: int) -> DataFrame:
    """``edges`` with ``m``, the smallest of ``src`` and all its ``dst``; there are at most 2 ``links`` edges.

    The few hubs are broadcast, so that their links stay where they are instead of meeting in one task.
    """
    least = edges.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("_n")).withColumn("m", F.least("src", "m"))
    hubs = least.where(F.col("_n") * HUB_SHARE > links).select("src", F.col("m").alias("_hub"))
    marked = edges.join(F.broadcast(hubs), "src", "left")
    rest = marked.where("_hub is null").select("src", "dst").join(least.select("src", "m"), "src")
    return rest.unionByName(marked.where("_hub is not null").select("src", "dst", F.col("_hub").alias("m")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``src, dst``): root is its component's smallest node.

    Each round hangs the larger neighbours of a node, then its smaller ones, under its smallest
    neighbour, so long chains shrink quickly. Links stay in the cluster: rounds are stored in the
    shared checkpoint folder and only a row count and a checksum come back to decide when to stop.
    An empty table gives an empty result; links of a node to itself are ignored.
    """
    edges = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges, seen = cut_lineage(edges.distinct()), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = beside_smallest(both, state[0]).where("dst > src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        near = beside_smallest(cut_lineage(large), state[0])
        small = near.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(near.select("src", F.col("m").alias("dst")))
        edges = cut_lineage(small.where("src <> dst").distinct())
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    )
