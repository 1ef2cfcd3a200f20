"""Groups of organisations that use the product in similar ways."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG
from trialscope.functions.stats import rate
from trialscope.functions.vectors import stored_vectors
from trialscope.operators.ranks import group_positions
from trialscope.sources.storage import cut_lineage

#: Positions of a mix. The most used activities have one each; only rarer ones share.
POSITIONS = 4096
SEEDS = (1, 2)


def activity_mixes(rollup: DataFrame) -> DataFrame:
    """``organization_id, activity_name, share, index``: what part of its named events each activity has."""
    named = rollup.where(F.col(ACTIVITY).isNotNull()).select(ORG, ACTIVITY, "event_count")
    share = F.col("event_count") / F.sum("event_count").over(Window.partitionBy(ORG))
    names = named.groupBy(F.lit(0).alias("_all"), ACTIVITY).agg(F.count(F.lit(1)).alias("_n"))
    names = names.withColumn("_order", F.struct((-F.col("_n")).alias("less"), ACTIVITY))
    index = group_positions(names, "_all", "_order").select(ACTIVITY, (F.col("_pos") % POSITIONS).cast("int").alias("index"))
    return named.withColumn("share", share).join(index, ACTIVITY).select(ORG, ACTIVITY, "share", "index")


def group_mixes(mixes: DataFrame, most: int = 8) -> DataFrame:
    """``mix`` and its ``cluster``, for distinct mixes weighted by their organisations ``n``.

    Tries 2 to ``most`` clusters and keeps the number with the highest mean silhouette.
    """
    rows = stored_vectors(mixes, F.col("mix"), POSITIONS, "activity-mixes")
    distinct = rows.count()
    if distinct < 3:
        return rows.select("mix", F.row_number().over(Window.orderBy("mix")).alias("cluster"))
    evaluator = ClusteringEvaluator(predictionCol="cluster", weightCol="n")
    best = None
    for k in range(2, min(most, distinct) + 1):
        fits = [KMeans(k=k, seed=seed, weightCol="n", predictionCol="cluster", initSteps=4).fit(rows) for seed in SEEDS]
        clusters = min(fits, key=lambda m: m.summary.trainingCost).transform(rows)
        if clusters.select("cluster").distinct().count() > 1:
            quality = evaluator.evaluate(clusters)
            if best is None or quality > best[0] + 1e-9:
                best = quality, clusters
    return best[1].select("mix", "cluster")


def organisation_groups(rollup: DataFrame, facts: DataFrame) -> DataFrame:
    """Each organisation's group, 1 the largest, with the group's size, conversion and main activity.

    Only the mix of activities decides: organisations with the same mix are one row of the clustering.
    """
    shares = cut_lineage(activity_mixes(rollup))
    parts = shares.groupBy(ORG, "index").agg(F.sum("share").alias("value"))
    orgs = cut_lineage(parts.groupBy(ORG).agg(F.sort_array(F.collect_list(F.struct("index", "value"))).alias("mix")))
    clusters = cut_lineage(group_mixes(orgs.groupBy("mix").agg(F.count(F.lit(1)).cast("double").alias("n"))))
    members = cut_lineage(orgs.join(clusters, "mix").select(ORG, "cluster").join(facts.select(ORG, "converted"), ORG))
    top = shares.join(members, ORG).groupBy("cluster", ACTIVITY).agg(F.sum("share").alias("_share"))
    top = top.groupBy("cluster").agg(F.min(F.struct((-F.col("_share")).alias("less"), ACTIVITY))[ACTIVITY].alias("top_activity"))
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("group_size"), rate(F.col("converted")).alias("group_conv_rate"), F.min(ORG).alias("_first"))
    # at most one row per group
    number = F.row_number().over(Window.orderBy(F.desc("group_size"), "_first"))
    groups = sizes.join(top, "cluster").withColumn("group_id", number)
    return facts.select(ORG).join(members.join(F.broadcast(groups), "cluster").drop("converted"), ORG, "left").select(
        ORG, "group_id", "group_size", "group_conv_rate", "top_activity"
    )
