"""Which activities are used together, and in which order organisations take them up."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG
from trialscope.functions.stats import LIFT_FLOOR, safe_div
from trialscope.sources.storage import cut_lineage


def _common(uses: DataFrame, n_orgs: int, min_share: float) -> DataFrame:
    """The rows of ``uses`` (one per organisation and activity) whose activity enough organisations use."""
    counts = uses.groupBy(ACTIVITY).count().where(F.col("count") / F.lit(n_orgs) >= min_share)
    return uses.join(counts.select(ACTIVITY), ACTIVITY, "left_semi")


def take_ups(rollup: DataFrame, facts: DataFrame) -> DataFrame:
    """``organization_id, activity_name, at, converted``: first use of each activity, before conversion."""
    first = rollup.where(F.col(ACTIVITY).isNotNull() & F.col("first_event_ts").isNotNull())
    outcome = F.coalesce("converted", F.lit(False))
    first = first.join(facts.select(ORG, outcome.alias("converted"), "converted_at"), ORG)
    in_time = ~F.col("converted") | F.col("converted_at").isNull() | (F.col("first_event_ts") < F.col("converted_at"))
    return first.where(in_time).select(ORG, ACTIVITY, F.col("first_event_ts").alias("at"), "converted")


def adoption_paths(uses: DataFrame, facts: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Orders of two or more activities that at least ``min_share`` of all organisations follow.

    Organisations with the same order count as one weighted row. A path grows by one activity at a
    time, only where the shorter path is common: a longer one can't have more followers. As an
    activity is taken up once, an organisation follows a path in one way only.
    """
    n_orgs, n_converted = facts.agg(F.count(F.lit(1)), F.count_if("converted")).first()
    place = F.dense_rank().over(Window.partitionBy(ORG).orderBy("at"))
    common = _common(uses, n_orgs, min_share).select(ORG, "converted", ACTIVITY, place.alias("place"))
    steps = F.sort_array(F.collect_list(F.struct("place", F.col(ACTIVITY).alias("name"))))
    orders = common.groupBy(ORG, "converted").agg(steps.alias("_left")).groupBy("_left").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("converted").alias("_conv")
    )
    follows = cut_lineage(orders.select(F.array().cast("array<string>").alias("activities"), "_left", "_n", "_conv"))
    found = []
    while True:
        step = follows.select("activities", F.explode("_left").alias("_next"), "_left", "_n", "_conv").select(
            F.concat("activities", F.array("_next.name")).alias("activities"),
            F.filter("_left", lambda s: s["place"] > F.col("_next.place")).alias("_left"), "_n", "_conv",
        )
        per = step.groupBy("activities").agg(F.sum("_n").alias("n_orgs"), F.sum("_conv").alias("_conv"))
        per = cut_lineage(per.where(F.col("n_orgs") / F.lit(n_orgs) >= min_share))
        found.append(per)
        if per.isEmpty():
            break
        follows = cut_lineage(step.where(F.size("_left") > 0).join(per.select("activities"), "activities", "left_semi"))
    paths = found[0]
    for longer in found[1:]:
        paths = paths.unionByName(longer)
    rate = safe_div(F.col("_conv"), F.col("n_orgs"))
    others = F.coalesce(safe_div(F.lit(n_converted) - F.col("_conv"), F.lit(n_orgs) - F.col("n_orgs")), F.lit(0.0))
    return paths.where(F.size("activities") > 1).select(
        "activities", "n_orgs", (F.col("n_orgs") / F.lit(n_orgs)).alias("share"), rate.alias("conv_rate"),
        (rate / F.greatest(others, F.lit(LIFT_FLOOR))).alias("lift"),
    )


def activity_bundles(rollup: DataFrame, facts: DataFrame, min_support: float = 0.1, min_confidence: float = 0.5) -> DataFrame:
    """Rules "organisations using these activities also use that one", with support, confidence and lift."""
    n_orgs = facts.count()
    uses = _common(rollup.where(F.col(ACTIVITY).isNotNull()).select(ORG, ACTIVITY), n_orgs, min_support)
    sets = cut_lineage(uses.groupBy(ORG).agg(F.collect_set(ACTIVITY).alias("items")))
    # The miner measures support among the rows it gets; a hair less keeps sets exactly at the limit.
    least = min(1.0, min_support * n_orgs / max(1, sets.count()) * (1 - 1e-9))
    found = FPGrowth(itemsCol="items", minSupport=least).fit(sets).freqItemsets
    found = cut_lineage(found.select(F.sort_array("items").alias("items"), F.col("freq").alias("n_orgs")))
    rules = found.where(F.size("items") > 1).select("items", "n_orgs", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = found.select(F.col("items").alias("antecedent"), F.col("n_orgs").alias("_if"))
    consequents = found.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("consequent"), F.col("n_orgs").alias("_then"))
    support, confidence = F.col("n_orgs") / F.lit(n_orgs), F.col("n_orgs") / F.col("_if")
    rules = rules.join(antecedents, "antecedent").join(consequents, "consequent")
    return rules.where((support >= min_support) & (confidence >= min_confidence)).select(
        "antecedent", "consequent", "n_orgs", support.alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("_then") / F.lit(n_orgs))).alias("lift"),
    )
