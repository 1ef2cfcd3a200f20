"""Does meeting a goal go with conversion among otherwise similar organisations?

Busy organisations meet more goals and may convert more for other reasons. Here each organisation
that met a goal is paired with one that did not but was about as likely to.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.config import ORG, TrialSpec
from trialscope.functions.stats import safe_div
from trialscope.functions.time import month_text
from trialscope.operators.ranks import running_totals
from trialscope.sources.storage import cut_lineage

#: Partners differ by at most this share of a standard deviation of the estimated log-odds.
CLOSE = 0.2
COVARIATES = ("log_events", "log_activities", "start_month")


def goal_candidates(goals: DataFrame, spec: TrialSpec) -> DataFrame:
    """One row per goal and organisation: met or not, outcome, and use apart from the goal's activity."""
    per_goal = F.inline(F.array(*[
        F.struct(
            F.lit(g.goal_flag).alias("goal"), F.col(g.goal_flag).alias("met"),
            (F.col("total_events") - F.col(g.count_column)).alias("_events"),
            (F.col("unique_activities_used") - (F.col(g.count_column) > 0).cast("int")).alias("_activities"),
        )
        for g in spec.goals
    ]))
    rows = goals.select(ORG, "trial_start", F.coalesce("converted", F.lit(False)).alias("converted"), per_goal)
    events, activities = F.log1p(F.col("_events").cast("double")), F.log1p(F.col("_activities").cast("double"))
    months = F.year("trial_start") * 12 + F.month("trial_start")
    return rows.select(
        "goal", ORG, "met", "converted", events.alias("log_events"), activities.alias("log_activities"),
        months.cast("double").alias("start_month"), F.coalesce(month_text(F.col("trial_start")), F.lit("unknown")).alias("month"),
    )


def estimated_chances(candidates: DataFrame) -> DataFrame:
    """Candidates with ``score``, the log-odds of meeting the goal; conversion takes no part.

    One regression per goal. A goal that all or none meet has no partners to offer and is left out.
    """
    squares = [(F.col(c) * F.col(c)).alias(f"{c}_squared") for c in COVARIATES[:2]]
    hasher = FeatureHasher(inputCols=["month", *COVARIATES[:2], *[f"{c}_squared" for c in COVARIATES[:2]]], numFeatures=1 << 12, outputCol="features")
    rows = cut_lineage(hasher.transform(candidates.select("*", *squares)).withColumn("label", F.col("met").cast("double")))
    scored = candidates.withColumn("score", F.lit(0.0)).limit(0)
    for goal, mean in sorted(rows.groupBy("goal").agg(F.avg("label")).collect()):
        if 0 < mean < 1:
            own = rows.where(F.col("goal") == goal)
            model = LogisticRegression(family="binomial", regParam=1e-4, maxIter=30, tol=1e-5).fit(own)
            margin = F.get(vector_to_array("rawPrediction"), F.lit(1))
            scored = scored.unionByName(model.transform(own).withColumn("score", margin).select(*scored.columns))
    return scored


def close_pairs(scored: DataFrame, close: float = CLOSE) -> DataFrame:
    """``goal, met_id, other_id``: pairs of close score, each organisation in at most one per goal.

    Walk through a goal's organisations by score, one step up for each that met it and one down for
    each other. Steps between the same two heights alternate up and down, so neighbours among them
    are partners: one of each kind, with equally many of both in between. Only steps between the same
    heights have to meet in one task, which are few however many organisations there are.
    """
    spread = scored.groupBy("goal").agg((F.stddev("score") * close).alias("_close"))
    order = F.struct("score", F.xxhash64(ORG).alias("tie"), ORG).alias("_order")
    steps = scored.select("goal", ORG, "met", "score", order, F.when(F.col("met"), 1).otherwise(-1).alias("_step"))
    walk = running_totals(steps, "goal", "_order", "_step", "_height").join(F.broadcast(spread), "goal")
    level = Window.partitionBy("goal", "_level").orderBy("_order")
    walk = walk.withColumn("_level", F.col("_height") - F.col("met").cast("int"))
    gap = F.col("score") - F.lag("score").over(level)
    walk = walk.withColumn("_gap", gap).withColumn("_run", F.count_if(F.col("_gap") > F.col("_close")).over(level.rowsBetween(Window.unboundedPreceding, 0)))
    # In a run of odd length the first or the last is left over, whichever brings partners closer.
    run = Window.partitionBy("goal", "_level", "_run")
    walk = walk.withColumn("_at", F.row_number().over(run.orderBy("_order")) - 1)
    first_gaps = F.sum(F.when(F.col("_at") % 2 == 1, F.col("_gap"))).over(run)
    later_gaps = F.sum(F.when((F.col("_at") % 2 == 0) & (F.col("_at") > 0), F.col("_gap"))).over(run)
    skip = ((F.count(F.lit(1)).over(run) % 2 == 1) & (later_gaps < first_gaps)).cast("int")
    walk = walk.withColumn("_pair", F.floor((F.col("_at") - F.coalesce(skip, F.lit(0))) / 2))
    pairs = walk.groupBy("goal", "_level", "_run", "_pair").agg(
        F.max(F.when(F.col("met"), F.col(ORG))).alias("met_id"), F.max(F.when(~F.col("met"), F.col(ORG))).alias("other_id")
    )
    return pairs.where(F.col("met_id").isNotNull() & F.col("other_id").isNotNull()).select("goal", "met_id", "other_id")


def paired_sides(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates that are in a pair."""
    ids = F.explode(F.array("met_id", "other_id")).alias(ORG)
    return candidates.join(pairs.select("goal", ids), ["goal", ORG], "left_semi")


def alikeness(candidates: DataFrame, when: str) -> DataFrame:
    """``goal, covariate, moment, difference``: how far both sides' means are apart, in standard deviations."""
    stat = lambda f, c, met: f(F.when(F.col("met") == met, F.col(c)))
    each = []
    for c in COVARIATES:
        spread = F.sqrt((stat(F.var_pop, c, True) + stat(F.var_pop, c, False)) / 2)
        each.append(F.struct(F.lit(c).alias("covariate"), safe_div(stat(F.avg, c, True) - stat(F.avg, c, False), spread).alias("difference")))
    wide = candidates.groupBy("goal").agg(F.array(*each).alias("_rows"))
    return wide.select("goal", F.lit(when).alias("moment"), F.inline("_rows"))


def matched_goal_effect(candidates: DataFrame, pairs: DataFrame, spec: TrialSpec) -> DataFrame:
    """Per goal, the difference in conversion between partners, with its 95% interval."""
    outcome = candidates.select("goal", F.col(ORG).alias("_id"), F.col("converted").alias("_c"))
    side = lambda which: outcome.select("goal", F.col("_id").alias(f"{which}_id"), F.col("_c").alias(f"_{which}"))
    per = pairs.join(side("met"), ["goal", "met_id"]).join(side("other"), ["goal", "other_id"]).groupBy("goal").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("_met") & ~F.col("_other")).alias("n_only_met"), F.count_if(F.col("_other") & ~F.col("_met")).alias("n_only_other")
    )
    spine = candidates.sparkSession.createDataFrame([(f,) for f in spec.goal_flags], "goal string")
    met = candidates.groupBy("goal").agg(F.count_if("met").alias("n_met"))
    counts = ["n_met", "n_pairs", "n_only_met", "n_only_other"]
    out = spine.join(met, "goal", "left").join(per, "goal", "left").na.fill(0, counts)
    n, b, c = (F.col(x).cast("double") for x in counts[1:])
    difference = safe_div(b - c, n)
    margin = safe_div(F.lit(1.959964) * F.sqrt(b + c - safe_div((b - c) * (b - c), n)), n)
    return out.select("goal", *counts, difference.alias("difference"), (difference - margin).alias("ci_low"), (difference + margin).alias("ci_high"))
