"""Who is on track to convert: scores for the newest trials from their first week alone."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG
from trialscope.functions.time import month_start
from trialscope.operators.ranks import group_positions
from trialscope.sources.storage import cut_lineage

BUCKETS = 1 << 14


def first_week(totals: DataFrame) -> DataFrame:
    """``organization_id, terms``: each activity of trial days 0 to 7, and how often by powers of two."""
    used = totals.where(F.col(ORG).isNotNull() & F.col(ACTIVITY).isNotNull()).groupBy(ORG, ACTIVITY).agg(F.sum("events_first_7_days").alias("_n"))
    often = F.sequence(F.lit(0), F.floor(F.log2("_n")).cast("int"))
    terms = F.transform(often, lambda i: F.concat_ws("|", i.cast("string"), F.col(ACTIVITY)))
    return used.where("_n > 0").groupBy(ORG).agg(F.flatten(F.sort_array(F.collect_list(terms))).alias("terms"))


def early_conversion_scores(totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Chance to convert of organisations whose trial began in the latest month, ranked from 1.

    A logistic regression learns from all earlier months. Organisations without first-week events
    take part with no terms; the score is null when there is no earlier month.
    """
    orgs = facts.where(F.col("trial_start").isNotNull()).join(first_week(totals), ORG, "left")
    terms = F.coalesce("terms", F.array().cast("array<string>")).alias("terms")
    label = F.coalesce(F.col("converted"), F.lit(False)).cast("double").alias("label")
    orgs = orgs.select(ORG, "trial_start", "converted", month_start(F.col("trial_start")).alias("_month"), label, terms)
    orgs = cut_lineage(HashingTF(numFeatures=BUCKETS, binary=True, inputCol="terms", outputCol="features").transform(orgs))
    latest = F.lit(orgs.agg(F.max("_month")).first()[0]).cast("timestamp_ntz")
    earlier, newest = orgs.where(F.col("_month") < latest), orgs.where(F.col("_month") == latest)
    if earlier.isEmpty():
        scored = newest.withColumn("score", F.lit(None).cast("double"))
    else:
        model = LogisticRegression(family="binomial", regParam=0.02, elasticNetParam=0.5, maxIter=100).fit(earlier)
        scored = model.transform(newest).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    order = F.struct((-F.col("score")).alias("less"), ORG).alias("_order")
    ranked = group_positions(scored.select(ORG, "trial_start", "converted", "score", F.lit(0).alias("_all"), order), "_all", "_order")
    return ranked.select(ORG, "trial_start", "converted", "score", (F.col("_pos") + 1).cast("bigint").alias("score_rank"))


def ranking_quality(scores: DataFrame) -> DataFrame:
    """``n_orgs, n_converted, roc_auc`` of scored organisations; no area unless both outcomes occur."""
    rows = scores.where(F.col("score").isNotNull()).select("score", F.coalesce(F.col("converted"), F.lit(False)).cast("double").alias("label"))
    n, converted = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    area = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(rows) if 0 < converted < n else None
    return scores.sparkSession.createDataFrame([(n, int(converted), area)], "n_orgs bigint, n_converted bigint, roc_auc double")
