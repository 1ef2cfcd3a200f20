"""Every organisation's activation status over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.config import ORG, TrialSpec
from trialscope.operators.marts import first_incomplete_goal, funnel_stage


def activation_history(times: DataFrame, orgs: DataFrame, spec: TrialSpec) -> DataFrame:
    """One row per organisation and stretch of time with the same goals met, numbered from 1.

    ``times`` says when each goal was met (``organization_id, goal_id, completed_at``). The first
    stretch has no goal met and no beginning; the last has no end. Goals met at the same instant make
    one new stretch.
    """
    starts = orgs.select(ORG, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.array().cast("array<bigint>").alias("_goals"))
    starts = starts.unionByName(times.groupBy(ORG, F.col("completed_at").alias("valid_from")).agg(F.collect_set("goal_id").alias("_goals")))
    in_time = Window.partitionBy(ORG).orderBy(F.asc_nulls_first("valid_from"))
    met = [F.coalesce(F.max(F.array_contains("_goals", g.goal_id)).over(in_time), F.lit(False)).alias(g.goal_flag) for g in spec.goals]
    rows = starts.select(ORG, F.row_number().over(in_time).alias("version"), "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *met)
    count = sum((F.col(f).cast("int") for f in spec.goal_flags), F.lit(0)).cast("int")
    return rows.select(
        ORG, "version", "valid_from", "valid_to", count.alias("goals_completed_count"), funnel_stage(spec).alias("sequential_funnel_stage"),
        first_incomplete_goal(spec).alias("first_incomplete_goal"), spec.all_goals(F.col).alias("trial_activated"),
    )
