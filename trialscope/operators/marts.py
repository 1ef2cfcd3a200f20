"""Goals and activation marts: one row per organisation.

Both are pure projections and one organisation-grain aggregate over the intermediate
organisation x activity model, so they never touch events again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.config import (
    ACTIVITY,
    FULLY_ACTIVATED_LABEL,
    ORG,
    SEGMENT_ACTIVATED_ONLY,
    SEGMENT_BOTH,
    SEGMENT_CONVERTED_ONLY,
    SEGMENT_NEITHER,
    TrialSpec,
)
from trialscope.functions.time import month_start

GOAL_FACT_COLUMNS = ("trial_start", "trial_end", "converted", "converted_at", "days_to_convert")


def as_of_column(as_of: dt.datetime | str | Column | None) -> Column:
    """The run's as-of time as a ``timestamp`` column.

    ``None`` means now, as one literal: every row and every table made from it says the same.
    """
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    return F.lit(as_of or dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def mart_trial_goals(counts: DataFrame, spec: TrialSpec, as_of=None) -> DataFrame:
    """Goals mart from the organisation x activity model."""
    named = [
        F.coalesce(
            F.sum(F.when(F.col(ACTIVITY) == F.lit(c.activity_name), F.col("event_count"))), F.lit(0)
        ).cast("bigint").alias(c.count_column)
        for c in spec.counts
    ]
    base = counts.groupBy(ORG).agg(
        *[F.min(c).alias(c) for c in GOAL_FACT_COLUMNS],
        *named,
        F.count(ACTIVITY).cast("bigint").alias("unique_activities_used"),
        F.sum("event_count").cast("bigint").alias("total_events"),
    )
    flags = [
        (F.col(g.count_column) >= F.lit(g.min_count)).alias(g.goal_flag) for g in spec.goals
    ]
    completed = sum((F.col(g.goal_flag).cast("int") for g in spec.goals), F.lit(0)).cast("int")
    out = base.select(
        ORG,
        *GOAL_FACT_COLUMNS,
        *[c.count_column for c in spec.counts],
        "unique_activities_used",
        "total_events",
        *flags,
        as_of_column(as_of).alias("created_at"),
    )
    return out.select(
        *[c for c in out.columns if c != "created_at"],
        completed.alias("goals_completed_count"),
        "created_at",
    )


def funnel_stage(spec: TrialSpec) -> Column:
    """Number of leading goals met, in goal order; event order plays no part."""
    expr = F.lit(len(spec.goals))
    for i, g in reversed(list(enumerate(spec.goals))):
        expr = F.when(~F.col(g.goal_flag), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def first_incomplete_goal(spec: TrialSpec) -> Column:
    """Label of the first unmet goal in goal order, or the fully-activated label."""
    expr = F.lit(FULLY_ACTIVATED_LABEL)
    for g in reversed(spec.goals):
        expr = F.when(~F.col(g.goal_flag), F.lit(g.bottleneck_label)).otherwise(expr)
    return expr


def activation_segment(activated: Column, converted: Column) -> Column:
    return (
        F.when(activated & (converted == F.lit(True)), F.lit(SEGMENT_BOTH))
        .when(activated & (converted == F.lit(False)), F.lit(SEGMENT_ACTIVATED_ONLY))
        .when(~activated & (converted == F.lit(True)), F.lit(SEGMENT_CONVERTED_ONLY))
        .otherwise(F.lit(SEGMENT_NEITHER))
    )


def mart_trial_activation(goals: DataFrame, spec: TrialSpec) -> DataFrame:
    """Activation mart: one projection of the goals mart."""
    activated = spec.all_goals(lambda f: F.col(f))
    return goals.select(
        ORG,
        "trial_start",
        "trial_end",
        month_start(F.col("trial_start")).alias("trial_cohort_month"),
        "converted",
        "converted_at",
        "days_to_convert",
        activated.alias("trial_activated"),
        F.when(activated, F.lit("Activated")).otherwise(F.lit("Not Activated")).alias("activation_status"),
        activation_segment(activated, F.col("converted")).alias("activation_conversion_segment"),
        *spec.goal_flags,
        "goals_completed_count",
        funnel_stage(spec).alias("sequential_funnel_stage"),
        first_incomplete_goal(spec).alias("first_incomplete_goal"),
        spec.tier_of(F.col("unique_activities_used")).alias("engagement_tier"),
        "unique_activities_used",
        "total_events",
        "created_at",
    )
