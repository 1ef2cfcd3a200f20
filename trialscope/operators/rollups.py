"""Shared rollups of clean events: organisation x activity, organisation, and the wide matrix.

Events are read once and summed to organisation x activity x facts (outcome and trial
dates), or x trial day in place of activity. The buffers are fixed-width (counts, minima,
maxima), so this runs as a hash aggregate combined map-side: an organisation holding a
third of all events costs a few small rows per task, not one overloaded reducer.

Facts rarely change within an organisation, so these totals are hardly longer than the
organisation x activity rollup; both the rollup and each organisation's facts (earliest
non-null values) derive from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG, ORG_FACTS, TrialSpec
from trialscope.functions.time import days_between, trial_day_int, whole_days_between


def event_totals(clean: DataFrame, *more: Column) -> DataFrame:
    """Clean events summed to organisation, activity, facts and ``more``; nulls are groups of their own."""
    d = F.col("days_into_trial")
    return clean.groupBy(ORG, ACTIVITY, *ORG_FACTS, *more).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_if(d.between(0.0, 7.0)).alias("events_first_7_days"),
        F.count_if(d.between(0.0, 14.0)).alias("events_first_14_days"),
        F.count_if(F.col("event_within_trial")).alias("events_within_trial"),
    )


def day_totals(clean: DataFrame) -> DataFrame:
    """Clean events summed to organisation, whole trial day and facts; unknown days are a group."""
    day = trial_day_int(F.col("days_into_trial")).alias("trial_day_int")
    return clean.groupBy(ORG, day, *ORG_FACTS).agg(
        F.count(F.lit(1)).alias("event_count"), F.min("event_ts").alias("first_event_ts")
    )


def org_facts(totals: DataFrame) -> DataFrame:
    """Each organisation's outcome and trial dates, from event or day totals.

    Per fact column, the value of the organisation's earliest row where it is set, ordered
    by event time with nulls last, then by the value itself.
    """
    combos = (
        totals.where(F.col(ORG).isNotNull())
        .groupBy(ORG, *ORG_FACTS)
        .agg(F.min("first_event_ts").alias("_first"))
    )
    first = F.col("_first")
    picks = [
        F.min(F.when(F.col(c).isNotNull(), F.struct(first.isNull().alias("k0"), first.alias("k1"), F.col(c).alias("v")))).v.alias(c)
        for c in ORG_FACTS
    ]
    return combos.groupBy(ORG).agg(*picks)


def activity_rollup(totals: DataFrame) -> DataFrame:
    """Per non-null organisation and activity (a null activity is its own group).

    Columns: event counts, first/last use, early-window counts and events within the trial.
    """
    sums = ("events_first_7_days", "events_first_14_days", "events_within_trial")
    return (
        totals.where(F.col(ORG).isNotNull())
        .groupBy(ORG, ACTIVITY)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("last_event_ts").alias("last_event_ts"),
            *[F.sum(c).alias(c) for c in sums],
        )
    )


def org_summary(rollup: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per organisation: outcome, trial dates, volume, breadth and durations."""
    org = rollup.groupBy(ORG).agg(
        F.sum("event_count").alias("total_events"),
        F.count(ACTIVITY).alias("unique_acts"),
        F.min("first_event_ts").alias("first_event_ts"),
        F.max("last_event_ts").alias("last_event_ts"),
    ).join(facts, ORG)
    return org.select(
        ORG,
        "converted",
        "trial_start",
        "trial_end",
        "converted_at",
        F.col("total_events").cast("bigint").alias("total_events"),
        F.col("unique_acts").cast("bigint").alias("unique_acts"),
        "first_event_ts",
        "last_event_ts",
        whole_days_between(F.col("trial_start"), F.col("converted_at")).alias("whole_days_to_convert"),
        whole_days_between(F.col("first_event_ts"), F.col("last_event_ts")).alias("trial_active_days"),
    )


def org_activity_counts(rollup: DataFrame, facts: DataFrame, spec: TrialSpec) -> DataFrame:
    """The 14-column intermediate model, one row per organisation and activity.

    Both sides are organisation-grain aggregates; the join never touches events.
    """
    picked = rollup.join(facts, ORG)
    days_to_convert = F.when(
        F.col("converted") & F.col("converted_at").isNotNull() & F.col("trial_start").isNotNull(),
        days_between(F.col("trial_start"), F.col("converted_at")),
    )
    return picked.select(
        ORG,
        ACTIVITY,
        spec.first_match_module(F.col(ACTIVITY)).alias("module_name"),
        F.col("event_count").cast("bigint").alias("event_count"),
        "first_event_ts",
        "last_event_ts",
        F.col("events_first_7_days").cast("bigint").alias("events_first_7_days"),
        F.col("events_first_14_days").cast("bigint").alias("events_first_14_days"),
        F.col("events_within_trial").cast("bigint").alias("events_within_trial"),
        "converted",
        "converted_at",
        "trial_start",
        "trial_end",
        days_to_convert.alias("days_to_convert"),
    )


def activity_names(totals: DataFrame) -> list[str]:
    """Distinct non-null activity names, sorted; they become the wide matrix's columns.

    The list is bounded by the product's vocabulary and is needed on the driver to declare
    the pivot's output schema.
    """
    rows = totals.where(F.col(ACTIVITY).isNotNull()).select(ACTIVITY).distinct().collect()
    return sorted(r[0] for r in rows)


def numbered_activities(spark: SparkSession, activities: list[str]) -> DataFrame:
    """``activity_name, index``: the place of each activity in ``activities``, for joins that spare its name."""
    return F.broadcast(spark.createDataFrame(list(zip(activities, range(len(activities)))), f"{ACTIVITY} string, index int"))


def activity_lists(rollup: DataFrame, activities: list[str]) -> DataFrame:
    """``organization_id, used``: the organisation's activities as ``<index int, event_count bigint>``, by index."""
    places = numbered_activities(rollup.sparkSession, activities)
    use = F.struct("index", F.col("event_count").cast("bigint").alias("event_count"))
    return rollup.join(places, ACTIVITY).groupBy(ORG).agg(F.sort_array(F.collect_list(use)).alias("used"))


def _zero_filled(used: Column, size: int) -> Column:
    """All ``size`` counts of an organisation from those that are not 0, in one pass over ``used``."""
    zeros = lambda n: F.array_repeat(F.lit(0).cast("bigint"), n)
    before = lambda i: F.coalesce(F.get(used, i - 1)["index"], F.lit(-1))
    filled = F.flatten(F.transform(used, lambda u, i: F.concat(zeros(u["index"] - before(i) - 1), F.array(u["event_count"]))))
    return F.concat(filled, zeros(F.lit(size - 1) - before(F.size(used))))


def feature_lists(rollup: DataFrame, facts: DataFrame, activities: list[str]) -> DataFrame:
    """Organisation summary and ``used``, the list of its activities: the wide matrix without its zeros."""
    orgs = org_summary(rollup, facts)
    joined = orgs.join(activity_lists(rollup, activities), ORG, "left")
    return joined.withColumn("used", F.coalesce("used", F.array().cast(joined.schema["used"].dataType)))


def org_feature_matrix(lists: DataFrame, spec: TrialSpec, activities: list[str]) -> DataFrame:
    """Organisation summary + one count per activity + tier, goal flags and activation.

    A row is as wide as the vocabulary, so ``lists`` (of :func:`feature_lists`) is what to store and
    move between tasks; the columns are only spread out here, in a single projection.
    """
    place = {a: i for i, a in enumerate(activities)}
    count = lambda a: F.get("_counts", F.lit(place[a])) if a in place else F.lit(0)
    flags = {goal.goal_flag: count(goal.activity_name) >= F.lit(goal.min_count) for goal in spec.goals}
    after = {"engagement_tier": spec.tier_of(F.col("unique_acts")), **flags, "trial_activated": spec.all_goals(flags.get)}
    rows = lists.withColumn("_counts", _zero_filled(F.col("used"), len(activities)))
    rows = rows.select(*[c for c in lists.columns if c != "used"], F.struct(*[c.alias(n) for n, c in after.items()]).alias("_after"), "_counts")
    # Thousands of columns are declared as text, which is much faster than as a Column object each.
    return rows.selectExpr(
        *rows.columns[:-2], *[f"_counts[{i}] AS {quoted(a)}" for a, i in place.items()], *[f"_after.{quoted(n)}" for n in after]
    )


def quoted(name: str) -> str:
    """A column name as it stands in an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"
