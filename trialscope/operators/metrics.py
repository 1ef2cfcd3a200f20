"""Product metrics over the organisation summary, the intermediate model and the marts.

Every metric is one or two aggregations over organisation-grain tables (or one partial
aggregation of events down to organisation x day), so nothing grows with a hot
organisation. Overall totals are one-row aggregates attached with a broadcast cross join
(a single row is a proven size bound). Quantiles are exact (``percentile``): its buffer
holds one counter per distinct value, and the values are small integer counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from trialscope.config import ACTIVITY, FUNNEL_STAGE_LABELS, ORG, TrialSpec
from trialscope.functions.binning import equal_width_bins, unit_bins
from trialscope.functions.stats import lift, rate, safe_div
from trialscope.functions.time import days_between, month_text
from trialscope.operators.ranks import medians


def _is_converted():
    return F.col("converted") == F.lit(True)


def _with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row."""
    return df.crossJoin(F.broadcast(totals))


def _org_outcomes(orgs: DataFrame) -> DataFrame:
    return orgs.select(ORG, F.coalesce(_is_converted(), F.lit(False)).alias("_conv"))


# --- conversion ------------------------------------------------------------------------


def conversion_rate(orgs: DataFrame) -> DataFrame:
    return orgs.agg(
        F.count(F.lit(1)).alias("n_orgs"),
        F.count_if(_is_converted()).alias("n_converted"),
    ).select(
        "n_orgs",
        "n_converted",
        (F.col("n_orgs") - F.col("n_converted")).alias("n_not_converted"),
        safe_div(F.col("n_converted"), F.col("n_orgs")).alias("conv_rate"),
    )


def cohort_conversion(orgs: DataFrame) -> DataFrame:
    return (
        orgs.where(F.col("trial_start").isNotNull())
        .groupBy(month_text(F.col("trial_start")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_orgs"), F.count_if(_is_converted()).alias("n_conv"))
        .select("month", "n_orgs", "n_conv", safe_div(F.col("n_conv"), F.col("n_orgs")).alias("conv_rate"))
    )


def activation_kpis(activation: DataFrame, orgs: DataFrame) -> DataFrame:
    joined = activation.select(ORG, "converted", "trial_activated").join(
        orgs.select(ORG, "whole_days_to_convert"), ORG, "left"
    )
    conv = F.coalesce(_is_converted(), F.lit(False)).cast("int")
    act = F.col("trial_activated")
    return joined.agg(
        F.count(F.lit(1)).alias("n_orgs"),
        F.avg(conv).alias("conv_rate"),
        F.count_if(act).alias("n_activated"),
        F.avg(act.cast("int")).alias("activation_rate"),
        F.avg(F.when(act, conv)).alias("conv_rate_activated"),
        F.avg(F.when(~act, conv)).alias("conv_rate_not_activated"),
        F.percentile(F.when(_is_converted(), F.col("whole_days_to_convert")), F.lit(0.5)).alias("median_days_to_convert"),
    )


# --- goals -----------------------------------------------------------------------------


def goal_completion(goals: DataFrame, spec: TrialSpec) -> DataFrame:
    names = list(spec.goal_flags) + ["all_goals"]
    counts = [F.count_if(F.col(f)).alias(f) for f in spec.goal_flags]
    counts.append(F.count_if(spec.all_goals(lambda f: F.col(f))).alias("all_goals"))
    wide = goals.agg(F.count(F.lit(1)).alias("_n"), *counts)
    rows = F.explode(
        F.array(*[F.struct(F.lit(g).alias("goal"), F.col(f"`{g}`").alias("n_orgs")) for g in names])
    )
    return wide.select("_n", rows.alias("r")).select(
        "r.goal", "r.n_orgs", safe_div(F.col("r.n_orgs"), F.col("_n")).alias("rate")
    )


def goals_completed_distribution(goals: DataFrame) -> DataFrame:
    per = goals.groupBy("goals_completed_count").agg(F.count(F.lit(1)).alias("n_orgs"))
    total = goals.agg(F.count(F.lit(1)).alias("_n"))
    return _with_totals(per, total).select(
        "goals_completed_count", "n_orgs", safe_div(F.col("n_orgs"), F.col("_n")).alias("share")
    )


def goals_completed_by_outcome(goals: DataFrame) -> DataFrame:
    return goals.groupBy("goals_completed_count").agg(
        F.count_if(_is_converted()).alias("n_converted"),
        F.count_if(~F.coalesce(_is_converted(), F.lit(False))).alias("n_not_converted"),
    )


def conversion_by_goals_completed(goals: DataFrame) -> DataFrame:
    per = goals.groupBy("goals_completed_count").agg(
        F.count(F.lit(1)).alias("n"), rate(_is_converted()).alias("conv_rate")
    )
    base = goals.agg(rate(_is_converted()).alias("_base"))
    return _with_totals(per, base).select(
        "goals_completed_count", "n", "conv_rate", (F.col("conv_rate") < F.col("_base")).alias("below_baseline")
    )


def goals_within_trial(counts: DataFrame, spec: TrialSpec) -> DataFrame:
    """Goal completion counting all events against counting only events inside the trial."""
    per_org = counts.groupBy(ORG).agg(
        *[
            F.coalesce(F.sum(F.when(F.col(ACTIVITY) == F.lit(g.activity_name), F.col(src))), F.lit(0)).alias(
                f"_{g.goal_id}_{tag}"
            )
            for g in spec.goals
            for src, tag in (("event_count", "all"), ("events_within_trial", "in"))
        ]
    )
    agg = per_org.agg(
        F.count(F.lit(1)).alias("n_orgs"),
        *[
            F.count_if(F.col(f"_{g.goal_id}_{tag}") >= F.lit(g.min_count)).alias(f"_{g.goal_id}_{tag}")
            for g in spec.goals
            for tag in ("all", "in")
        ],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(g.goal_id).cast("bigint").alias("goal_id"),
                    F.lit(g.goal_flag).alias("goal_flag"),
                    F.col(f"_{g.goal_id}_all").alias("all"),
                    F.col(f"_{g.goal_id}_in").alias("within"),
                )
                for g in spec.goals
            ]
        )
    )
    return agg.select("n_orgs", rows.alias("r")).select(
        "r.goal_id",
        "r.goal_flag",
        F.col("n_orgs").cast("bigint").alias("n_orgs"),
        F.col("r.all").cast("bigint").alias("n_met_all_events"),
        F.col("r.within").cast("bigint").alias("n_met_within_trial"),
        (F.col("r.all") - F.col("r.within")).cast("bigint").alias("n_lost"),
    )


# --- activation ------------------------------------------------------------------------


def _stage_counts(stage: Column, n_stages: int) -> list[Column]:
    return [F.count_if(stage >= F.lit(k)).alias(f"_s{k}") for k in range(n_stages + 1)]


def activation_funnel(activation: DataFrame, spec: TrialSpec, labels: Sequence[str] = FUNNEL_STAGE_LABELS) -> DataFrame:
    n_goals = len(spec.goals)
    wide = activation.agg(*_stage_counts(F.col("sequential_funnel_stage"), n_goals))
    rows = []
    for k in range(n_goals + 1):
        cur = F.col(f"_s{k}")
        prev = F.col(f"_s{k - 1}") if k else cur
        dropped = (prev - cur) if k else F.lit(0).cast("bigint")
        pct_dropped = F.coalesce(safe_div(F.lit(100.0) * dropped, prev), F.lit(0.0)) if k else F.lit(0.0)
        rows.append(
            F.struct(
                F.lit(k).alias("stage"),
                F.lit(labels[k] if k < len(labels) else f"Goal {k}").alias("label"),
                cur.alias("n_orgs"),
                safe_div(F.lit(100.0) * cur, F.col("_s0")).alias("pct_of_start"),
                dropped.cast("bigint").alias("n_dropped"),
                pct_dropped.alias("pct_dropped"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def cohort_activation_funnel(activation: DataFrame, spec: TrialSpec) -> DataFrame:
    n_goals = len(spec.goals)
    per = (
        activation.where(F.col("trial_start").isNotNull())
        .groupBy(month_text(F.col("trial_start")).alias("month"))
        .agg(*_stage_counts(F.col("sequential_funnel_stage"), n_goals))
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(k).alias("stage"), F.col(f"_s{k}").alias("n_orgs")) for k in range(n_goals + 1)])
    )
    return per.select("month", "_s0", rows.alias("r")).select(
        "month", "r.stage", "r.n_orgs", safe_div(F.lit(100.0) * F.col("r.n_orgs"), F.col("_s0")).alias("pct_of_cohort")
    )


def conversion_by_funnel_stage(activation: DataFrame) -> DataFrame:
    per = activation.groupBy("sequential_funnel_stage").agg(
        F.count(F.lit(1)).alias("n"), rate(_is_converted()).alias("conv_rate")
    )
    base = activation.agg(rate(_is_converted()).alias("_base"))
    return _with_totals(per, base).select(
        "sequential_funnel_stage", "n", "conv_rate", safe_div(F.col("conv_rate"), F.col("_base")).alias("lift_vs_baseline")
    )


def bottleneck_ranking(activation: DataFrame) -> DataFrame:
    per = activation.groupBy("first_incomplete_goal").agg(F.count(F.lit(1)).alias("n_orgs"))
    total = activation.agg(F.count(F.lit(1)).alias("_n"))
    return _with_totals(per, total).select(
        "first_incomplete_goal", "n_orgs", safe_div(F.lit(100.0) * F.col("n_orgs"), F.col("_n")).alias("pct")
    )


def bottleneck_by_tier(activation: DataFrame) -> DataFrame:
    per = activation.groupBy("engagement_tier", "first_incomplete_goal").agg(F.count(F.lit(1)).alias("n_orgs"))
    tiers = activation.groupBy("engagement_tier").agg(F.count(F.lit(1)).alias("_n"))
    return per.join(tiers, "engagement_tier").select(
        "engagement_tier", "first_incomplete_goal", "n_orgs", safe_div(F.col("n_orgs"), F.col("_n")).alias("share_of_tier")
    )


def segment_engagement_profile(activation: DataFrame) -> DataFrame:
    per = activation.groupBy("activation_conversion_segment").agg(
        F.count(F.lit(1)).alias("n_orgs"),
        F.percentile(F.col("total_events"), F.lit(0.5)).alias("median_total_events"),
        F.avg("unique_activities_used").alias("mean_unique_activities"),
        F.avg("goals_completed_count").alias("mean_goals_completed"),
    )
    total = activation.agg(F.count(F.lit(1)).alias("_n"))
    return _with_totals(per, total).select(
        "activation_conversion_segment",
        "n_orgs",
        safe_div(F.col("n_orgs"), F.col("_n")).alias("share"),
        "median_total_events",
        "mean_unique_activities",
        "mean_goals_completed",
    )


def conversion_by_tier(activation: DataFrame) -> DataFrame:
    return activation.groupBy("engagement_tier").agg(
        F.count(F.lit(1)).alias("n_orgs"), F.count_if(_is_converted()).alias("n_converted")
    ).select("engagement_tier", "n_orgs", "n_converted", safe_div(F.col("n_converted"), F.col("n_orgs")).alias("conv_rate"))


# --- adoption --------------------------------------------------------------------------


def activity_module_membership(activities: DataFrame, spec: TrialSpec) -> DataFrame:
    """Each of the distinct activity names with every module whose membership rule it matches."""
    return activities.select(ACTIVITY, F.explode(spec.membership_modules(F.col(ACTIVITY))).alias("module_label"))


def _modules(activities: DataFrame, spec: TrialSpec) -> DataFrame:
    """Modules with at least one of the activities, whether or not an organisation uses it."""
    return activity_module_membership(activities, spec).select(F.col("module_label").alias("module")).distinct()


def _module_users(rollup: DataFrame, spec: TrialSpec) -> DataFrame:
    """Distinct (module, organisation) pairs of organisations using a module."""
    return (
        rollup.where(F.col(ACTIVITY).isNotNull())
        .select(ORG, F.explode(spec.membership_modules(F.col(ACTIVITY))).alias("module"))
        .distinct()
    )


def module_adoption(rollup: DataFrame, orgs: DataFrame, spec: TrialSpec, activities: DataFrame) -> DataFrame:
    users = _module_users(rollup, spec).join(_org_outcomes(orgs), ORG)
    per = users.groupBy("module").agg(
        F.count(F.lit(1)).alias("n_orgs_using"), F.count_if(F.col("_conv")).alias("_conv_users")
    )
    per = _modules(activities, spec).join(per, "module", "left").na.fill(0)
    total = orgs.agg(F.count(F.lit(1)).alias("_n"), F.count_if(_is_converted()).alias("_n_conv"))
    out = _with_totals(per, total)
    conv_used = safe_div(F.col("_conv_users"), F.col("n_orgs_using"))
    conv_not = F.coalesce(
        safe_div(F.col("_n_conv") - F.col("_conv_users"), F.col("_n") - F.col("n_orgs_using")), F.lit(0.0)
    )
    return out.select(
        "module",
        "n_orgs_using",
        safe_div(F.col("n_orgs_using"), F.col("_n")).alias("adoption"),
        conv_used.alias("conv_used"),
        conv_not.alias("conv_not_used"),
        lift(conv_used, conv_not).alias("lift"),
    )


def module_adoption_by_cohort(rollup: DataFrame, orgs: DataFrame, spec: TrialSpec, activities: DataFrame) -> DataFrame:
    cohort_orgs = orgs.where(F.col("trial_start").isNotNull()).select(
        ORG, month_text(F.col("trial_start")).alias("month"), F.coalesce(_is_converted(), F.lit(False)).alias("_conv")
    )
    users = _module_users(rollup, spec)
    months = cohort_orgs.groupBy("month").agg(F.count(F.lit(1)).alias("n_orgs"))
    used = (
        users.join(cohort_orgs, ORG)
        .groupBy("month", "module")
        .agg(F.count(F.lit(1)).alias("n_using"), F.count_if(F.col("_conv")).alias("_conv_users"))
    )
    # months x modules is bounded by (calendar months) x (configured modules).
    spine = months.crossJoin(F.broadcast(_modules(activities, spec)))
    out = spine.join(used, ["month", "module"], "left")
    n_using = F.coalesce(F.col("n_using"), F.lit(0)).cast("bigint")
    return out.select(
        "month",
        "module",
        "n_orgs",
        n_using.alias("n_using"),
        F.coalesce(safe_div(n_using, F.col("n_orgs")), F.lit(0.0)).alias("adoption"),
        safe_div(F.col("_conv_users"), n_using).alias("conv_used"),
    )


def activity_adoption(rollup: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each rollup row is one (organisation, activity) pair, so a count is a distinct count."""
    per = rollup.where(F.col(ACTIVITY).isNotNull()).groupBy(ACTIVITY).agg(F.count(F.lit(1)).alias("n_orgs"))
    total = orgs.agg(F.count(F.lit(1)).alias("_n"))
    return _with_totals(per, total).select(ACTIVITY, "n_orgs", safe_div(F.col("n_orgs"), F.col("_n")).alias("adoption"))


def approx_activity_adoption(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Adoption from HyperLogLog sketches per activity, straight from events.

    Repeated rows change no distinct count, so the events need no cleaning. Sketches merge
    map-side, so the only shuffle carries one fixed-size sketch per activity per task whatever
    the number of organisations.
    """
    keyed = events.where(F.col(ORG).isNotNull())
    per = keyed.where(F.col(ACTIVITY).isNotNull()).groupBy(ACTIVITY).agg(
        F.greatest(F.approx_count_distinct(ORG, rsd), F.lit(1)).cast("bigint").alias("n_orgs")
    )
    total = keyed.agg(F.approx_count_distinct(ORG, rsd).alias("_n"))
    return _with_totals(per, total).select(ACTIVITY, "n_orgs", safe_div(F.col("n_orgs"), F.col("_n")).alias("adoption"))


def _users_with_outcome(rollup: DataFrame, orgs: DataFrame) -> DataFrame:
    return rollup.where(F.col(ACTIVITY).isNotNull()).select(ORG, ACTIVITY, "event_count").join(
        _org_outcomes(orgs), ORG
    )


def conversion_by_activity(rollup: DataFrame, orgs: DataFrame, min_orgs: int = 10) -> DataFrame:
    per = (
        _users_with_outcome(rollup, orgs)
        .groupBy(ACTIVITY)
        .agg(F.count(F.lit(1)).alias("n_orgs"), F.avg(F.col("_conv").cast("int")).alias("conv_rate"))
        .where(F.col("n_orgs") >= F.lit(min_orgs))
    )
    base = orgs.agg(rate(_is_converted()).alias("_base"))
    return _with_totals(per, base).select(
        ACTIVITY, "n_orgs", "conv_rate", (F.col("conv_rate") > F.col("_base")).alias("above_baseline")
    )


def early_activity_conversion(counts: DataFrame) -> DataFrame:
    orgs = counts.groupBy(ORG).agg(F.min("converted").alias("converted"))
    total = orgs.agg(F.count(F.lit(1)).alias("_n"), F.count_if(_is_converted()).alias("_n_conv"))
    per = (
        counts.where(F.col(ACTIVITY).isNotNull() & (F.col("events_first_7_days") > 0))
        .groupBy(ACTIVITY)
        .agg(F.count(F.lit(1)).alias("n_early"), F.count_if(_is_converted()).alias("_conv_early"))
    )
    out = _with_totals(per, total)
    conv_early = safe_div(F.col("_conv_early"), F.col("n_early"))
    conv_not = F.coalesce(
        safe_div(F.col("_n_conv") - F.col("_conv_early"), F.col("_n") - F.col("n_early")), F.lit(0.0)
    )
    return out.select(
        ACTIVITY, "n_early", conv_early.alias("conv_early"), conv_not.alias("conv_not_early"), lift(conv_early, conv_not).alias("lift")
    )


def engagement_depth(counts: DataFrame, min_orgs: int = 5) -> DataFrame:
    return (
        counts.where(F.col(ACTIVITY).isNotNull())
        .groupBy(ACTIVITY)
        .agg(
            F.count(F.lit(1)).alias("n_orgs_using"),
            F.percentile(F.col("event_count"), F.lit(0.5)).alias("median_events"),
            F.avg("event_count").alias("mean_events"),
            F.percentile(F.col("event_count"), F.lit(0.9)).alias("p90_events"),
        )
        .where(F.col("n_orgs_using") >= F.lit(min_orgs))
    )


def approx_engagement_depth(counts: DataFrame, min_orgs: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Engagement depth with quantile sketches; counts and means stay exact."""
    q = F.percentile_approx(F.col("event_count"), [0.5, 0.9], accuracy)
    return (
        counts.where(F.col(ACTIVITY).isNotNull())
        .groupBy(ACTIVITY)
        .agg(F.count(F.lit(1)).alias("n_orgs_using"), F.avg("event_count").alias("mean_events"), q.alias("_q"))
        .where(F.col("n_orgs_using") >= F.lit(min_orgs))
        .select(
            ACTIVITY,
            "n_orgs_using",
            F.col("_q")[0].cast("double").alias("median_events"),
            "mean_events",
            F.col("_q")[1].cast("double").alias("p90_events"),
        )
    )


# --- time to convert -------------------------------------------------------------------


def _converters(orgs: DataFrame) -> DataFrame:
    return orgs.where(_is_converted() & F.col("whole_days_to_convert").isNotNull())


def time_to_convert_stats(orgs: DataFrame) -> DataFrame:
    v = F.col("whole_days_to_convert")
    return _converters(orgs).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.percentile(v, F.lit(0.25)).alias("p25"),
        F.percentile(v, F.lit(0.75)).alias("p75"),
    )


def time_to_convert_by_activation(activation: DataFrame, orgs: DataFrame) -> DataFrame:
    v = F.col("whole_days_to_convert")
    rows = activation.where(_is_converted()).select(ORG, "trial_activated").join(
        orgs.where(v.isNotNull()).select(ORG, v), ORG
    )
    return rows.groupBy("trial_activated").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.percentile(v, F.lit(0.5)).alias("median"),
        F.stddev_samp(v).alias("std"),
        F.avg((v <= 14).cast("int")).alias("share_within_14"),
        F.avg((v <= 30).cast("int")).alias("share_within_30"),
    )


def conversion_milestones(orgs: DataFrame, days: Sequence[int] = (1, 3, 7, 14, 21, 30)) -> DataFrame:
    v = F.col("whole_days_to_convert")
    wide = _converters(orgs).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(v <= F.lit(d)).alias(f"_d{i}") for i, d in enumerate(days)]
    )
    rows = F.explode(F.array(*[F.struct(F.lit(d).alias("day"), F.col(f"_d{i}").alias("n")) for i, d in enumerate(days)]))
    return wide.select("_n", rows.alias("r")).select("r.day", "r.n", safe_div(F.col("r.n"), F.col("_n")).alias("share"))


# --- engagement over trial time --------------------------------------------------------


def _events_by_org_day(days: DataFrame, max_day: int) -> DataFrame:
    """Events per (organisation, trial day) from day totals, up to ``max_day``."""
    return (
        days.where(F.col(ORG).isNotNull() & (F.col("trial_day_int") <= F.lit(max_day)))
        .groupBy(ORG, "trial_day_int")
        .agg(F.sum("event_count").alias("_events"))
    )


def daily_engagement(days: DataFrame, orgs: DataFrame, max_day: int = 30) -> DataFrame:
    known = orgs.where(F.col("converted").isNotNull()).select(ORG, "converted")
    per = (
        _events_by_org_day(days, max_day)
        .join(known, ORG)
        .groupBy("converted", "trial_day_int")
        .agg(F.sum("_events").cast("bigint").alias("event_count"))
    )
    sizes = known.groupBy("converted").agg(F.count(F.lit(1)).alias("_n"))
    # At most two outcome rows: a proven size bound for the broadcast.
    return per.join(F.broadcast(sizes), "converted").select(
        "converted", "trial_day_int", "event_count", safe_div(F.col("event_count"), F.col("_n")).alias("events_per_org")
    )


def daily_checkpoints(daily: DataFrame, days: Sequence[int] = (0, 1, 3, 7, 14, 21, 28, 30)) -> DataFrame:
    spark = daily.sparkSession
    spine = spark.createDataFrame([(int(d),) for d in days], "day int")
    picked = daily.where(F.col("trial_day_int").isin([int(d) for d in days])).groupBy("trial_day_int").agg(
        F.max(F.when(_is_converted(), F.col("events_per_org"))).alias("c"),
        F.max(F.when(F.col("converted") == F.lit(False), F.col("events_per_org"))).alias("nc"),
    )
    return spine.join(F.broadcast(picked), spine.day == picked.trial_day_int, "left").select(
        "day", F.coalesce("c", F.lit(0.0)).alias("converted_avg"), F.coalesce("nc", F.lit(0.0)).alias("not_converted_avg")
    )


def _active_weeks(days: DataFrame, weeks: int) -> DataFrame:
    """Distinct (organisation, week) pairs with an event in trial days 7(w-1) .. 7w-1."""
    return (
        _events_by_org_day(days, 7 * weeks - 1)
        .select(ORG, (F.floor(F.col("trial_day_int") / 7) + 1).cast("int").alias("week"))
        .distinct()
    )


def weekly_retention(days: DataFrame, orgs: DataFrame, weeks: int = 4) -> DataFrame:
    spark = days.sparkSession
    known = orgs.where(F.col("converted").isNotNull()).select(ORG, "converted")
    active = (
        _active_weeks(days, weeks).join(known, ORG).groupBy("converted", "week").agg(F.count(F.lit(1)).alias("n_active"))
    )
    sizes = known.groupBy("converted").agg(F.count(F.lit(1)).alias("n_orgs"))
    spine = spark.createDataFrame([(c, w) for c in (False, True) for w in range(1, weeks + 1)], "converted boolean, week int")
    out = spine.join(F.broadcast(sizes), "converted", "left").join(F.broadcast(active), ["converted", "week"], "left")
    n_active = F.coalesce(F.col("n_active"), F.lit(0)).cast("bigint")
    n_orgs = F.coalesce(F.col("n_orgs"), F.lit(0)).cast("bigint")
    return out.select(
        "converted", "week", n_active.alias("n_active"), n_orgs.alias("n_orgs"),
        F.coalesce(safe_div(n_active, n_orgs), F.lit(0.0)).alias("retention"),
    )


def cohort_weekly_retention(days: DataFrame, orgs: DataFrame, weeks: int = 4) -> DataFrame:
    spark = days.sparkSession
    cohort = orgs.where(F.col("trial_start").isNotNull()).select(ORG, month_text(F.col("trial_start")).alias("month"))
    months = cohort.groupBy("month").agg(F.count(F.lit(1)).alias("n_orgs"))
    active = _active_weeks(days, weeks).join(cohort, ORG).groupBy("month", "week").agg(F.count(F.lit(1)).alias("n_active"))
    week_spine = spark.createDataFrame([(w,) for w in range(1, weeks + 1)], "week int")
    out = months.crossJoin(F.broadcast(week_spine)).join(active, ["month", "week"], "left")
    n_active = F.coalesce(F.col("n_active"), F.lit(0)).cast("bigint")
    return out.select("month", "week", "n_orgs", n_active.alias("n_active"), safe_div(n_active, F.col("n_orgs")).alias("retention"))


# --- distributions ---------------------------------------------------------------------


def event_volume_summary(orgs: DataFrame) -> DataFrame:
    v = F.col("total_events")
    return orgs.agg(F.min(v).alias("min"), F.max(v).alias("max"), F.percentile(v, F.lit(0.5)).alias("median"))


def event_volume_histogram(orgs: DataFrame, bins: int = 40) -> DataFrame:
    values = orgs.where(F.col("converted").isNotNull()).select(
        "converted", F.log1p(F.col("total_events").cast("double")).alias("x")
    )
    return equal_width_bins(values, "x", bins, group="converted", density=True)


def time_to_convert_histogram(orgs: DataFrame, bins: int = 30) -> DataFrame:
    values = _converters(orgs).select(F.col("whole_days_to_convert").cast("double").alias("x"))
    return equal_width_bins(values, "x", bins)


def activity_breadth_histogram(orgs: DataFrame, first: int = 1, last: int = 21) -> DataFrame:
    values = orgs.where(F.col("converted").isNotNull()).select("converted", F.col("unique_acts").alias("x"))
    return unit_bins(values, "x", first, last, group="converted")


def ranked(df: DataFrame, by: str, k: int, tiebreak: str, keep: Sequence[str]) -> DataFrame:
    """Top ``k`` rows by ``by`` descending (nulls last), ties by ``tiebreak``, with rank 1..k.

    The limit runs as a distributed top-k; only k rows reach the numbering window.
    """
    order = [F.col(by).desc_nulls_last(), F.col(tiebreak).asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keep)


def activation_by_trial_length(activation: DataFrame) -> DataFrame:
    """Activation, funnel depth and conversion per trial length in whole days.

    Trials last 30 days for most organisations but 14 or 44 for some; a longer trial
    gives more time to meet the goals, which this makes visible before comparing cohorts.
    """
    length = F.floor(days_between(F.col("trial_start"), F.col("trial_end"))).cast("int")
    per = activation.groupBy(length.alias("trial_length_days")).agg(
        F.count(F.lit(1)).alias("n_orgs"),
        F.count_if(F.col("trial_activated")).alias("n_activated"),
        F.avg(F.col("sequential_funnel_stage")).alias("mean_funnel_stage"),
        rate(_is_converted()).alias("conv_rate"),
    )
    return per.select(
        "trial_length_days",
        "n_orgs",
        "n_activated",
        safe_div(F.col("n_activated"), F.col("n_orgs")).alias("activation_rate"),
        "mean_funnel_stage",
        "conv_rate",
    )


def goal_completion_by_cohort(activation: DataFrame, spec: TrialSpec) -> DataFrame:
    """Share of each trial-start month's organisations meeting each goal, and all goals."""
    names = list(spec.goal_flags) + ["all_goals"]
    per = (
        activation.where(F.col("trial_start").isNotNull())
        .groupBy(month_text(F.col("trial_start")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_orgs"),
            *[F.count_if(F.col(f)).alias(f) for f in spec.goal_flags],
            F.count_if(spec.all_goals(lambda f: F.col(f))).alias("all_goals"),
        )
    )
    rows = F.explode(F.array(*[F.struct(F.lit(g).alias("goal"), F.col(f"`{g}`").alias("n_met")) for g in names]))
    return per.select("month", "n_orgs", rows.alias("r")).select(
        "month", "r.goal", "n_orgs", "r.n_met", safe_div(F.col("r.n_met"), F.col("n_orgs")).alias("rate")
    )


def conversion_timing(orgs: DataFrame) -> DataFrame:
    """When converters convert relative to their own trial end, per trial-start month.

    Trials last 14, 30 or 44 days, so "after day 30" is not "after the trial"; this uses
    each organisation's own trial end.
    """
    known = orgs.where(
        _is_converted() & F.col("converted_at").isNotNull() & F.col("trial_start").isNotNull() & F.col("trial_end").isNotNull()
    )
    after = days_between(F.col("trial_end"), F.col("converted_at"))
    known = known.select(month_text(F.col("trial_start")).alias("month"), after.alias("after"))
    late = medians(known.where(F.col("after") > 0), "month", "after", "median_days_after_trial_end")
    return (
        known.groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_converters"), F.count_if(F.col("after") <= 0).alias("n_within_trial"))
        .join(late, "month", "left")
        .select(
            "month",
            "n_converters",
            "n_within_trial",
            safe_div(F.col("n_within_trial"), F.col("n_converters")).alias("share_within_trial"),
            "median_days_after_trial_end",
        )
    )


def tidy(report: DataFrame, section: int, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """A report in long form: one row for each of its rows and numeric columns outside ``keys``.

    ``dimension`` joins the key values with a comma; it is empty for a report without keys.
    """
    numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numbers]))
    dimension = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return report.select(F.lit(section).alias("section"), F.lit(name).alias("report"), dimension.alias("dimension"), values)
