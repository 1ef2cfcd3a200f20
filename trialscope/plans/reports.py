"""Report queries: each takes a session and a data folder and returns a DataFrame.

The data folder holds the raw export ``trial_events`` and the specification tables
``goal_specs``, ``module_rules`` and ``engagement_tiers`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trialscope.operators import checks, drivers, forest, metrics, rollups
from trialscope.plans.base import TrialData

# --- audits and checks -----------------------------------------------------------------


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column after time parsing, before repeats are removed."""
    return checks.null_audit(TrialData(spark, data_dir).parsed)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the raw export repeats another row once times are parsed."""
    return checks.duplicate_audit(TrialData(spark, data_dir).parsed)


def conversion_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose conversion flag and conversion time disagree."""
    return checks.conversion_consistency(TrialData(spark, data_dir).clean)


def trial_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events outside their organisation's trial window (kept in the data)."""
    return checks.trial_window_audit(TrialData(spark, data_dir).clean)


def mart_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key health of both marts and the events that no mart row can represent."""
    d = TrialData(spark, data_dir)
    return checks.mart_key_check({"mart_trial_goals": d.goals, "mart_trial_activation": d.activation}, d.totals)


def activity_counts_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain summary of the organisation x activity model."""
    return checks.activity_counts_grain_check(TrialData(spark, data_dir).counts)


def goal_count_check(spark: SparkSession, data_dir: str, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Goals-mart organisation and goal counts against caller-supplied expectations."""
    d = TrialData(spark, data_dir)
    return checks.goal_count_check(d.goals, d.spec, expected)


def activation_check(spark: SparkSession, data_dir: str, expected: Mapping[str, float] | None = None) -> DataFrame:
    """Activation-mart totals, rates and segment sizes against caller-supplied expectations."""
    return checks.activation_check(TrialData(spark, data_dir).activation, expected)


# --- conversion and activation ---------------------------------------------------------


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline share of trialling organisations that converted."""
    return metrics.conversion_rate(TrialData(spark, data_dir).orgs)


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by trial-start month."""
    return metrics.cohort_conversion(TrialData(spark, data_dir).orgs)


def activation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline conversion and activation figures with the median days to convert."""
    d = TrialData(spark, data_dir)
    return metrics.activation_kpis(d.activation, d.orgs)


def goal_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations meeting each goal independently, and all goals together."""
    d = TrialData(spark, data_dir)
    return metrics.goal_completion(d.goals, d.spec)


def goals_completed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations by number of goals met."""
    return metrics.goals_completed_distribution(TrialData(spark, data_dir).goals)


def goals_completed_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations by number of goals met, converted and not side by side."""
    return metrics.goals_completed_by_outcome(TrialData(spark, data_dir).goals)


def conversion_by_goals_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion at each number of goals met, against the baseline."""
    return metrics.conversion_by_goals_completed(TrialData(spark, data_dir).goals)


def goals_within_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal completion counting only in-trial events, against counting all events."""
    d = TrialData(spark, data_dir)
    return metrics.goals_within_trial(d.counts, d.spec)


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-stage activation funnel with drop-off between stages."""
    d = TrialData(spark, data_dir)
    return metrics.activation_funnel(d.activation, d.spec)


def cohort_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activation funnel per trial-start month."""
    d = TrialData(spark, data_dir)
    return metrics.cohort_activation_funnel(d.activation, d.spec)


def conversion_by_funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion at each sequential funnel stage reached."""
    return metrics.conversion_by_funnel_stage(TrialData(spark, data_dir).activation)


def bottleneck_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations per first unmet goal."""
    return metrics.bottleneck_ranking(TrialData(spark, data_dir).activation)


def bottleneck_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """First unmet goal within each engagement tier."""
    return metrics.bottleneck_by_tier(TrialData(spark, data_dir).activation)


def segment_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, breadth and goals met of the four activation-conversion segments."""
    return metrics.segment_engagement_profile(TrialData(spark, data_dir).activation)


def conversion_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per engagement tier."""
    return metrics.conversion_by_tier(TrialData(spark, data_dir).activation)


def activation_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activated x converted table with a Yates-corrected test and the lift."""
    return drivers.activation_conversion_test(TrialData(spark, data_dir).activation)


def time_to_convert_by_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days to convert for activated against not activated converters."""
    d = TrialData(spark, data_dir)
    return metrics.time_to_convert_by_activation(d.activation, d.orgs)


# --- adoption and engagement -----------------------------------------------------------


def activity_module_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product module each observed activity belongs to."""
    d = TrialData(spark, data_dir)
    return metrics.activity_module_membership(d.activities, d.spec)


def module_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module adoption and conversion of users against non-users."""
    d = TrialData(spark, data_dir)
    return metrics.module_adoption(d.rollup, d.orgs, d.spec, d.activities)


def module_adoption_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module adoption and adopters' conversion per trial-start month."""
    d = TrialData(spark, data_dir)
    return metrics.module_adoption_by_cohort(d.rollup, d.orgs, d.spec, d.activities)


def activity_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of organisations using each activity."""
    d = TrialData(spark, data_dir)
    return metrics.activity_adoption(d.rollup, d.orgs)


def approx_activity_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity adoption from distinct-count sketches, for very large logs."""
    return metrics.approx_activity_adoption(TrialData(spark, data_dir).raw)


def conversion_by_activity(spark: SparkSession, data_dir: str, min_orgs: int = 10) -> DataFrame:
    """Conversion among users of each activity with enough users, against the baseline."""
    d = TrialData(spark, data_dir)
    return metrics.conversion_by_activity(d.rollup, d.orgs, min_orgs)


def early_activity_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of organisations using each activity in their first week, against the rest."""
    return metrics.early_activity_conversion(TrialData(spark, data_dir).counts)


def engagement_depth(spark: SparkSession, data_dir: str, min_orgs: int = 5) -> DataFrame:
    """Events per using organisation for each activity: median, mean and 90th percentile."""
    return metrics.engagement_depth(TrialData(spark, data_dir).counts, min_orgs)


def approx_engagement_depth(spark: SparkSession, data_dir: str, min_orgs: int = 5) -> DataFrame:
    """Engagement depth with sketched quantiles, for very large logs."""
    return metrics.approx_engagement_depth(TrialData(spark, data_dir).counts, min_orgs)


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per organisation on trial days 0-30, converters against non-converters."""
    days = TrialData(spark, data_dir).days
    return metrics.daily_engagement(days, rollups.org_facts(days))


def daily_checkpoints(spark: SparkSession, data_dir: str, days: Sequence[int] = (0, 1, 3, 7, 14, 21, 28, 30)) -> DataFrame:
    """Daily engagement at chosen trial days, outcomes side by side."""
    return metrics.daily_checkpoints(daily_engagement(spark, data_dir), days)


def weekly_retention(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Share of organisations active in each of the first trial weeks, by outcome."""
    days = TrialData(spark, data_dir).days
    return metrics.weekly_retention(days, rollups.org_facts(days), weeks)


def cohort_weekly_retention(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    """Weekly retention per trial-start month."""
    days = TrialData(spark, data_dir).days
    return metrics.cohort_weekly_retention(days, rollups.org_facts(days), weeks)


# --- time to convert and distributions -------------------------------------------------


def time_to_convert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of whole days to convert."""
    return metrics.time_to_convert_stats(TrialData(spark, data_dir).orgs)


def conversion_milestones(spark: SparkSession, data_dir: str, days: Sequence[int] = (1, 3, 7, 14, 21, 30)) -> DataFrame:
    """Cumulative share of converters within N whole days."""
    return metrics.conversion_milestones(TrialData(spark, data_dir).orgs, days)


def event_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least, greatest and median clean events per organisation."""
    return metrics.event_volume_summary(TrialData(spark, data_dir).orgs)


def event_volume_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Density of log event volume per outcome, each on its own range."""
    return metrics.event_volume_histogram(TrialData(spark, data_dir).orgs, bins)


def activity_breadth_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of distinct activities used, on unit bins, per outcome."""
    return metrics.activity_breadth_histogram(TrialData(spark, data_dir).orgs)


def time_to_convert_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Counts of whole days to convert in equal-width bins."""
    return metrics.time_to_convert_histogram(TrialData(spark, data_dir).orgs, bins)


# --- drivers of conversion -------------------------------------------------------------


def point_biserial_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each activity's count with conversion, with its p-value."""
    d = TrialData(spark, data_dir)
    return drivers.point_biserial(d.rollup, d.orgs, d.activities)


def chi_squared_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yates-corrected use x conversion test and lift per activity."""
    d = TrialData(spark, data_dir)
    return drivers.chi_squared_lift(d.rollup, d.orgs)


def goal_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion and a Yates-corrected conversion test per goal."""
    d = TrialData(spark, data_dir)
    return drivers.goal_significance(d.goals, d.spec)


def top_correlated_activities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k activities most positively correlated with conversion."""
    return metrics.ranked(
        point_biserial_drivers(spark, data_dir), "correlation", k, "activity_name", ["activity_name", "correlation", "p_value"]
    )


def top_lift_activities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k activities whose users convert most often relative to non-users."""
    return metrics.ranked(
        chi_squared_lift(spark, data_dir),
        "lift",
        k,
        "activity_name",
        ["activity_name", "lift", "conv_rate_used", "conv_rate_not_used", "p_value", "n_orgs_using"],
    )


def top_depth_activities(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The k activities used most intensively by their users."""
    return metrics.ranked(
        engagement_depth(spark, data_dir),
        "median_events",
        k,
        "activity_name",
        ["activity_name", "n_orgs_using", "median_events", "mean_events", "p90_events"],
    )


# --- balanced random forest ------------------------------------------------------------


def _forest_inputs(spark: SparkSession, data_dir: str):
    d = TrialData(spark, data_dir)
    activities = rollups.activity_names(d.totals)
    return forest.feature_table(d.rollup, d.orgs, activities), activities


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each activity in a class-balanced forest predicting conversion."""
    features, activities = _forest_inputs(spark, data_dir)
    return forest.forest_importance(features, activities)


def forest_cv_auc(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stratified k-fold cross-validated ROC AUC of the balanced forest."""
    features, _ = _forest_inputs(spark, data_dir)
    return forest.forest_cv_auc(features, k)


def top_forest_features(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The k activities with the highest forest importance."""
    return metrics.ranked(forest_importance(spark, data_dir), "importance", k, "feature", ["feature", "importance"])


def activation_by_trial_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation, funnel depth and conversion per trial length (14, 30, 44 days, ...)."""
    return metrics.activation_by_trial_length(TrialData(spark, data_dir).activation)


def goal_completion_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal completion per trial-start month: is onboarding improving goal by goal?"""
    d = TrialData(spark, data_dir)
    return metrics.goal_completion_by_cohort(d.activation, d.spec)


def conversion_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters converting inside their own trial against after it, per trial-start month."""
    return metrics.conversion_timing(TrialData(spark, data_dir).orgs)
