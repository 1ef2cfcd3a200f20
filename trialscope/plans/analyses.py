"""Whole analyses: the product-metrics report and the conversion-driver analysis.

Each analysis materialises its shared layers once (organisation summary, intermediate
model, marts) in the shared folder, computes every section from those stored copies,
writes each section as its own table and returns a long summary of headline figures
``(section, metric, value)``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG, RAW_COLUMNS
from trialscope.operators import cleaning, drivers, forest, metrics, rollups
from trialscope.plans.base import TrialData
from trialscope.sources.storage import cut_lineage, job_dir, run_dir, write_parquet


def _materialise(d: TrialData, out: str) -> TrialData:
    """Store each layer once under ``out``, built from those before it; return layers that
    read the stored copies."""
    layers: dict[str, DataFrame] = {}
    for name in ("clean", "rollup", "facts", "orgs", "counts", "goals", "activation"):
        path = os.path.join(out, "layers", name)
        rows = getattr(d.using(**layers), name)
        # Facts repeat on every event of an organisation: rows that lie together take far less room.
        write_parquet(rows.sortWithinPartitions(ORG) if name == "clean" else rows, path)
        layers[name] = d.spark.read.parquet(path)
        if name == "clean":
            layers["totals"] = d.using(**layers).totals
    return d.using(**layers)


def _headline(section: str, one_row: DataFrame) -> DataFrame:
    cols = one_row.columns
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols]))
    return one_row.select(pairs.alias("p")).select(F.lit(section).alias("section"), "p.metric", "p.value")


def _write_sections(spark: SparkSession, out: str, sections: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in sections.items():
        write_parquet(df, os.path.join(out, "sections", name))
    return {n: spark.read.parquet(os.path.join(out, "sections", n)) for n in sections}


def product_metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conversion, cohorts, activation, goals, adoption, time to convert, engagement,
    funnel, retention and bottlenecks; returns the headline figures."""
    out = job_dir(spark, "product_metrics_report", out_dir)
    d = _materialise(TrialData(spark, data_dir), out)
    daily = metrics.daily_engagement(d.days, d.orgs)
    sections = _write_sections(
        spark,
        out,
        {
            "conversion_rate": metrics.conversion_rate(d.orgs),
            "cohort_conversion": metrics.cohort_conversion(d.orgs),
            "activation_kpis": metrics.activation_kpis(d.activation, d.orgs),
            "goal_completion": metrics.goal_completion(d.goals, d.spec),
            "goals_completed_distribution": metrics.goals_completed_distribution(d.goals),
            "goals_completed_by_outcome": metrics.goals_completed_by_outcome(d.goals),
            "conversion_by_goals_completed": metrics.conversion_by_goals_completed(d.goals),
            "module_adoption": metrics.module_adoption(d.rollup, d.orgs, d.spec, d.activities),
            "activity_adoption": metrics.activity_adoption(d.rollup, d.orgs),
            "time_to_convert_stats": metrics.time_to_convert_stats(d.orgs),
            "conversion_milestones": metrics.conversion_milestones(d.orgs),
            "time_to_convert_histogram": metrics.time_to_convert_histogram(d.orgs),
            "daily_engagement": daily,
            "daily_checkpoints": metrics.daily_checkpoints(daily),
            "activation_funnel": metrics.activation_funnel(d.activation, d.spec),
            "engagement_depth": metrics.engagement_depth(d.counts),
            "weekly_retention": metrics.weekly_retention(d.days, d.orgs),
            "bottleneck_ranking": metrics.bottleneck_ranking(d.activation),
        },
    )
    summary = _headline("conversion", sections["conversion_rate"])
    summary = summary.unionByName(_headline("activation", sections["activation_kpis"]))
    summary = summary.unionByName(_headline("time_to_convert", sections["time_to_convert_stats"]))
    return summary


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All product metrics in one table: ``section, report, dimension, metric, value``."""
    d = TrialData(spark, data_dir)
    # Two rollups sum all events. These are cleaned once; an organisation's rows lie together, which keeps them small.
    path = run_dir(spark, "dashboard_metrics")
    write_parquet(d.clean.select(*RAW_COLUMNS).sortWithinPartitions(ORG), path)
    d = d.using(clean=cleaning.add_trial_context(spark.read.parquet(path)))
    d = d.using(totals=d.totals, days=d.days, orgs=cut_lineage(d.orgs), counts=cut_lineage(d.counts), rollup=cut_lineage(d.rollup))
    d = d.using(**{name: getattr(d, name) for name in ("totals", "days", "orgs", "counts", "rollup")}, goals=cut_lineage(d.goals))
    activation = cut_lineage(d.activation)
    reports = [
        (1, "conversion_rate", (), metrics.conversion_rate(d.orgs)),
        (1, "cohort_conversion", ("month",), metrics.cohort_conversion(d.orgs)),
        (2, "activation_kpis", (), metrics.activation_kpis(activation, d.orgs)),
        (2, "goal_completion", ("goal",), metrics.goal_completion(d.goals, d.spec)),
        (3, "module_adoption", ("module",), metrics.module_adoption(d.rollup, d.orgs, d.spec, d.activities)),
        (4, "time_to_convert_stats", (), metrics.time_to_convert_stats(d.orgs)),
        (4, "conversion_milestones", ("day",), metrics.conversion_milestones(d.orgs)),
        (5, "daily_engagement", ("converted", "trial_day_int"), metrics.daily_engagement(d.days, d.orgs)),
        (6, "activation_funnel", ("stage",), metrics.activation_funnel(activation, d.spec)),
        (6, "goals_completed_by_outcome", ("goals_completed_count",), metrics.goals_completed_by_outcome(d.goals)),
        (7, "engagement_depth", (ACTIVITY,), metrics.engagement_depth(d.counts)),
        (8, "weekly_retention", ("converted", "week"), metrics.weekly_retention(d.days, d.orgs)),
        (9, "bottleneck_ranking", ("first_incomplete_goal",), metrics.bottleneck_ranking(activation)),
        (9, "conversion_by_goals_completed", ("goals_completed_count",), metrics.conversion_by_goals_completed(d.goals)),
    ]
    return reduce(DataFrame.unionByName, [metrics.tidy(rows, section, name, keys) for section, name, keys, rows in reports])


def conversion_driver_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correlations, Yates tests, tier conversion, goal tests and the balanced forest;
    returns how many activities and goals test significant and the forest's AUC."""
    out = job_dir(spark, "conversion_driver_analysis", out_dir)
    d = _materialise(TrialData(spark, data_dir), out)
    activities = rollups.activity_names(d.totals)
    features = forest.feature_table(d.rollup, d.orgs, activities)
    write_parquet(features, os.path.join(out, "layers", "features"))
    features = spark.read.parquet(os.path.join(out, "layers", "features"))
    sections = _write_sections(
        spark,
        out,
        {
            "point_biserial": drivers.point_biserial(d.rollup, d.orgs, d.activities),
            "chi_squared_lift": drivers.chi_squared_lift(d.rollup, d.orgs),
            "conversion_by_tier": metrics.conversion_by_tier(d.activation),
            "goal_significance": drivers.goal_significance(d.goals, d.spec),
            "forest_importance": forest.forest_importance(features, activities),
            "forest_cv_auc": forest.forest_cv_auc(features),
        },
    )
    tests = (
        sections["point_biserial"].agg(F.count_if("significant").alias("significant_correlations"))
        .crossJoin(sections["chi_squared_lift"].agg(F.count_if(F.col("p_value") < 0.05).alias("significant_chi_squared")))
        .crossJoin(sections["goal_significance"].agg(F.count_if("significant").alias("significant_goals")))
    )
    return _headline("tests", tests).unionByName(_headline("forest", sections["forest_cv_auc"]))
