"""Queries on how organisations behave and what it has to do with conversion.

Each takes a session and a data folder and returns a DataFrame. Jobs that also write tables take an
``out_dir`` for them.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.config import ORG, ORG_FACTS
from trialscope.operators import checks, drivers, flow, groups, history, matching, patterns, repairs, rollups, shifts, survival, usage
from trialscope.plans.base import TrialData
from trialscope.plans.journeys import goal_history
from trialscope.sources.storage import cut_lineage, job_dir, write_parquet
from trialscope.sources.tables import read_raw_events, read_spec


def _written(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


# --- conversion over time --------------------------------------------------------------


def _latest_event(d: TrialData) -> dt.datetime | None:
    return d.totals.agg(F.max("last_event_ts")).first()[0]


def conversion_curve(spark: SparkSession, data_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Share of organisations converted by each day since trial start, undecided trials counted while followed."""
    d = TrialData(spark, data_dir)
    return survival.conversion_curve(survival.followed(d.facts, as_of or _latest_event(d)))


def conversion_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = "2025-04-01 00:00:00", horizon: int = 30) -> DataFrame:
    """Conversions expected of undecided trials in the days after ``as_of``, beside what then happened."""
    d = TrialData(spark, data_dir)
    return survival.conversion_forecast(d.facts, as_of, horizon, _latest_event(d))


def activation_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every organisation's activation status over time."""
    d = TrialData(spark, data_dir, spec=read_spec(spark, data_dir, rules=False, tiers=False))
    _, facts, times = goal_history(d)
    rows = history.activation_history(times, facts, d.spec)
    return _written(rows, job_dir(spark, "activation_history", out_dir))


# --- what goes with conversion ---------------------------------------------------------


def driver_discoveries(spark: SparkSession, data_dir: str, min_orgs: int = 10, level: float = 0.05) -> DataFrame:
    """Tests of activities and goals against conversion that hold although many were made at once."""
    d = TrialData(spark, data_dir, spec=read_spec(spark, data_dir, tiers=False))
    return drivers.driver_discoveries(d.rollup, d.orgs, d.activities, d.goals, d.spec, min_orgs, level)


def matched_goal_effect(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conversion of organisations that met a goal against similar ones that did not.

    Also writes the tables ``pairs`` and ``balance``: how alike both sides are before and after pairing.
    """
    d = TrialData(spark, data_dir, spec=read_spec(spark, data_dir, tiers=False))
    out = job_dir(spark, "matched_goal_effect", out_dir)
    candidates = cut_lineage(matching.goal_candidates(d.goals, d.spec))
    pairs = _written(matching.close_pairs(matching.estimated_chances(candidates)), os.path.join(out, "pairs"))
    after = matching.alikeness(matching.paired_sides(pairs, candidates), "after pairing")
    write_parquet(matching.alikeness(candidates, "before pairing").unionByName(after), os.path.join(out, "balance"))
    return matching.matched_goal_effect(candidates, pairs, d.spec)


def module_losses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where trials are lost between product modules; also writes the table ``steps`` between states."""
    d = TrialData(spark, data_dir, spec=read_spec(spark, data_dir, tiers=False))
    steps = flow.journey_steps(d.rollup, d.facts, d.spec)
    return flow.module_losses(_written(steps, os.path.join(job_dir(spark, "module_losses", out_dir), "steps")))


def adoption_paths(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Orders in which organisations commonly take up activities, and how often each ends in conversion."""
    d = TrialData(spark, data_dir)
    return patterns.adoption_paths(patterns.take_ups(d.rollup, d.facts), d.facts, min_share)


def activity_bundles(spark: SparkSession, data_dir: str, min_support: float = 0.1, min_confidence: float = 0.5) -> DataFrame:
    """Activities that organisations use together, as rules."""
    d = TrialData(spark, data_dir)
    return patterns.activity_bundles(d.rollup, d.facts, min_support, min_confidence)


def organisation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of organisations with a similar mix of activities, and each group's conversion."""
    d = TrialData(spark, data_dir)
    return groups.organisation_groups(d.rollup, d.facts)


# --- engagement ------------------------------------------------------------------------


def usage_sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions of use per organisation, with their length and activity, by trial week."""
    slots = cut_lineage(usage.slot_totals(TrialData(spark, data_dir).clean, gap))
    return usage.usage_sessions(slots, rollups.org_facts(slots), gap)


def engagement_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which daily engagement shifted to a new level, for the age of the trials then open."""
    dates = TrialData(spark, data_dir).clean.groupBy(ORG, F.to_date("event_ts").alias("date"), *ORG_FACTS).agg(F.min("event_ts").alias("first_event_ts"))
    dates = cut_lineage(dates)
    return shifts.engagement_shifts(shifts.engagement_index(dates, rollups.org_facts(dates)))


def date_range_usage(spark: SparkSession, data_dir: str, from_date: dt.date | str = "2025-02-01", to_date: dt.date | str = "2025-02-28",
                     out_dir: str | None = None) -> DataFrame:
    """Store daily usage summaries of the export, then answer a date range from them alone."""
    path = os.path.join(job_dir(spark, "date_range_usage", out_dir), "daily_usage")
    usage.store_summaries(usage.daily_summaries(TrialData(spark, data_dir).clean), path)
    return usage.date_range_usage(spark, path, from_date, to_date)


# --- mending the source ----------------------------------------------------------------


def repaired_goal_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Goal counts hidden by misspelt activities; also writes the table ``repaired_names``."""
    d = TrialData(spark, data_dir, spec=read_spec(spark, data_dir, rules=False, tiers=False))
    names = _written(repairs.repaired_names(d.totals, d.spec), os.path.join(job_dir(spark, "repaired_goal_counts", out_dir), "repaired_names"))
    return repairs.repaired_goal_counts(d.raw, d.totals, names, d.spec)


def export_problem_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the quarantine table: exported rows with something wrong, and what it is."""
    return _written(checks.export_problem_rows(read_raw_events(spark, data_dir)), job_dir(spark, "export_problem_rows", out_dir))
