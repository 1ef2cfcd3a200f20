"""Every query with an independent DuckDB formulation must agree with it, row for row.

Runs on the smallest generated folder and on the folder of odd rows (nulls, repeated rows,
repeated keys, shuffled specification tables).
"""

from __future__ import annotations

import os

import pytest

from compare import compare
from trialscope.plans import duckdb_sql as sql
from trialscope.plans import jobs, reports
from trialscope.plans.base import TrialData

LAYERS = {
    "clean_trial_events": (lambda s, d: TrialData(s, d).clean, sql.CLEAN_TRIAL_EVENTS_SQL),
    "staging_events": (jobs.staging_events, sql.STAGING_EVENTS_SQL),
    "org_summary": (jobs.org_summary, sql.ORG_SUMMARY_SQL),
    "org_activity_counts": (lambda s, d: TrialData(s, d).counts, sql.ORG_ACTIVITY_COUNTS_SQL),
    "mart_trial_goals": (lambda s, d: TrialData(s, d).goals, sql.MART_TRIAL_GOALS_SQL),
    "mart_trial_activation": (lambda s, d: TrialData(s, d).activation, sql.MART_TRIAL_ACTIVATION_SQL),
    "reload_org_features": (jobs.reload_org_features, sql.RELOAD_ORG_FEATURES_SQL),
}
REPORTS = {
    name[:-4].lower(): (getattr(reports, name[:-4].lower()), getattr(sql, name))
    for name in dir(sql)
    if name.endswith("_SQL") and hasattr(reports, name[:-4].lower())
}
STATISTICS = {
    "point_biserial_drivers": (sql.POINT_BISERIAL_CORRELATIONS_SQL, ["activity_name", "correlation"]),
    "chi_squared_lift": (
        sql.CHI_SQUARED_STATISTICS_SQL,
        ["activity_name", "chi2", "conv_rate_used", "conv_rate_not_used", "lift", "n_orgs_using"],
    ),
    "goal_significance": (
        sql.GOAL_SIGNIFICANCE_STATISTICS_SQL,
        ["goal", "n_achieved", "completion_rate", "conv_achieved", "conv_not_achieved", "chi2"],
    ),
    "activation_conversion_test": (
        sql.ACTIVATION_CONVERSION_STATISTICS_SQL,
        ["a", "b", "c", "d", "chi2", "conv_activated", "conv_not_activated", "lift"],
    ),
}
FOLDERS = ["sf0.001", "odd"]


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} not present")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted({**LAYERS, **REPORTS}))
def test_query_matches_duckdb(spark, data_root, folder, name):
    fn, statement = {**LAYERS, **REPORTS}[name]
    path = _folder(data_root, folder)
    assert compare(fn(spark, path), path, statement) == []


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATISTICS))
def test_statistics_match_duckdb(spark, data_root, folder, name):
    statement, columns = STATISTICS[name]
    path = _folder(data_root, folder)
    assert compare(getattr(reports, name)(spark, path), path, statement, columns) == []
