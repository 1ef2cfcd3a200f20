"""Physical plans: no Python evaluation, pruned scans, and one pass over events for the base."""

from __future__ import annotations

import os

from trialscope.plans import reports
from trialscope.plans.base import TrialData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_on_the_jvm(spark, small_dir):
    for name in ("activation_funnel", "module_adoption", "chi_squared_lift", "event_volume_histogram", "daily_engagement"):
        plan = _plan(getattr(reports, name)(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_scan_reads_only_needed_columns(spark, small_dir):
    d = TrialData(spark, small_dir)
    plan = _plan(d.raw.select("organization_id").distinct())
    assert "ReadSchema: struct<organization_id:string>" in plan


def test_event_rollup_is_hash_aggregated_and_distributed(spark, small_dir):
    d = TrialData(spark, small_dir)
    for df in (d.rollup, d.counts, d.orgs):
        plan = _plan(df)
        assert "SinglePartition" not in plan
    assert "SortAggregate" not in _plan(d.rollup)
