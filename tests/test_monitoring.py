"""Daily monitor, dashboard table, named layers and early scores on small made-up trials."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from helpers import START, event, write_folder
from trialscope.plans import analyses, catalogue, jobs, reports

D = dt.timedelta(days=1)
PUNCH, VIEW = "PunchClock.PunchedIn", "Mobile.Schedule.Loaded"


@pytest.fixture(scope="module")
def folder(spark):
    later = START + 31 * D
    rows = []
    for n in range(40):
        good = n % 4 == 0
        begin = START if n < 30 else later
        rows.append(event(f"o{n:02}", PUNCH if good else VIEW, begin + D, good, begin + 9 * D if good else None, begin))
    return write_folder(spark, [*rows, event(None, PUNCH, START), event("o00", "It's \\ odd", "no time", True, START + 9 * D)])


def test_dashboard_repeats_the_reports(spark, folder):
    rows = {(r["report"], r["dimension"], r["metric"]): r["value"] for r in analyses.dashboard_metrics(spark, folder).collect()}
    for r in reports.weekly_retention(spark, folder).collect():
        assert rows["weekly_retention", f"{str(r['converted']).lower()}, {r['week']}", "retention"] == r["retention"]
    assert rows["conversion_rate", "", "n_orgs"] == 40


def test_named_layers_are_replaced(spark, folder):
    names = [f"{kind}_{uuid.uuid4().hex[:8]}" for kind in ("staging", "marts")]
    for _ in range(2):
        counts = {r["object_name"]: r["n_rows"] for r in catalogue.publish_named_layers(spark, folder, *names).collect()}
        assert counts["stg_events"] == counts["stg_events_raw"] == 42
        assert counts["mart_trial_goals"] == counts["mart_trial_activation"] == 40
    view, wanted = spark.table(f"{names[0]}.stg_events"), jobs.staging_events(spark, folder)
    assert view.exceptAll(wanted.select(view.columns)).isEmpty()
