"""Goal times, paths, fact conflicts, digests, outreach and experiments on small made-up trials."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from helpers import START, event, write_folder
from trialscope.operators.journeys import experiment_readout

D = dt.timedelta(days=1)
SHIFT, PUNCH, VIEW = "Scheduling.Shift.Created", "PunchClock.PunchedIn", "Mobile.Schedule.Loaded"


@pytest.fixture(scope="module")
def folder(spark):
    rows = [event("o1", SHIFT, START + n * D) for n in (1, 2, 5, 6)] + [event("o1", PUNCH, START + 1 * D)]
    rows += [event("o2", PUNCH, START + 31 * D, True, START + 20 * D), event("o2", VIEW, START - 1 * D, True, START + 20 * D)]
    rows += [event("o3", VIEW, START, False), event("o3", VIEW, START + 1 * D, True), event("o3", VIEW, START + 8 * D, True)]
    rows += [event("o4", None, "no time"), event(None, PUNCH, START), rows[0]]
    return write_folder(spark, rows)


def test_experiment_readout(spark):
    rows = [(True, True)] * 30 + [(True, None)] * 10 + [(False, True)] * 10 + [(False, False)] * 30
    r = experiment_readout(spark.createDataFrame(rows, "treated boolean, converted boolean"), ["converted"]).first()
    assert (r["n_control"], r["n_treatment"], r["rate_control"], r["rate_treatment"]) == (40, 40, 0.25, 0.75)
    assert r["ci_high"] - r["difference"] == pytest.approx(1.959964 * (2 * 0.1875 / 40) ** 0.5)
    assert r["significant"]
    empty = experiment_readout(spark.createDataFrame(rows[:5], "treated boolean, converted boolean"), ["converted"]).first()
    assert empty["rate_control"] is None and empty["ci_low"] is None and not empty["significant"]
