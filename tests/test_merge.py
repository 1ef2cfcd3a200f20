"""Merging slices of the export into maintained marts: interruptions, repeats and any order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import START, event, write_folder

from trialscope.operators import rollups
from trialscope.plans.base import TrialData
from trialscope.sources.tables import RAW_EVENTS_SCHEMA
from trialscope.streaming import state as merging
from trialscope.streaming.state import BucketedTrialState

AS_OF = "2025-01-01 00:00:00"
LATER = START + dt.timedelta(days=1)
FIRST = [event("o1", "PunchClock.PunchedIn", START), event("o2", "X", START), event(None, "X", START)]
SECOND = [event("o1", "PunchClock.PunchedIn", LATER), event("o1", "Scheduling.Shift.Approved", LATER), event("o3", "X", LATER), FIRST[1]]


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.drop("created_at").collect())))


def test_merges_survive_interruption_and_any_order(spark, out_dir):
    data = TrialData(spark, write_folder(spark, FIRST + SECOND))
    first, second = (spark.createDataFrame(r, RAW_EVENTS_SCHEMA) for r in (FIRST, SECOND))
    state = BucketedTrialState(spark, data.spec, out_dir, buckets=2)
    state.apply(first, 7, AS_OF)
    before = rows(state.table("activation"))

    write = state._write
    for stop in ("clean", "counts", "goals", "activation", "day_counts"):

        def failing(df, table, version, stop=stop):
            write(df, table, version)
            if table == stop:
                raise InterruptedError(stop)

        state._write = failing
        with pytest.raises(InterruptedError):
            state.apply(second, 3, AS_OF)
        assert rows(state.table("activation")) == before
    state._write = write

    for _ in range(2):
        state.apply(second, 3, AS_OF)
        assert rows(state.table("activation")) == rows(data.activation)
        assert rows(state.table("goals")) == rows(data.goals)
    assert state.table("clean").count() == data.clean.count()


def test_only_organisations_of_the_slice_are_recomputed(spark, out_dir, monkeypatch):
    data = TrialData(spark, write_folder(spark, FIRST + SECOND))
    state = BucketedTrialState(spark, data.spec, out_dir, buckets=1, created_at_policy="touched")
    state.apply(spark.createDataFrame(FIRST, RAW_EVENTS_SCHEMA), 0, AS_OF)
    seen, totals = set(), rollups.event_totals

    def watched(clean):
        seen.update(r[0] for r in clean.select("organization_id").distinct().collect())
        return totals(clean)

    monkeypatch.setattr(rollups, "event_totals", watched)
    later = "2025-02-01 00:00:00"
    state.apply(spark.createDataFrame([r for r in SECOND if r[0] != "o2"], RAW_EVENTS_SCHEMA), 1, later)
    assert seen == {"o1", "o3"}
    monkeypatch.undo()
    assert rows(state.table("activation")) == rows(data.activation)
    stamps = {r[0]: str(r[1]) for r in state.table("activation").select("organization_id", "created_at").collect()}
    assert stamps == {"o1": later, "o2": AS_OF, "o3": later}


def test_a_merge_adds_new_events_and_does_not_write_earlier_ones_again(spark, out_dir):
    data = TrialData(spark, write_folder(spark, FIRST + SECOND))
    state = BucketedTrialState(spark, data.spec, out_dir, buckets=1)
    for batch_id, batch in enumerate((FIRST, SECOND, SECOND)):
        state.apply(spark.createDataFrame(batch, RAW_EVENTS_SCHEMA), batch_id, AS_OF)
    written = {v.split("-")[0]: spark.read.parquet(f"{out_dir}/clean/{v}").count() for v in os.listdir(f"{out_dir}/clean")}
    assert written == {"0": 3, "1": 3, "2": 0}  # one row of SECOND repeats one of FIRST
    assert state.table("clean").count() == 6
    assert rows(state.table("goals")) == rows(data.goals)


def test_arriving_rows_are_dealt_to_tasks_before_they_are_compared(spark):
    new = BucketedTrialState._new_events(spark.createDataFrame(FIRST, RAW_EVENTS_SCHEMA), None)
    plan = new._jdf.queryExecution().executedPlan().toString()
    # The plan reads from the last step up: no aggregate may run where the file is read.
    assert 0 < plan.rindex("HashAggregate") < plan.index("Exchange")


def test_more_rows_are_compared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(merging, "ROWS_PER_TASK", 1)
    size = int(spark.conf.get("spark.sql.shuffle.partitions")) + 5
    batch = spark.createDataFrame([event(f"o{i}", "X", START) for i in range(size)], RAW_EVENTS_SCHEMA)
    new = BucketedTrialState._new_events(batch, None)
    assert new.rdd.getNumPartitions() == size + 1
    assert new.count() == size


def test_only_earlier_events_of_the_same_dates_are_compared(spark):
    batch = spark.createDataFrame([SECOND[0], FIRST[1], ("o4", "X", "N/A", None, None, None, None)], RAW_EVENTS_SCHEMA)
    known = BucketedTrialState._new_events(spark.createDataFrame([*FIRST, ("o4", "X", None, None, None, None, None)], RAW_EVENTS_SCHEMA), None)
    new = BucketedTrialState._new_events(batch, known)
    assert [r[0] for r in new.collect()] == ["o1"]
    assert "LeftSemi" in new._jdf.queryExecution().optimizedPlan().toString()
