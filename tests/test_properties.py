"""Laws that hold for any input: built from random small event tables with Hypothesis."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import START, event, write_folder
from trialscope.operators import metrics
from trialscope.plans.base import TrialData

ACTS = ["Scheduling.Shift.Created", "Mobile.Schedule.Loaded", "PunchClock.PunchedIn", "Scheduling.Shift.Approved",
        "Communication.Message.Created", "Other.Thing", None]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["o1", "o2", "o3", "o4", None]),
        st.sampled_from(ACTS),
        st.integers(min_value=-48, max_value=24 * 35),
        st.sampled_from([True, False, None]),
    ),
    min_size=1,
    max_size=40,
)


def _build(rows):
    out = []
    for org, act, hours, conv in rows:
        conv_at = START + dt.timedelta(days=5) if conv else None
        out.append(event(org, act, START + dt.timedelta(hours=hours), converted=conv, converted_at=conv_at))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.randoms(use_true_random=False))
def test_repeats_order_and_partitions_change_nothing(spark, rows, rnd):
    built = _build(rows)
    shuffled = built + built[: len(built) // 2]
    rnd.shuffle(shuffled)
    a = TrialData(spark, write_folder(spark, built)).activation.drop("created_at")
    b_data = TrialData(spark, write_folder(spark, shuffled))
    b = b_data.activation.drop("created_at")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    repart = TrialData(spark, b_data.data_dir, raw=b_data.raw.repartition(3))
    assert repart.clean.count() == b_data.clean.count()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy)
def test_marts_and_funnel_laws(spark, rows):
    d = TrialData(spark, write_folder(spark, _build(rows)))
    act = d.activation.collect()
    for r in act:
        assert r["sequential_funnel_stage"] <= r["goals_completed_count"]
        assert r["trial_activated"] == (r["sequential_funnel_stage"] == 5)
    funnel = [r["n_orgs"] for r in metrics.activation_funnel(d.activation, d.spec).orderBy("stage").collect()]
    assert funnel == sorted(funnel, reverse=True)
    assert sum(r["n_orgs"] for r in metrics.bottleneck_ranking(d.activation).collect()) == len(act)
    segments = d.activation.groupBy("activation_conversion_segment").count().collect()
    assert sum(r["count"] for r in segments) == len(act)
    keyed = d.clean.where(F.col("organization_id").isNotNull()).count()
    assert (d.counts.agg(F.sum("event_count")).collect()[0][0] or 0) == keyed
    for r in metrics.event_volume_histogram(d.orgs).groupBy("converted").agg(
        F.sum(F.col("density") * (F.col("hi") - F.col("lo"))).alias("mass")
    ).collect():
        assert abs(r["mass"] - 1.0) < 1e-9
