"""Boundary cases of time arithmetic, goals, tiers, statistics and binning on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import START, as_dicts, event, write_folder
from trialscope.functions.stats import chi2_p_value, correlation_p_value, yates_chi2
from trialscope.functions.time import days_between, parse_time_text
from trialscope.operators import metrics
from trialscope.plans import reports
from trialscope.plans.base import TrialData

H = dt.timedelta(hours=1)
D = dt.timedelta(days=1)


def test_time_texts_parse_strictly(spark):
    texts = [
        ("2025-02-03 04:05:06", dt.datetime(2025, 2, 3, 4, 5, 6)),
        ("2025-02-03T04:05:06.5", dt.datetime(2025, 2, 3, 4, 5, 6, 500000)),
        ("  2025-02-03 04:05:06.123456 ", dt.datetime(2025, 2, 3, 4, 5, 6, 123456)),
        ("2025-02-30 10:00:00", None),
        ("2025-1-7", None),
        ("03/02/2025 14:05", None),
        ("N/A", None),
        ("", None),
        ("2025-02-03 24:00:00", None),
        ("2025-02-03 04:05:06.1234567", None),
        ("2025-02-03 04:05:06.", None),
        ("2025-02-03 04:05:06Z", None),
        ("+025-02-03 04:05:06", None),
        ("2025-02-03 1a:05:06", None),
        ("1970-01-01T00:00:00Z?", None),
        ("\t2025-02-03 04:05:06\n", dt.datetime(2025, 2, 3, 4, 5, 6)),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_time_text(F.col("t"))).collect()]
    assert got == [e for _, e in texts]


def test_days_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 0, 0), dt.datetime(2024, 3, 10, 2, 30))], "a timestamp_ntz, b timestamp_ntz")
        hours = df.select(days_between(F.col("a"), F.col("b")) * 24).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == pytest.approx(2.5)


def test_event_time_boundaries(spark):
    offsets = [-12 * H, 0 * H, 7 * D, 7 * D + 6 * H, 28 * D, 30 * D, 30 * D + 12 * H, 31 * D]
    rows = [event("o1", f"A{i}", START + off) for i, off in enumerate(offsets)]
    rows.append(event("o1", "A_bad", "not a time"))
    folder = write_folder(spark, rows)
    d = TrialData(spark, folder)
    clean = {r["activity_name"]: r for r in d.clean.collect()}
    expect = {  # days_into_trial, within trial
        "A0": (-0.5, False), "A1": (0.0, True), "A2": (7.0, True), "A3": (7.25, True),
        "A4": (28.0, True), "A5": (30.0, True), "A6": (30.5, False), "A7": (31.0, False), "A_bad": (None, False),
    }
    for act, (days, within) in expect.items():
        assert clean[act]["days_into_trial"] == (pytest.approx(days) if days is not None else None)
        assert clean[act]["event_within_trial"] is within
    counts = as_dicts(d.counts, "activity_name")
    assert [counts[f"A{i}"]["events_first_7_days"] for i in range(8)] == [0, 1, 1, 0, 0, 0, 0, 0]
    daily = {r["trial_day_int"]: r["event_count"] for r in metrics.daily_engagement(d.days, d.orgs).collect()}
    assert daily == {0: 2, 7: 2, 28: 1, 30: 2}
    weeks = {r["week"]: r["n_active"] for r in metrics.weekly_retention(d.days, d.orgs).where("NOT converted").collect()}
    assert weeks == {1: 1, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize(
    "counts, completed, stage, first",
    [
        ((3, 3, 1, 1, 1), 5, 5, "None — Fully Activated"),
        ((2, 3, 1, 1, 1), 4, 0, "Goal 1: Core Scheduling (≥3 shifts)"),
        ((3, 2, 1, 1, 1), 4, 1, "Goal 2: Schedule Visibility (≥3 views)"),
        ((3, 3, 0, 0, 1), 3, 2, "Goal 3: Time Tracking (≥1 punch-in)"),
        ((3, 3, 1, 0, 0), 3, 3, "Goal 4: Payroll Approval (≥1 shift)"),
        ((3, 3, 1, 1, 0), 4, 4, "Goal 5: Team Comms (≥1 message)"),
    ],
)
def test_goal_flags_stage_and_bottleneck(spark, counts, completed, stage, first):
    acts = ["Scheduling.Shift.Created", "Mobile.Schedule.Loaded", "PunchClock.PunchedIn", "Scheduling.Shift.Approved", "Communication.Message.Created"]
    rows = []
    for act, n in zip(acts, counts):
        rows += [event("o1", act, START + (i + 1) * H) for i in range(n)]
    row = TrialData(spark, write_folder(spark, rows)).activation.collect()[0]
    assert (row["goals_completed_count"], row["sequential_funnel_stage"], row["first_incomplete_goal"]) == (completed, stage, first)
    assert row["trial_activated"] == (stage == 5)


def test_goals_count_events_after_trial(spark):
    acts = ["Scheduling.Shift.Created"] * 3 + ["Mobile.Schedule.Loaded"] * 3 + ["PunchClock.PunchedIn", "Scheduling.Shift.Approved", "Communication.Message.Created"]
    rows = [event("o1", a, START + 40 * D + i * H) for i, a in enumerate(acts)]
    d = TrialData(spark, write_folder(spark, rows))
    assert d.activation.collect()[0]["sequential_funnel_stage"] == 5
    within = {r["goal_id"]: r["n_met_within_trial"] for r in metrics.goals_within_trial(d.counts, d.spec).collect()}
    assert within == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0}


def test_repeats_and_near_repeats(spark):
    base = event("o1", "X", START + H)
    later_end = base[:6] + ("2024-02-15 12:00:00",)
    t_variant = base[:2] + (base[2].replace(" ", "T"),) + base[3:]
    folder = write_folder(spark, [base, base, base, later_end, t_variant])
    dup = reports.duplicate_audit(spark, folder).collect()[0]
    assert (dup["n_rows"], dup["n_duplicates"]) == (5, 3)
    assert TrialData(spark, folder).clean.count() == 2


def test_conversion_days_fractional_in_marts_whole_in_metrics(spark):
    rows = [event("o1", "X", START + H, converted=True, converted_at=START + dt.timedelta(days=14, hours=18))]
    d = TrialData(spark, write_folder(spark, rows))
    assert d.goals.collect()[0]["days_to_convert"] == pytest.approx(14.75)
    assert d.orgs.collect()[0]["whole_days_to_convert"] == 14
    milestones = {r["day"]: r["n"] for r in metrics.conversion_milestones(d.orgs).collect()}
    assert milestones[14] == 1 and milestones[7] == 0


def test_inconsistent_outcomes(spark):
    rows = [
        event("o1", "X", START + H, converted=True, converted_at=None),
        event("o2", "X", START + H, converted=False, converted_at=START + 3 * D),
    ]
    d = TrialData(spark, write_folder(spark, rows))
    audit = reports.conversion_consistency_audit(spark, d.data_dir).collect()[0]
    assert (audit["n_converted_no_ts"], audit["n_unconverted_with_ts"]) == (1, 1)
    assert metrics.conversion_rate(d.orgs).collect()[0]["n_converted"] == 1
    assert metrics.time_to_convert_stats(d.orgs).collect()[0]["n"] == 0
    assert as_dicts(d.goals, "organization_id")["o2"]["days_to_convert"] is None


def test_null_organisation_is_reported_not_kept(spark):
    rows = [event(None, "X", START + H), event("o1", "X", START + H)]
    folder = write_folder(spark, rows)
    checks = {r["table_name"]: r for r in reports.mart_key_check(spark, folder).collect()}
    assert checks["mart_trial_goals"]["n_rows"] == 1
    assert checks["mart_trial_goals"]["n_events_without_key"] == 1
    nulls = as_dicts(reports.null_audit(spark, folder), "column_name")
    assert nulls["organization_id"]["n_null"] == 1


def test_modules_first_match_against_membership(spark):
    rows = [event("o1", a, START + H) for a in ("PunchCard.Edited", " Mobile.Schedule.Loaded ", "Scheduling.Shift.Created")]
    d = TrialData(spark, write_folder(spark, rows))
    modules = {r["activity_name"]: r["module_name"] for r in d.stg.collect()}
    assert modules == {"PunchCard.Edited": "Other", " Mobile.Schedule.Loaded ": "Other", "Scheduling.Shift.Created": "Scheduling"}
    member = {(r["activity_name"], r["module_label"]) for r in metrics.activity_module_membership(d.activities, d.spec).collect()}
    assert member == {("PunchCard.Edited", "Time&Attendance"), ("Scheduling.Shift.Created", "Scheduling")}


def test_engagement_tiers(spark):
    rows = []
    for org, n in (("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 6), ("f", 7)):
        rows += [event(org, f"Act{i}", START + H) for i in range(n)]
    tiers = {r["organization_id"]: r["engagement_tier"] for r in TrialData(spark, write_folder(spark, rows)).activation.collect()}
    assert tiers == {"a": "Minimal", "b": "Low", "c": "Low", "d": "Medium", "e": "Medium", "f": "High"}


def test_support_thresholds(spark):
    rows = []
    for act, users in (("A4", 4), ("A5", 5), ("A9", 9), ("A10", 10)):
        rows += [event(f"o{i}", act, START + H) for i in range(users)]
    d = TrialData(spark, write_folder(spark, rows))
    assert {r["activity_name"] for r in metrics.engagement_depth(d.counts).collect()} == {"A5", "A9", "A10"}
    assert {r["activity_name"] for r in metrics.conversion_by_activity(d.rollup, d.orgs).collect()} == {"A10"}


def test_activity_used_by_everyone(spark):
    rows = [event(f"o{i}", "Everyone", START + H, converted=i < 2, converted_at=START + 2 * D if i < 2 else None) for i in range(5)]
    d = TrialData(spark, write_folder(spark, rows))
    assert reports.chi_squared_lift(spark, d.data_dir).count() == 0
    assert reports.point_biserial_drivers(spark, d.data_dir).collect()[0]["correlation"] is None


def test_lift_floor(spark):
    rows = [event(f"u{i}", "Used", START + H, converted=i == 0, converted_at=START + D if i == 0 else None) for i in range(2)]
    rows += [event(f"n{i}", "Other", START + H) for i in range(3)]
    lift = as_dicts(reports.chi_squared_lift(spark, write_folder(spark, rows)), "activity_name")["Used"]["lift"]
    assert lift == pytest.approx(500.0)


def test_yates_and_p_values(spark):
    df = spark.createDataFrame([(11, 54, 195, 706, 3.841458820694124, 2.228138851986274)], "a long, b long, c long, d long, crit double, t double")
    chi2 = yates_chi2(F.col("a"), F.col("b"), F.col("c"), F.col("d"))
    r = F.col("t") / F.sqrt(F.col("t") * F.col("t") + 10)
    row = df.select(
        chi2.alias("chi2"), chi2_p_value(chi2).alias("p"), chi2_p_value(F.col("crit")).alias("p_crit"),
        correlation_p_value(r, F.lit(12)).alias("p_t"),
    ).collect()[0]
    assert row["chi2"] == pytest.approx(0.548162, abs=1e-6)
    assert row["p"] == pytest.approx(0.459070, abs=1e-6)
    assert row["p_crit"] == pytest.approx(0.05, abs=1e-9)
    assert row["p_t"] == pytest.approx(0.05, abs=1e-9)


def test_quantiles_interpolate_linearly(spark):
    rows = []
    for org, n in (("a", 1), ("b", 2), ("c", 4), ("d", 10)):
        rows += [event(org, "X", START + i * H) for i in range(n)]
    d = TrialData(spark, write_folder(spark, rows))
    depth = metrics.engagement_depth(d.counts, min_orgs=1).collect()[0]
    assert depth["median_events"] == pytest.approx(3.0)
    assert depth["p90_events"] == pytest.approx(8.2)


def test_breadth_bins_and_constant_range(spark):
    rows = []
    for org, n in (("a", 1), ("b", 20), ("c", 21), ("d", 22)):
        rows += [event(org, f"Act{i}", START + H) for i in range(n)]
    d = TrialData(spark, write_folder(spark, rows))
    bins = {r["bin"]: r["n"] for r in metrics.activity_breadth_histogram(d.orgs).collect()}
    assert bins[1] == 1 and bins[20] == 2 and sum(bins.values()) == 3
    values = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    from trialscope.functions.binning import equal_width_bins

    edges = sorted((r["lo"], r["hi"], r["n"]) for r in equal_width_bins(values, "x", 4).collect())
    assert edges == [(2.5, 2.75, 0), (2.75, 3.0, 0), (3.0, 3.25, 2), (3.25, 3.5, 0)]


def test_activation_funnel_drop_off(spark):
    acts = ["Scheduling.Shift.Created"] * 3
    rows = [event("a", x, START + i * H) for i, x in enumerate(acts)] + [event("b", "Other", START + H)]
    funnel = {r["stage"]: r for r in reports.activation_funnel(spark, write_folder(spark, rows)).collect()}
    assert [funnel[k]["n_orgs"] for k in range(6)] == [2, 1, 0, 0, 0, 0]
    assert funnel[1]["pct_dropped"] == pytest.approx(50.0)
    assert funnel[3]["pct_dropped"] == 0.0 and funnel[0]["n_dropped"] == 0


@pytest.mark.parametrize("text", ["2025-02-03T04:05:06.123Z", "2025-02-03 04:05:06.1+01", "2025-02-03 04:05:06.5 UTC", "2025-02-03 04:05:6Z", "2025-02-03 04:05:6.", "2025-02-03 04:05:06."])
def test_time_texts_with_a_zone_or_cut_seconds_are_unknown(spark, text):
    assert spark.range(1).select(parse_time_text(F.lit(text))).first()[0] is None


def test_activities_without_an_organisation_keep_their_rows(spark):
    rows = [event("o1", "X", START), event("o2", "X", START, True, START), event(None, "PunchClock.PunchedIn", START)]
    folder = write_folder(spark, rows)
    assert reports.activity_module_membership(spark, folder).collect() == [("PunchClock.PunchedIn", "Time&Attendance")]
    assert as_dicts(reports.module_adoption(spark, folder), "module")["Time&Attendance"]["n_orgs_using"] == 0
    cohort = as_dicts(reports.module_adoption_by_cohort(spark, folder), "module")
    assert cohort["Time&Attendance"]["n_using"] == 0 and cohort["Time&Attendance"]["n_orgs"] == 2
    assert as_dicts(reports.point_biserial_drivers(spark, folder), "activity_name")["PunchClock.PunchedIn"]["correlation"] is None


def test_a_valid_time_text_is_looked_at_without_being_trimmed(spark):
    # Trimming is slow, and every row has four time texts.
    assert str(parse_time_text(F.col("t"))).count("trim(") <= 2
