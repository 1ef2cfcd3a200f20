"""Builders for small hand-made event tables used by the boundary and property tests.

All organisations, activities and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from trialscope.sources.tables import (
    ENGAGEMENT_TIERS_SCHEMA,
    GOAL_SPECS_SCHEMA,
    MODULE_RULES_SCHEMA,
    RAW_EVENTS_SCHEMA,
)

GOALS = [
    ("shifts_created", 1, "goal_1_core_scheduling", "Scheduling.Shift.Created", 3, "Goal 1: Core Scheduling (≥3 shifts)"),
    ("schedule_views", 2, "goal_2_schedule_visibility", "Mobile.Schedule.Loaded", 3, "Goal 2: Schedule Visibility (≥3 views)"),
    ("punch_ins", 3, "goal_3_time_tracking", "PunchClock.PunchedIn", 1, "Goal 3: Time Tracking (≥1 punch-in)"),
    ("shifts_approved", 4, "goal_4_payroll_approval", "Scheduling.Shift.Approved", 1, "Goal 4: Payroll Approval (≥1 shift)"),
    ("messages_sent", 5, "goal_5_team_comms", "Communication.Message.Created", 1, "Goal 5: Team Comms (≥1 message)"),
    ("punch_outs", None, None, "PunchClock.PunchedOut", None, None),
]
RULES = [
    (1, "first_match", "Scheduling", "prefix", "Scheduling."),
    (2, "first_match", "Scheduling", "exact", "Mobile.Schedule.Loaded"),
    (3, "first_match", "Time & Attendance", "prefix", "PunchClock."),
    (4, "first_match", "Communication", "prefix", "Communication."),
    (5, "membership", "Scheduling", "substring", "Scheduling"),
    (6, "membership", "Scheduling", "exact", "Mobile.Schedule.Loaded"),
    (7, "membership", "Time&Attendance", "substring", "Punch"),
    (8, "membership", "Communication", "substring", "Communication"),
]
TIERS = [("Minimal", 1, 1, 1), ("Low", 2, 3, 2), ("Medium", 4, 6, 3), ("High", 7, None, 4)]

START = dt.datetime(2024, 1, 2, 12, 0, 0)


def ts(d: dt.datetime | None) -> str | None:
    return None if d is None else d.strftime("%Y-%m-%d %H:%M:%S.%f")


def event(org, activity, at, converted=False, converted_at=None, start=START, length_days=30):
    return (org, activity, ts(at) if isinstance(at, dt.datetime) else at, converted, ts(converted_at),
            ts(start), ts(start + dt.timedelta(days=length_days)))


def write_folder(spark: SparkSession, rows, goals=GOALS, rules=RULES, tiers=TIERS) -> str:
    """A data folder with the four tables, built from the given rows."""
    folder = tempfile.mkdtemp(prefix="trialscope-data-")
    spark.createDataFrame(rows, RAW_EVENTS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "trial_events.parquet"))
    spark.createDataFrame(goals, GOAL_SPECS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "goal_specs.parquet"))
    spark.createDataFrame(rules, MODULE_RULES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "module_rules.parquet"))
    spark.createDataFrame(tiers, ENGAGEMENT_TIERS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "engagement_tiers.parquet"))
    return folder


def as_dicts(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
