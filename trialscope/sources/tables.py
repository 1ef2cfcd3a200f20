"""Readers for the raw event export and the specification tables.

Schemas are declared, never inferred, so a malformed file fails fast and the Parquet
reader can prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trialscope.config import TrialSpec, load_spec
from trialscope.sources.storage import CSV_OPTIONS

RAW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("organization_id", T.StringType()),
        T.StructField("activity_name", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("converted", T.BooleanType()),
        T.StructField("converted_at", T.StringType()),
        T.StructField("trial_start", T.StringType()),
        T.StructField("trial_end", T.StringType()),
    ]
)

GOAL_SPECS_SCHEMA = T.StructType(
    [
        T.StructField("count_column", T.StringType()),
        T.StructField("goal_id", T.LongType()),
        T.StructField("goal_flag", T.StringType()),
        T.StructField("activity_name", T.StringType()),
        T.StructField("min_count", T.LongType()),
        T.StructField("bottleneck_label", T.StringType()),
    ]
)

MODULE_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("module_label", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

ENGAGEMENT_TIERS_SCHEMA = T.StructType(
    [
        T.StructField("tier_label", T.StringType()),
        T.StructField("min_activities", T.LongType()),
        T.StructField("max_activities", T.LongType()),
        T.StructField("sort_key", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event export ``trial_events``: seven columns, times still as text."""
    return spark.read.schema(RAW_EVENTS_SCHEMA).parquet(table_path(data_dir, "trial_events"))


def read_raw_events_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The raw export as CSV with a header (times as text; parsed by the cleaning step).

    Values with line breaks need ``multi_line``; without it, many tasks share a large file.
    """
    return spark.read.schema(RAW_EVENTS_SCHEMA).options(**CSV_OPTIONS).option("multiLine", multi_line).csv(path)


def read_spec(spark: SparkSession, data_dir: str, *, rules: bool = True, tiers: bool = True) -> TrialSpec:
    """Compile the goal, module-rule and tier tables found in ``data_dir``."""
    goal_specs = spark.read.schema(GOAL_SPECS_SCHEMA).parquet(table_path(data_dir, "goal_specs"))
    module_rules = (
        spark.read.schema(MODULE_RULES_SCHEMA).parquet(table_path(data_dir, "module_rules")) if rules else None
    )
    engagement_tiers = (
        spark.read.schema(ENGAGEMENT_TIERS_SCHEMA).parquet(table_path(data_dir, "engagement_tiers"))
        if tiers
        else None
    )
    return load_spec(goal_specs, module_rules, engagement_tiers)


CLEAN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("organization_id", T.StringType()),
        T.StructField("activity_name", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("converted", T.BooleanType()),
        T.StructField("converted_at", T.TimestampNTZType()),
        T.StructField("trial_start", T.TimestampNTZType()),
        T.StructField("trial_end", T.TimestampNTZType()),
        T.StructField("days_into_trial", T.DoubleType()),
        T.StructField("trial_length_days", T.IntegerType()),
        T.StructField("event_within_trial", T.BooleanType()),
    ]
)


def read_clean_events(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The exported clean event table (CSV with a header), with its ten columns typed.

    ``multi_line`` is as for :func:`read_raw_events_csv`.
    """
    return spark.read.schema(CLEAN_EVENTS_SCHEMA).options(**CSV_OPTIONS).option("multiLine", multi_line).csv(path)
