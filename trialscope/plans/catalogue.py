"""Publish the staging and mart layers under names that later sessions can query."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from trialscope.config import TrialSpec
from trialscope.plans.jobs import refresh_marts
from trialscope.sources.tables import read_raw_events, read_spec


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def staging_view_sql(spec: TrialSpec, source: str) -> str:
    """The staging view as SQL over the table ``source``: days to convert and one module per event."""
    tests = {"prefix": "startswith(activity_name, {})", "exact": "activity_name = {}", "substring": "contains(activity_name, {})"}
    cases = [f"WHEN {tests[r.match_type].format(_text(r.pattern))} THEN {_text(r.module_label)}" for r in spec.rule_set("first_match")]
    module = f"CASE {' '.join(cases)} ELSE 'Other' END" if cases else "'Other'"
    micros = "CAST(CAST(CAST(converted_at - trial_start AS INTERVAL SECOND) AS DECIMAL(20, 6)) * 1000000 AS BIGINT)"
    return f"""
        SELECT *,
            CASE WHEN converted AND converted_at IS NOT NULL AND trial_start IS NOT NULL
                THEN CAST({micros} AS DOUBLE) / 86400000000D END AS days_to_convert,
            {module} AS module_name
        FROM {source}"""


def publish_named_layers(spark: SparkSession, data_dir: str, staging: str = "staging", marts: str = "marts", as_of=None) -> DataFrame:
    """Rebuild all layers and publish four tables and the staging view; returns their row counts.

    Each run writes to a new folder in the staging schema's location. Names move to it only once
    every layer is written and both marts have passed their key check, so a run that fails leaves
    what was published. Folders of earlier runs stay until the schema's owner removes them.
    """
    for schema in (staging, marts):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    out = os.path.join(spark.catalog.getDatabase(staging).locationUri, f"layers-{uuid.uuid4().hex[:12]}")
    spec = read_spec(spark, data_dir)
    built = refresh_marts(spark, read_raw_events(spark, data_dir), spec, out, as_of)
    tables = [
        (staging, "stg_events_raw", "staging/stg_events_raw/parquet", built.clean),
        (staging, "int_org_activity_counts", "staging/int_org_activity_counts", built.counts),
        (marts, "mart_trial_goals", "marts/mart_trial_goals", built.goals),
        (marts, "mart_trial_activation", "marts/mart_trial_activation", built.activation),
    ]
    for schema, name, folder, rows in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
        spark.catalog.createTable(f"`{schema}`.`{name}`", os.path.join(out, folder), "parquet", rows.schema)
    spark.sql(f"CREATE OR REPLACE VIEW `{staging}`.`stg_events` AS {staging_view_sql(spec, f'`{staging}`.`stg_events_raw`')}")

    objects = [(schema, name, "table") for schema, name, *_ in tables] + [(staging, "stg_events", "view")]
    counts = [f"SELECT {_text(s)} AS schema_name, {_text(n)} AS object_name, {_text(kind)} AS object_type, count(*) AS n_rows FROM `{s}`.`{n}`" for s, n, kind in objects]
    return spark.sql(" UNION ALL ".join(counts))
