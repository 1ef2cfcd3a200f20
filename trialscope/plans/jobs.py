"""Jobs that write tables: cleaning, the staging/mart refresh and the feature-matrix export.

Every job replaces its earlier output, so a rerun over the same input and as-of time leaves
the same rows. Marts are keyed tables: they are first written to a
fresh staging folder, their keys checked there, and only then published over the previous
version, so a run that would break a key fails and leaves the previous marts in place.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.config import ACTIVITY, ORG, RAW_COLUMNS, TrialSpec
from trialscope.operators import checks, cleaning, marts, rollups
from trialscope.plans.base import TrialData
from trialscope.sources.storage import CSV_OPTIONS, cut_lineage, job_dir, run_dir, switch_folder, write_csv, write_parquet
from trialscope.sources.tables import read_raw_events, read_spec

ORG_SUMMARY_TYPES = {
    "organization_id": T.StringType(),
    "converted": T.BooleanType(),
    "trial_start": T.TimestampNTZType(),
    "trial_end": T.TimestampNTZType(),
    "converted_at": T.TimestampNTZType(),
    "total_events": T.LongType(),
    "unique_acts": T.LongType(),
    "first_event_ts": T.TimestampNTZType(),
    "last_event_ts": T.TimestampNTZType(),
    "whole_days_to_convert": T.IntegerType(),
    "trial_active_days": T.IntegerType(),
}

# The most columns that a matrix read from CSV may have; the reader's own default is 20,480.
MAX_CSV_COLUMNS = 1 << 20
# Values of the wide matrix that one task writes; each file repeats all column names.
CELLS_PER_TASK = 1 << 25


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells apart column names by case.

    Activity names that differ only in case are distinct columns of the wide matrix. Frames keep
    the session that made them, so the caller can write them without changing its own settings.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.caseSensitive", "true")
    return own


# --- cleaning --------------------------------------------------------------------------


@dataclass
class CleaningResult:
    clean: DataFrame
    audits: dict[str, DataFrame] = field(default_factory=dict)


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str) -> CleaningResult:
    """Parse, audit, drop repeats, add trial context; write Parquet and CSV under ``out_dir``.

    One shuffle does the work of three: grouping the parsed rows on all seven columns
    yields the distinct rows (the clean table) and, through each group's copy count, the
    null and duplicate audits of the raw rows. These are summed while the clean table is
    written, and everything else reads that table. An organisation's rows lie together in
    each file: its facts repeat on all of them, so every copy written takes far less room.
    """
    parsed = cleaning.parse_times(raw.select(*RAW_COLUMNS))
    distinct = parsed.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies, seen = F.col("_copies"), Observation()
    nulls = {c: F.coalesce(F.sum(F.when(F.col(c).isNull(), copies)), F.lit(0)).alias(c) for c in RAW_COLUMNS}
    counted = distinct.observe(seen, F.coalesce(F.sum(copies), F.lit(0)).alias("_n"), F.count(F.lit(1)).alias("_distinct"), *nulls.values())
    clean_path = os.path.join(out_dir, "parquet")
    write_parquet(cleaning.add_trial_context(counted.drop("_copies")).sortWithinPartitions(ORG, "event_ts"), clean_path)
    clean = spark.read.parquet(clean_path)
    # Organisation facts repeat on every event: as plain text, this would be most of what the job writes.
    write_csv(clean, os.path.join(out_dir, "csv"), compression="gzip")

    n, n_distinct = seen.get["_n"], seen.get["_distinct"]
    share = lambda part: 100.0 * part / n if n else None
    null_audit = spark.createDataFrame([(c, seen.get[c], share(seen.get[c])) for c in RAW_COLUMNS], "column_name string, n_null bigint, pct_null double")
    duplicate_audit = spark.createDataFrame([(n, n - n_distinct, share(n - n_distinct))], "n_rows bigint, n_duplicates bigint, pct_duplicates double")
    audits = {
        "null_audit": null_audit,
        "duplicate_audit": duplicate_audit,
        "conversion_consistency_audit": checks.conversion_consistency(clean),
        "trial_window_audit": checks.trial_window_audit(clean),
    }
    for name, df in audits.items():
        write_parquet(df, os.path.join(out_dir, "audits", name))
    return CleaningResult(clean, {n: spark.read.parquet(os.path.join(out_dir, "audits", n)) for n in audits})


def clean_trial_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaning job over the raw export in ``data_dir``; returns the written clean table."""
    out = job_dir(spark, "clean_trial_events", out_dir)
    return run_cleaning(spark, read_raw_events(spark, data_dir), out).clean


# --- staging and marts -----------------------------------------------------------------


def publish_keyed(df: DataFrame, path: str, staging: str, key: str = ORG) -> DataFrame:
    """Write ``df`` to ``staging``, check its key there, then replace ``path`` with it."""
    write_parquet(df, staging)
    staged = df.sparkSession.read.parquet(staging)
    verify_key(staged, os.path.basename(path), key)
    write_parquet(staged, path)
    return df.sparkSession.read.parquet(path)


def verify_key(df: DataFrame, name: str, key: str = ORG) -> None:
    summary = checks.key_summary(df, key).collect()[0]
    if summary["n_null_keys"] or summary["n_duplicate_keys"]:
        raise checks.KeyViolation(
            f"{name}: {summary['n_null_keys']} null and {summary['n_duplicate_keys']} repeated {key} values"
        )


@dataclass
class RefreshResult:
    activation: DataFrame
    goals: DataFrame
    counts: DataFrame
    clean: DataFrame
    checks: dict[str, DataFrame]


def refresh_marts(spark: SparkSession, raw: DataFrame, spec: TrialSpec, out_dir: str, as_of=None,
                  expected_goals=None, expected_activation=None) -> RefreshResult:
    """Full refresh of the staging and mart layers under ``out_dir``.

    Layout: ``staging/stg_events_raw`` (clean events), temporary view ``stg_events``,
    ``staging/int_org_activity_counts``, ``marts/mart_trial_goals``,
    ``marts/mart_trial_activation`` and ``checks/<name>``.
    """
    staging = os.path.join(out_dir, "staging")
    cleaned = run_cleaning(spark, raw, os.path.join(staging, "stg_events_raw"))
    clean = cleaned.clean
    cleaning.stage_events(clean, spec).createOrReplaceTempView("stg_events")

    counts_path = os.path.join(staging, "int_org_activity_counts")
    totals = cut_lineage(rollups.event_totals(clean))
    write_parquet(rollups.org_activity_counts(rollups.activity_rollup(totals), rollups.org_facts(totals), spec), counts_path)
    counts = spark.read.parquet(counts_path)

    mart_dir = os.path.join(out_dir, "marts")
    new_dir = f"{mart_dir}-{uuid.uuid4().hex[:12]}"
    write_parquet(marts.mart_trial_goals(counts, spec, as_of), os.path.join(new_dir, "mart_trial_goals"))
    goals_new = spark.read.parquet(os.path.join(new_dir, "mart_trial_goals"))
    write_parquet(marts.mart_trial_activation(goals_new, spec), os.path.join(new_dir, "mart_trial_activation"))
    # Both marts are written and checked before either is published, and they are published together.
    verify_key(goals_new, "mart_trial_goals")
    verify_key(spark.read.parquet(os.path.join(new_dir, "mart_trial_activation")), "mart_trial_activation")
    switch_folder(spark, new_dir, mart_dir)
    goals = spark.read.parquet(os.path.join(mart_dir, "mart_trial_goals"))
    activation = spark.read.parquet(os.path.join(mart_dir, "mart_trial_activation"))

    results = {
        "activity_counts_grain_check": checks.activity_counts_grain_check(counts),
        "goal_count_check": checks.goal_count_check(goals, spec, expected_goals),
        "activation_check": checks.activation_check(activation, expected_activation),
        "mart_key_check": checks.mart_key_check({"mart_trial_goals": goals, "mart_trial_activation": activation}, totals),
    }
    for name, df in results.items():
        write_parquet(df, os.path.join(out_dir, "checks", name))
    written = {n: spark.read.parquet(os.path.join(out_dir, "checks", n)) for n in results}
    return RefreshResult(activation, goals, counts, clean, {**cleaned.audits, **written})


def refresh_trial_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Entry-point job: rebuild staging and marts from the raw export; returns the activation mart."""
    out = job_dir(spark, "refresh_trial_marts", out_dir)
    return refresh_marts(spark, read_raw_events(spark, data_dir), read_spec(spark, data_dir), out, as_of).activation


def staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view over the clean events: days to convert and one product module per event."""
    spec = read_spec(spark, data_dir)
    stg = cleaning.stage_events(cleaning.clean_events(read_raw_events(spark, data_dir)), spec)
    stg.createOrReplaceTempView("stg_events")
    return stg


def org_activity_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the organisation x activity model as a table and return it."""
    out = job_dir(spark, "org_activity_counts", out_dir)
    write_parquet(TrialData(spark, data_dir).counts, out)
    return spark.read.parquet(out)


def mart_trial_goals(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Build, key-check and publish the goals mart; returns the published table."""
    out = job_dir(spark, "mart_trial_goals", out_dir)
    return publish_keyed(TrialData(spark, data_dir, as_of=as_of).goals, out, run_dir(spark, "mart_trial_goals"))


def mart_trial_activation(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Build, key-check and publish the activation mart; returns the published table."""
    out = job_dir(spark, "mart_trial_activation", out_dir)
    return publish_keyed(TrialData(spark, data_dir, as_of=as_of).activation, out, run_dir(spark, "mart_trial_activation"))


def org_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organisation: outcome, trial dates, volume, breadth and durations."""
    return TrialData(spark, data_dir).orgs


# --- feature matrix --------------------------------------------------------------------


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide matrix over stored lists of each organisation's activities, so that it can be read repeatedly."""
    d = TrialData(spark, data_dir, spec=read_spec(spark, data_dir, rules=False))
    activities = rollups.activity_names(d.totals)
    # The lists are small and the rows made of them wide, so tasks are dealt by the width of the rows.
    tasks = 1 + d.facts.count() * len(activities) // CELLS_PER_TASK
    lists = cut_lineage(rollups.feature_lists(d.rollup, d.facts, activities).repartition(tasks, ORG))
    return rollups.org_feature_matrix(lists, d.spec, activities)


def org_feature_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide per-organisation matrix as Parquet and CSV; returns the matrix.

    The matrix belongs to a session of its own that tells apart column names by case.
    """
    out = job_dir(spark, "org_feature_matrix", out_dir)
    matrix = build_feature_matrix(case_sensitive_session(spark), data_dir)
    write_parquet(matrix, os.path.join(out, "parquet"))
    write_csv(matrix, os.path.join(out, "csv"))
    return matrix


def feature_matrix_schema(header: list[str]) -> T.StructType:
    """Types of an exported matrix from its header: summary fields as typed, goal flags and
    activation as booleans, the tier as text, every other column an activity count."""
    fields = []
    for name in header:
        if name in ORG_SUMMARY_TYPES:
            dtype = ORG_SUMMARY_TYPES[name]
        elif name == "engagement_tier":
            dtype = T.StringType()
        elif name == "trial_activated" or name.startswith("goal_"):
            dtype = T.BooleanType()
        else:
            dtype = T.LongType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def is_activity_column(name: str) -> bool:
    return not (name in ORG_SUMMARY_TYPES or name in ("engagement_tier", "trial_activated") or name.startswith("goal_"))


def read_feature_matrix_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read an exported matrix with types derived from its header row.

    Without ``multi_line``, for values and names without line breaks, many tasks share a large file.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("maxColumns", MAX_CSV_COLUMNS)
    header = reader.csv(path).columns
    return reader.schema(feature_matrix_schema(header)).option("enforceSchema", True).csv(path)


def feature_matrix_long(matrix: DataFrame) -> DataFrame:
    """Unpivot the activity columns back to (organisation, activity, non-zero count)."""
    acts = [c for c in matrix.columns if is_activity_column(c)]
    if not acts:
        schema = "organization_id string, activity_name string, event_count bigint"
        return matrix.sparkSession.createDataFrame([], schema)
    # Names can be long, and most counts are 0: only those left get their name.
    counts = F.array(*[rollups.quoted(a) for a in acts])
    numbered = F.transform(counts, lambda n, i: F.struct(i.alias("index"), n.cast("bigint").alias("event_count")))
    used = matrix.select(ORG, F.inline(F.filter(numbered, lambda u: u["event_count"] != 0)))
    return used.join(rollups.numbered_activities(matrix.sparkSession, acts), "index").select(ORG, ACTIVITY, "event_count")


def reload_org_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the matrix as CSV, read it back with types and return it in long form."""
    out = job_dir(spark, "reload_org_features", out_dir)
    csv_path = os.path.join(out, "csv")
    own = case_sensitive_session(spark)
    write_csv(build_feature_matrix(own, data_dir), csv_path)
    long = feature_matrix_long(read_feature_matrix_csv(own, csv_path))
    write_parquet(long, os.path.join(out, "long"))
    return spark.read.parquet(os.path.join(out, "long"))
