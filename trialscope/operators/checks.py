"""Data-quality audits of the raw export and checks of the built tables.

Each audit is a single aggregation returning a small DataFrame, so the checks run on the
cluster next to the data and report rather than print.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG, RAW_COLUMNS, SEGMENTS, TIME_COLUMNS, TrialSpec
from trialscope.functions.stats import safe_div
from trialscope.functions.time import parse_time_text


def _long(wide: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("k"), F.col(f"`{n}`").alias("v")) for n in names]))
    return wide.select("*", rows.alias("_r")).select(
        "*", F.col("_r.k").alias(name_col), F.col("_r.v").alias(value_col)
    ).drop("_r", *names)


def null_audit(parsed: DataFrame) -> DataFrame:
    """Nulls per raw column after time parsing, repeats included."""
    wide = parsed.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
    long = _long(wide, list(RAW_COLUMNS), "column_name", "n_null")
    return long.select("column_name", "n_null", safe_div(F.lit(100.0) * F.col("n_null"), F.col("_n")).alias("pct_null"))


def duplicate_audit(parsed: DataFrame) -> DataFrame:
    """Rows beyond the first in each group of rows equal on all seven parsed columns."""
    groups = parsed.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
    ).select("n_rows", "n_duplicates", safe_div(F.lit(100.0) * F.col("n_duplicates"), F.col("n_rows")).alias("pct_duplicates"))


def conversion_consistency(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count_if((F.col("converted") == F.lit(True)) & F.col("converted_at").isNull()).alias("n_converted_no_ts"),
        F.count_if((F.col("converted") == F.lit(False)) & F.col("converted_at").isNotNull()).alias("n_unconverted_with_ts"),
    )


def trial_window_audit(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct(ORG).alias("n_orgs"),
        F.count_if(~F.col("event_within_trial")).alias("n_outside"),
    ).select(
        "n_events", "n_orgs", "n_outside", safe_div(F.lit(100.0) * F.col("n_outside"), F.col("n_events")).alias("pct_outside")
    )


def key_summary(df: DataFrame, key: str = ORG) -> DataFrame:
    """Row count, null keys and keys repeated beyond their first row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull(), F.col("_c") - 1)), F.lit(0)).cast("bigint").alias("n_duplicate_keys"),
    )


def mart_key_check(marts: Mapping[str, DataFrame], totals: DataFrame) -> DataFrame:
    """Key summary of each mart, with the events in ``totals`` that no organisation holds."""
    keyless = totals.agg(
        F.coalesce(F.sum(F.when(F.col(ORG).isNull(), F.col("event_count"))), F.lit(0)).cast("bigint").alias("n_events_without_key")
    )
    parts = [key_summary(df).select(F.lit(name).alias("table_name"), "*") for name, df in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.crossJoin(F.broadcast(keyless))


def activity_counts_grain_check(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(ORG).alias("n_orgs"),
        F.count_distinct(ACTIVITY).alias("n_activities"),
    )


def _compare(actual: DataFrame, names: list[str], expected: Mapping[str, float] | None, kind: str) -> DataFrame:
    expected = dict(expected or {})
    long = _long(actual, names, "check", "actual")
    exp = F.lit(None).cast(kind)
    for name, value in expected.items():
        exp = F.when(F.col("check") == F.lit(name), F.lit(value).cast(kind)).otherwise(exp)
    return long.select(
        "check",
        F.col("actual").cast(kind).alias("actual"),
        exp.alias("expected"),
        (F.col("actual").cast(kind) == exp).alias("ok"),
    )


def goal_count_check(goals: DataFrame, spec: TrialSpec, expected: Mapping[str, int] | None = None) -> DataFrame:
    names = ["total_orgs", *spec.goal_flags, "all_goals"]
    wide = goals.agg(
        F.count(F.lit(1)).alias("total_orgs"),
        *[F.count_if(F.col(f)).alias(f) for f in spec.goal_flags],
        F.count_if(spec.all_goals(lambda f: F.col(f))).alias("all_goals"),
    )
    return _compare(wide, names, expected, "bigint")


def activation_check(activation: DataFrame, expected: Mapping[str, float] | None = None) -> DataFrame:
    names = ["total_orgs", "activated", "activation_rate_pct", "conversion_rate_pct", *SEGMENTS]
    seg = F.col("activation_conversion_segment")
    wide = activation.agg(
        F.count(F.lit(1)).alias("total_orgs"),
        F.count_if(F.col("trial_activated")).alias("activated"),
        F.count_if(F.col("converted") == F.lit(True)).alias("_conv"),
        *[F.count_if(seg == F.lit(s)).alias(s) for s in SEGMENTS],
    )
    wide = wide.select(
        "*",
        F.round(safe_div(F.lit(100.0) * F.col("activated"), F.col("total_orgs")), 1).alias("activation_rate_pct"),
        F.round(safe_div(F.lit(100.0) * F.col("_conv"), F.col("total_orgs")), 1).alias("conversion_rate_pct"),
    ).drop("_conv")
    return _compare(wide.select(*[F.col(f"`{n}`").cast("double").alias(n) for n in names]), names, expected, "double")


class KeyViolation(RuntimeError):
    """A mart would hold a null or repeated organisation id."""


def export_problem_rows(raw: DataFrame) -> DataFrame:
    """Distinct exported rows with missing, unreadable or contradictory values, and what is wrong.

    Texts are as exported, so the same time written in two ways is two rows. Sound rows are left out
    before the shuffle.
    """
    # Inlined so that each text is parsed once, not again in every test.
    valid = F.inline(F.array(F.struct(*[parse_time_text(F.col(c)).isNotNull().alias(f"_{c}") for c in TIME_COLUMNS])))
    tests = {
        "missing_organization": F.col(ORG).isNull(),
        "missing_activity": F.col(ACTIVITY).isNull(),
        "missing_outcome": F.col("converted").isNull(),
        "bad_event_ts": ~F.col("_event_ts"),
        "bad_trial_start": ~F.col("_trial_start"),
        "bad_trial_end": ~F.col("_trial_end"),
        "bad_converted_at": F.col("converted_at").isNotNull() & ~F.col("_converted_at"),
        "converted_without_time": F.col("converted") & ~F.col("_converted_at"),
        "time_without_conversion": ~F.col("converted") & F.col("_converted_at"),
    }
    problems = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    rows = raw.select(*RAW_COLUMNS, valid).select(*RAW_COLUMNS, problems.alias("problems")).where(F.size("problems") > 0)
    return rows.groupBy(*RAW_COLUMNS, "problems").agg(F.count(F.lit(1)).alias("n_rows")).select(*RAW_COLUMNS, "n_rows", "problems")
