"""Cleaning: parse the export's time texts, drop exact repeats, add trial context, stage.

Scale notes. ``dedup_events`` hashes on all seven parsed columns, so even an organisation
holding a third of all rows spreads evenly over the shuffle, and the partial aggregate
removes most repeats before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.config import RAW_COLUMNS, TIME_COLUMNS, TrialSpec
from trialscope.functions.time import days_between, parse_time_text, trial_day_int


def parse_times(raw: DataFrame, cols=TIME_COLUMNS) -> DataFrame:
    """Parse the time columns of the raw export; unparseable texts become null."""
    return raw.select(
        *[parse_time_text(F.col(c)).alias(c) if c in cols else F.col(c) for c in raw.columns]
    )


def dedup_events(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal on ``keys`` (all seven columns by default).

    Nulls compare equal, as in ``dropDuplicates``.
    """
    return events.dropDuplicates(keys or list(RAW_COLUMNS))


def add_trial_context(events: DataFrame) -> DataFrame:
    """Add ``days_into_trial``, ``trial_length_days`` and ``event_within_trial``."""
    days = days_between(F.col("trial_start"), F.col("event_ts"))
    length = F.floor(days_between(F.col("trial_start"), F.col("trial_end"))).cast("int")
    return (
        events.withColumn("days_into_trial", days)
        .withColumn("trial_length_days", length)
        .withColumn(
            "event_within_trial",
            F.coalesce(
                (F.col("days_into_trial") >= 0) & (F.col("days_into_trial") <= F.col("trial_length_days")),
                F.lit(False),
            ),
        )
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw export to the ten-column clean event table."""
    parsed = parse_times(raw.select(*RAW_COLUMNS))
    return add_trial_context(dedup_events(parsed))


def stage_events(clean: DataFrame, spec: TrialSpec) -> DataFrame:
    """Staging view: clean events plus fractional ``days_to_convert`` and one ``module_name``."""
    days_to_convert = F.when(
        F.col("converted") & F.col("converted_at").isNotNull() & F.col("trial_start").isNotNull(),
        days_between(F.col("trial_start"), F.col("converted_at")),
    )
    return clean.withColumn("days_to_convert", days_to_convert).withColumn(
        "module_name", spec.first_match_module(F.col("activity_name"))
    )


def with_trial_day(clean: DataFrame) -> DataFrame:
    """Add ``trial_day_int``: whole trial day, pre-trial events clamped to day 0."""
    return clean.withColumn("trial_day_int", trial_day_int(F.col("days_into_trial")))
