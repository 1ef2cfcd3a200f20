"""Sessions of use, and daily usage summaries that answer any date range without the events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG, ORG_FACTS
from trialscope.functions.time import elapsed_micros, whole_days_between

EPOCH = "1970-01-01 00:00:00"


def slot_totals(clean: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Clean events summed to organisation, activity, facts and time slots as long as ``gap``.

    Events of one slot are less than ``gap`` apart, so they are of one session whatever else happens.
    """
    micros = gap // dt.timedelta(microseconds=1)
    if micros < 1:
        raise ValueError("gap must be positive")
    slot = F.floor(elapsed_micros(F.lit(EPOCH).cast("timestamp_ntz"), F.col("event_ts")) / F.lit(micros).cast("decimal(20,0)"))
    return clean.groupBy(ORG, ACTIVITY, *ORG_FACTS, slot.cast("bigint").alias("_slot")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts")
    )


def usage_sessions(slots: DataFrame, facts: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Sessions of each organisation: its events until more than ``gap`` lies between two of them.

    Only one row per organisation and slot is put in order, however many events a slot holds.
    """
    known = slots.where(F.col(ORG).isNotNull() & F.col("_slot").isNotNull())
    names = F.collect_set(ACTIVITY)
    per = known.groupBy(ORG, "_slot").agg(
        F.sum("_n").alias("_n"), F.min("first_event_ts").alias("_from"), F.max("last_event_ts").alias("_to"), names.alias("_names")
    )
    times = Window.partitionBy(ORG).orderBy("_slot")
    apart = elapsed_micros(F.lag("_to").over(times), F.col("_from")) > gap // dt.timedelta(microseconds=1)
    per = per.withColumn("_apart", apart).withColumn("_session", F.count_if("_apart").over(times))
    sessions = per.groupBy(ORG, "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("n_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_names")))).cast("bigint").alias("n_activities"),
    )
    week = F.greatest(F.floor(whole_days_between(F.col("trial_start"), F.col("session_start")) / 7) + 1, F.lit(1))
    return sessions.join(facts.select(ORG, "trial_start"), ORG).select(
        ORG, "session_start", "session_end", (elapsed_micros(F.col("session_start"), F.col("session_end")) / F.lit(60e6)).alias("minutes"),
        "n_events", "n_activities", F.when(F.col("trial_start").isNotNull(), week).cast("int").alias("trial_week"),
    )


# --- daily summaries -------------------------------------------------------------------


def daily_summaries(clean: DataFrame) -> DataFrame:
    """Per date and activity: events, a sketch of its organisations and one of their events on that date."""
    known = F.col(ORG).isNotNull() & F.col(ACTIVITY).isNotNull() & F.col("event_ts").isNotNull()
    per_org = clean.where(known).groupBy(F.to_date("event_ts").alias("date"), ACTIVITY, ORG).agg(F.count(F.lit(1)).alias("_n"))
    return per_org.groupBy("date", ACTIVITY).agg(
        F.sum("_n").alias("n_events"), F.hll_sketch_agg(ORG, 13).alias("orgs"), F.kll_sketch_agg_bigint("_n", 400).alias("daily_events")
    )


def store_summaries(summaries: DataFrame, path: str, dates: list[dt.date] | None = None) -> None:
    """Add or replace the summaries of ``dates`` at ``path``, or of every date that ``summaries`` holds.

    Each date has a folder of its own and other dates are left alone. A listed date without events is
    stored as such, so what it held before goes.
    """
    if dates is not None:
        spine = summaries.sparkSession.createDataFrame([(d,) for d in dates], "date date")
        summaries = spine.join(summaries, "date", "left").select(*summaries.columns)
    by_date = summaries.repartition("date").write.partitionBy("date").mode("overwrite")
    by_date.option("partitionOverwriteMode", "dynamic").parquet(path)


def date_range_usage(spark: SparkSession, path: str, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """Adoption and depth of each activity from ``from_date`` to ``to_date``, from stored summaries alone."""
    day = lambda d: F.lit(str(d)).cast("date")
    days = spark.read.parquet(path).where(F.col("date").cast("date").between(day(from_date), day(to_date)) & F.col(ACTIVITY).isNotNull())
    per = days.groupBy(ACTIVITY).agg(
        F.sum("n_events").alias("n_events"), F.hll_union_agg("orgs").alias("_orgs"), F.kll_merge_agg_bigint("daily_events").alias("_daily")
    )
    at = lambda q: F.kll_sketch_get_quantile_bigint("_daily", F.lit(q)).cast("double")
    return per.select(
        ACTIVITY, "n_events", F.greatest(F.hll_sketch_estimate("_orgs"), F.lit(1)).cast("bigint").alias("n_orgs"),
        at(0.5).alias("median_daily_events"), at(0.9).alias("p90_daily_events"),
    )
