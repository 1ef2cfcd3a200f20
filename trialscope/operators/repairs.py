"""Misspelt goal activities in the event log, and the goal counts that they hide."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.config import ACTIVITY, ORG, RAW_COLUMNS, TrialSpec
from trialscope.operators.cleaning import parse_times


def plain_name(name: str) -> str:
    """The name in Unicode form NFKC and lower case, without white space and format characters."""
    text = unicodedata.normalize("NFKC", name)
    return "".join(c for c in text if not c.isspace() and unicodedata.category(c) != "Cf").lower()


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def repaired_names(totals: DataFrame, spec: TrialSpec) -> DataFrame:
    """``activity_name, repaired_name, n_events``: names that are at most one character off a known one.

    Each distinct name is compared once, however many events carry it. The nearest known name wins,
    then the first in code-point order.
    """
    known = sorted({c.activity_name for c in spec.counts})
    names = totals.where(F.col(ACTIVITY).isNotNull() & ~F.col(ACTIVITY).isin(known)).groupBy(ACTIVITY).agg(F.sum("event_count").alias("n_events"))
    names = names.withColumn("_plain", _plain_names(ACTIVITY))
    off = [F.struct(F.levenshtein("_plain", F.lit(plain_name(k)), 1).alias("off"), F.lit(k).alias("name")) for k in known]
    nearest = F.array_min(F.filter(F.array(*off), lambda o: o["off"] >= 0))
    return names.select(ACTIVITY, nearest["name"].alias("repaired_name"), "n_events").where(F.col("repaired_name").isNotNull())


def repaired_goal_counts(raw: DataFrame, totals: DataFrame, names: DataFrame, spec: TrialSpec) -> DataFrame:
    """Organisations and goals whose count grows when misspelt activities are recognised.

    Rows that become equal by the repair count once, so repaired events are dealt out and compared by
    all their columns again.
    """
    goals = [g for g in spec.goals if g.min_count is not None]
    wanted = [g.activity_name for g in goals]
    name = F.coalesce("repaired_name", ACTIVITY)
    events = parse_times(raw.select(*RAW_COLUMNS)).where(F.col(ORG).isNotNull()).join(names.select(ACTIVITY, "repaired_name"), ACTIVITY, "left")
    events = events.withColumn(ACTIVITY, name).where(F.col(ACTIVITY).isin(wanted)).select(*RAW_COLUMNS)
    repaired = events.dropDuplicates(list(RAW_COLUMNS)).groupBy(ORG, ACTIVITY).agg(F.count(F.lit(1)).alias("count_repaired"))
    written = totals.where(F.col(ORG).isNotNull() & F.col(ACTIVITY).isin(wanted)).groupBy(ORG, ACTIVITY).agg(F.sum("event_count").alias("count_as_written"))
    counts = repaired.join(written, [ORG, ACTIVITY], "left").na.fill(0, ["count_as_written"]).where("count_repaired > count_as_written")
    rows = [(g.activity_name, g.goal_id, g.goal_flag, g.min_count) for g in goals]
    specs = raw.sparkSession.createDataFrame(rows, f"{ACTIVITY} string, goal_id bigint, goal_flag string, _least bigint")
    return counts.join(F.broadcast(specs), ACTIVITY).select(
        ORG, "goal_id", "goal_flag", "count_as_written", "count_repaired",
        (F.col("count_as_written") >= F.col("_least")).alias("met_as_written"), (F.col("count_repaired") >= F.col("_least")).alias("met_repaired"),
    )
