"""Time to convert with undecided trials counted for as long as they were followed.

A trial that has not converted yet says something too: it lasted so many days without converting.
Each day's chance to convert is taken among the organisations still followed on that day, and the
chances of the days multiply.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.config import ORG
from trialscope.functions.time import month_text, whole_days_between

ALL = "all"


def _time(value: dt.datetime | str | None) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def followed(facts: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Organisations on trial by ``as_of``: start month, age in days, and the day they convert or leave.

    An organisation that converted at an unknown time is left out: no day can be given to it. One
    whose outcome is unknown, or that converts after ``as_of``, is undecided and leaves at its age.
    """
    now = _time(as_of)
    outcome = F.coalesce("converted", F.lit(False))
    converts = F.coalesce(outcome & (F.col("converted_at") <= now), F.lit(False))
    days = F.greatest(whole_days_between(F.col("trial_start"), F.col("converted_at")), F.lit(0))
    age = whole_days_between(F.col("trial_start"), now)
    return facts.where((F.col("trial_start") <= now) & ~(outcome & F.col("converted_at").isNull())).select(
        ORG, month_text(F.col("trial_start")).alias("cohort"), age.alias("age"),
        converts.alias("converts"), F.when(converts, days).otherwise(age).alias("day"),
        F.when(outcome, F.col("converted_at")).alias("converted_at"),
    )


def conversion_curve(followed: DataFrame) -> DataFrame:
    """Share converted by each day with a conversion, per start month and for all organisations."""
    days = followed.groupBy("cohort", "day").agg(F.count(F.lit(1)).alias("_n"), F.count_if("converts").alias("n_converted"))
    days = days.withColumn("cohort", F.explode(F.array("cohort", F.lit(ALL)))).groupBy("cohort", "day").agg(
        F.sum("_n").alias("_n"), F.sum("n_converted").alias("n_converted")
    )
    from_day_on = Window.partitionBy("cohort").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    until_day = Window.partitionBy("cohort").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = days.withColumn("n_at_risk", F.sum("_n").over(from_day_on)).where("n_converted > 0")
    staying = F.product(1 - F.col("n_converted") / F.col("n_at_risk")).over(until_day)
    return rows.select("cohort", "day", "n_at_risk", "n_converted", (1 - staying).alias("share_converted"))


def conversion_forecast(facts: DataFrame, as_of: dt.datetime | str, horizon: int, latest: dt.datetime | None) -> DataFrame:
    """Conversions to expect of undecided organisations within ``horizon`` days, beside those that came.

    An organisation as old as ``a`` days has the chance ``1 - S(a + horizon) / S(a)``, S being the
    share not yet converted in the curve of all organisations at ``as_of``. Where no organisation is
    as old as ``a + horizon`` there is no forecast. What then happened is known only if events up to
    ``latest`` cover the whole horizon.
    """
    now = _time(as_of)
    end = now + F.make_dt_interval(F.lit(horizon))
    orgs = followed(facts, as_of)
    curve = conversion_curve(orgs).where(F.col("cohort") == ALL).select("day", (1 - F.col("share_converted")).alias("_s"))
    # one row per day of age: bounded by the calendar
    days = orgs.agg(F.max("age").alias("_oldest")).select(F.explode(F.sequence(F.lit(0), "_oldest")).alias("day"))
    staying = F.coalesce(F.last("_s", ignorenulls=True).over(Window.orderBy("day")), F.lit(1.0))
    share = days.join(curve, "day", "left").select("day", staying.alias("_s"))
    later = F.count_if((F.col("converted_at") > now) & (F.col("converted_at") <= end))
    ages = orgs.where("not converts").groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("n"), later.alias("later"))
    ages = ages.join(share.select(F.col("day").alias("age"), F.col("_s").alias("_now")), "age")
    ages = ages.join(share.select((F.col("day") - horizon).alias("age"), F.col("_s").alias("_then")), "age", "left")
    has = F.col("_then").isNotNull()
    count = lambda value: F.coalesce(F.sum(F.when(has, F.col(value))), F.lit(0)).cast("bigint")
    return ages.groupBy(F.col("cohort").alias("cohort_month")).agg(
        F.sum("n").cast("bigint").alias("n_undecided"), count("n").alias("n_forecast"),
        F.sum(F.col("n") * (1 - F.col("_then") / F.col("_now"))).alias("expected_conversions"),
        F.when(end <= _time(latest), count("later")).alias("n_converted_later"),
    )
