"""Dates on which daily engagement shifted to a new level."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.config import ORG

#: Dates count while at least this share of the largest number of trials is open.
LEAST_OPEN = 0.1


def engagement_index(dates: DataFrame, facts: DataFrame) -> DataFrame:
    """``date, index``: organisations active over those expected from the ages of the open trials.

    New trials are busier than old ones, so the share active at each age is taken over all trials and
    summed over those open on a date. ``dates`` lists the organisations' dates with events. Trials are
    counted by their first and last date before those are spread over the calendar.
    """
    begin, end = F.to_date("trial_start").alias("_begin"), F.to_date("trial_end").alias("_end")
    orgs = facts.select(ORG, begin, end).where("_begin <= _end")
    age = F.datediff("date", "_begin").alias("age")
    opened = orgs.groupBy("_begin", "_end").agg(F.count(F.lit(1)).alias("_n")).withColumn("date", F.explode(F.sequence("_begin", "_end")))
    opened = opened.groupBy("date", age).agg(F.sum("_n").alias("n_open"))
    active = dates.select(ORG, "date").distinct().join(orgs, ORG).where(F.col("date").between(F.col("_begin"), F.col("_end")))
    active = active.groupBy("date", age).agg(F.count(F.lit(1)).alias("n_active"))
    cells = opened.join(active, ["date", "age"], "left").na.fill(0, ["n_active"])
    usual = cells.groupBy("age").agg((F.sum("n_active") / F.sum("n_open")).alias("_usual"))
    per = cells.join(usual, "age").groupBy("date").agg(
        F.sum("n_open").alias("n_open"), F.sum("n_active").alias("n_active"), F.sum(F.col("n_open") * F.col("_usual")).alias("_expected")
    )
    most = per.agg(F.max("n_open").alias("_most"))
    counted = (F.col("_expected") > 0) & (F.col("n_open") >= F.col("_most") * LEAST_OPEN)
    return per.crossJoin(F.broadcast(most)).where(counted).select("date", (F.col("n_active") / F.col("_expected")).alias("index"))


def level_cuts(values: np.ndarray, penalty: float = 3.0) -> list[int]:
    """Where to cut the series: positions that begin a new stretch.

    The cuts minimise the squared deviations from each stretch's mean plus ``penalty * v * ln n`` per
    cut, v being half the mean squared difference of neighbours. Of equally good answers the one with
    fewer, then earlier cuts is taken; costs that differ by rounding only are equal.
    """
    n = len(values)
    if n < 2:
        return []
    x = values - values.mean()
    price = penalty * float(np.mean(np.diff(x) ** 2)) / 2 * np.log(n)
    sums, squares = np.concatenate([[0.0], np.cumsum(x)]), np.concatenate([[0.0], np.cumsum(x * x)])
    same = 1e-12 * max(1.0, float(np.abs(values).max()) ** 2) * n
    cost, cuts = np.zeros(n + 1), [()] * (n + 1)
    cost[0] = -price
    for end in range(1, n + 1):
        begin = np.arange(end)
        deviation = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = cost[begin] + price + deviation
        options = [(*cuts[b], int(b)) if b else () for b in np.flatnonzero(total <= total.min() + same)]
        cuts[end] = min(options, key=lambda c: (len(c), c))
        cost[end] = total[cuts[end][-1] if cuts[end] else 0]
    return list(cuts[n])


def engagement_shifts(index: DataFrame) -> DataFrame:
    """One row per stretch of dates with a steady index: its dates, mean and change from the one before.

    The index has one value per calendar date, so the cuts are found in one place.
    """
    rows = index.orderBy("date").collect()
    values = np.array([r["index"] for r in rows], dtype=float)
    bounds = [0, *level_cuts(values), len(rows)] if rows else [0]
    out, before = [], None
    for a, b in zip(bounds, bounds[1:]):
        mean = float(values[a:b].mean())
        out.append((rows[a]["date"], rows[b - 1]["date"], b - a, mean, None if before is None else mean - before))
        before = mean
    schema = "start_date date, end_date date, n_days bigint, mean_index double, change double"
    return index.sparkSession.createDataFrame(out, schema)
