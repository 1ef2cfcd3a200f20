"""Histogram binning as DataFrame operations.

Equal-width bins follow the usual array-library convention: the range is the data's
least and greatest value (widened by 0.5 each way when they are equal), edge i is
``lo + i * (hi - lo) / bins`` with the last edge exactly ``hi``, bin i holds
``edge(i-1) <= x < edge(i)`` and the last bin also holds ``hi``. Every bin is reported,
empty ones included, by joining the counts to a spine of bin numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _edge(j: Column, lo: Column, hi: Column, step: Column, bins: int) -> Column:
    return F.when(j >= F.lit(bins), hi).otherwise(j.cast("double") * step + lo)


def equal_width_bins(values: DataFrame, x: str, bins: int, group: str | None = None, density: bool = False) -> DataFrame:
    """Counts (and optionally densities) of ``x`` in ``bins`` equal-width bins per group."""
    keys = [group] if group else []
    bounds = values.groupBy(*keys).agg(
        F.min(x).alias("_min"), F.max(x).alias("_max"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_min").isNotNull())
    same = F.col("_min") == F.col("_max")
    bounds = bounds.select(
        *keys,
        "_n",
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    lo, hi, step = F.col("_lo"), F.col("_hi"), F.col("_step")

    # One bounds row per group: a proven size bound for the broadcast.
    located = values.join(F.broadcast(bounds), keys, "inner") if keys else values.crossJoin(F.broadcast(bounds))
    guess = F.floor((F.col(x) - lo) / (hi - lo) * F.lit(float(bins))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    located = located.withColumn("_i", guess)
    i = F.col("_i")
    located = located.withColumn("_i", F.when(F.col(x) < _edge(i, lo, hi, step, bins), i - 1).otherwise(i))
    located = located.withColumn(
        "_i",
        F.when((i != F.lit(bins - 1)) & (F.col(x) >= _edge(i + 1, lo, hi, step, bins)), i + 1).otherwise(i),
    )
    counts = located.groupBy(*keys, "_i").agg(F.count(F.lit(1)).alias("n"))

    spine = bounds.select(*keys, "_n", "_lo", "_hi", "_step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_i"))
    out = spine.join(counts, [*keys, "_i"], "left")
    j = F.col("_i")
    b_lo = _edge(j, lo, hi, step, bins)
    b_hi = _edge(j + 1, lo, hi, step, bins)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    cols = [*keys, (j + 1).cast("int").alias("bin"), b_lo.alias("lo"), b_hi.alias("hi"), n.alias("n")]
    if density:
        cols.append((n.cast("double") / (F.col("_n").cast("double") * (b_hi - b_lo))).alias("density"))
    return out.select(*cols)


def unit_bins(values: DataFrame, x: str, first: int, last: int, group: str | None = None) -> DataFrame:
    """Density over unit bins on edges first..last; the last bin holds both last-1 and last.

    Values outside [first, last] are left out of counts and denominators alike.
    """
    keys = [group] if group else []
    n_bins = last - first
    groups = values.select(*keys).distinct() if keys else values.sparkSession.range(1).select()
    in_range = values.where(F.col(x).between(first, last))
    counts = in_range.groupBy(*keys, (F.least(F.col(x), F.lit(last - 1)) - F.lit(first - 1)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = in_range.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    spine = groups.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    out = spine.join(counts, [*keys, "bin"], "left")
    out = out.join(totals, keys, "left") if keys else out.crossJoin(totals)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    lo = (F.col("bin") + F.lit(first - 1)).cast("double")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        lo.alias("lo"),
        (lo + 1.0).alias("hi"),
        n.alias("n"),
        F.try_divide(n.cast("double"), F.col("_n").cast("double")).alias("density"),
    )
