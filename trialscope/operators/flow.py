"""Where trials are lost between product modules, as a chain of steps that ends in converted or lost."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG, TrialSpec

#: Kinds of state; only modules have a name.
START, MODULE, CONVERTED, LOST = "start", "module", "converted", "lost"


def journey_steps(rollup: DataFrame, facts: DataFrame, spec: TrialSpec) -> DataFrame:
    """How many organisations go from each state to each next one.

    A journey is the start, the modules in order of first use before conversion, then the outcome.
    Columns: ``from_kind, from_module, to_kind, to_module, n``.
    """
    outcome = F.coalesce("converted", F.lit(False))
    used = rollup.where(F.col("first_event_ts").isNotNull()).groupBy(ORG, spec.first_match_module(F.col(ACTIVITY)).alias("_module")).agg(F.min("first_event_ts").alias("_at"))
    orgs = facts.select(ORG, outcome.alias("_conv"), F.when(outcome, F.col("converted_at")).alias("_end"))
    in_time = F.col("_at").isNotNull() & (F.col("_end").isNull() | (F.col("_at") < F.col("_end")))
    modules = F.transform(F.sort_array(F.collect_list(F.when(in_time, F.struct("_at", "_module")))), lambda m: m["_module"])
    per = orgs.join(used, ORG, "left").groupBy(ORG, "_conv").agg(modules.alias("_modules"))
    state = lambda kind, name=F.lit(None).cast("string"): F.struct(F.lit(kind).alias("kind"), name.alias("module"))
    end = F.when(F.col("_conv"), state(CONVERTED)).otherwise(state(LOST))
    path = F.concat(F.array(state(START)), F.transform("_modules", lambda m: state(MODULE, m)), F.array(end))
    per = per.groupBy(path.alias("_path")).agg(F.count(F.lit(1)).alias("_n"))
    steps = F.transform(F.sequence(F.lit(1), F.size("_path") - 1), lambda i: F.struct(F.get("_path", i - 1).alias("a"), F.get("_path", i).alias("b")))
    steps = per.select("_n", F.explode(steps).alias("_s")).groupBy("_s").agg(F.sum("_n").alias("n"))
    return steps.select(
        F.col("_s.a.kind").alias("from_kind"), F.col("_s.a.module").alias("from_module"),
        F.col("_s.b.kind").alias("to_kind"), F.col("_s.b.module").alias("to_module"), "n",
    )


def _chances(share: np.ndarray, converts: np.ndarray) -> np.ndarray:
    """Chance of each state to reach the conversion in the end, one step depending on the last only."""
    return np.linalg.solve(np.eye(len(share)) - share, converts)


def module_losses(steps: DataFrame) -> DataFrame:
    """Per module: organisations passing, lost right after it, and what conversion owes to it.

    The table of steps has at most one row per pair of modules, so it is solved in one place.
    """
    rows = steps.collect()
    states = sorted({(r["from_kind"] == MODULE, r["from_module"] or "") for r in rows})
    at = {s: i for i, s in enumerate(states)}
    share, converts, lost = np.zeros((len(states), len(states))), np.zeros(len(states)), np.zeros(len(states))
    for r in rows:
        i = at[r["from_kind"] == MODULE, r["from_module"] or ""]
        if r["to_kind"] == MODULE:
            share[i, at[True, r["to_module"]]] = r["n"]
        else:
            (converts if r["to_kind"] == CONVERTED else lost)[i] = r["n"]
    passing = share.sum(axis=1) + converts + lost
    share, converted = share / passing[:, None] if len(states) else share, converts / passing
    chance = _chances(share, converted)
    out = []
    for (is_module, name), i in at.items():
        if is_module:
            without = share.copy()
            without[:, i] = 0.0
            start = chance[at[False, ""]]
            effect = float(1 - _chances(without, converted)[at[False, ""]] / start) if start > 0 else None
            out.append((name, int(passing[i]), int(lost[i]), float(lost[i] / passing[i]), float(chance[i]), effect))
    schema = "module_name string, n_orgs bigint, n_lost_next bigint, share_lost_next double, conv_chance double, removal_effect double"
    return steps.sparkSession.createDataFrame(out, schema)
