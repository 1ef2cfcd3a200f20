"""How trials unfold: when goals are met and in which order, weekly use, and who needs help now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.config import ACTIVITY, ORG, ORG_FACTS, TrialSpec
from trialscope.functions.stats import chi2_p_value, safe_div, yates_chi2
from trialscope.functions.time import days_between, trial_day_int, whole_days_between
from trialscope.operators import marts, rollups
from trialscope.operators.ranks import medians
from trialscope.sources.storage import cut_lineage


def _outcome() -> Column:
    return F.coalesce(F.col("converted"), F.lit(False))


# --- goals over time -------------------------------------------------------------------


def goal_events(clean: DataFrame, spec: TrialSpec) -> DataFrame:
    """Clean events summed by organisation, facts and date; only those of goal activities keep name and time.

    Dates of use, each organisation's facts and ``goal_times`` all derive from this one table.
    """
    goal = F.col(ACTIVITY).isin([g.activity_name for g in spec.goals if g.min_count])
    return clean.where(F.col(ORG).isNotNull()).groupBy(
        ORG, *ORG_FACTS, F.to_date("event_ts").alias("date"), F.when(goal, F.col(ACTIVITY)).alias(ACTIVITY), F.when(goal, F.col("event_ts")).alias("event_ts"),
    ).agg(F.count(F.lit(1)).alias("event_count"), F.min("event_ts").alias("first_event_ts"))


def goal_times(events: DataFrame, spec: TrialSpec) -> DataFrame:
    """``organization_id, goal_id, completed_at``: when a goal's activity reached its least count in ``goal_events``.

    Events at equal times count separately; events at an unknown time don't count. Spark applies
    the limit on the rank before the shuffle, so a busy organisation sends only its first events.
    """
    goals = [g for g in spec.goals if g.min_count]
    needs = F.array_compact(F.array(*[
        F.when(F.col(ACTIVITY) == g.activity_name, F.struct(F.lit(g.goal_id).alias("goal_id"), F.lit(g.min_count).alias("need"))) for g in goals
    ])).cast("array<struct<goal_id:bigint,need:int>>")
    known = F.col(ORG).isNotNull() & F.col("event_ts").isNotNull() & F.col(ACTIVITY).isin([g.activity_name for g in goals])
    last = max((g.min_count for g in goals), default=0)
    times = F.explode(F.array_repeat("event_ts", F.least("event_count", F.lit(last)).cast("int"))).alias("event_ts")
    events = events.where(known).select(ORG, ACTIVITY, times).select(ORG, "event_ts", F.inline(needs))
    rank = F.row_number().over(Window.partitionBy(ORG, "goal_id").orderBy("event_ts"))
    reached = events.withColumn("_rank", rank).where((F.col("_rank") <= last) & (F.col("_rank") == F.col("need")))
    return reached.select(ORG, "goal_id", F.col("event_ts").alias("completed_at"))


def goal_time_to_completion(times: DataFrame, facts: DataFrame, spec: TrialSpec) -> DataFrame:
    """Per goal and outcome: organisations meeting it before, inside and after the trial, and how soon."""
    orgs = facts.select(ORG, _outcome().alias("converted"), "trial_start", "trial_end")
    days = F.col("days")
    length = F.floor(days_between(F.col("trial_start"), F.col("trial_end")))
    met = times.join(orgs, ORG).withColumn("days", days_between(F.col("trial_start"), F.col("completed_at"))).where(days.isNotNull())
    met = cut_lineage(met.select(
        F.struct("goal_id", "converted").alias("key"), "days",
        days.between(0, length).alias("within"), ((days > 0) & (days > length)).alias("late"),
    ))
    per = met.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_completed"), F.count_if(days < 0).alias("n_before_trial"),
        F.count_if("within").alias("n_within_trial"), F.count_if("late").alias("n_late"),
    )
    per = per.join(medians(met, "key", "days", "median_days"), "key").select("key.*", *per.columns[1:], "median_days")
    rows = [(g.goal_id, g.goal_flag, outcome) for g in spec.goals for outcome in (False, True)]
    spine = times.sparkSession.createDataFrame(rows, "goal_id bigint, goal_flag string, converted boolean")
    sizes = orgs.groupBy("converted").agg(F.count(F.lit(1)).alias("n_orgs"))
    counts = ["n_orgs", "n_completed", "n_before_trial", "n_within_trial", "n_late"]
    out = spine.join(sizes, "converted", "left").join(per, ["goal_id", "converted"], "left").na.fill(0, counts)
    share = lambda c: safe_div(F.col(c), F.sum(c).over(Window.partitionBy("goal_id")))
    return out.select(
        "goal_id", "goal_flag", "converted", *counts, "median_days",
        share("n_within_trial").alias("outcome_share_within"), share("n_late").alias("outcome_share_late"),
    )


def goal_order_paths(times: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders in which organisations meet the goals, with the conversion of each."""
    steps = times.groupBy(ORG).agg(F.sort_array(F.collect_list(F.struct("completed_at", "goal_id"))).alias("_steps"))
    path = F.coalesce(F.array_join(F.col("_steps.goal_id").cast("array<string>"), ">"), F.lit(""))
    per = facts.select(ORG, _outcome().alias("_conv")).join(steps, ORG, "left").groupBy(path.alias("path")).agg(
        F.count(F.lit(1)).alias("n_orgs"), F.avg(F.col("_conv").cast("int")).alias("conv_rate")
    )
    total = facts.agg(F.count(F.lit(1)).alias("_n"))
    in_order = F.array_join(F.sequence(F.lit(1), F.size(F.split("path", ">"))).cast("array<string>"), ">")
    return per.crossJoin(F.broadcast(total)).select(
        "path", "n_orgs", safe_div(F.col("n_orgs"), F.col("_n")).alias("share"), "conv_rate",
        ((F.col("path") == "") | (F.col("path") == in_order)).alias("in_funnel_order"),
    )


# --- disagreeing facts -----------------------------------------------------------------


def _fact_values() -> Column:
    """``fact, value`` rows of the outcome and trial dates; times always with six decimals."""
    def text(name: str) -> Column:
        value = F.col(name).cast("string")
        if name == "converted":
            return value
        whole, decimals = (F.split_part(value, F.lit("."), F.lit(i)) for i in (1, 2))
        return F.concat(whole, F.lit("."), F.rpad(decimals, 6, "0"))

    return F.inline(F.array(*[F.struct(F.lit(f).alias("fact"), text(f).alias("value")) for f in ORG_FACTS]))


def org_fact_conflicts(totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Values of outcome and trial dates on which an organisation's events disagree, and the one in use."""
    values = (
        totals.where(F.col(ORG).isNotNull())
        .select(ORG, "event_count", "first_event_ts", "last_event_ts", _fact_values())
        .where(F.col("value").isNotNull())
        .groupBy(ORG, "fact", "value")
        .agg(F.sum("event_count").alias("n_events"), F.min("first_event_ts").alias("first_event_ts"), F.max("last_event_ts").alias("last_event_ts"))
    )
    several = F.count(F.lit(1)).over(Window.partitionBy(ORG, "fact"))
    used = facts.select(ORG, _fact_values()).withColumnRenamed("value", "_used")
    return values.withColumn("_values", several).where(F.col("_values") > 1).join(used, [ORG, "fact"]).select(
        ORG, "fact", "value", "n_events", "first_event_ts", "last_event_ts", F.col("value").eqNullSafe(F.col("_used")).alias("is_used")
    )


# --- what to tell organisations --------------------------------------------------------


def weekly_usage_digest(clean: DataFrame, weeks: int = 4) -> DataFrame:
    """Per organisation and trial week, quiet ones too: events, active days, activities and the change."""
    day = F.col("_day")
    usage = clean.where(F.col(ORG).isNotNull()).groupBy(ORG, ACTIVITY, trial_day_int(F.col("days_into_trial")).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    usage = cut_lineage(usage)
    in_week = usage.where(day < 7 * weeks).withColumn("week", (F.floor(day / 7) + 1).cast("int"))
    # the days of a week are seven bits
    seen = F.bit_or(F.expr("shiftleft(1, _day % 7)"))
    per = in_week.groupBy(ORG, "week", ACTIVITY).agg(F.sum("_n").alias("_n"), seen.alias("_seen"))
    most = F.min(F.when(F.col(ACTIVITY).isNotNull(), F.struct((-F.col("_n")).alias("less"), F.col(ACTIVITY).alias("name"))))
    per = per.groupBy(ORG, "week").agg(
        F.sum("_n").alias("n_events"), F.bit_count(F.bit_or("_seen")).cast("bigint").alias("n_active_days"),
        F.count(ACTIVITY).alias("n_activities"), most["name"].alias("top_activity"),
    )
    spine = usage.select(ORG).distinct().withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    out = spine.join(per, [ORG, "week"], "left").na.fill(0, ["n_events", "n_active_days", "n_activities"])
    before = F.lag("n_events").over(Window.partitionBy(ORG).orderBy("week"))
    return out.select(*out.columns, (F.col("n_events") - before).alias("change"))


def trial_outreach_list(totals: DataFrame, facts: DataFrame, spec: TrialSpec, as_of: str) -> DataFrame:
    """Trials running at ``as_of`` with their progress until then and the messages due.

    ``totals`` are event totals, apart for events until ``as_of`` (``so_far``) and others.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    gone = F.coalesce(F.col("converted") & (F.col("converted_at") <= now), F.lit(False))
    running = cut_lineage(facts.where((F.col("trial_start") <= now) & (now < F.col("trial_end")) & ~gone))
    so_far = rollups.activity_rollup(totals.where("so_far"))
    counts = cut_lineage(running.select(ORG).join(so_far, ORG, "left").na.fill(0, ["event_count"]))
    progress = marts.mart_trial_activation(marts.mart_trial_goals(rollups.org_activity_counts(counts, running, spec), spec), spec)
    last = counts.groupBy(ORG).agg(F.max("last_event_ts").alias("_last"))
    day, quiet = F.col("trial_day"), F.col("days_quiet")
    tracking = [F.col(g.goal_flag) for g in spec.goals if g.goal_id == 3] or [F.lit(True)]
    out = progress.join(last, ORG).select(
        "*", whole_days_between(F.col("trial_start"), now).alias("trial_day"), whole_days_between(now, F.col("trial_end")).alias("days_left"),
        whole_days_between(F.col("_last"), now).alias("days_quiet"),
    )
    return out.select(
        ORG, "trial_day", "days_left", F.col("total_events").alias("n_events"), "days_quiet", "goals_completed_count",
        F.col("first_incomplete_goal").alias("next_goal"),
        (day.between(3, 5) & ~tracking[0]).alias("time_tracking_prompt"),
        (day == 20).alias("trial_ending_email"),
        ((day >= 7) & (quiet.isNull() | (quiet >= 7))).alias("reengagement_digest"),
    )


def daily_trial_monitor(dates: DataFrame, facts: DataFrame, times: DataFrame, spec: TrialSpec) -> DataFrame:
    """Per calendar date with a running trial: trials open, begun, in use, newly activated and converting.

    ``dates`` lists the organisations' dates with events, ``times`` when they met each goal.
    """
    begin, end = F.to_date("trial_start"), F.to_date("trial_end")
    converted_on = F.when(F.col("converted"), F.to_date("converted_at"))
    orgs = facts.select(ORG, begin.alias("_begin"), end.alias("_end"), converted_on.alias("_converted_on")).where("_begin <= _end")
    # one more trial is open from its first date on, one less after its last, and the dates are summed up
    change = lambda date, open_, started, converted: F.struct(date.alias("date"), *[F.lit(n).alias(c) for n, c in ((open_, "_open"), (started, "n_started"), (converted, "n_converted"))])
    inside = F.when(F.col("_converted_on").between(F.col("_begin"), F.col("_end")), F.col("_converted_on"))
    changes = orgs.select(F.inline(F.array(change(F.col("_begin"), 1, 1, 0), change(F.date_add("_end", 1), -1, 0, 0), change(inside, 0, 0, 1))))
    changes = changes.where("date is not null").groupBy("date").agg(*[F.sum(c).alias(c) for c in ("_open", "n_started", "n_converted")])
    by_date = Window.orderBy("date")
    spans = changes.select("*", F.sum("_open").over(by_date).alias("n_open"), F.lead("date").over(by_date).alias("_next")).where("n_open > 0")
    days = spans.select("date", "n_open", "n_started", "n_converted", F.posexplode(F.sequence("date", F.date_sub("_next", 1))).alias("_n", "_date"))
    first = lambda c: F.when(F.col("_n") == 0, F.col(c)).otherwise(0).alias(c)
    days = days.select(F.col("_date").alias("date"), "n_open", first("n_started"), first("n_converted"))
    per_org = times.groupBy(ORG).agg(F.count(F.lit(1)).alias("_met"), F.to_date(F.max("completed_at")).alias("date"))
    activated = per_org.where(F.col("_met") == len(spec.goals))
    during = lambda rows, name: rows.join(orgs, ORG).where(F.col("date").between(F.col("_begin"), F.col("_end"))).groupBy("date").agg(F.count(F.lit(1)).alias(name))
    out = days.join(during(dates.select(ORG, "date").distinct(), "n_active"), "date", "left").join(during(activated, "n_activated"), "date", "left")
    return out.na.fill(0, ["n_active", "n_activated"]).select(
        "date", "n_open", "n_started", "n_active", safe_div(F.col("n_active"), F.col("n_open")).alias("active_share"), "n_activated", "n_converted"
    )


# --- experiments -----------------------------------------------------------------------


def experiment_readout(arms: DataFrame, outcomes: list[str], alpha: float = 0.05) -> DataFrame:
    """Effect of a treatment on each boolean outcome: rates, difference with 95% interval, Yates test.

    ``arms`` has one row per organisation with a boolean ``treated``; a null outcome counts as false.
    """
    treated = F.col("treated")
    hit = lambda name: F.coalesce(F.col(name), F.lit(False))
    wide = arms.agg(
        F.count_if(treated).alias("nt"), F.count_if(~treated).alias("nc"),
        *[F.struct(F.lit(o).alias("metric"), F.count_if(treated & hit(o)).alias("a"), F.count_if(~treated & hit(o)).alias("c")).alias(f"_o{i}") for i, o in enumerate(outcomes)],
    )
    long = wide.select("nt", "nc", F.inline(F.array(*[F.col(f"_o{i}") for i in range(len(outcomes))])))
    a, c, nt, nc = (F.col(x) for x in ("a", "c", "nt", "nc"))
    rt, rc = safe_div(a, nt), safe_div(c, nc)
    margin = F.lit(1.959964) * F.sqrt(safe_div(rc * (1 - rc), nc) + safe_div(rt * (1 - rt), nt))
    p = chi2_p_value(F.coalesce(yates_chi2(a, nt - a, c, nc - c), F.lit(0.0)))
    return long.select(
        "metric", nc.alias("n_control"), nt.alias("n_treatment"), rc.alias("rate_control"), rt.alias("rate_treatment"),
        (rt - rc).alias("difference"), (rt - rc - margin).alias("ci_low"), (rt - rc + margin).alias("ci_high"),
        p.alias("p_value"), (p < alpha).alias("significant"),
    )
