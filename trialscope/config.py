"""Specifications that drive the analytics: goals, product-module rules and engagement tiers.

The specifications are small, fixed configuration tables (eleven goal rows, a couple of
dozen module rules, four tiers). They are read once on the driver and compiled into
column expressions, so that every threshold and label becomes a literal that Catalyst can
fold; the event data itself never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORG = "organization_id"
ACTIVITY = "activity_name"

RAW_COLUMNS = (
    "organization_id",
    "activity_name",
    "event_ts",
    "converted",
    "converted_at",
    "trial_start",
    "trial_end",
)
TIME_COLUMNS = ("event_ts", "converted_at", "trial_start", "trial_end")
ORG_FACTS = ("converted", "converted_at", "trial_start", "trial_end")

# Label of an organisation that met every goal, used as its "first incomplete goal".
FULLY_ACTIVATED_LABEL = "None — Fully Activated"

# Row labels of the six-stage activation funnel: stage 0, then goals 1..5 all met.
FUNNEL_STAGE_LABELS = (
    "Signed up for trial",
    "G1 — Core Scheduling (≥3 shifts)",
    "G2 — Schedule Viewed (≥3 times)",
    "G3 — Time Tracking (≥1 punch-in)",
    "G4 — Payroll Approval (≥1 approval)",
    "G5 — Team Comms (≥1 message)  [ACTIVATED]",
)

# The four activation/conversion segments of an organisation.
SEGMENT_BOTH = "Activated & Converted"
SEGMENT_ACTIVATED_ONLY = "Activated, Not Converted"
SEGMENT_CONVERTED_ONLY = "Converted without Activation"
SEGMENT_NEITHER = "Not Activated, Not Converted"
SEGMENTS = (SEGMENT_BOTH, SEGMENT_ACTIVATED_ONLY, SEGMENT_CONVERTED_ONLY, SEGMENT_NEITHER)

# Layout of the supplementary (non-goal) count columns in the goals mart. The goal specs
# table has no ordering column, so the mart's declared layout fixes it; counts not listed
# here follow in name order.
SUPPLEMENTARY_COUNT_ORDER = (
    "punch_outs",
    "timesheets_approved",
    "payroll_exports",
    "absence_requests",
    "templates_applied",
    "shift_assignments_changed",
)


@dataclass(frozen=True)
class CountSpec:
    """A named per-organisation count of one activity; a goal when ``goal_id`` is set."""

    count_column: str
    activity_name: str
    goal_id: int | None = None
    goal_flag: str | None = None
    min_count: int | None = None
    bottleneck_label: str | None = None

    @property
    def is_goal(self) -> bool:
        return self.goal_id is not None


@dataclass(frozen=True)
class ModuleRule:
    """Maps activities to a product module by prefix, exact name or substring."""

    rule_id: int
    rule_set: str
    module_label: str
    match_type: str
    pattern: str

    def matches(self, activity: Column) -> Column:
        if self.match_type == "prefix":
            return activity.startswith(self.pattern)
        if self.match_type == "exact":
            return activity == F.lit(self.pattern)
        if self.match_type == "substring":
            return activity.contains(self.pattern)
        raise ValueError(f"unknown match_type {self.match_type!r}")


@dataclass(frozen=True)
class Tier:
    """An engagement tier: a range of distinct-activity counts."""

    tier_label: str
    min_activities: int
    max_activities: int | None
    sort_key: int


@dataclass(frozen=True)
class TrialSpec:
    """Everything configurable about the analysis, compiled from the spec tables."""

    counts: tuple[CountSpec, ...]
    rules: tuple[ModuleRule, ...] = field(default_factory=tuple)
    tiers: tuple[Tier, ...] = field(default_factory=tuple)

    @property
    def goals(self) -> tuple[CountSpec, ...]:
        return tuple(sorted((c for c in self.counts if c.is_goal), key=lambda c: c.goal_id))

    @property
    def goal_flags(self) -> tuple[str, ...]:
        return tuple(g.goal_flag for g in self.goals)

    def rule_set(self, name: str) -> tuple[ModuleRule, ...]:
        return tuple(sorted((r for r in self.rules if r.rule_set == name), key=lambda r: r.rule_id))

    # --- compiled expressions -------------------------------------------------------

    def first_match_module(self, activity: Column) -> Column:
        """One module per activity: the first matching ``first_match`` rule, else Other."""
        expr = F.lit("Other")
        for rule in reversed(self.rule_set("first_match")):
            expr = F.when(activity.isNotNull() & rule.matches(activity), F.lit(rule.module_label)).otherwise(expr)
        return expr

    def membership_modules(self, activity: Column) -> Column:
        """Array of every module whose ``membership`` rule matches (empty when none)."""
        hits = [
            F.when(rule.matches(activity), F.lit(rule.module_label))
            for rule in self.rule_set("membership")
        ]
        if not hits:
            return F.array().cast("array<string>")
        return F.array_distinct(F.array_compact(F.array(*hits)))

    def tier_of(self, n_activities: Column) -> Column:
        """Tier label whose range holds the count; counts outside every tier get the last tier."""
        ordered = sorted(self.tiers, key=lambda t: t.sort_key)
        if not ordered:
            return F.lit(None).cast("string")
        expr = F.lit(ordered[-1].tier_label)
        for tier in reversed(ordered):
            cond = n_activities >= F.lit(tier.min_activities)
            if tier.max_activities is not None:
                cond = cond & (n_activities <= F.lit(tier.max_activities))
            expr = F.when(cond, F.lit(tier.tier_label)).otherwise(expr)
        return expr

    def all_goals(self, flag_of=F.col) -> Column:
        return reduce(lambda x, y: x & y, [flag_of(f) for f in self.goal_flags])


def _rows(df: DataFrame) -> list:
    # Spec tables are fixed-size configuration; reading them on the driver is bounded.
    return df.collect()


def load_spec(goal_specs: DataFrame, module_rules: DataFrame | None = None,
              engagement_tiers: DataFrame | None = None) -> TrialSpec:
    """Compile the three specification tables into a :class:`TrialSpec`."""
    counts = tuple(
        CountSpec(
            count_column=r["count_column"],
            activity_name=r["activity_name"],
            goal_id=None if r["goal_id"] is None else int(r["goal_id"]),
            goal_flag=r["goal_flag"],
            min_count=None if r["min_count"] is None else int(r["min_count"]),
            bottleneck_label=r["bottleneck_label"],
        )
        for r in _rows(goal_specs)
    )
    rules: tuple[ModuleRule, ...] = ()
    if module_rules is not None:
        rules = tuple(
            ModuleRule(int(r["rule_id"]), r["rule_set"], r["module_label"], r["match_type"], r["pattern"])
            for r in _rows(module_rules.orderBy("rule_id"))
        )
    tiers: tuple[Tier, ...] = ()
    if engagement_tiers is not None:
        tiers = tuple(
            Tier(
                r["tier_label"],
                int(r["min_activities"]),
                None if r["max_activities"] is None else int(r["max_activities"]),
                int(r["sort_key"]),
            )
            for r in _rows(engagement_tiers.orderBy("sort_key"))
        )
    return TrialSpec(counts=tuple(sorted(counts, key=_count_position)), rules=rules, tiers=tiers)


def _count_position(c: CountSpec):
    """Goal counts in goal order, then supplementary counts in the declared layout."""
    if c.is_goal:
        return (0, c.goal_id, "")
    if c.count_column in SUPPLEMENTARY_COUNT_ORDER:
        return (1, SUPPLEMENTARY_COUNT_ORDER.index(c.count_column), "")
    return (2, 0, c.count_column)
