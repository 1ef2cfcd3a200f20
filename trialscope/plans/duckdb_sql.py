"""Independent DuckDB formulations of the queries, used to cross-check the Spark plans.

Each constant is a complete SQL statement over views named ``trial_events``,
``goal_specs``, ``module_rules`` and ``engagement_tiers``. They are written differently
from the Spark code on purpose (window picks instead of struct minima, correlated
sub-queries against the spec tables instead of compiled expressions), so agreement
between the two is evidence that both read the definitions the same way.
"""

from __future__ import annotations

# Column names of the goals mart, in order: the five goal counts, then the others.
GOAL_COUNT_COLUMNS = (
    "shifts_created",
    "schedule_views",
    "punch_ins",
    "shifts_approved",
    "messages_sent",
    "punch_outs",
    "timesheets_approved",
    "payroll_exports",
    "absence_requests",
    "templates_applied",
    "shift_assignments_changed",
)
# Goal flag names in goal order.
GOAL_FLAGS = (
    "goal_1_core_scheduling",
    "goal_2_schedule_visibility",
    "goal_3_time_tracking",
    "goal_4_payroll_approval",
    "goal_5_team_comms",
)

_RX = r"^\s*(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)\s*$"


def _parse(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_RX}') THEN TRY_CAST(regexp_extract({c}, '{_RX}', 1) AS TIMESTAMP) END AS {c}"


def _days(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a}))::DOUBLE / 86400000000.0)"


def _fact(col: str) -> str:
    return (
        f"f_{col} AS (SELECT organization_id, {col} FROM keyed WHERE {col} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY organization_id ORDER BY event_ts ASC NULLS LAST, {col} ASC) = 1)"
    )


_COUNT_EXPRS = ",\n    ".join(
    f"coalesce(sum(event_count) FILTER (WHERE activity_name = (SELECT activity_name FROM goal_specs WHERE count_column = '{c}')), 0)::BIGINT AS {c}"
    for c in GOAL_COUNT_COLUMNS
)
_FLAG_EXPRS = ",\n    ".join(
    f"{GOAL_COUNT_COLUMNS[i]} >= (SELECT min_count FROM goal_specs WHERE goal_flag = '{f}') AS {f}"
    for i, f in enumerate(GOAL_FLAGS)
)
_ALL = " AND ".join(GOAL_FLAGS)
_STAGE = " ".join(f"WHEN NOT {f} THEN {i}" for i, f in enumerate(GOAL_FLAGS))
_BOTTLENECK = " ".join(
    f"WHEN NOT {f} THEN (SELECT bottleneck_label FROM goal_specs WHERE goal_flag = '{f}')" for f in GOAL_FLAGS
)

BASE = f"""
WITH
parsed AS (
  SELECT organization_id, activity_name, {_parse('event_ts')}, converted,
    {_parse('converted_at')}, {_parse('trial_start')}, {_parse('trial_end')}
  FROM trial_events
),
clean AS (
  SELECT organization_id, activity_name, event_ts, converted, converted_at, trial_start, trial_end,
    {_days('trial_start', 'event_ts')} AS days_into_trial,
    floor({_days('trial_start', 'trial_end')})::INTEGER AS trial_length_days,
    coalesce(days_into_trial >= 0 AND days_into_trial <= trial_length_days, false) AS event_within_trial
  FROM (SELECT DISTINCT * FROM parsed)
),
keyed AS (SELECT * FROM clean WHERE organization_id IS NOT NULL),
{_fact('converted')},
{_fact('converted_at')},
{_fact('trial_start')},
{_fact('trial_end')},
org_base AS (
  SELECT organization_id, count(*) AS total_events, count(DISTINCT activity_name) AS unique_acts,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
  FROM keyed GROUP BY organization_id
),
orgs AS (
  SELECT b.organization_id, c.converted, s.trial_start, e.trial_end, a.converted_at, b.total_events, b.unique_acts,
    b.first_event_ts, b.last_event_ts,
    floor({_days('s.trial_start', 'a.converted_at')})::INTEGER AS whole_days_to_convert,
    floor({_days('b.first_event_ts', 'b.last_event_ts')})::INTEGER AS trial_active_days
  FROM org_base b
  LEFT JOIN f_converted c ON c.organization_id = b.organization_id
  LEFT JOIN f_trial_start s ON s.organization_id = b.organization_id
  LEFT JOIN f_trial_end e ON e.organization_id = b.organization_id
  LEFT JOIN f_converted_at a ON a.organization_id = b.organization_id
),
acts AS (SELECT DISTINCT activity_name FROM clean),
act_module AS (
  SELECT x.activity_name, coalesce((
    SELECT r.module_label FROM module_rules r
    WHERE r.rule_set = 'first_match' AND (
      (r.match_type = 'prefix' AND starts_with(x.activity_name, r.pattern))
      OR (r.match_type = 'exact' AND x.activity_name = r.pattern)
      OR (r.match_type = 'substring' AND contains(x.activity_name, r.pattern)))
    ORDER BY r.rule_id LIMIT 1), 'Other') AS module_name
  FROM acts x
),
stg AS (
  SELECT c.*,
    CASE WHEN c.converted AND c.converted_at IS NOT NULL AND c.trial_start IS NOT NULL
      THEN {_days('c.trial_start', 'c.converted_at')} END AS days_to_convert,
    m.module_name
  FROM clean c LEFT JOIN act_module m ON c.activity_name IS NOT DISTINCT FROM m.activity_name
),
counts AS (
  SELECT g.organization_id, g.activity_name, m.module_name, g.event_count, g.first_event_ts, g.last_event_ts,
    g.events_first_7_days, g.events_first_14_days, g.events_within_trial,
    o.converted, o.converted_at, o.trial_start, o.trial_end,
    CASE WHEN o.converted AND o.converted_at IS NOT NULL AND o.trial_start IS NOT NULL
      THEN {_days('o.trial_start', 'o.converted_at')} END AS days_to_convert
  FROM (
    SELECT organization_id, activity_name, count(*) AS event_count, min(event_ts) AS first_event_ts,
      max(event_ts) AS last_event_ts,
      count(*) FILTER (WHERE days_into_trial BETWEEN 0 AND 7) AS events_first_7_days,
      count(*) FILTER (WHERE days_into_trial BETWEEN 0 AND 14) AS events_first_14_days,
      count(*) FILTER (WHERE event_within_trial) AS events_within_trial
    FROM keyed GROUP BY organization_id, activity_name
  ) g
  JOIN orgs o ON o.organization_id = g.organization_id
  LEFT JOIN act_module m ON g.activity_name IS NOT DISTINCT FROM m.activity_name
),
goal_base AS (
  SELECT organization_id, min(trial_start) AS trial_start, min(trial_end) AS trial_end, bool_and(converted) AS converted,
    min(converted_at) AS converted_at, min(days_to_convert) AS days_to_convert,
    {_COUNT_EXPRS},
    count(activity_name) AS unique_activities_used,
    sum(event_count)::BIGINT AS total_events
  FROM counts GROUP BY organization_id
),
goal_flags AS (
  SELECT organization_id, trial_start, trial_end, converted, converted_at, days_to_convert,
    {", ".join(GOAL_COUNT_COLUMNS)},
    unique_activities_used, total_events,
    {_FLAG_EXPRS},
    current_timestamp AS created_at
  FROM goal_base
),
goals AS (
  SELECT * EXCLUDE (created_at),
    ({" + ".join(f"{f}::INTEGER" for f in GOAL_FLAGS)})::INTEGER AS goals_completed_count,
    created_at
  FROM goal_flags
),
activation AS (
  SELECT organization_id, trial_start, trial_end, date_trunc('month', trial_start)::TIMESTAMP AS trial_cohort_month,
    converted, converted_at, days_to_convert,
    ({_ALL}) AS trial_activated,
    CASE WHEN ({_ALL}) THEN 'Activated' ELSE 'Not Activated' END AS activation_status,
    CASE WHEN ({_ALL}) AND converted THEN 'Activated & Converted'
         WHEN ({_ALL}) AND NOT converted THEN 'Activated, Not Converted'
         WHEN NOT ({_ALL}) AND converted THEN 'Converted without Activation'
         ELSE 'Not Activated, Not Converted' END AS activation_conversion_segment,
    {", ".join(GOAL_FLAGS)},
    goals_completed_count,
    (CASE {_STAGE} ELSE 5 END)::INTEGER AS sequential_funnel_stage,
    CASE {_BOTTLENECK} ELSE 'None — Fully Activated' END AS first_incomplete_goal,
    coalesce(
      (SELECT t.tier_label FROM engagement_tiers t
       WHERE unique_activities_used >= t.min_activities AND (t.max_activities IS NULL OR unique_activities_used <= t.max_activities)
       ORDER BY t.sort_key LIMIT 1),
      (SELECT t.tier_label FROM engagement_tiers t ORDER BY t.sort_key DESC LIMIT 1)) AS engagement_tier,
    unique_activities_used, total_events, created_at
  FROM goals
),
outcomes AS (SELECT organization_id, coalesce(converted, false) AS conv FROM orgs),
day_events AS (
  SELECT organization_id, floor(greatest(days_into_trial, 0))::INTEGER AS trial_day_int
  FROM keyed WHERE days_into_trial IS NOT NULL
),
membership AS (
  SELECT DISTINCT x.activity_name, r.module_label
  FROM acts x JOIN module_rules r ON r.rule_set = 'membership' AND (
      (r.match_type = 'prefix' AND starts_with(x.activity_name, r.pattern))
      OR (r.match_type = 'exact' AND x.activity_name = r.pattern)
      OR (r.match_type = 'substring' AND contains(x.activity_name, r.pattern)))
  WHERE x.activity_name IS NOT NULL
),
module_users AS (
  SELECT DISTINCT m.module_label AS module, k.organization_id
  FROM keyed k JOIN membership m ON m.activity_name = k.activity_name
),
activity_users AS (
  SELECT c.activity_name, c.organization_id, c.event_count, o.conv
  FROM counts c JOIN outcomes o USING (organization_id) WHERE c.activity_name IS NOT NULL
),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE converted) AS n1 FROM orgs)
"""


def _q(body: str) -> str:
    return BASE + body


CLEAN_TRIAL_EVENTS_SQL = _q("SELECT * FROM clean")
STAGING_EVENTS_SQL = _q("SELECT * FROM stg")
ORG_SUMMARY_SQL = _q("SELECT * FROM orgs")
ORG_ACTIVITY_COUNTS_SQL = _q("SELECT * FROM counts")
MART_TRIAL_GOALS_SQL = _q("SELECT * FROM goals")
MART_TRIAL_ACTIVATION_SQL = _q("SELECT * FROM activation")

NULL_AUDIT_SQL = _q(
    """
SELECT column_name, n_null, 100.0 * n_null / (SELECT count(*) FROM parsed) AS pct_null FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE organization_id IS NULL) AS organization_id,
                  count(*) FILTER (WHERE activity_name IS NULL) AS activity_name,
                  count(*) FILTER (WHERE event_ts IS NULL) AS event_ts,
                  count(*) FILTER (WHERE converted IS NULL) AS converted,
                  count(*) FILTER (WHERE converted_at IS NULL) AS converted_at,
                  count(*) FILTER (WHERE trial_start IS NULL) AS trial_start,
                  count(*) FILTER (WHERE trial_end IS NULL) AS trial_end FROM parsed)
  ON COLUMNS(*) INTO NAME column_name VALUE n_null)
"""
)
DUPLICATE_AUDIT_SQL = _q(
    """
SELECT n_rows, n_rows - n_distinct AS n_duplicates, 100.0 * (n_rows - n_distinct) / n_rows AS pct_duplicates
FROM (SELECT (SELECT count(*) FROM parsed) AS n_rows, (SELECT count(*) FROM clean) AS n_distinct)
"""
)
CONVERSION_CONSISTENCY_AUDIT_SQL = _q(
    """
SELECT count(*) FILTER (WHERE converted AND converted_at IS NULL) AS n_converted_no_ts,
       count(*) FILTER (WHERE NOT converted AND converted_at IS NOT NULL) AS n_unconverted_with_ts
FROM clean
"""
)
TRIAL_WINDOW_AUDIT_SQL = _q(
    """
SELECT count(*) AS n_events, count(DISTINCT organization_id) AS n_orgs,
       count(*) FILTER (WHERE NOT event_within_trial) AS n_outside,
       100.0 * count(*) FILTER (WHERE NOT event_within_trial) / count(*) AS pct_outside
FROM clean
"""
)
MART_KEY_CHECK_SQL = _q(
    """
SELECT t.table_name, t.n_rows, t.n_null_keys, t.n_duplicate_keys,
       (SELECT count(*) FROM clean WHERE organization_id IS NULL) AS n_events_without_key
FROM (
  SELECT 'mart_trial_goals' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE organization_id IS NULL) AS n_null_keys,
         count(organization_id) - count(DISTINCT organization_id) AS n_duplicate_keys FROM goals
  UNION ALL
  SELECT 'mart_trial_activation', count(*), count(*) FILTER (WHERE organization_id IS NULL),
         count(organization_id) - count(DISTINCT organization_id) FROM activation
) t
"""
)
ACTIVITY_COUNTS_GRAIN_CHECK_SQL = _q(
    "SELECT count(*) AS n_rows, count(DISTINCT organization_id) AS n_orgs, count(DISTINCT activity_name) AS n_activities FROM counts"
)
GOAL_COUNT_CHECK_SQL = _q(
    f"""
SELECT "check", actual, NULL::BIGINT AS expected, NULL::BOOLEAN AS ok FROM (
  UNPIVOT (SELECT count(*) AS total_orgs, {", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in GOAL_FLAGS)},
                  count(*) FILTER (WHERE {_ALL}) AS all_goals FROM goals)
  ON COLUMNS(*) INTO NAME "check" VALUE actual)
"""
)
ACTIVATION_CHECK_SQL = _q(
    """
SELECT "check", actual, NULL::DOUBLE AS expected, NULL::BOOLEAN AS ok FROM (
  UNPIVOT (SELECT count(*)::DOUBLE AS total_orgs,
                  count(*) FILTER (WHERE trial_activated)::DOUBLE AS activated,
                  round(100.0 * count(*) FILTER (WHERE trial_activated) / count(*), 1)::DOUBLE AS activation_rate_pct,
                  round(100.0 * count(*) FILTER (WHERE converted) / count(*), 1)::DOUBLE AS conversion_rate_pct,
                  count(*) FILTER (WHERE activation_conversion_segment = 'Activated & Converted')::DOUBLE AS "Activated & Converted",
                  count(*) FILTER (WHERE activation_conversion_segment = 'Activated, Not Converted')::DOUBLE AS "Activated, Not Converted",
                  count(*) FILTER (WHERE activation_conversion_segment = 'Converted without Activation')::DOUBLE AS "Converted without Activation",
                  count(*) FILTER (WHERE activation_conversion_segment = 'Not Activated, Not Converted')::DOUBLE AS "Not Activated, Not Converted"
           FROM activation)
  ON COLUMNS(*) INTO NAME "check" VALUE actual)
"""
)

CONVERSION_RATE_SQL = _q(
    """
SELECT count(*) AS n_orgs, count(*) FILTER (WHERE converted) AS n_converted,
       count(*) - count(*) FILTER (WHERE converted) AS n_not_converted,
       count(*) FILTER (WHERE converted) / count(*) AS conv_rate
FROM orgs
"""
)
COHORT_CONVERSION_SQL = _q(
    """
SELECT strftime(trial_start, '%Y-%m') AS month, count(*) AS n_orgs, count(*) FILTER (WHERE converted) AS n_conv,
       count(*) FILTER (WHERE converted) / count(*) AS conv_rate
FROM orgs WHERE trial_start IS NOT NULL GROUP BY 1
"""
)
ACTIVATION_KPIS_SQL = _q(
    """
SELECT count(*) AS n_orgs,
       avg(coalesce(a.converted, false)::INTEGER) AS conv_rate,
       count(*) FILTER (WHERE a.trial_activated) AS n_activated,
       avg(a.trial_activated::INTEGER) AS activation_rate,
       avg(coalesce(a.converted, false)::INTEGER) FILTER (WHERE a.trial_activated) AS conv_rate_activated,
       avg(coalesce(a.converted, false)::INTEGER) FILTER (WHERE NOT a.trial_activated) AS conv_rate_not_activated,
       quantile_cont(o.whole_days_to_convert, 0.5) FILTER (WHERE a.converted AND o.whole_days_to_convert IS NOT NULL) AS median_days_to_convert
FROM activation a JOIN orgs o USING (organization_id)
"""
)
GOAL_COMPLETION_SQL = _q(
    f"""
SELECT goal, n_orgs, n_orgs / (SELECT count(*) FROM goals) AS rate FROM (
  UNPIVOT (SELECT {", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in GOAL_FLAGS)},
                  count(*) FILTER (WHERE {_ALL}) AS all_goals FROM goals)
  ON COLUMNS(*) INTO NAME goal VALUE n_orgs)
"""
)
GOALS_COMPLETED_DISTRIBUTION_SQL = _q(
    """
SELECT goals_completed_count, count(*) AS n_orgs, count(*) / (SELECT count(*) FROM goals) AS share
FROM goals GROUP BY 1
"""
)
GOALS_COMPLETED_BY_OUTCOME_SQL = _q(
    """
SELECT goals_completed_count, count(*) FILTER (WHERE converted) AS n_converted,
       count(*) FILTER (WHERE converted IS NOT TRUE) AS n_not_converted
FROM goals GROUP BY 1
"""
)
CONVERSION_BY_GOALS_COMPLETED_SQL = _q(
    """
SELECT goals_completed_count, count(*) AS n, avg(coalesce(converted, false)::INTEGER) AS conv_rate,
       avg(coalesce(converted, false)::INTEGER) < (SELECT avg(coalesce(converted, false)::INTEGER) FROM goals) AS below_baseline
FROM goals GROUP BY 1
"""
)
GOALS_WITHIN_TRIAL_SQL = _q(
    """
SELECT goal_id, goal_flag, n_orgs, n_met_all_events, n_met_within_trial, n_met_all_events - n_met_within_trial AS n_lost FROM (
  SELECT g.goal_id, g.goal_flag, (SELECT count(*) FROM goals) AS n_orgs,
    (SELECT count(*) FROM (SELECT organization_id, sum(event_count) FILTER (WHERE activity_name = g.activity_name) AS k
                           FROM counts GROUP BY 1) WHERE coalesce(k, 0) >= g.min_count) AS n_met_all_events,
    (SELECT count(*) FROM (SELECT organization_id, sum(events_within_trial) FILTER (WHERE activity_name = g.activity_name) AS k
                           FROM counts GROUP BY 1) WHERE coalesce(k, 0) >= g.min_count) AS n_met_within_trial
  FROM goal_specs g WHERE g.goal_id IS NOT NULL)
"""
)
ACTIVATION_FUNNEL_SQL = _q(
    """
, stages AS (
  SELECT s.stage, (SELECT count(*) FROM activation WHERE sequential_funnel_stage >= s.stage) AS n_orgs
  FROM range(0, 6) s(stage)
)
SELECT stage::INTEGER AS stage,
  CASE stage WHEN 0 THEN 'Signed up for trial' WHEN 1 THEN 'G1 — Core Scheduling (≥3 shifts)'
    WHEN 2 THEN 'G2 — Schedule Viewed (≥3 times)' WHEN 3 THEN 'G3 — Time Tracking (≥1 punch-in)'
    WHEN 4 THEN 'G4 — Payroll Approval (≥1 approval)' ELSE 'G5 — Team Comms (≥1 message)  [ACTIVATED]' END AS label,
  n_orgs,
  100.0 * n_orgs / (SELECT n_orgs FROM stages WHERE stage = 0) AS pct_of_start,
  coalesce(lag(n_orgs) OVER (ORDER BY stage) - n_orgs, 0) AS n_dropped,
  coalesce(100.0 * (lag(n_orgs) OVER (ORDER BY stage) - n_orgs) / nullif(lag(n_orgs) OVER (ORDER BY stage), 0), 0.0) AS pct_dropped
FROM stages
"""
)
COHORT_ACTIVATION_FUNNEL_SQL = _q(
    """
SELECT strftime(a.trial_start, '%Y-%m') AS month, s.stage::INTEGER AS stage,
  count(*) FILTER (WHERE a.sequential_funnel_stage >= s.stage) AS n_orgs,
  100.0 * count(*) FILTER (WHERE a.sequential_funnel_stage >= s.stage) / count(*) AS pct_of_cohort
FROM activation a CROSS JOIN range(0, 6) s(stage)
WHERE a.trial_start IS NOT NULL GROUP BY 1, 2
"""
)
CONVERSION_BY_FUNNEL_STAGE_SQL = _q(
    """
SELECT sequential_funnel_stage, count(*) AS n, avg(coalesce(converted, false)::INTEGER) AS conv_rate,
  avg(coalesce(converted, false)::INTEGER) / nullif((SELECT avg(coalesce(converted, false)::INTEGER) FROM activation), 0) AS lift_vs_baseline
FROM activation GROUP BY 1
"""
)
BOTTLENECK_RANKING_SQL = _q(
    """
SELECT first_incomplete_goal, count(*) AS n_orgs, 100.0 * count(*) / (SELECT count(*) FROM activation) AS pct
FROM activation GROUP BY 1
"""
)
BOTTLENECK_BY_TIER_SQL = _q(
    """
SELECT engagement_tier, first_incomplete_goal, count(*) AS n_orgs,
  count(*) / sum(count(*)) OVER (PARTITION BY engagement_tier) AS share_of_tier
FROM activation GROUP BY 1, 2
"""
)
SEGMENT_ENGAGEMENT_PROFILE_SQL = _q(
    """
SELECT activation_conversion_segment, count(*) AS n_orgs, count(*) / (SELECT count(*) FROM activation) AS share,
  quantile_cont(total_events, 0.5) AS median_total_events, avg(unique_activities_used) AS mean_unique_activities,
  avg(goals_completed_count) AS mean_goals_completed
FROM activation GROUP BY 1
"""
)
CONVERSION_BY_TIER_SQL = _q(
    """
SELECT engagement_tier, count(*) AS n_orgs, count(*) FILTER (WHERE converted) AS n_converted,
  count(*) FILTER (WHERE converted) / count(*) AS conv_rate
FROM activation GROUP BY 1
"""
)
_YATES = """
  CASE WHEN (a + b) = 0 OR (c + d) = 0 OR (a + c) = 0 OR (b + d) = 0 THEN {empty}
       ELSE (a + b + c + d)::DOUBLE * power(greatest(abs(a::DOUBLE * d - b::DOUBLE * c) - (a + b + c + d) / 2.0, 0), 2)
            / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) END"""
ACTIVATION_CONVERSION_STATISTICS_SQL = _q(
    f"""
SELECT a, b, c, d, {_YATES.format(empty="0.0")} AS chi2,
  a::DOUBLE / nullif(a + b, 0) AS conv_activated, c::DOUBLE / nullif(c + d, 0) AS conv_not_activated,
  (a::DOUBLE / nullif(a + b, 0)) / greatest(c::DOUBLE / nullif(c + d, 0), 0.001) AS lift
FROM (SELECT count(*) FILTER (WHERE trial_activated AND converted) AS a,
             count(*) FILTER (WHERE trial_activated AND converted IS NOT TRUE) AS b,
             count(*) FILTER (WHERE NOT trial_activated AND converted) AS c,
             count(*) FILTER (WHERE NOT trial_activated AND converted IS NOT TRUE) AS d FROM activation)
"""
)
TIME_TO_CONVERT_BY_ACTIVATION_SQL = _q(
    """
SELECT a.trial_activated, count(*) AS n, avg(o.whole_days_to_convert) AS mean,
  quantile_cont(o.whole_days_to_convert, 0.5) AS median, stddev_samp(o.whole_days_to_convert) AS std,
  avg((o.whole_days_to_convert <= 14)::INTEGER) AS share_within_14, avg((o.whole_days_to_convert <= 30)::INTEGER) AS share_within_30
FROM activation a JOIN orgs o USING (organization_id)
WHERE a.converted AND o.whole_days_to_convert IS NOT NULL GROUP BY 1
"""
)
ACTIVITY_MODULE_MEMBERSHIP_SQL = _q("SELECT activity_name, module_label FROM membership")
MODULE_ADOPTION_SQL = _q(
    """
SELECT u.module, count(*) AS n_orgs_using, count(*) / (SELECT n FROM totals) AS adoption,
  avg(o.conv::INTEGER) AS conv_used,
  coalesce(((SELECT n1 FROM totals) - count(*) FILTER (WHERE o.conv))::DOUBLE / nullif((SELECT n FROM totals) - count(*), 0), 0.0) AS conv_not_used,
  avg(o.conv::INTEGER) / greatest(coalesce(((SELECT n1 FROM totals) - count(*) FILTER (WHERE o.conv))::DOUBLE
      / nullif((SELECT n FROM totals) - count(*), 0), 0.0), 0.001) AS lift
FROM module_users u JOIN outcomes o USING (organization_id) GROUP BY 1
"""
)
MODULE_ADOPTION_BY_COHORT_SQL = _q(
    """
, cohort AS (SELECT organization_id, strftime(trial_start, '%Y-%m') AS month, coalesce(converted, false) AS conv FROM orgs WHERE trial_start IS NOT NULL)
SELECT m.month, d.module, m.n_orgs, coalesce(u.n_using, 0) AS n_using, coalesce(u.n_using, 0) / m.n_orgs AS adoption, u.conv_used
FROM (SELECT month, count(*) AS n_orgs FROM cohort GROUP BY 1) m
CROSS JOIN (SELECT DISTINCT module FROM module_users) d
LEFT JOIN (SELECT c.month, mu.module, count(*) AS n_using, avg(c.conv::INTEGER) AS conv_used
           FROM module_users mu JOIN cohort c USING (organization_id) GROUP BY 1, 2) u
  ON u.month = m.month AND u.module = d.module
"""
)
ACTIVITY_ADOPTION_SQL = _q(
    """
SELECT activity_name, count(DISTINCT organization_id) AS n_orgs, count(DISTINCT organization_id) / (SELECT n FROM totals) AS adoption
FROM keyed WHERE activity_name IS NOT NULL GROUP BY 1
"""
)
CONVERSION_BY_ACTIVITY_SQL = _q(
    """
SELECT activity_name, count(*) AS n_orgs, avg(conv::INTEGER) AS conv_rate,
  avg(conv::INTEGER) > (SELECT avg(coalesce(converted, false)::INTEGER) FROM orgs) AS above_baseline
FROM activity_users GROUP BY 1 HAVING count(*) >= 10
"""
)
EARLY_ACTIVITY_CONVERSION_SQL = _q(
    """
, ot AS (SELECT count(*) AS n, count(*) FILTER (WHERE conv) AS n1 FROM (SELECT DISTINCT organization_id, coalesce(converted, false) AS conv FROM counts))
SELECT activity_name, count(*) AS n_early, avg(coalesce(converted, false)::INTEGER) AS conv_early,
  coalesce(((SELECT n1 FROM ot) - count(*) FILTER (WHERE converted))::DOUBLE / nullif((SELECT n FROM ot) - count(*), 0), 0.0) AS conv_not_early,
  avg(coalesce(converted, false)::INTEGER) / greatest(coalesce(((SELECT n1 FROM ot) - count(*) FILTER (WHERE converted))::DOUBLE
      / nullif((SELECT n FROM ot) - count(*), 0), 0.0), 0.001) AS lift
FROM counts WHERE activity_name IS NOT NULL AND events_first_7_days > 0 GROUP BY 1
"""
)
ENGAGEMENT_DEPTH_SQL = _q(
    """
SELECT activity_name, count(*) AS n_orgs_using, quantile_cont(event_count, 0.5) AS median_events,
  avg(event_count) AS mean_events, quantile_cont(event_count, 0.9) AS p90_events
FROM counts WHERE activity_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
"""
)
_DAILY = """
, daily AS (
  SELECT o.converted, d.trial_day_int, count(*) AS event_count,
    count(*) / (SELECT count(*) FROM orgs x WHERE x.converted = o.converted) AS events_per_org
  FROM day_events d JOIN orgs o USING (organization_id)
  WHERE o.converted IS NOT NULL AND d.trial_day_int <= 30 GROUP BY 1, 2
)"""
DAILY_ENGAGEMENT_SQL = _q(_DAILY + "\nSELECT * FROM daily")
DAILY_CHECKPOINTS_SQL = _q(
    _DAILY
    + """
SELECT s.day::INTEGER AS day,
  coalesce((SELECT events_per_org FROM daily WHERE converted AND trial_day_int = s.day), 0.0) AS converted_avg,
  coalesce((SELECT events_per_org FROM daily WHERE NOT converted AND trial_day_int = s.day), 0.0) AS not_converted_avg
FROM (VALUES (0), (1), (3), (7), (14), (21), (28), (30)) s(day)
"""
)
_WEEKS = """
, active_weeks AS (
  SELECT DISTINCT organization_id, (trial_day_int // 7 + 1)::INTEGER AS week FROM day_events WHERE trial_day_int <= 27
)"""
WEEKLY_RETENTION_SQL = _q(
    _WEEKS
    + """
SELECT converted, week, n_active, n_orgs, coalesce(n_active / nullif(n_orgs, 0), 0.0) AS retention FROM (
  SELECT c.converted, w.week::INTEGER AS week,
    (SELECT count(*) FROM active_weeks a JOIN orgs o USING (organization_id) WHERE o.converted = c.converted AND a.week = w.week) AS n_active,
    (SELECT count(*) FROM orgs o WHERE o.converted = c.converted) AS n_orgs
  FROM (VALUES (false), (true)) c(converted) CROSS JOIN range(1, 5) w(week))
"""
)
COHORT_WEEKLY_RETENTION_SQL = _q(
    _WEEKS
    + """
, cohort AS (SELECT organization_id, strftime(trial_start, '%Y-%m') AS month FROM orgs WHERE trial_start IS NOT NULL)
SELECT month, week, n_orgs, n_active, n_active / n_orgs AS retention FROM (
  SELECT m.month, w.week::INTEGER AS week, m.n_orgs,
    (SELECT count(*) FROM active_weeks a JOIN cohort c USING (organization_id) WHERE c.month = m.month AND a.week = w.week) AS n_active
  FROM (SELECT month, count(*) AS n_orgs FROM cohort GROUP BY 1) m CROSS JOIN range(1, 5) w(week))
"""
)
_CONVERTERS = "SELECT whole_days_to_convert AS v FROM orgs WHERE converted AND whole_days_to_convert IS NOT NULL"
TIME_TO_CONVERT_STATS_SQL = _q(
    f"""
SELECT count(*) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.75) AS p75
FROM ({_CONVERTERS})
"""
)
CONVERSION_MILESTONES_SQL = _q(
    f"""
SELECT s.day::INTEGER AS day, count(v) FILTER (WHERE v <= s.day) AS n,
  count(v) FILTER (WHERE v <= s.day) / nullif(count(v), 0) AS share
FROM (VALUES (1), (3), (7), (14), (21), (30)) s(day) LEFT JOIN ({_CONVERTERS}) ON true GROUP BY 1
"""
)
EVENT_VOLUME_SUMMARY_SQL = _q(
    "SELECT min(total_events) AS min, max(total_events) AS max, quantile_cont(total_events, 0.5) AS median FROM orgs"
)


def _histogram(values: str, bins: int, group: str | None, density: bool) -> str:
    g = f"{group}, " if group else ""
    eg = f"e.{group}, " if group else ""
    match = f"e.{group} = v.{group} AND " if group else ""
    pmatch = f"p.{group} = e.{group} AND " if group else ""
    dens = ", coalesce(p.n, 0) / (e.cnt * (e.hi - e.lo)) AS density" if density else ""
    return f"""
, vals AS ({values}),
bounds AS (
  SELECT {g}count(*) AS cnt,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS blo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS bhi
  FROM vals {"GROUP BY " + group if group else ""}
),
edges AS (
  SELECT b.*, r.i, CASE WHEN r.i = 0 THEN b.blo ELSE r.i * ((b.bhi - b.blo) / {bins}.0) + b.blo END AS lo,
    CASE WHEN r.i + 1 = {bins} THEN b.bhi ELSE (r.i + 1) * ((b.bhi - b.blo) / {bins}.0) + b.blo END AS hi
  FROM bounds b CROSS JOIN range(0, {bins}) r(i) WHERE b.cnt > 0
),
placed AS (
  SELECT {eg}e.i, count(*) AS n FROM edges e JOIN vals v
    ON {match}((v.x >= e.lo AND v.x < e.hi) OR (e.i + 1 = {bins} AND v.x = e.hi))
  GROUP BY ALL
)
SELECT {eg}(e.i + 1)::INTEGER AS bin, e.lo, e.hi, coalesce(p.n, 0) AS n{dens}
FROM edges e LEFT JOIN placed p ON {pmatch}p.i = e.i
"""


EVENT_VOLUME_HISTOGRAM_SQL = _q(
    _histogram("SELECT converted, ln(1 + total_events) AS x FROM orgs WHERE converted IS NOT NULL", 40, "converted", True)
)
TIME_TO_CONVERT_HISTOGRAM_SQL = _q(_histogram(f"SELECT v::DOUBLE AS x FROM ({_CONVERTERS})", 30, None, False))
ACTIVITY_BREADTH_HISTOGRAM_SQL = _q(
    """
, vals AS (SELECT converted, unique_acts AS x FROM orgs WHERE converted IS NOT NULL)
SELECT converted, bin, lo, hi, n, n / nullif(n_in, 0) AS density FROM (
  SELECT g.converted, b.bin::INTEGER AS bin, b.bin::DOUBLE AS lo, b.bin + 1.0 AS hi,
    (SELECT count(*) FROM vals v WHERE v.converted = g.converted AND least(v.x, 20) = b.bin AND v.x BETWEEN 1 AND 21) AS n,
    (SELECT count(*) FROM vals v WHERE v.converted = g.converted AND v.x BETWEEN 1 AND 21) AS n_in
  FROM (SELECT DISTINCT converted FROM vals) g CROSS JOIN range(1, 21) b(bin))
"""
)
_PER_ACTIVITY = """
, per AS (
  SELECT activity_name, count(*) AS users, count(*) FILTER (WHERE conv) AS users_conv,
    sum(event_count::DOUBLE) AS sx, sum(event_count::DOUBLE * event_count) AS sxx,
    sum(event_count::DOUBLE * conv::INTEGER) AS sxy
  FROM activity_users GROUP BY 1
),
cells AS (
  SELECT activity_name, users_conv AS a, users - users_conv AS b, (SELECT n1 FROM totals) - users_conv AS c,
    ((SELECT n FROM totals) - (SELECT n1 FROM totals)) - (users - users_conv) AS d
  FROM per
)"""
POINT_BISERIAL_CORRELATIONS_SQL = _q(
    _PER_ACTIVITY
    + """
SELECT p.activity_name,
  CASE WHEN (t.n * p.sxx - p.sx * p.sx) > 0 AND t.n1 > 0 AND t.n1 < t.n
    THEN (t.n * p.sxy - t.n1 * p.sx) / sqrt((t.n * p.sxx - p.sx * p.sx) * (t.n1::DOUBLE * (t.n - t.n1))) END AS correlation
FROM per p CROSS JOIN totals t
"""
)
CHI_SQUARED_STATISTICS_SQL = _q(
    _PER_ACTIVITY
    + f"""
SELECT activity_name, {_YATES.format(empty="NULL")} AS chi2,
  a::DOUBLE / (a + b) AS conv_rate_used, c::DOUBLE / (c + d) AS conv_rate_not_used,
  (a::DOUBLE / (a + b)) / greatest(c::DOUBLE / (c + d), 0.001) AS lift, (a + b) AS n_orgs_using
FROM cells WHERE (a + b) > 0 AND (c + d) > 0 AND (a + c) > 0 AND (b + d) > 0
"""
)
GOAL_SIGNIFICANCE_STATISTICS_SQL = _q(
    f"""
, cells AS (
  SELECT goal,
    count(*) FILTER (WHERE achieved AND conv) AS a, count(*) FILTER (WHERE achieved AND NOT conv) AS b,
    count(*) FILTER (WHERE NOT achieved AND conv) AS c, count(*) FILTER (WHERE NOT achieved AND NOT conv) AS d
  FROM (UNPIVOT (SELECT coalesce(converted, false) AS conv, {", ".join(GOAL_FLAGS)} FROM goals)
        ON {", ".join(GOAL_FLAGS)} INTO NAME goal VALUE achieved)
  GROUP BY 1
)
SELECT goal, (a + b) AS n_achieved, (a + b) / (a + b + c + d) AS completion_rate,
  a::DOUBLE / nullif(a + b, 0) AS conv_achieved, c::DOUBLE / nullif(c + d, 0) AS conv_not_achieved,
  {_YATES.format(empty="0.0")} AS chi2
FROM cells
"""
)
TOP_DEPTH_ACTIVITIES_SQL = _q(
    """
, depth AS (
  SELECT activity_name, count(*) AS n_orgs_using, quantile_cont(event_count, 0.5) AS median_events,
    avg(event_count) AS mean_events, quantile_cont(event_count, 0.9) AS p90_events
  FROM counts WHERE activity_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
)
SELECT (row_number() OVER (ORDER BY median_events DESC NULLS LAST, activity_name))::INTEGER AS rank,
  activity_name, n_orgs_using, median_events, mean_events, p90_events
FROM depth QUALIFY rank <= 12
"""
)
ACTIVATION_BY_TRIAL_LENGTH_SQL = _q(
    f"""
SELECT floor({_days('trial_start', 'trial_end')})::INTEGER AS trial_length_days, count(*) AS n_orgs,
  count(*) FILTER (WHERE trial_activated) AS n_activated,
  count(*) FILTER (WHERE trial_activated) / count(*) AS activation_rate,
  avg(sequential_funnel_stage) AS mean_funnel_stage,
  avg(coalesce(converted, false)::INTEGER) AS conv_rate
FROM activation GROUP BY 1
"""
)
GOAL_COMPLETION_BY_COHORT_SQL = _q(
    f"""
, per AS (
  SELECT strftime(trial_start, '%Y-%m') AS month, count(*) AS n_orgs,
    {", ".join(f"count(*) FILTER (WHERE {f}) AS {f}" for f in GOAL_FLAGS)},
    count(*) FILTER (WHERE {_ALL}) AS all_goals
  FROM activation WHERE trial_start IS NOT NULL GROUP BY 1
)
SELECT month, goal, n_orgs, n_met, n_met / n_orgs AS rate FROM (
  UNPIVOT per ON {", ".join(GOAL_FLAGS)}, all_goals INTO NAME goal VALUE n_met)
"""
)
CONVERSION_TIMING_SQL = _q(
    f"""
SELECT strftime(trial_start, '%Y-%m') AS month, count(*) AS n_converters,
  count(*) FILTER (WHERE {_days('trial_end', 'converted_at')} <= 0) AS n_within_trial,
  count(*) FILTER (WHERE {_days('trial_end', 'converted_at')} <= 0) / count(*) AS share_within_trial,
  quantile_cont({_days('trial_end', 'converted_at')}, 0.5) FILTER (WHERE {_days('trial_end', 'converted_at')} > 0) AS median_days_after_trial_end
FROM orgs
WHERE converted AND converted_at IS NOT NULL AND trial_start IS NOT NULL AND trial_end IS NOT NULL
GROUP BY 1
"""
)
RELOAD_ORG_FEATURES_SQL = _q(
    """
SELECT organization_id, activity_name, count(*) AS event_count
FROM keyed WHERE activity_name IS NOT NULL GROUP BY 1, 2
"""
)
