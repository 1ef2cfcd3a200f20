"""Survival curves, forecasts, matching, sessions, patterns and repairs against brute force on made-up trials."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import GOALS, START, as_dicts, event, write_folder
from trialscope.operators import flow, groups, matching, shifts, survival, usage
from trialscope.plans import behaviour, jobs

D, M = dt.timedelta(days=1), dt.timedelta(minutes=1)
SHIFT, VIEW, PUNCH, APPROVE, SAY = (g[3] for g in GOALS[:5])
NAMES = [SHIFT, VIEW, PUNCH, APPROVE, SAY, "Reports.Viewed"]


class Trials:
    """Random trials as a data folder and as plain rows."""

    def __init__(self, spark):
        rng = random.Random(7)
        rows, self.orgs = [], {}
        for i in range(50):
            org, start = f"o{i:02}", START + rng.randrange(80) * D
            converted_at = start + rng.randrange(-1, 60) * D + rng.randrange(1440) * M if rng.random() < 0.4 else None
            converted = True if converted_at else rng.choice([False, False, None, True])
            self.orgs[org] = (converted, converted_at, start)
            names = rng.sample(NAMES, rng.randrange(1, 6))
            for _ in range(rng.randrange(1, 40)):
                at = start + rng.randrange(-2, 35) * D + rng.choice([0, 29, 30, 31, 55, 1435]) * M
                rows.append(event(org, rng.choice([*names, None]), at, converted, converted_at, start))
        rows += rng.sample(rows, 150) + [event(None, SHIFT, START), event("o01", SHIFT, "soon", *self.orgs["o01"][:2], self.orgs["o01"][2])]
        rng.shuffle(rows)
        self.folder = write_folder(spark, rows)
        time = lambda text: dt.datetime.fromisoformat(text) if text != "soon" else None
        self.events = [(r[0], r[1], time(r[2])) for r in set(rows)]
        self.latest = max(t for _, _, t in self.events if t)

    def first_uses(self):
        first = defaultdict(dict)
        for org, name, at in self.events:
            if org and name and at:
                first[org][name] = min(at, first[org].get(name, at))
        for org, uses in first.items():
            converted, converted_at, _ = self.orgs[org]
            yield org, {n: t for n, t in uses.items() if not (converted and converted_at) or t < converted_at}


@pytest.fixture(scope="module")
def trials(spark):
    return Trials(spark)


def kaplan_meier(people):
    """``day -> (at risk, converted, share)`` from pairs of day and outcome."""
    left, out = 1.0, {}
    for day in sorted({d for d, c in people if c}):
        risk, n = sum(d >= day for d, _ in people), sum(d == day and c for d, c in people)
        left *= 1 - n / risk
        out[day] = (risk, n, 1 - left)
    return out


def people_at(trials, now):
    for converted, converted_at, start in trials.orgs.values():
        if start <= now and not (converted and not converted_at):
            done = bool(converted and converted_at <= now)
            age = (now - start) // D
            yield start.strftime("%Y-%m"), max(0, (converted_at - start) // D) if done else age, done, age, converted_at


def test_curve_counts_undecided_trials_while_followed(spark, trials):
    facts = [("a", True, 1), ("b", True, 3), ("c", False, 2), ("d", None, 5)]
    rows = [(o, c, START + n * D if c else None, START if c else START + (5 - n) * D, None) for o, c, n in facts]
    frame = spark.createDataFrame(rows, "organization_id string, converted boolean, converted_at timestamp_ntz, trial_start timestamp_ntz, trial_end timestamp_ntz")
    found = survival.conversion_curve(survival.followed(frame, START + 5 * D)).where("cohort = 'all'").orderBy("day").collect()
    assert [(r["day"], r["n_at_risk"], round(r["share_converted"], 9)) for r in found] == [(1, 4, 0.25), (3, 2, 0.625)]

    people = list(people_at(trials, trials.latest))
    expected = {}
    for cohort in {"all", *(p[0] for p in people)}:
        for day, row in kaplan_meier([(p[1], p[2]) for p in people if cohort in ("all", p[0])]).items():
            expected[cohort, day] = pytest.approx(row)
    assert {(r[0], r[1]): tuple(r)[2:] for r in behaviour.conversion_curve(spark, trials.folder).collect()} == expected


def test_forecast_uses_only_what_was_known(spark, trials):
    now, horizon = START + 60 * D, 20
    people = list(people_at(trials, now))
    curve = kaplan_meier([(p[1], p[2]) for p in people])
    staying = lambda day: 1 - max([row for d, row in curve.items() if d <= day], default=(0, 0, 0.0), key=lambda r: r[2])[2]
    oldest, expected = max(p[3] for p in people), defaultdict(lambda: [0, 0, 0.0, 0])
    for cohort, _, done, age, converted_at in people:
        if not done:
            row = expected[cohort]
            row[0] += 1
            if age + horizon <= oldest:
                row[1] += 1
                row[2] += 1 - staying(age + horizon) / staying(age)
                row[3] += bool(converted_at and now < converted_at <= now + horizon * D)
    found = {r[0]: tuple(r)[1:] for r in behaviour.conversion_forecast(spark, trials.folder, now, horizon).collect()}
    assert found == {c: (n, k, pytest.approx(e) if k else None, later) for c, (n, k, e, later) in expected.items()}
    unknown = behaviour.conversion_forecast(spark, trials.folder, trials.latest - D, 2).collect()
    assert unknown and all(r["n_converted_later"] is None for r in unknown)


def test_partners_undo_a_confounder(spark):
    rng = np.random.default_rng(5)
    busy = rng.gamma(2.0, 1.0, 16_000)
    events = np.expm1(busy).astype(int)
    chance = 1 / (1 + np.exp(2.5 - 1.2 * busy))
    met, converted = rng.random(len(busy)) < chance, rng.random(len(busy)) < chance
    rows = [("g", f"o{i}", bool(m), bool(c), math.log1p(e), math.log1p(min(e, 9)), 1.0, "2024-01") for i, (m, c, e) in enumerate(zip(met, converted, events))]
    frame = spark.createDataFrame(rows, "goal string, organization_id string, met boolean, converted boolean, log_events double, log_activities double, start_month double, month string")
    pairs = matching.close_pairs(matching.estimated_chances(frame)).collect()
    assert len(pairs) > 3000
    assert len({p["met_id"] for p in pairs} | {p["other_id"] for p in pairs}) == 2 * len(pairs)
    at = lambda key: np.array([int(p[key][1:]) for p in pairs])
    assert met[at("met_id")].all() and not met[at("other_id")].any()
    naive = converted[met].mean() - converted[~met].mean()
    paired = converted[at("met_id")].mean() - converted[at("other_id")].mean()
    assert naive > 0.3 and abs(paired) < 0.05
    assert abs(np.log1p(events)[at("met_id")] - np.log1p(events)[at("other_id")]).mean() < 0.1


def test_matched_effect_counts_pairs(spark, trials, out_dir):
    rows = as_dicts(behaviour.matched_goal_effect(spark, trials.folder, out_dir), "goal")
    pairs = spark.read.parquet(f"{out_dir}/pairs").collect()
    assert set(rows) == {g[2] for g in GOALS[:5]} and sum(r["n_pairs"] for r in rows.values()) == len(pairs)
    for goal, row in rows.items():
        won = [bool(trials.orgs[p["met_id"]][0]) - bool(trials.orgs[p["other_id"]][0]) for p in pairs if p["goal"] == goal]
        assert (row["n_only_met"], row["n_only_other"]) == (won.count(1), won.count(-1))
        assert row["difference"] == (pytest.approx(sum(won) / len(won)) if won else None)
    assert {r["moment"] for r in spark.read.parquet(f"{out_dir}/balance").collect()} == {"before pairing", "after pairing"}


@pytest.mark.parametrize("minutes", [30, 1440])
def test_sessions_match_brute_force(spark, trials, minutes):
    expected, by_org = {}, defaultdict(list)
    for org, name, at in trials.events:
        if org and at:
            by_org[org].append((at, name))
    for org, uses in by_org.items():
        uses.sort(key=lambda u: u[0])
        cuts = [0, *[i for i in range(1, len(uses)) if uses[i][0] - uses[i - 1][0] > minutes * M], len(uses)]
        for a, b in zip(cuts, cuts[1:]):
            first, last = uses[a][0], uses[b - 1][0]
            week = max(1, 1 + (first - trials.orgs[org][2]) // (7 * D))
            expected[org, first] = (last, (last - first) / M, b - a, len({n for _, n in uses[a:b] if n}), week)
    rows = behaviour.usage_sessions(spark, trials.folder, minutes * M).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_paths_match_brute_force(spark, trials):
    followers = defaultdict(list)
    for org, uses in trials.first_uses():
        for n in range(2, len(uses) + 1):
            for path in itertools.permutations(uses, n):
                if all(uses[a] < uses[b] for a, b in zip(path, path[1:])):
                    followers[path].append(bool(trials.orgs[org][0]))
    total, converted = len(trials.orgs), sum(bool(c) for c, _, _ in trials.orgs.values())
    expected = {}
    for path, won in followers.items():
        if len(won) / total >= 0.05:
            rate, others = sum(won) / len(won), (converted - sum(won)) / (total - len(won))
            expected[path] = pytest.approx((len(won), len(won) / total, rate, rate / max(others, 0.001)))
    rows = behaviour.adoption_paths(spark, trials.folder).collect()
    assert {tuple(r[0]): tuple(r)[1:] for r in rows} == expected and max(map(len, expected)) > 2


def test_bundles_match_brute_force(spark, trials):
    sets = defaultdict(set)
    for org, name, _ in trials.events:
        if org and name:
            sets[org].add(name)
    total = len(trials.orgs)
    using = lambda names: sum(set(names) <= s for s in sets.values())
    expected = {}
    for n in range(2, len(NAMES) + 1):
        for names in itertools.combinations(sorted(NAMES), n):
            for then in names:
                given = tuple(x for x in names if x != then)
                if using(names) / total >= 0.1 and using(names) / using(given) >= 0.5:
                    confidence = using(names) / using(given)
                    expected[given, then] = pytest.approx((using(names), using(names) / total, confidence, confidence * total / using([then])))
    rows = behaviour.activity_bundles(spark, trials.folder).collect()
    assert {(tuple(r[0]), r[1]): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected) > 5


def test_module_chain_is_solved(spark, out_dir):
    steps = [("start", None, "module", "A", 2), ("module", "A", "module", "B", 1), ("module", "A", "lost", None, 1), ("module", "B", "converted", None, 1)]
    frame = spark.createDataFrame(steps, "from_kind string, from_module string, to_kind string, to_module string, n bigint")
    assert {r[0]: tuple(r)[1:] for r in flow.module_losses(frame).collect()} == {"A": (2, 1, 0.5, 0.5, 1.0), "B": (1, 0, 0.0, 1.0, 1.0)}
    late = START + 3 * D
    folder = write_folder(spark, [
        event("a", PUNCH, START + 1 * D, True, late), event("a", SHIFT, START, True, late), event("a", SAY, START + 5 * D, True, late),
        event("b", None, START), event("b", SHIFT, START), event("c", SHIFT, "soon"),
    ])
    behaviour.module_losses(spark, folder, out_dir)
    journeys = {tuple(r) for r in spark.read.parquet(f"{out_dir}/steps").collect()}
    assert journeys == {
        ("start", None, "module", "Scheduling", 1), ("module", "Scheduling", "module", "Time & Attendance", 1), ("module", "Time & Attendance", "converted", None, 1),
        ("start", None, "module", "Other", 1), ("module", "Other", "module", "Scheduling", 1), ("module", "Scheduling", "lost", None, 1), ("start", None, "lost", None, 1),
    }


def test_planted_groups_are_found(spark):
    rng, rows = random.Random(2), []
    for i in range(60):
        kind = 0 if i < 30 else 1 if i < 50 else 2
        times = rng.choice([1, 7])
        rows += [(f"o{i}", f"{kind}-{j}", n * times) for j, n in enumerate([rng.choice([9, 10, 11]), 5, 1])]
    rows += [("quiet", None, 4)]
    rollup = spark.createDataFrame(rows, "organization_id string, activity_name string, event_count bigint")
    facts = rollup.selectExpr("organization_id", "organization_id like 'o5%' as converted").distinct()
    found = {r[0]: tuple(r)[1:] for r in groups.organisation_groups(rollup, facts).collect()}
    assert found.pop("quiet") == (None, None, None, None)
    expected = [(1, 30, pytest.approx(1 / 30), "0-0"), (2, 20, 0.0, "1-0"), (3, 10, 1.0, "2-0")]
    assert all(found[f"o{i}"] == expected[0 if i < 30 else 1 if i < 50 else 2] for i in range(60))


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(8)
    for n in (1, 2, 5, 9):
        for _ in range(20):
            x = np.round(rng.random(n) + (np.arange(n) > n // 2) * rng.choice([0, 3]), 1)
            price = 3 * np.mean(np.diff(x) ** 2) / 2 * math.log(n) if n > 1 else 0
            def cost(cuts):
                bounds = [0, *cuts, n]
                return round(sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + price * len(cuts), 9), len(cuts), cuts
            options = [cost(c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
            assert tuple(shifts.level_cuts(x)) == min(options)[2]
    assert shifts.level_cuts(np.full(90, 0.1) * 3) == []


def test_a_drop_in_engagement_is_dated(spark):
    rng, rows = random.Random(4), []
    for i in range(400):
        start = START + rng.randrange(60) * D
        for day in range(31):
            at = start + day * D
            if rng.random() < (0.9 if day < 10 else 0.5) * (1.0 if at < START + 50 * D else 0.5):
                rows.append(event(f"o{i}", SHIFT, at, start=start))
    found = behaviour.engagement_shifts(spark, write_folder(spark, rows)).orderBy("start_date").collect()
    assert len(found) == 2 and abs(found[1]["start_date"] - (START + 50 * D).date()) <= D and found[1]["change"] < -0.3


def test_ranges_are_answered_from_stored_days(spark, trials, out_dir):
    a, b = (START + 20 * D).date(), (START + 45 * D).date()
    daily = Counter((n, o, t.date()) for o, n, t in trials.events if o and n and t)
    rows = as_dicts(behaviour.date_range_usage(spark, trials.folder, a, b, out_dir), "activity_name")
    for name in NAMES:
        inside = sorted(n for (x, _, day), n in daily.items() if x == name and a <= day <= b)
        orgs = {o for x, o, day in daily if x == name and a <= day <= b}
        row = rows[name]
        assert (row["n_events"], row["n_orgs"]) == (sum(inside), len(orgs))
        for q, value in ((0.5, row["median_daily_events"]), (0.9, row["p90_daily_events"])):
            assert sum(n <= value for n in inside) >= q * len(inside) - 1 and sum(n >= value for n in inside) >= (1 - q) * len(inside) - 1

    path = f"{out_dir}/daily_usage"
    day = next(d for _, _, d in daily if a <= d <= b)
    stored = lambda: {r["date"]: r["n"] for r in spark.read.parquet(path).groupBy("date").agg({"n_events": "sum"}).withColumnRenamed("sum(n_events)", "n").collect()}
    before = stored()
    nothing = spark.createDataFrame([], "organization_id string, activity_name string, event_ts timestamp_ntz")
    usage.store_summaries(usage.daily_summaries(nothing), path, [day])
    assert stored() == {**before, day: None}


def test_history_ends_as_the_mart(spark, trials, out_dir):
    rows = behaviour.activation_history(spark, trials.folder, out_dir).collect()
    status = ("goals_completed_count", "sequential_funnel_stage", "first_incomplete_goal", "trial_activated")
    mart = as_dicts(jobs.mart_trial_activation(spark, trials.folder), "organization_id")
    by_org = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["version"]):
        by_org[r["organization_id"]].append(r)
    assert set(by_org) == set(mart)
    for org, versions in by_org.items():
        assert [v["version"] for v in versions] == list(range(1, len(versions) + 1))
        assert versions[0]["valid_from"] is None and versions[0]["goals_completed_count"] == 0 and versions[-1]["valid_to"] is None
        assert all(x["valid_to"] == y["valid_from"] and x["goals_completed_count"] < y["goals_completed_count"] for x, y in zip(versions, versions[1:]))
        if org != "o01":  # one of its events has no time
            assert all(versions[-1][c] == mart[org][c] for c in status)


def test_misspelt_goals_are_recognised(spark, out_dir):
    folder = write_folder(spark, [
        event("a", SHIFT, START), event("a", f" {SHIFT.lower()}​", START), event("a", SHIFT.upper(), START + 1 * D), event("a", SHIFT[:-1], START + 2 * D),
        event("a", SHIFT[:-2], START + 3 * D), event("b", "PunchClock.PunchedOu", START), event("b", "ＰunchClock.PunchedIn", START), event("c", PUNCH, START),
        event("c", PUNCH.lower(), START), event(None, SHIFT.lower(), START),
    ])
    rows = behaviour.repaired_goal_counts(spark, folder, out_dir).collect()
    assert sorted(map(tuple, rows)) == [("a", 1, "goal_1_core_scheduling", 1, 3, False, True), ("b", 3, "goal_3_time_tracking", 0, 1, False, True)]
    names = as_dicts(spark.read.parquet(f"{out_dir}/repaired_names"), "activity_name")
    assert names["PunchClock.PunchedOu"]["repaired_name"] == "PunchClock.PunchedOut" and names[SHIFT.lower()]["n_events"] == 1 and SHIFT[:-2] not in names


def test_problem_rows_say_what_is_wrong(spark, out_dir):
    good = event("a", SHIFT, START)
    bad = (None, None, "2024-1-1", None, "never", "", None)
    late, early = ("a", SHIFT, good[2], True, None, *good[5:]), ("a", SHIFT, good[2], False, good[5], *good[5:])
    rows = {tuple(r)[:7]: (r["n_rows"], r["problems"]) for r in behaviour.export_problem_rows(spark, write_folder(spark, [good, bad, bad, late, early]), out_dir).collect()}
    assert rows == {
        bad: (2, ["missing_organization", "missing_activity", "missing_outcome", "bad_event_ts", "bad_trial_start", "bad_trial_end", "bad_converted_at"]),
        late: (1, ["converted_without_time"]), early: (1, ["time_without_conversion"]),
    }
