"""Written outputs: lossless CSV round trip, idempotent reruns, key failures keep old marts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import START, event, write_folder
from trialscope.operators.checks import KeyViolation
from trialscope.plans import analyses, jobs
from trialscope.plans.base import TrialData


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_feature_matrix_round_trip_keeps_odd_names(spark, out_dir):
    import datetime as dt

    names = ["Scheduling.Shift.Created", "scheduling.shift.created", " Padded.Name ", "Ünïcode.Äctivity", "with,comma", 'with"quote']
    rows = [event("o1", n, START + dt.timedelta(microseconds=123457 + i)) for i, n in enumerate(names)]
    rows += [event("o2", names[0], START + dt.timedelta(hours=2))]
    folder = write_folder(spark, rows)
    long = jobs.reload_org_features(spark, folder, out_dir)
    clean = TrialData(spark, folder).clean
    expected = clean.where(F.col("activity_name").isNotNull()).groupBy("organization_id", "activity_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count")
    )
    assert _rows(long) == _rows(expected)
    matrix = jobs.read_feature_matrix_csv(spark, os.path.join(out_dir, "csv"))
    first = {r["organization_id"]: r["first_event_ts"] for r in matrix.collect()}
    assert first["o1"].microsecond == 123457


def test_refresh_is_idempotent_and_key_failure_keeps_previous(spark, out_dir):
    rows = [event(f"o{i}", "Scheduling.Shift.Created", START) for i in range(3)]
    folder = write_folder(spark, rows)
    first = _rows(jobs.refresh_trial_marts(spark, folder, out_dir, as_of="2025-01-01 00:00:00"))
    second = _rows(jobs.refresh_trial_marts(spark, folder, out_dir, as_of="2025-01-01 00:00:00"))
    assert first == second and len(first) == 3

    bad = write_folder(spark, rows + [event(None, "X", START)])
    d = TrialData(spark, bad)
    duplicated = d.goals.unionByName(d.goals)
    goals_mart = os.path.join(out_dir, "marts", "mart_trial_goals")
    assert spark.read.parquet(goals_mart).count() == 3
    with pytest.raises(KeyViolation):
        jobs.publish_keyed(duplicated, goals_mart, os.path.join(out_dir, "scratch"))
    kept = spark.read.parquet(goals_mart)
    assert kept.count() == 3


def test_a_stopped_refresh_leaves_both_marts(spark, out_dir, monkeypatch):
    read = lambda name: _rows(spark.read.parquet(os.path.join(out_dir, "marts", name)))
    old, new = (write_folder(spark, [event(f"o{i}", "Scheduling.Shift.Created", START) for i in range(n)]) for n in (2, 3))
    jobs.refresh_trial_marts(spark, old, out_dir, as_of="2025-01-01 00:00:00")
    before = [read(n) for n in ("mart_trial_goals", "mart_trial_activation")]
    write = jobs.write_parquet

    def stopping(df, path):
        if path.endswith("mart_trial_activation"):
            raise InterruptedError(path)
        write(df, path)

    monkeypatch.setattr(jobs, "write_parquet", stopping)
    with pytest.raises(InterruptedError):
        jobs.refresh_trial_marts(spark, new, out_dir, as_of="2025-01-01 00:00:00")
    assert [read(n) for n in ("mart_trial_goals", "mart_trial_activation")] == before
    monkeypatch.undo()
    jobs.refresh_trial_marts(spark, new, out_dir, as_of="2025-01-01 00:00:00")
    assert len(read("mart_trial_goals")) == len(read("mart_trial_activation")) == 3


def test_a_large_csv_is_read_by_many_tasks(spark, out_dir):
    from trialscope.sources.storage import write_csv
    from trialscope.sources.tables import read_raw_events, read_raw_events_csv

    raw = read_raw_events(spark, write_folder(spark, [event(f"o{i}", "X", START) for i in range(20_000)]))
    write_csv(raw.coalesce(1), out_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split = read_raw_events_csv(spark, out_dir, multi_line=False)
        assert split.rdd.getNumPartitions() > 3 and split.exceptAll(raw).isEmpty() and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_cleaning_job_writes_parquet_csv_and_audits(spark, out_dir):
    rows = [event("o1", "X", START), event("o1", "X", START), event("o1", "Y", "N/A")]
    folder = write_folder(spark, rows)
    clean = jobs.clean_trial_events(spark, folder, out_dir)
    assert clean.count() == 2
    assert set(os.listdir(os.path.join(out_dir, "audits"))) >= {"null_audit", "duplicate_audit", "trial_window_audit"}
    dup = spark.read.parquet(os.path.join(out_dir, "audits", "duplicate_audit")).collect()[0]
    assert (dup["n_rows"], dup["n_duplicates"]) == (3, 1)
    csv = spark.read.option("header", True).csv(os.path.join(out_dir, "csv"))
    assert csv.count() == 2


def test_clean_csv_is_compressed(spark, out_dir):
    folder = write_folder(spark, [event("o1", "X", START), event("o2", "Y", START)])
    jobs.clean_trial_events(spark, folder, out_dir)
    parts = [name for name in os.listdir(os.path.join(out_dir, "csv")) if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)


def test_clean_and_raw_csv_round_trips(spark, out_dir):
    import datetime as dt

    from trialscope.sources.storage import write_csv
    from trialscope.sources.tables import read_clean_events, read_raw_events, read_raw_events_csv

    rows = [
        event("o1", " spaced ", START + dt.timedelta(microseconds=7)),
        event("o1", 'say "hi"', START + dt.timedelta(days=2)),
        event("o2", None, "N/A"),
        event(None, "X", START),
    ]
    folder = write_folder(spark, rows)
    clean = jobs.clean_trial_events(spark, folder, out_dir)
    assert _rows(read_clean_events(spark, os.path.join(out_dir, "csv"))) == _rows(clean)
    raw = read_raw_events(spark, folder)
    write_csv(raw, os.path.join(out_dir, "raw_csv"))
    assert _rows(read_raw_events_csv(spark, os.path.join(out_dir, "raw_csv"))) == _rows(raw)


def test_analyses_write_sections_and_agree_with_reports(spark, small_dir, out_dir):
    from trialscope.plans import analyses, reports

    summary = {(r["section"], r["metric"]): r["value"] for r in analyses.product_metrics_report(spark, small_dir, out_dir).collect()}
    base = reports.conversion_rate(spark, small_dir).collect()[0]
    assert summary[("conversion", "n_orgs")] == base["n_orgs"]
    assert summary[("conversion", "conv_rate")] == base["conv_rate"]
    assert {"activation_funnel", "weekly_retention", "module_adoption"} <= set(os.listdir(os.path.join(out_dir, "sections")))


def test_feature_matrix_can_be_written_with_names_that_differ_in_case(spark, out_dir):
    folder = write_folder(spark, [event("o1", "Shift.Saved", START), event("o1", "shift.saved", START), event("o2", "X", START)])
    matrix = jobs.org_feature_matrix(spark, folder, os.path.join(out_dir, "job"))
    assert {"Shift.Saved", "shift.saved"} <= set(matrix.columns)
    matrix.write.parquet(os.path.join(out_dir, "copy"))
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    long = jobs.reload_org_features(spark, folder, os.path.join(out_dir, "long"))
    assert long.where("event_count = 1").count() == 3


def test_matrix_rows_are_stored_without_zeros_and_take_any_name(spark, out_dir):
    from trialscope.operators import rollups

    names = [f"trace {i:03d}" for i in range(200)] + ["with`backtick"]
    folder = write_folder(spark, [event(f"o{i % 50}", n, START) for i, n in enumerate(names)] + [event("none", None, START)])
    d = TrialData(spark, folder)
    lists = rollups.feature_lists(d.rollup, d.facts, names)
    assert {r["organization_id"]: len(r["used"]) for r in lists.collect()} == {"o0": 5, "none": 0} | {f"o{i}": 4 for i in range(1, 50)}
    rows = {r["organization_id"]: r for r in jobs.org_feature_matrix(spark, folder, out_dir).collect()}
    for i, n in enumerate(names):
        assert [o for o, r in rows.items() if r[n]] == [f"o{i % 50}"]
    assert all(r[n] is not None for r in rows.values() for n in names)


def test_a_matrix_of_very_many_activities_is_read_back(spark, out_dir):
    names = [f"a{i}" for i in range(21_000)]
    header, row = ",".join(["organization_id", *names]), ",".join(["o1", "3", *["0"] * 20_998, "2"])
    spark.createDataFrame([(f"{header}\n{row}",)], "value string").coalesce(1).write.text(out_dir + "/csv")
    matrix = jobs.read_feature_matrix_csv(spark, out_dir + "/csv")
    assert _rows(matrix.select("organization_id", "a0", "a1", "a20999")) == [("o1", 3, 0, 2)]


def test_clean_stream_compares_with_its_table_and_repeats_a_stopped_batch(spark, out_dir):
    from trialscope.streaming.jobs import stream_clean_events

    source, out, progress = (os.path.join(out_dir, n) for n in ("source", "out", "progress"))
    days = [[event("o1", "X", START), event("o1", "X", START), event(None, None, "N/A")],
            [event("o1", "X", START), event(None, None, "N/A"), event("o2", "Y", START)]]
    for i, rows in enumerate(days):
        raw = TrialData(spark, write_folder(spark, rows)).raw
        raw.write.parquet(os.path.join(source, f"day_{i}"))
        clean = stream_clean_events(spark, os.path.join(source, "*"), out, progress)
    expected = _rows(clean)
    assert len(expected) == 3 and not os.path.exists(os.path.join(progress, "state"))
    # As after a stop between the write of the last batch and the note that it is done.
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(progress, "commits", name))
    assert _rows(stream_clean_events(spark, os.path.join(source, "*"), out, progress)) == expected


def test_dashboard_cleans_the_export_once_for_both_rollups(spark, monkeypatch):
    from helpers import START, event, write_folder
    from trialscope.operators import rollups
    from trialscope.plans import analyses

    read = {}
    for name in ("event_totals", "day_totals"):

        def watched(clean, name=name, summed=getattr(rollups, name)):
            read[name] = clean.inputFiles()
            return summed(clean)

        monkeypatch.setattr(rollups, name, watched)
    analyses.dashboard_metrics(spark, write_folder(spark, [event("o1", "X", START), event("o2", "X", START)]))
    assert set(read) == {"event_totals", "day_totals"}
    assert not [f for files in read.values() for f in files if "trial_events.parquet" in f]


def test_cleaning_stores_the_events_once_in_each_format(spark, out_dir):
    folder = write_folder(spark, [event("o1", "X", START), event("o1", "X", START), event(None, "X", START)])
    result = jobs.run_cleaning(spark, TrialData(spark, folder).raw, out_dir)
    assert sorted(os.listdir(out_dir)) == ["audits", "csv", "parquet"]
    assert tuple(result.audits["duplicate_audit"].first()) == (3, 1, 100 / 3)
    nulls = {r["column_name"]: r["n_null"] for r in result.audits["null_audit"].collect()}
    assert (nulls["organization_id"], nulls["activity_name"], nulls["converted_at"]) == (1, 0, 3)


def test_a_report_stores_the_events_of_an_organisation_together(spark, out_dir):
    folder = write_folder(spark, [event(f"o{i % 40:02}", f"X{i}", START) for i in range(400)])
    analyses._materialise(TrialData(spark, folder), out_dir)
    stored = spark.read.parquet(os.path.join(out_dir, "layers", "clean")).select("organization_id", "_metadata.file_path", "_metadata.row_index")
    files = {}
    for org, name, _ in sorted(map(tuple, stored.collect()), key=lambda r: (r[1], r[2])):
        files.setdefault(name, []).append(org)
    assert all(orgs == sorted(orgs) for orgs in files.values())
