"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query over the same folder."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("trial_events", "goal_specs", "module_rules", "engagement_tiers")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, bool):  # Decimal
        return round(float(v), 6) + 0.0
    return v


def normalise(rows, cols=None, keep=None):
    idx = range(len(rows[0])) if rows and keep is None else [cols.index(k) for k in keep or []]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=repr)


def compare(df, data_dir: str, sql: str, columns: list[str] | None = None):
    """Return a list of differences (empty when equal)."""
    cols, expected = duckdb_rows(data_dir, sql)
    # created_at is the time of the run, which the SQL can't know
    keep = columns or [c for c in cols if c != "created_at"]
    got_cols = df.columns
    problems = []
    if columns is None and list(got_cols) != list(cols):
        problems.append(f"columns differ: spark={got_cols} duckdb={cols}")
        return problems
    got = normalise([tuple(r) for r in df.select(*keep).collect()], keep, keep)
    exp = normalise(expected, cols, keep)
    if len(got) != len(exp):
        problems.append(f"row count spark={len(got)} duckdb={len(exp)}")
    got_c, exp_c = Counter(got), Counter(exp)
    missing = sorted((exp_c - got_c).elements(), key=repr)
    extra = sorted((got_c - exp_c).elements(), key=repr)
    if missing or extra:
        problems.append(f"{len(missing)} rows only in duckdb, e.g. {missing[:3]}; {len(extra)} only in spark, e.g. {extra[:3]}")
    return problems
