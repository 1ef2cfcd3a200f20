"""Command line: run one query or job over a data folder and show or save its result.

    python -m trialscope activation_funnel /data/trials
    python -m trialscope refresh_trial_marts /data/trials --out /shared/trials/result
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from trialscope.plans import analyses, behaviour, catalogue, jobs, journeys, reports


def available() -> dict:
    found = {}
    for module in (reports, jobs, analyses, journeys, behaviour, catalogue):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    queries = available()
    parser = argparse.ArgumentParser(prog="trialscope", description="Trial analytics on Spark.")
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("data_dir", help="folder with trial_events, goal_specs, module_rules, engagement_tiers")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args()

    spark = SparkSession.builder.appName(f"trialscope-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
