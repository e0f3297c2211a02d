"""Run one job from the command line.

    python -m orderlake plans.revenue.daily_revenue_by_store /data/landed
    python -m orderlake plans.profiles.null_audit /data/landed --show 30
    python -m orderlake plans.selections.outlier_rows /data/landed --out /data/reports/outliers

The job is named by its module path under `orderlake` and receives the
SparkSession and the folder of landed tables.  Its result is shown, or
written as Parquet to `--out`.  The session is built from the usual Spark
settings (spark-submit options or spark-defaults).
"""

from __future__ import annotations

import argparse
import importlib


def resolve(name: str):
    """The job function at `orderlake.<module path>.<function>`."""
    module, _, function = name.rpartition(".")
    return getattr(importlib.import_module(f"orderlake.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m orderlake", description="Run one orderlake job.")
    parser.add_argument("job", help="module path of the job, e.g. plans.revenue.daily_revenue_by_store")
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orderlake {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
