"""Run one job from the command line.

    python -m tidewater purchases.purchases_daily_best_seller /data/tables --show 20
    python -m tidewater weblogs.access_log_error_rate_hourly /data/tables --out /data/reports/errors

The job is named ``<plans module>.<function>``; it is called with the Spark
session and the tables folder.  The result is shown, or written as Parquet
with ``--out`` (to a folder that must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, for example purchases.purchases_daily_total")
    job = getattr(importlib.import_module(f"tidewater.plans.{module}"), function, None)
    if job is None:
        raise SystemExit(f"no job {function} in tidewater.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> under tidewater.plans")
    parser.add_argument("tables_dir", help="folder holding one Parquet file per table")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tidewater {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
