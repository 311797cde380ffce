"""Run one job over a folder of landed tables and write its result as Parquet.

    python -m matchlens JOB DATA_DIR OUTPUT_DIR [--store-dir DIR]

The session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); jobs that keep their own output use the session's
``spark.checkpoint.dir``.  OUTPUT_DIR must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from matchlens import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="matchlens", description="Run one matchlens job.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", help="new folder for the job's result (Parquet)")
    parser.add_argument("--store-dir", help="lasting folder of a job that adds to or replaces its earlier results")
    args = parser.parse_args(argv)
    if args.store_dir and "store_dir" not in inspect.signature(catalog[args.job]).parameters:
        parser.error(f"{args.job} keeps nothing between runs")
    spark = SparkSession.builder.appName(f"matchlens-{args.job}").getOrCreate()
    kept = {"store_dir": args.store_dir} if args.store_dir else {}
    result = catalog[args.job](spark, args.data_dir, **kept)
    result.write.mode("errorifexists").parquet(args.output_dir)
    print(f"{args.job}: {spark.read.parquet(args.output_dir).count()} rows written to {args.output_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
