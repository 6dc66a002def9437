"""Run one job over a tables folder: ``python -m wayfare <job> <tables_dir> [--output PATH]``.

Without ``--output`` the first rows are shown; with it the result is written
as Parquet.  ``spark.checkpoint.dir`` must name a folder every executor can
reach (set it in spark-defaults or with ``--conf`` through spark-submit).
``validate_load_batch`` ends with an error if it finds any violation.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wayfare import jobs


def available_jobs() -> dict:
    """Public functions of :mod:`wayfare.jobs` that take ``(spark, tables_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m wayfare", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wayfare-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        result = spark.read.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    if args.job == "validate_load_batch" and not result.isEmpty():
        raise SystemExit("the batch breaks rules of the stored tables")


if __name__ == "__main__":
    main()
