"""Run one job from the command line and write its result as Parquet.

    python -m trendlens <job> <tables folder> <output folder>
    spark-submit --py-files trendlens.zip trendlens/__main__.py <job> <tables> <output>

Jobs are the functions of trendlens.plans.observations, .rows and .lines; names
are listed by ``python -m trendlens --list``.
"""

from __future__ import annotations

import argparse
import inspect
import os

from pyspark.sql import SparkSession

from trendlens.plans import lines, observations, rows
from trendlens.session import size_shuffles_for


def jobs() -> dict:
    out = {}
    for module in (observations, rows, lines):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if not (args.tables and args.output):
        parser.error("tables and output folders are required")
    spark = SparkSession.builder.appName(f"trendlens-{args.job}").getOrCreate()
    size_shuffles_for(spark, args.tables)
    fn = available[args.job]
    if "output" in inspect.signature(fn).parameters:
        fn(spark, args.tables, os.path.join(args.output, "files"))
    else:
        fn(spark, args.tables).write.mode("overwrite").parquet(os.path.join(args.output, "result"))


if __name__ == "__main__":
    main()
