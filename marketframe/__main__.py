"""Run one job over an input folder from the command line.

    python -m marketframe market_breadth /data/landing --show 20
    spark-submit --py-files marketframe.zip marketframe/__main__.py screen_reversals /data/landing --out /data/out/signals

Every job of :mod:`marketframe.plans` that takes ``(spark, data_dir)`` is
available by its function name; ``--list`` prints them.  The result is
written as Parquet to ``--out`` (replacing it), or a sample is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import DataFrame, SparkSession

import marketframe.plans


def available_jobs() -> dict:
    """Public functions of the plan modules whose first parameters are ``spark, data_dir``."""
    jobs = {}
    for info in pkgutil.iter_modules(marketframe.plans.__path__):
        module = importlib.import_module(f"marketframe.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, as listed by --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landing tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"marketframe {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
