"""Command line: run one job over a data folder and store its result.

    python -m impactlens release_comparison /data/forum /out/release_comparison
    python -m impactlens --list

The result is written as Parquet (or ``--format json|csv``) to the output
folder, which must not exist yet unless ``--replace`` is given. The session
comes from the usual Spark
settings (``spark-submit`` flags or ``spark-defaults.conf``); set
``spark.checkpoint.dir`` to shared storage for jobs that keep state.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from impactlens.plans import activity, analysis, archive, extract, quality, storage, study
from impactlens.streaming import jobs as streaming

_MODULES = (analysis, activity, quality, archive, extract, storage, study, streaming)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public (spark, root) jobs of the plan and streaming modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="impactlens", description=__doc__.splitlines()[0])
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(jobs)))
        return
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job to run (--list prints them all)")
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--replace", action="store_true", help="replace an existing output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"impactlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.root)
    writer = result.write.mode("overwrite" if args.replace else "errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
