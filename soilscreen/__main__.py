"""Run one job from the command line and save its result.

    python -m soilscreen --list
    python -m soilscreen exceedances /data/screening /data/out/exceedances

On a cluster, ship the package and submit this file:

    spark-submit --py-files soilscreen.zip soilscreen/__main__.py exceedances /data/screening /data/out/exc

The result is written as Parquet (or CSV with ``--format csv``) to a path that
must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from soilscreen import jobs
from soilscreen.session import build_session
from soilscreen.sources.csv import WRITE_OPTIONS


def available_jobs() -> dict:
    return {
        name.removesuffix("_job"): fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if name.endswith("_job")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="soilscreen", description="Run a soil-screening job with Spark.")
    parser.add_argument("job", nargs="?", help="job name, e.g. exceedances")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result (must not exist)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if args.job not in registry or not args.tables_dir or not args.output:
        parser.error("give a job name from --list, a tables folder and an output path")
    spark = build_session(app_name=f"soilscreen-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.options(**WRITE_OPTIONS).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
