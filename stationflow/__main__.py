"""Run one batch job from the command line and store its result as Parquet.

    python -m stationflow list
    python -m stationflow run country_mean_temp --data /data/weather --out /data/out/country_means

``--data`` is the folder holding ``<table>.parquet`` for the tables the job reads;
``--master`` and ``--conf key=value`` pass through to the Spark session, and
``spark.checkpoint.dir`` should name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stationflow.plans import acquisition, analysis, cleaning, climate, end_to_end, neighbours, quality, rawlayer, station_list, stations
from stationflow.session import build_session

MODULES = (analysis, climate, rawlayer, cleaning, stations, station_list, quality, neighbours, acquisition, end_to_end)


def batch_jobs() -> dict[str, object]:
    """Public functions of the plan modules whose first two parameters are ``(spark, data_dir)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stationflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    jobs = batch_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m stationflow list`", file=sys.stderr)
        return 2
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, conf=conf)
    jobs[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
