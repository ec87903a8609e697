"""Run one job from the command line and write its result.

    python -m cardiolake list
    python -m cardiolake critical_beds_dashboard /data/tables --out /data/out/board --format parquet

Jobs are the public functions of ``cardiolake.plans``; each reads the tables under the
data folder. The result is written in the chosen format (parquet, csv or json) or, with
``--show N``, printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardiolake.plans import availability, hosts, ingest, monitoring, runs, streams
from cardiolake.session import build_session

PLAN_MODULES = (availability, hosts, ingest, monitoring, runs, streams)


def jobs() -> dict:
    """Every job: public functions of the plan modules whose first two parameters are
    ``spark`` and ``data_dir``."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardiolake", description="Run a cardiolake job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="output path")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("give a known job and a data folder (see 'list')")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.show:
        result.show(args.show, truncate=False)
    elif args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        parser.error("give --out or --show")
    return 0


if __name__ == "__main__":
    sys.exit(main())
