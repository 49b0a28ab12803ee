"""Run one job over a folder of source tables and store its result.

    python -m farelake dm_monthly_zone_revenue /data/tables /data/out/mart
    python -m farelake --list

The result is written as Parquet to the output path (replacing it); with
``--show`` it is printed instead.  Job names are the functions of
``farelake.plans.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from farelake.plans import jobs
from farelake.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, metavar="N", help="print N rows instead of writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.folder or (args.output is None and args.show is None):
        parser.error("give a job name (see --list), a folder and an output path or --show")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.folder)
    if args.show is not None:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
