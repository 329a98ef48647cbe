"""Run one job from the command line.

    python -m staylens kpi_summary /data/hospital --show 20
    python -m staylens fact_encounter_outcomes /data/hospital --output /data/out/fact

Every public function of ``staylens.catalog`` that takes (session, source folder)
is a job. Results are written as Parquet with ``--output`` or printed with
``--show``; ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from staylens import catalog
from staylens.session import build_session


def jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == catalog.__name__ and params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m staylens", description="Run one staylens job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("source_dir", nargs="?", help="folder holding one <table>.parquet per source table")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    spark = build_session(args.master)
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
