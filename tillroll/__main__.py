"""Run one job from the command line.

    python -m tillroll <job> <tables_dir> [--master local[8]] [--as-of "2026-01-01 00:00:00"]
                       [--limit 10] [--out <folder>] [--rows 20]

Without ``--out`` the first ``--rows`` result rows are printed; with it the
whole result is written there as Parquet. ``python -m tillroll --list`` names
every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith(("report_", "_"))
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--as-of", default=None, help="report date, wall clock")
    parser.add_argument("--limit", type=int, default=None, help="top-k size for spender reports")
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"choose a job and a tables folder; jobs: {', '.join(job_names())}")
    spark = build_session(args.master) if args.master else build_session()
    if args.as_of:
        spark.conf.set("tillroll.as_of", args.as_of)
    if args.limit is not None:
        spark.conf.set("tillroll.limit", str(args.limit))
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
