"""Command line: run one report over a tables folder and show it or write it as Parquet.

    python -m crewscore trauma_score /data/service
    python -m crewscore rolling_top /data/service --out /data/reports/rolling_top
    python -m crewscore --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crewscore import jobs
from crewscore.session import build_session


def reports() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crewscore", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available or not args.tables_dir:
        parser.error("give a report from --list and a tables folder")
    spark = build_session(args.master)
    df = available[args.report](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
