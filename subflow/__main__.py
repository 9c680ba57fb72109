"""Command line: run one job over a folder of tables and write its result.

    python -m subflow list
    python -m subflow run full_report --tables /data/tables --out /data/out/full_report

The session comes from spark-submit or a local builder; ``spark.checkpoint.dir``
must name a folder shared by all executors (jobs keep their work there).
"""

from __future__ import annotations

import argparse
import sys

from subflow.plans.catalog import JOBS
from subflow.session import tuned_builder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="subflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding activity.parquet and friends")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    spark = tuned_builder(args.master).getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
