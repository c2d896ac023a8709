"""Command line: run one named job over a folder of Parquet tables.

    spark-submit --py-files tillsight.zip -m tillsight store_performance /data/sales --out /data/results/store_performance
    python -m tillsight --list

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from tillsight.jobs import JOBS


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tillsight", description="Run a named point-of-sale analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a known job name and the tables folder")
    from tillsight.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
