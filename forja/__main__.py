"""Command line: run one job over a folder of tables and write its result.

    python -m forja JOB TABLES_DIR OUTPUT [--master local[*]] [--format parquet]
    spark-submit --py-files forja.zip forja/__main__.py JOB TABLES_DIR OUTPUT

``TABLES_DIR`` holds one ``<table>.parquet`` per raw table. Jobs that write their own
tables (round trips, chunk tables, streaming targets) write below the folder named
by ``spark.checkpoint.dir``; ``OUTPUT`` receives the job's returned DataFrame.
``python -m forja --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from forja.jobs import JOBS
from forja.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forja", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None,
                        help="Spark master; by default the launcher's (local[*] when run with python)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output) or args.job not in JOBS:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT (see --list)")
    spark = build_session(args.master, app_name=f"forja-{args.job}", shuffle_partitions=args.shuffle_partitions)
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
