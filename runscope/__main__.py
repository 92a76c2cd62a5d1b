"""Command line: list the reports, or run one over a folder of tables.

    python -m runscope list
    python -m runscope run <report> <tables-folder> <output> [--format parquet|csv|json] [--master local[*]]
"""

from __future__ import annotations

import argparse
import sys

from runscope.plans.catalog import REPORTS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report and write its result")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("tables", help="folder holding the <table>.parquet inputs")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(REPORTS.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from runscope.session import build_session

    spark = build_session(args.master)
    result = REPORTS[args.report](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
