"""Command line: run a job over a table folder.

    python -m ledgerline list
    python -m ledgerline run JOB --tables DIR [--out PATH] [--show N]
    python -m ledgerline clean-orders --tables DIR --out PATH
    python -m ledgerline conform-customers --tables DIR --out PATH
    python -m ledgerline quarantine --tables DIR --out DIR
    python -m ledgerline reports --tables DIR --out DIR [--only NAME ...]
    python -m ledgerline stream --orders PATH --tables DIR --result PATH --progress PATH
                                [--every "30 seconds"] [--max-files N]
    python -m ledgerline quarantine-stream --orders PATH --tables DIR --out DIR
                                           --progress PATH [--every ...] [--max-files N]

Session settings come from spark-submit / spark-defaults as usual; add
``--conf key=value`` to set more.  Jobs that checkpoint or stream need
``spark.checkpoint.dir`` to name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from .jobs import JOBS
from .plans.customers import write_conformed_customers
from .plans.feed_quality import write_clean_orders, write_quarantine
from .reports import REPORTS, write_all_reports
from .session import build_session
from .sources import read_table, write_table
from .streaming import (customer_keys, segment_lookup, start_open_order_stream,
                        start_quarantine_stream)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerline")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write or show its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    for name in ("clean-orders", "conform-customers", "quarantine"):
        job = sub.add_parser(name)
        job.add_argument("--tables", required=True)
        job.add_argument("--out", required=True)
    reports = sub.add_parser("reports", help="dedupe once, then write every report")
    reports.add_argument("--tables", required=True)
    reports.add_argument("--out", required=True)
    reports.add_argument("--only", nargs="+", choices=sorted(REPORTS))
    stream = sub.add_parser("stream", help="keep open-order totals per segment up to date")
    stream.add_argument("--orders", required=True, help="order file or folder files land in")
    stream.add_argument("--tables", required=True, help="folder holding raw_customers.parquet")
    stream.add_argument("--result", required=True, help="folder of the totals, versioned by batch")
    stream.add_argument("--progress", required=True, help="checkpoint folder of the stream")
    stream.add_argument("--every", help="keep running with this trigger interval")
    stream.add_argument("--max-files", type=int)
    checking = sub.add_parser("quarantine-stream", help="check arriving orders against the rules")
    checking.add_argument("--orders", required=True, help="order file or folder files land in")
    checking.add_argument("--tables", required=True, help="folder holding raw_customers.parquet")
    checking.add_argument("--out", required=True, help="folder of the quarantine and accepted tables")
    checking.add_argument("--progress", required=True, help="checkpoint folder of the stream")
    checking.add_argument("--every", help="keep running with this trigger interval")
    checking.add_argument("--max-files", type=int)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run the command given by ``argv`` (default: the process arguments)."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            summary = " ".join((job.__doc__ or "").split("\n\n")[0].split())
            print(f"{name}: {summary}")
        return 0
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, conf=conf)
    if args.command == "run":
        result = JOBS[args.job](spark, args.tables)
        if args.out:
            write_table(result, args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "clean-orders":
        write_clean_orders(spark, args.tables, args.out)
    elif args.command == "conform-customers":
        write_conformed_customers(spark, args.tables, args.out)
    elif args.command == "quarantine":
        write_quarantine(spark, args.tables, args.out)
    elif args.command == "reports":
        for name, path in write_all_reports(spark, args.tables, args.out, args.only).items():
            print(f"{name}: {path}")
    elif args.command == "stream":
        segments = segment_lookup(read_table(spark, args.tables, "raw_customers"))
        try:
            query = start_open_order_stream(
                spark, args.orders, segments, args.result, args.progress,
                available_now=not args.every, max_files_per_trigger=args.max_files,
                processing_time=args.every)
            query.awaitTermination()
        finally:
            segments.unpersist()
    elif args.command == "quarantine-stream":
        keys = customer_keys(read_table(spark, args.tables, "raw_customers"))
        try:
            start_quarantine_stream(
                spark, args.orders, keys, args.out, args.progress,
                available_now=not args.every, max_files_per_trigger=args.max_files,
                processing_time=args.every).awaitTermination()
        finally:
            keys.unpersist()
    return 0


if __name__ == "__main__":
    sys.exit(main())
