"""Command line for the nightly jobs and reports, for ``spark-submit``.

    spark-submit -m nightjar sales --tables DIR --out DIR --start 2020-10-01 --end 2020-10-31
    spark-submit -m nightjar night --tables DIR --out DIR [--run-date 2020-10-31]
    spark-submit -m nightjar catch-up --tables DIR --out DIR --start 2020-10-01 --end 2020-10-31
    spark-submit -m nightjar refresh --tables DIR --out DIR --as-of 2020-11-30T23:59:59
    spark-submit -m nightjar dictionaries --tables DIR --out DIR
    spark-submit -m nightjar orders-with-tags --tables DIR --out DIR --start ... --end ...
    spark-submit -m nightjar backfill --tables DIR --out DIR [--from 2019-01-01 --to 2020-12-01]
    spark-submit -m nightjar merge-orders --tables DIR --out DIR
    spark-submit -m nightjar report missed_runs --tables DIR --out DIR

(or ``python -m nightjar ...`` for a local session).  ``--out`` must be on a
file system every executor sees.  A report is written as Parquet to a new
folder below ``--out`` and its path printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid

from nightjar.plans import audit, catalogue, changes, fires, incidents, jobs, nightly, quality, recovery, reports, trends, uploads
from nightjar.session import build_session

REPORT_MODULES = (reports, audit, quality, fires, uploads, changes, incidents, catalogue, trends)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nightjar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=["sales", "night", "catch-up", "refresh", "dictionaries", "orders-with-tags",
                                        "backfill", "merge-orders", "report"])
    parser.add_argument("name", nargs="?", help="report name (for the report job)")
    parser.add_argument("--tables", required=True, help="folder of the source tables (<name>.parquet)")
    parser.add_argument("--out", required=True, help="output root on a shared file system")
    parser.add_argument("--start", type=dt.date.fromisoformat)
    parser.add_argument("--end", type=dt.date.fromisoformat)
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="the date a run stands for (default today); without --start its month is extracted")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat)
    parser.add_argument("--from", dest="month_from", type=dt.date.fromisoformat)
    parser.add_argument("--to", dest="month_to", type=dt.date.fromisoformat)
    args = parser.parse_args(argv)

    if (args.start is None) != (args.end is None):
        parser.error("give both --start and --end or neither")
    spark = build_session()
    window = (args.start, args.end)
    if args.job == "sales":
        jobs.run_sales_extract(spark, args.tables, args.out, *window, run_date=args.run_date)
    elif args.job == "night":
        nightly.run_night(spark, args.tables, args.out, args.run_date).show(truncate=False)
    elif args.job == "catch-up":
        if args.start is None:
            parser.error("the catch-up job needs --start and --end")
        recovery.run_catch_up(spark, args.tables, args.out, *window).show(truncate=False)
    elif args.job == "orders-with-tags":
        jobs.run_orders_with_tags(spark, args.tables, args.out, *window, run_date=args.run_date)
    elif args.job == "dictionaries":
        jobs.run_dictionaries_snapshot(spark, args.tables, args.out)
    elif args.job == "refresh":
        jobs.run_last2month_refresh(spark, args.tables, args.out, args.as_of or dt.datetime.now())
    elif args.job == "backfill":
        jobs.run_sales_backfill(spark, args.tables, args.out, args.month_from, args.month_to, echo=print)
    elif args.job == "merge-orders":
        jobs.run_orders_incremental_merge(spark, args.tables, args.out)
    else:
        if not args.name:
            parser.error("the report job needs a report name")
        path = f"{args.out.rstrip('/')}/{args.name}/{uuid.uuid4().hex}"
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(path)
        print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
