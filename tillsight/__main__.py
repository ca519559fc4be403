"""Command line: refresh the dashboard tables or write one report.

    python -m tillsight refresh --tables <snapshot> --output <folder>
    python -m tillsight refresh --database <catalog database> --output <folder>
    python -m tillsight report sales_summary_report --tables <snapshot> --output <path>
    python -m tillsight merchant <merchant id> --tables <snapshot> --output <path>
    python -m tillsight store-days --tables <snapshot> --output <folder> [--day 2024-03-31]
    python -m tillsight list

``store-days`` stores the views by day, or only each ``--day`` anew; ``undated`` names the rows
without a time.

``--start`` and ``--end`` choose the sales period, ``--order-start`` and ``--order-end`` the order
period, and ``--today`` the day of the report; once any of them is given, a period without both
of its dates is the month to date. ``--merchant`` (repeatable) cuts ``refresh`` and ``report`` to
some merchants; the filter reaches every scan.

``--checkpoint-dir`` names the shared folder for lineage cuts and stream state when the
cluster configuration does not already set ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from tillsight.functions.periods import (
    MAX_ORDER_PERIOD_DAYS,
    MAX_SALES_PERIOD_DAYS,
    resolve_period,
)
from tillsight.plans import customers, dashboard, extracts, jobs, models, orders, sales, streams, targets
from tillsight.plans.calendar import CLOSE_2024, ReportCalendar
from tillsight.sources import Tables, load_tables
from tillsight.sources.by_day import store_views_by_day

REPORT_MODULES = (sales, orders, targets, customers, extracts, models, streams)


def report_functions() -> dict:
    """Every report function of the plans, by name: ``(spark, tables_dir) -> DataFrame``."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def stored_day(text: str) -> date | None:
    """A day to store: a date, or None for the rows without a time."""
    return None if text == "undated" else date.fromisoformat(text)


def chosen_calendar(args: argparse.Namespace) -> ReportCalendar | None:
    """The calendar that the date options ask for; None without any of them."""
    if not any((args.start, args.end, args.order_start, args.order_end, args.today)):
        return None
    today = args.today or date.today()
    sales_period = resolve_period(args.start, args.end, today, MAX_SALES_PERIOD_DAYS)
    return replace(
        CLOSE_2024,
        sales_period=sales_period,
        previous_sales_period=sales_period.previous_month(),
        order_period=resolve_period(args.order_start, args.order_end, today, MAX_ORDER_PERIOD_DAYS),
        today=today,
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="write every enabled dashboard report")
    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    merchant = sub.add_parser("merchant", help="write one merchant's dashboard as a list of figures")
    merchant.add_argument("id")
    store = sub.add_parser("store-days", help="store payments, orders and order lines by day")
    store.add_argument("--day", action="append", type=stored_day, help="YYYY-MM-DD or 'undated'; repeat for more")
    sub.add_parser("list", help="list the report names")
    refresh.add_argument("--database", default=None, help="read the views from this catalog database")
    for p in (refresh, report):
        p.add_argument("--merchant", action="append", help="only this merchant; repeat for more")
    for p in (refresh, report, merchant):
        for option in ("--start", "--end", "--order-start", "--order-end", "--today"):
            p.add_argument(option, type=date.fromisoformat, default=None, help="YYYY-MM-DD")
    for p in (refresh, report, merchant, store):
        p.add_argument("--tables", help="folder with one Parquet dataset per view")
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint-dir", default=None)
        p.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_functions())))
        return 0

    from tillsight.plans.session import report_session

    if args.tables is None and getattr(args, "database", None) is None:
        parser.error("give --tables")
    spark = report_session("tillsight", args.checkpoint_dir, args.shuffle_partitions)
    if args.command == "store-days":
        store_views_by_day(spark, args.tables, args.output, args.day)
        return 0
    calendar = chosen_calendar(args)
    if args.command == "refresh":
        if args.tables is not None and args.database is not None:
            parser.error("give --tables or --database, not both")
        tables = Tables(spark, args.tables, args.database, args.merchant)
        jobs.refresh_dashboard(spark, None, args.output, calendar or CLOSE_2024, tables=tables)
    elif args.command == "merchant":
        figures = dashboard.merchant_dashboard(
            load_tables(spark, args.tables),
            args.id,
            (calendar or CLOSE_2024).today,
            (args.start, args.end),
            (args.order_start, args.order_end),
        )
        jobs.write_table(figures, args.output)
    else:
        functions = report_functions()
        if args.name not in functions:
            parser.error(f"unknown report {args.name!r}; see 'python -m tillsight list'")
        function, options = functions[args.name], {}
        if calendar is not None:
            if "calendar" not in inspect.signature(function).parameters:
                parser.error(f"{args.name} covers the whole history and takes no dates")
            options["calendar"] = calendar
        result = function(spark, args.tables, **options)
        if args.merchant:
            if "merchant_id" not in result.columns:
                parser.error(f"{args.name} has no merchants to choose from")
            result = result.where(F.col("merchant_id").isin(args.merchant))
        jobs.write_table(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
