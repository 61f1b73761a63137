"""Command line: run a report over a folder of raw tables, or the whole pipeline from landed files.

    python -m shopline report revenue_by_day /data/retail [--rows 50]
    python -m shopline run /landing [--loaded-at "2026-04-09 06:00:00"]
    python -m shopline load /warehouse /landing
    python -m shopline append /warehouse /landing
    python -m shopline audit /warehouse
    python -m shopline refresh /warehouse

``report`` prints a report computed from ``<folder>/<table>.parquet`` raw
tables. ``run`` loads every landed file into a new warehouse under the
session's shared folder (``spark.checkpoint.dir``), builds staging, marts and
reports, and prints the rows of every produced table.

The other commands work on a warehouse stored in a folder, each in a session of
its own. ``load`` replaces the raw tables by every landed file and opens the
order feed on first use, ``append`` adds the files not loaded yet, ``audit``
audits the orders appended since the last audit, and ``refresh`` rebuilds the marts.
"""

from __future__ import annotations

import argparse

from shopline.plans import reports
from shopline.plans.incremental import audit_job_for, open_order_feed
from shopline.plans.pipeline import MART_NAMES, new_warehouse, open_warehouse, raw_tables_of, refresh_marts_in, run_pipeline
from shopline.session import build_session
from shopline.sources.loads import incremental_load, load_raw_tables
from shopline.tables import RAW_TABLES


def report_names() -> list[str]:
    skip = {"models"}
    return sorted(
        name
        for name, value in vars(reports).items()
        if callable(value) and getattr(value, "__module__", "") == reports.__name__ and not name.startswith("_")
        and name not in skip
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopline")
    parser.add_argument("--master", default="local[*]")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="print one report over a folder of raw tables")
    report.add_argument("name", choices=report_names())
    report.add_argument("tables")
    report.add_argument("--rows", type=int, default=50)
    run = commands.add_parser("run", help="load landed files and build every table")
    run.add_argument("landing")
    run.add_argument("--loaded-at", default=None)
    for name, text in (("load", "replace a stored warehouse's raw tables by all landed files"), ("append", "add landed files not loaded yet"),
                       ("audit", "audit appended orders once"), ("refresh", "rebuild the marts")):
        command = commands.add_parser(name, help=text)
        command.add_argument("warehouse")
        if name in ("load", "append"):
            command.add_argument("landing")
            command.add_argument("--loaded-at", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "report":
        getattr(reports, args.name)(spark, args.tables).show(args.rows, truncate=False)
    elif args.command == "load":
        warehouse = open_warehouse(spark, args.warehouse)
        load_raw_tables(spark, warehouse, args.landing, RAW_TABLES, args.loaded_at).show(truncate=False)
        if not warehouse.log().where("event = 'feed opened'").limit(1).count():
            open_order_feed(warehouse, args.loaded_at)
    elif args.command == "append":
        for table, rows in incremental_load(spark, open_warehouse(spark, args.warehouse), args.landing, RAW_TABLES, loaded_at=args.loaded_at).items():
            print(f"{table}: {rows} rows appended")
    elif args.command == "audit":
        result = audit_job_for(open_warehouse(spark, args.warehouse)).run_once()
        print(f"{result.state}: {result.rows} orders audited")
    elif args.command == "refresh":
        warehouse = open_warehouse(spark, args.warehouse)
        refresh_marts_in(warehouse, raw_tables_of(warehouse)).show(truncate=False)
        for mart in MART_NAMES:
            warehouse.remove_expired("marts", mart)
    else:
        warehouse = new_warehouse(spark, "run")
        load_raw_tables(spark, warehouse, args.landing, RAW_TABLES, args.loaded_at)
        counts = run_pipeline(warehouse, {t: warehouse.table("raw", t) for t in RAW_TABLES})
        counts.show(100, truncate=False)
        print(f"tables written under {warehouse.root}")


if __name__ == "__main__":
    main()
