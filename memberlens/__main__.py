"""Command line: ``python -m memberlens <command>``.

Commands:
  refresh   publish every report of --tables to versioned tables below --out
  export    write every report of --tables as CSV below --out
  report    show one report: --name subscriber_report (any runner in jobs), with its
            parameters --n and --search (campaign_engagement), --since (login_report) or
            --limit (points_ledger)
  pages     import the email-service pages below --exports into --out and report on the
            latest --n campaigns whose name contains --search
"""

from __future__ import annotations

import argparse
import inspect

from memberlens import jobs
from memberlens.plans.dashboard import ROUTES, dashboard_refresh, export_csv
from memberlens.plans.engagement import EngagementParams
from memberlens.plans.exports import engagement_from_exports
from memberlens.session import build_session

PARAMETERS = ("n", "search", "since", "limit")
NEEDED = {"refresh": ("tables", "out"), "export": ("tables", "out"), "report": ("tables", "name"), "pages": ("exports", "out")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="memberlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=list(NEEDED))
    parser.add_argument("--tables", help="folder holding <table>.parquet")
    parser.add_argument("--exports", help="folder holding exported pages")
    parser.add_argument("--out", help="destination folder")
    parser.add_argument("--name", help="report name")
    parser.add_argument("--n", type=int, help="number of campaigns")
    parser.add_argument("--search", help="text that campaign names contain")
    parser.add_argument("--since", help="first login time, as 2024-01-31 or 2024-01-31 08:00:00")
    parser.add_argument("--limit", type=int, help="number of transactions")
    parser.add_argument("--routes", nargs="*", default=list(ROUTES))
    parser.add_argument("--master", default=None)
    parser.add_argument("--allow-empty", action="store_true")
    args = parser.parse_args(argv)
    missing = [f"--{name}" for name in NEEDED[args.command] if getattr(args, name) is None]
    given = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    runner = None
    if args.command == "report" and not missing:
        runner = getattr(jobs, args.name, None)
        if args.name.startswith("_") or not inspect.isfunction(runner) or runner.__module__ != jobs.__name__:
            parser.error(f"no report named {args.name}")
    known = {"report": inspect.signature(runner).parameters if runner else PARAMETERS, "pages": ("n", "search")}
    unknown = [f"--{name}" for name in given if name not in known.get(args.command, ())]
    if missing or unknown:
        parser.error(f"missing: {', '.join(missing)}" if missing else f"not a parameter here: {', '.join(unknown)}")

    spark = build_session(args.master)
    if args.command == "refresh":
        dashboard_refresh(spark, args.tables, args.out, args.routes, args.allow_empty).show(truncate=False)
    elif args.command == "export":
        export_csv(spark, args.tables, args.out, args.routes)
    elif args.command == "pages":
        engagement_from_exports(spark, args.exports, args.out, EngagementParams(**given)).show(truncate=False)
    else:
        runner(spark, args.tables, **given).show(truncate=False)


if __name__ == "__main__":
    main()
