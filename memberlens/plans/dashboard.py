"""Nightly refresh: build every report and publish each to its destination.

Reports that share inputs are built from one set of scans, and the four
engagement tabs come from a single horizon job that is persisted once and
filtered per tab.  Each route is published by staged replacement; a route that
fails or would publish zero rows leaves its destination as it was, and the
other routes still run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.operators.relational import sort_case_insensitive
from memberlens.plans import engagement as eng
from memberlens.plans import logins, loyalty, subscriptions
from memberlens.sinks.publish import EmptyPublishError, publish_table, write_csv
from memberlens.sources.tables import Tables

log = logging.getLogger(__name__)

HORIZON_ROUTES = {"1 Week": 1, "2 Weeks": 2, "4 Weeks": 4, "6 Weeks": 6}
ROUTES = ("All Members", "Logged In", "Bundle Credits", "Gold Stars", *HORIZON_ROUTES)


def route_reports(tables: Tables, routes: Sequence[str]):
    """``{route: (report builder, display headers)}`` built lazily per route; the
    ``_release`` entry, when present, frees the shared engagement data."""
    t = tables
    reports = {}
    if "All Members" in routes:
        reports["All Members"] = (
            lambda: subscriptions.subscriber_report(t.wp_users, t.wp_usermeta, t.wp_posts,
                                                    t.wp_postmeta),
            subscriptions.SUBSCRIBER_REPORT_HEADERS)
    if "Logged In" in routes:
        reports["Logged In"] = (lambda: logins.login_report(t.wp_simple_login_log, t.wp_users),
                                logins.LOGIN_REPORT_HEADERS)
    if "Bundle Credits" in routes:
        reports["Bundle Credits"] = (
            lambda: loyalty.points_ledger(t.wp_wlpoints_user_points, t.wp_users),
            loyalty.POINTS_LEDGER_HEADERS)
    if "Gold Stars" in routes:
        reports["Gold Stars"] = (
            lambda: loyalty.gold_stars(t.wp_users, t.wp_posts, t.wp_postmeta,
                                       t.wp_woocommerce_order_items,
                                       t.wp_woocommerce_order_itemmeta,
                                       t.wp_wlpoints_user_points, t.wp_wlpoints_point_rules),
            {"email": "Email"})
    wanted = [r for r in routes if r in HORIZON_ROUTES]
    if wanted:
        shared: dict[str, DataFrame] = {}

        def horizons() -> DataFrame:
            if "df" not in shared:
                hs = tuple(HORIZON_ROUTES[r] for r in wanted)
                pipeline = eng.Engagement(t.campaigns, t.audience_members, t.email_events,
                                          eng.EngagementParams(n=max(hs)))
                shared["pipeline"] = pipeline
                shared["df"] = eng.engagement_by_horizon(
                    t.campaigns, t.audience_members, t.email_events, horizons=hs,
                    engagement=pipeline).persist(StorageLevel.MEMORY_AND_DISK)
            return shared["df"]

        def release() -> None:
            if "df" in shared:
                shared.pop("df").unpersist()
                shared.pop("pipeline").release()

        reports["_release"] = release

        for route in wanted:
            h = HORIZON_ROUTES[route]
            reports[route] = (lambda h=h: horizons().where(F.col("horizon") == h).drop("horizon"),
                              eng.CAMPAIGN_ENGAGEMENT_HEADERS)
    return reports


# The order each route's CSV export is written in.
ROUTE_ORDER = {"All Members": ("date", "email"), "Logged In": ("time", "id"),
               "Bundle Credits": ("position",), "Gold Stars": ("email",)}


def export_csv(spark: SparkSession, tables_root: str, out_root: str,
               routes: Sequence[str] = ROUTES) -> None:
    """Write every route's report as a CSV file set with its display headers,
    in the report's order, replacing the previous export of that route."""
    tables = Tables(spark, tables_root)
    reports = route_reports(tables, routes)
    release = reports.pop("_release", None)
    for route, (build, headers) in reports.items():
        report = build()
        if route in HORIZON_ROUTES:
            report = sort_case_insensitive(report, "email")
            order = ()
        else:
            order = [c for c in ROUTE_ORDER[route] if c in report.columns]
        write_csv(report, f"{out_root.rstrip('/')}/{route.replace(' ', '_')}", headers, order)
    if release:
        release()


def dashboard_refresh(spark: SparkSession, tables_root: str, destination_root: str,
                      routes: Sequence[str] = ROUTES, allow_empty: bool = False) -> DataFrame:
    """Publish every enabled route below ``destination_root``; one status row per
    route with the rows and columns published."""
    unknown = [r for r in routes if r not in ROUTES]
    if unknown:
        raise ValueError(f"unknown routes: {unknown}")
    tables = Tables(spark, tables_root)
    status = []
    reports = route_reports(tables, routes)
    release = reports.pop("_release", None)
    for route, (build, headers) in reports.items():
        dest = f"{destination_root.rstrip('/')}/{route.replace(' ', '_')}"
        try:
            report = build().select(*headers.keys())
            result = publish_table(report, dest, allow_empty=allow_empty, headers=headers)
            status.append((route, result.rows, result.columns, "published"))
        except EmptyPublishError:
            log.warning("route %s: refusing to publish zero rows", route)
            status.append((route, 0, len(headers), "failed"))
        except Exception:
            # A failing report must not stop the other routes.
            log.exception("route %s failed", route)
            status.append((route, 0, len(headers), "failed"))
    if release:
        release()
    return spark.createDataFrame(status, "route STRING, rows BIGINT, columns INT, status STRING")
