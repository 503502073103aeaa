"""The nightly refresh publishes every route, refuses empty replacements and
keeps other routes running; the CSV export writes each report in order."""

from __future__ import annotations

from memberlens.plans import dashboard
from memberlens.sinks.publish import read_csv_table, read_published


def test_refresh_publishes_every_route_and_reruns_identically(spark, tables_small, scratch):
    out = dashboard.dashboard_refresh(spark, tables_small, f"{scratch}/pub")
    status = {r["route"]: (r["rows"], r["columns"], r["status"]) for r in out.collect()}
    assert set(status) == set(dashboard.ROUTES)
    assert all(s[2] == "published" for s in status.values() if s[0] > 0)
    first = sorted(map(tuple, read_published(spark, f"{scratch}/pub/All_Members").collect()))
    dashboard.dashboard_refresh(spark, tables_small, f"{scratch}/pub", routes=["All Members"])
    again = sorted(map(tuple, read_published(spark, f"{scratch}/pub/All_Members").collect()))
    assert first == again and len(first) == status["All Members"][0]
    assert status["All Members"][1] == 6 and status["Logged In"][1] == 3


def test_empty_route_fails_and_keeps_old_content(spark, tables_small, scratch):
    dest = f"{scratch}/pub"
    dashboard.dashboard_refresh(spark, tables_small, dest, routes=["Gold Stars"], allow_empty=True)
    before = read_published(spark, f"{dest}/Gold_Stars").count()
    empty_root = f"{scratch}/empty_tables"
    for name in ("wp_users", "wp_posts", "wp_postmeta", "wp_woocommerce_order_items",
                 "wp_woocommerce_order_itemmeta", "wp_wlpoints_user_points",
                 "wp_wlpoints_point_rules"):
        spark.read.parquet(f"{tables_small}/{name}.parquet").limit(0) \
            .write.parquet(f"{empty_root}/{name}.parquet")
    out = dashboard.dashboard_refresh(spark, empty_root, dest, routes=["Gold Stars"])
    assert [tuple(r) for r in out.collect()] == [("Gold Stars", 0, 1, "failed")]
    assert read_published(spark, f"{dest}/Gold_Stars").count() == before


def test_csv_export_orders_rows(spark, tables_small, scratch):
    dashboard.export_csv(spark, tables_small, f"{scratch}/csv", routes=["All Members"])
    rows = read_csv_table(spark, f"{scratch}/csv/All_Members",
                          ["Date", "Email", "Name", "Status", "Payment Plan",
                           "Number of Cancels"]).collect()
    keys = [(r["Date"], r["Email"]) for r in rows]
    assert keys == sorted(keys) and len(keys) > 0
