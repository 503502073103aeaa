"""Hand-made cases for the five reports, with expected rows worked out by hand.

All names, emails and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberlens.plans import engagement as eng
from memberlens.plans import loyalty, subscriptions
from tests.builders import rows_of, table, ts, utc

D = dt.date


@pytest.fixture(scope="module")
def site(spark):
    users = table(spark, "wp_users", [
        {"ID": 1, "user_email": "Ann@Example.com"}, {"ID": 2, "user_email": "bo@example.com"},
        {"ID": 3, "user_email": "cy@example.com"}, {"ID": 4, "user_email": "di@example.com"}])
    usermeta = table(spark, "wp_usermeta", [
        {"user_id": 1, "meta_key": "first_name", "meta_value": "Ann"},
        {"user_id": 1, "meta_key": "last_name", "meta_value": 'Lee, "Jr"'},
        {"user_id": 3, "meta_key": "first_name", "meta_value": "Cy"},
        {"user_id": 4, "meta_key": "last_name", "meta_value": "Diaz"}])
    posts = table(spark, "wp_posts", [
        {"ID": i, "post_type": t, "post_status": s, "post_date": ts(d), "post_parent": p}
        for i, t, s, d, p in [
            (10, "shop_order", "wc-completed", "2023-06-01 09:00:00", 0),
            (11, "shop_subscription", "wc-cancelled", "2023-01-05 09:00:00", 0),
            (12, "shop_subscription", "wc-active", "2023-06-01 09:00:00", 10),
            (20, "shop_order", "wc-completed", "2023-02-01 09:00:00", 0),
            (21, "shop_subscription", "wc-pending", "2023-01-02 09:00:00", 20),
            (22, "shop_subscription", "wc-expired", "2023-02-01 09:00:00", 20),
            (23, "shop_subscription", "wc-cancelled", "2023-02-01 09:00:00", 0),
            (30, "shop_order", "wc-refunded", "2023-03-01 09:00:00", 0),
            (31, "shop_subscription", "wc-on-hold", "2023-03-01 09:00:00", 30),
            (40, "shop_order", "wc-completed", "2023-04-01 09:00:00", 0),
            (41, "shop_subscription", "wc-pending-cancel", "2023-04-01 09:00:00", 40)]])
    postmeta = table(spark, "wp_postmeta", [
        {"post_id": p, "meta_key": k, "meta_value": v} for p, k, v in [
            (11, "_customer_user", "1"), (12, "_customer_user", "1"), (21, "_customer_user", "2"),
            (22, "_customer_user", "2"), (23, "_customer_user", "2"), (31, "_customer_user", "3"),
            (41, "_customer_user", "4"), (11, "_billing_period", "month"),
            (12, "_billing_period", "year"), (22, "_billing_period", "week")]])
    return users, usermeta, posts, postmeta


EXPECTED_SUBSCRIBERS = [
    (D(2023, 1, 5), "ann@example.com", 'Ann Lee, "Jr"', "Cancelled", "Monthly", 1),
    (D(2023, 2, 1), "bo@example.com", "N/A", "wc-expired", "week", 1),
    (D(2023, 4, 1), "di@example.com", "Diaz", "Pending Cancel", "", 0),
]
SUB_COLS = ("date", "email", "name", "status", "payment_plan", "number_of_cancels")


def test_subscriber_report(site):
    out = subscriptions.subscriber_report(*site)
    assert rows_of(out, *SUB_COLS) == EXPECTED_SUBSCRIBERS


def test_subscriber_report_ignores_repeated_attributes(spark, site):
    users, usermeta, posts, postmeta = site
    doubled = usermeta.unionByName(usermeta.where("user_id = 1 AND meta_key = 'first_name'"))
    assert rows_of(subscriptions.subscriber_report(users, doubled, posts, postmeta),
                   *SUB_COLS) == EXPECTED_SUBSCRIBERS


def test_malformed_owner_matches_nobody(spark, site):
    users, usermeta, posts, postmeta = site
    bad = table(spark, "wp_postmeta", [{"post_id": 41, "meta_key": "_customer_user",
                                        "meta_value": v} for v in ("abc",)])
    meta = postmeta.where("NOT (post_id = 41 AND meta_key = '_customer_user')").unionByName(bad)
    out = subscriptions.subscriber_report(users, usermeta, posts, meta)
    assert [r[1] for r in rows_of(out, *SUB_COLS)] == ["ann@example.com", "bo@example.com"]


@pytest.fixture(scope="module")
def ledger(spark):
    return table(spark, "wp_wlpoints_user_points", [
        {"id": i, "user_id": u, "transaction_date": t, "user_points": p, "points_status": s,
         "points_flag": f, "module_id": m}
        for i, (u, t, p, s, f, m) in enumerate([
            (1, 1672531200, 5, "deducted", "redeemed", 1), (1, 1672617600, 5, "deducted", "redeemed", 2),
            (1, 1672704000, 5, "deducted", "redeemed", 5), (3, 1672790400, 5, "deducted", "redeemed", 1),
            (3, 1672876800, 5, "deducted", "redeemed", 9), (4, 1672963200, 5, "deducted", "redeemed", 1),
            (4, 1673049600, 5, "deducted", "redeemed", 1), (2, 1673049600, None, "added", "earned", None),
            (99, 1673136000, 7, "added", "earned", None)])])


def test_points_ledger_limit(site, ledger):
    out = loyalty.points_ledger(ledger, site[0], limit=3)
    assert [tuple(r) for r in out.orderBy("position").collect()] == [
        (1, D(2023, 1, 6), "di@example.com", 5, "Unlocked"),
        (2, D(2023, 1, 7), "bo@example.com", 0, "Added"),
        (3, D(2023, 1, 7), "di@example.com", 5, "Unlocked")]


def test_points_ledger_tie_at_cut_is_stable(spark, site, ledger):
    first = loyalty.points_ledger(ledger, site[0], limit=1).collect()
    again = loyalty.points_ledger(ledger.repartition(5), site[0], limit=1).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in again] == [
        (1, D(2023, 1, 7), "bo@example.com", 0, "Added")]


GOLD_PRODUCTS = ("901", "902", "903")
GOLD_EXCLUDED = (5, 6, 10, 16, 21, 25, 31, 39, 48, *range(65, 76), 104, 107)


@pytest.fixture(scope="module")
def shop(spark):
    rules = table(spark, "wp_wlpoints_point_rules", [
        {"id": i, "trigger_slug": s, "trigger_points": p} for i, s, p in [
            (1, "wlm_add_to_membership", 5), (2, "wlm_add_to_membership", 5),
            (3, "wlm_add_to_membership", None), (4, "other", 5), (5, "wlm_add_to_membership", 5)]])
    items = table(spark, "wp_woocommerce_order_items", [
        {"order_item_id": i, "order_id": o, "order_item_type": "line_item"}
        for i, o in [(100, 12), (101, 12), (102, 31), (103, 41), (104, 11)]])
    itemmeta = table(spark, "wp_woocommerce_order_itemmeta", [
        {"order_item_id": i, "meta_key": "_product_id", "meta_value": v}
        for i, v in [(100, "901"), (101, "902"), (102, "903"), (103, "901"),
                     (104, "901")]])
    return rules, items, itemmeta


def test_gold_stars(site, ledger, shop):
    users, _, posts, postmeta = site
    rules, items, itemmeta = shop
    out = loyalty.gold_stars(users, posts, postmeta, items, itemmeta, ledger, rules,
                             products=GOLD_PRODUCTS, excluded=GOLD_EXCLUDED)
    assert rows_of(out, "email") == [("ann@example.com",), ("ann@example.com",),
                                     ("cy@example.com",)]
    distinct = loyalty.gold_stars(users, posts, postmeta, items, itemmeta, ledger, rules,
                                  products=GOLD_PRODUCTS, excluded=GOLD_EXCLUDED, distinct=True)
    assert rows_of(distinct, "email", "unlocked", "required") == [
        ("ann@example.com", 2, 2), ("cy@example.com", 2, 2)]


def test_gold_stars_extra_module_or_no_rules(spark, site, ledger, shop):
    users, _, posts, postmeta = site
    rules, items, itemmeta = shop
    more = ledger.unionByName(table(spark, "wp_wlpoints_user_points", [
        {"id": 50, "user_id": 1, "transaction_date": 1673136000, "user_points": 5,
         "points_status": "deducted", "points_flag": "redeemed", "module_id": 7}]))
    out = loyalty.gold_stars(users, posts, postmeta, items, itemmeta, more, rules,
                             products=GOLD_PRODUCTS, excluded=GOLD_EXCLUDED)
    assert rows_of(out, "email") == [("cy@example.com",)]
    none = loyalty.gold_stars(users, posts, postmeta, items, itemmeta, ledger, rules.limit(0),
                              products=GOLD_PRODUCTS, excluded=GOLD_EXCLUDED)
    assert none.count() == 0


@pytest.fixture(scope="module")
def email(spark):
    campaigns = table(spark, "campaigns", [
        {"id": i, "name": n, "status": s, "channel": "email", "send_time": st, "created_at": ca,
         "audiences": a, "message_ids": m}
        for i, n, s, st, ca, a, m in [
            ("c1", "News 1", "Sent", "2024-01-01T00:00:00Z", "2023-12-30T00:00:00Z", ["a1"], ["m1"]),
            ("c2", "News 10", "Sent", "2024-01-10T00:00:00Z", "2024-01-09T00:00:00Z", ["a1", "a2"], ["m2"]),
            ("c3", "News 11", "Draft", None, "2024-01-20T00:00:00Z", ["a2"], []),
            ("c4", "Promo", "Sent", "2024-01-21T00:00:00Z", "2024-01-20T00:00:00Z", ["a2"], ["m4"])]])
    members = table(spark, "audience_members", [
        {"kind": k, "audience_id": a, "profile_id": p, "email": e} for k, a, p, e in [
            ("segment", "a1", "p1", "Ann@Example.com"), ("segment", "a1", "p2", "bo@example.com"),
            ("list", "a1", "p9", "shadowed@example.com"), ("list", "a2", "p1", "Ann@Example.com"),
            ("list", "a2", "p3", "ann@example.com"), ("list", "a2", "p4", ""),
            ("list", "a2", "p5", "cy@example.com")]])
    opened, clicked = ("o", "Opened Email"), ("k", "Clicked Email")
    events = table(spark, "email_events", [
        {"event_id": f"e{i}", "metric_id": m[0], "metric_name": m[1], "profile_id": p,
         "datetime": utc(t), "event_properties": props}
        for i, (m, p, t, props) in enumerate([
            (opened, "p1", "2024-01-02 00:00:00", {"$message": "m1"}),
            (opened, "p1", "2024-01-11 00:00:00", {"$message": "", "Message ID": "m2"}),
            (opened, "p3", "2024-01-11 00:00:00", {"Campaign Name ": "News 10"}),
            (opened, "p2", "2024-01-12 00:00:00", {"$message": "m2", "Campaign Name": "News 10"}),
            (opened, "p2", "2024-03-10 00:00:00", {"$message": "m2"}),
            (clicked, None, "2024-01-02 00:00:00", {"$message": "m1"}),
            (clicked, "p2", "2024-01-09 00:00:00", {}),
            (opened, "p9", "2024-01-02 00:00:00", {"$message": "m1"})])])
    return campaigns, members, events


def totals(email, **params):
    out = eng.campaign_engagement(*email, eng.EngagementParams(search="News", **params))
    return rows_of(out, "email", "opened", "clicked")


def test_campaign_engagement(email):
    assert totals(email, n=2) == [("ann@example.com", 3, 0), ("bo@example.com", 2, 1),
                                  ("cy@example.com", 0, 0)]


def test_campaign_engagement_without_fallback(email):
    assert [r[2] for r in totals(email, n=2, fallback=False)] == [0, 0, 0]


def test_campaign_engagement_latest_only(email):
    assert totals(email, n=1) == [("ann@example.com", 2, 0), ("bo@example.com", 1, 1),
                                  ("cy@example.com", 0, 0)]


def test_engagement_by_horizon_matches_single_runs(email):
    out = eng.engagement_by_horizon(*email, horizons=(1, 2),
                                    params=eng.EngagementParams(search="News"))
    for h in (1, 2):
        part = sorted((r["email"], r["opened"], r["clicked"])
                      for r in out.where(f"horizon = {h}").collect())
        assert part == totals(email, n=h)


def test_no_chosen_campaign_gives_empty_result(email):
    assert totals(email, n=2, channel="sms") == []


def test_negative_n_is_rejected():
    with pytest.raises(ValueError):
        eng.EngagementParams(n=-1)


def test_window_anchors(spark):
    camps = table(spark, "campaigns", [
        {"id": i, "send_time": s} for i, s in [
            ("a", None), ("b", "junk"), ("c", "2024-01-01T12:00:00+02:00"), ("d", "")]])
    out = {r["id"]: (r["anchor"], r["anchor_kind"])
           for r in eng.campaign_windows(camps, "2025-01-01T00:00:00Z").collect()}
    as_of = dt.datetime(2025, 1, 1)
    assert out["a"] == (as_of - dt.timedelta(days=30), "missing")
    assert out["d"] == (as_of - dt.timedelta(days=30), "missing")
    assert out["b"] == (as_of - dt.timedelta(days=60), "invalid")
    assert out["c"] == (dt.datetime(2024, 1, 1, 10, 0), "sent")


def test_empty_segment_shadows_list(spark):
    camps = table(spark, "campaigns", [{"id": "c", "audiences": ["x"], "message_ids": []}])
    members = table(spark, "audience_members", [
        {"kind": "segment", "audience_id": "x"},
        {"kind": "list", "audience_id": "x", "profile_id": "p", "email": "a@example.com"}])
    assert eng.campaign_recipients(camps, members).count() == 0


def test_profile_with_two_emails_credits_greatest(spark, email):
    campaigns, members, events = email
    extra = table(spark, "audience_members", [
        {"kind": "segment", "audience_id": "a1", "profile_id": "p2", "email": "zz@example.com"}])
    eng_run = eng.Engagement(campaigns, members.unionByName(extra), events,
                             eng.EngagementParams(n=1, search="News"))
    rc = rows_of(eng_run.recipient_counts.where("profile_id = 'p2'"), "email", "opened", "clicked")
    assert rc == [("bo@example.com", 0, 0), ("zz@example.com", 1, 1)]


def test_day_partitioned_events_give_the_same_totals(spark, email, tmp_path):
    from memberlens.functions.times import utc_date

    campaigns, members, events = email
    path = str(tmp_path / "events")
    events.withColumn("day", utc_date(F.col("datetime"))).write.partitionBy("day").parquet(path)
    stored = spark.read.parquet(path)
    out = eng.campaign_engagement(campaigns, members, stored,
                                  eng.EngagementParams(n=2, search="News"))
    assert rows_of(out, "email", "opened", "clicked") == totals(email, n=2)
