"""The as-of join behind campaign revenue against a nested loop, and retention by hand."""

from __future__ import annotations

import datetime as dt
import random

from memberlens.plans.revenue import latest_open_click, renewal_retention
from tests.builders import table, ts

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_latest_open_click_equals_a_nested_loop(spark):
    """Segments are ten minutes long here; clicks expire, tie and repeat."""
    rng = random.Random(3)
    minutes = [rng.randrange(90) for _ in range(160)]
    clicks = [(rng.choice("ab"), m, m // 10, m // 10 + rng.randint(1, 5), f"c{i % 7}", rng.randrange(3)) for i, m in enumerate(minutes)]
    orders = [(i, rng.choice("abz"), m) for i, m in enumerate(rng.choices(range(100), k=60))]
    found = latest_open_click(
        spark.createDataFrame([(i, b, START + dt.timedelta(minutes=m), m // 10) for i, b, m in orders],
                              "order_id int, buyer string, at timestamp, segment int"),
        spark.createDataFrame([(b, START + dt.timedelta(minutes=m), s, p, c, r) for b, m, s, p, c, r in clicks],
                              "buyer string, at timestamp, segment int, past int, campaign_id string, preference int"))
    want = {}
    for i, buyer, at in orders:
        valid = [(m, r, c) for b, m, _, past, c, r in clicks if b == buyer and m <= at and at // 10 < past]
        want[i] = max(valid)[2] if valid else None
    rows = found.collect()
    assert len(rows) == len(orders)
    assert {r["order_id"]: r["click"] and r["click"]["campaign_id"] for r in rows} == want


def test_retention_shows_months_without_renewals(spark):
    post = lambda i, kind, day: {"ID": i, "post_type": kind, "post_date": ts(day), "post_status": "wc-completed", "post_parent": 0}
    posts = table(spark, "wp_posts", [post(1, "shop_subscription", "2024-01-31"), post(2, "shop_subscription", "2024-01-01"),
                                      post(3, "shop_subscription", "2024-04-02"), post(4, "shop_subscription", "2024-05-01"),
                                      post(11, "shop_order", "2024-02-01"), post(12, "shop_order", "2024-02-28"),
                                      post(13, "shop_order", "2024-04-30")])
    meta = table(spark, "wp_postmeta", [{"meta_id": i, "post_id": i, "meta_key": "_subscription_renewal", "meta_value": of}
                                        for i, of in ((11, "1"), (12, "1"), (13, "2"))])
    rows = {(r["cohort_month"].month, r["month_no"]): (r["subscriptions"], r["renewed"], r["retention"])
            for r in renewal_retention(posts, meta).collect()}
    assert rows == {(1, 0): (2, 0, 0.0), (1, 1): (2, 1, 0.5), (1, 2): (2, 0, 0.0), (1, 3): (2, 1, 0.5), (4, 0): (1, 0, 0.0)}
