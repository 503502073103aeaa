"""Members aren't repeated per campaign before they are shuffled: a site has few campaigns, but
each reaches most of its members."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from memberlens.plans import engagement as eng
from tests.builders import rows_of, table, utc

LARGE = [("list", "l1", "p1", "A@x.example"), ("list", "l1", "p1", "A@x.example"), ("list", "l1", "p2", "a@x.example"),
         ("list", "l2", "p1", "A@x.example"), ("list", "l2", "p3", "c@x.example"), ("list", "s1", "p9", "z@x.example"),
         ("segment", "s1", "p3", "c@x.example"), ("list", "l2", None, "n@x.example")]


@pytest.fixture()
def tables(spark):
    """All members are made up."""
    sent = {"channel": "email", "status": "Sent", "send_time": "2024-05-01T00:00:00+00:00", "created_at": ""}
    campaigns = table(spark, "campaigns", [
        {**sent, "id": "c1", "name": "One", "audiences": ["l1", "l2", "s1"], "message_ids": ["m1"]},
        {**sent, "id": "c2", "name": "Two", "audiences": ["s1", "gone"], "message_ids": ["m2"]},
        {**sent, "id": "c3", "name": "Three", "audiences": ["gone"], "message_ids": ["m3"]}])
    members = table(spark, "audience_members", [dict(zip(("kind", "audience_id", "profile_id", "email"), m, strict=True)) for m in LARGE])
    events = table(spark, "email_events", [
        {"event_id": f"e{n}", "metric_id": "o", "metric_name": "Opened Email", "profile_id": p, "datetime": utc("2024-05-02T00:00:00"),
         "event_properties": {"$message": m}} for n, (p, m) in enumerate([("p1", "m1"), ("p2", "m1"), ("p3", "m2"), ("p1", "m2")])])
    return campaigns, members, events


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_campaign_recipients_are_shuffled_before_they_are_repeated(tables):
    found = eng.campaign_recipients(*tables[:2])
    assert rows_of(found, "campaign_id", "profile_id", "email") == [
        ("c1", "p1", "A@x.example"), ("c1", "p2", "a@x.example"), ("c1", "p3", "c@x.example"), ("c2", "p3", "c@x.example")]
    assert not re.search(r"hashpartitioning\(campaign_id#\d+, profile_id", plan(found))


def test_audience_sizes_count_members_held_by_the_same_audiences_together(tables):
    sizes = eng.audience_sizes(*tables[:2])
    assert rows_of(sizes, "campaign_id", "recipients", "profiles", "emails") == [("c1", 3, 3, 2), ("c2", 1, 1, 1), ("c3", 0, 0, 0)]
    assert not re.search(r"hashpartitioning\(campaign_id#\d+, (profile_id|email|lower)", plan(sizes))


def test_openers_meet_members_before_campaigns(tables, monkeypatch):
    monkeypatch.setattr(eng, "broadcast_bounded", lambda df, *bound: df)  # as with very many openers
    found = eng.approx_campaign_reach(*tables)
    assert rows_of(found.select("campaign_id", F.round("openers_est").alias("n")), "campaign_id", "n") == [("c1", 1), ("c2", 1), ("c3", 0)]
    assert not re.search(r"Join \[campaign_id#\d+, profile_id#\d+\]", plan(found))


def test_campaign_performance_counts_recipients_by_audience(tables):
    found = eng.campaign_performance(*tables)
    assert rows_of(found, "campaign_id", "recipients", "openers") == [("c1", 2, 1), ("c2", 1, 1), ("c3", 0, 0)]
    assert "held#" in plan(found) and not re.search(r"Join \[campaign_id#\d+, profile_id#\d+\]", plan(found))


def test_deliverability_counts_recipients_by_audience(tables):
    found = eng.campaign_deliverability(*tables)
    assert rows_of(found, "campaign_id", "recipients") == [("c1", 2), ("c2", 1), ("c3", 0)]
    assert not re.search(r"hashpartitioning\(campaign_id#\d+, (profile_id|email|lower)", plan(found))
