"""Attribution by segments and lookups against a nested loop over events and campaigns."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from memberlens.plans.engagement import Engagement, EngagementParams

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
METRICS = (("opened", "m-open"), ("clicked", "m-click"))


def made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Campaigns whose names contain each other and whose windows start at the same second or
    end where others start, and events on and next to those bounds."""
    rng = random.Random(seed)
    starts = [EPOCH + dt.timedelta(days=rng.choice([0, 1, 61, 122, 30]), seconds=rng.choice([0, 0, 7])) for _ in range(7)]
    campaigns = [(f"c{i}", rng.choice(["News", "News 1", "News 12", "Offer", ""]), "Sent", "email", t.isoformat(), t.isoformat(),
                  [], rng.choice([[], ["a"], ["a", "b"], ["b", "b"]]), "") for i, t in enumerate(starts)]
    bounds = [t + dt.timedelta(days=d) for t in starts for d in (-1, 60)]
    events = []
    for i in range(250):
        at = rng.choice(bounds) + dt.timedelta(microseconds=rng.choice([-1, 0, 1, 10 ** 11]))
        props = {"$message": rng.choice(["a", "b", "c2", "x", ""]), "Campaign Name": rng.choice(["", "News 1", "Offer", "News", "Flow"])}
        metric = rng.choice(["m-open", "m-open", "m-click"])
        events.append((f"e{i}", metric, "Opened Email", rng.choice(["p1", "p2", "", None]), at, rng.choice([props, {}, None, {"$message": "zz"}])))
    return campaigns, events + events[:20]


def nested_loop(campaigns, events, fallback):
    found, totals = {}, {}
    for id_, name, _, _, sent, _, _, messages, _ in campaigns:
        start = dt.datetime.fromisoformat(sent) - dt.timedelta(days=1)
        for label, metric in METRICS:
            inside = {e[0]: e for e in events if e[1] == metric and start <= e[4] < start + dt.timedelta(days=61)}
            how = {}
            for event, (*_, props) in inside.items():
                message, named = ((props or {}).get(k) or None for k in ("$message", "Campaign Name"))
                if message in (messages or [id_]):
                    how[event] = "message"
                elif named and name and (named in name or name in named):
                    how[event] = "name"
            totals[id_, label] = (len(inside), len(how), fallback and not how)
            if fallback and not how:
                how = dict.fromkeys(inside, "fallback")
            found |= {(id_, e): (label, inside[e][3], h) for e, h in how.items()}
    return found, totals


@pytest.mark.parametrize(("seed", "fallback"), [(1, True), (2, True), (3, False), (4, True)])
def test_attribution_equals_a_nested_loop(spark, seed, fallback):
    campaigns, events = made_up(seed)
    found, totals = nested_loop(campaigns, events, fallback)
    engine = Engagement(
        spark.createDataFrame(campaigns, "id string, name string, status string, channel string, send_time string, created_at string, "
                                         "audiences array<string>, message_ids array<string>, subject string"), None,
        spark.createDataFrame(events, "event_id string, metric_id string, metric_name string, profile_id string, datetime timestamp, "
                                      "event_properties map<string,string>"),
        EngagementParams(n=None, search="", fallback=fallback, metric_ids=METRICS))
    rows = engine.attributed.collect()
    assert len(rows) == len(found)
    assert {(r["campaign_id"], r["event_id"]): (r["label"], r["profile_id"], r["matched_by"]) for r in rows} == found
    assert {(r["campaign_id"], r["label"]): (r["in_window"], r["matched"], r["fallback"]) for r in engine.stats.collect()} == totals
    counts = {}
    for (campaign, _), (label, profile, _) in found.items():
        if profile:
            counts.setdefault((campaign, profile), {"opened": 0, "clicked": 0})[label] += 1
    assert {(r["campaign_id"], r["profile_id"]): {"opened": r["opened"], "clicked": r["clicked"]}
            for r in engine.profile_counts.collect()} == counts
    engine.release()
