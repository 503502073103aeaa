"""Approximate statistics stay within their stated error of the exact answers;
graph and model queries meet their definitions on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from memberlens import jobs
from memberlens.plans import engagement as eng
from tests.builders import table
from tests.conftest import data_dir
from tests.test_operators import _union_find


def test_campaign_reach_within_five_percent(spark, tables_small):
    exact = {r["campaign_id"]: (r["recipients"], r["openers"])
             for r in jobs.campaign_performance(spark, tables_small).collect()}
    est = {r["campaign_id"]: (r["recipients_est"], r["openers_est"])
           for r in jobs.approx_campaign_reach(spark, tables_small).collect()}
    assert set(exact) == set(est)
    for cid, values in exact.items():
        for true, guess in zip(values, est[cid]):
            assert (guess == 0) if true == 0 else abs(guess - true) <= 0.05 * true


def test_open_delay_quantiles_within_rank_band(spark, tables_small):
    delays = {}
    from memberlens.plans import engagement as eng
    from memberlens.sources.tables import Tables
    t = Tables(spark, tables_small)
    for r in eng.first_open_delays(t.campaigns, t.email_events).collect():
        delays.setdefault(r["campaign_id"], []).append(r["delay"])
    est = jobs.approx_open_delay_quantiles(spark, tables_small).collect()
    assert {r["campaign_id"] for r in est} == set(delays)
    for r in est:
        values = sorted(delays[r["campaign_id"]])
        n = len(values)
        assert r["openers"] == n
        for q, guess in ((0.5, r["median_est"]), (0.9, r["p90_est"])):
            lo = sum(v < guess for v in values)
            hi = sum(v <= guess for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_identity_graph_matches_union_find(spark, tables_small):
    out = {r["node"]: (r["component"], r["size"])
           for r in jobs.identity_graph(spark, tables_small).collect()}
    from memberlens.plans.subscriptions import post_owner
    from memberlens.sources.tables import Tables
    t = Tables(spark, tables_small)
    edges = []
    for r in t.wp_users.collect():
        u = f"u:{r['ID']}"
        e = r["user_email"]
        edges.append((u, f"e:{e.lower()}" if e else u))
    for r in t.audience_members.where("profile_id IS NOT NULL").collect():
        p = f"p:{r['profile_id']}"
        edges.append((p, f"e:{r['email'].lower()}" if r["email"] else p))
    owners = {r["post_id"]: r["user_id"] for r in post_owner(t.wp_postmeta, t.wp_users).collect()}
    for r in t.wp_postmeta.where("meta_key = '_billing_email'").collect():
        if r["meta_value"] and r["post_id"] in owners:
            edges.append((f"u:{owners[r['post_id']]}", f"e:{r['meta_value'].lower()}"))
    comp = _union_find(edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert out == {n: (c, sizes[c]) for n, c in comp.items()}


@pytest.mark.skipif(not os.environ.get("TEST_DATA_DIR"), reason="TEST_DATA_DIR is not set")
def test_churn_model_beats_chance_on_holdout(spark):
    root = f"{data_dir()}/sf0.1"
    scores = jobs.churn_model(spark, root)
    holdout = scores.where("in_holdout")
    assert holdout.count() >= 500
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(
        holdout.withColumn("label", F.col("churned").cast("double")))
    assert auc >= 0.6
    assert scores.where("churn_probability < 0 OR churn_probability > 1").count() == 0


def test_propensity_and_anomaly_scores_are_complete(spark, tables_small):
    prop = jobs.engagement_propensity(spark, tables_small)
    recipients = jobs.engagement_by_horizon(spark, tables_small)
    assert prop.where("open_probability < 0 OR open_probability > 1").count() == 0
    assert prop.select("email").distinct().count() == prop.count()
    assert prop.count() >= recipients.where("horizon = 6").count()
    scores = jobs.login_anomaly_scores(spark, tables_small)
    log = spark.read.parquet(f"{tables_small}/wp_simple_login_log.parquet")
    assert scores.count() == log.count()
    assert scores.where("score IS NULL").count() == 0


def test_heavy_logins_on_the_log(spark, tables_small):
    from tests.compare import duck_connection

    got = {r["user_login"]: r["failures_est"]
           for r in jobs.approx_heavy_logins(spark, tables_small).collect()}
    con = duck_connection(tables_small)
    exact = dict(con.execute("SELECT user_login, count(*) FROM wp_simple_login_log "
                             "WHERE login_result IS DISTINCT FROM 1 GROUP BY 1").fetchall())
    total = sum(exact.values())
    for login, n in exact.items():
        if n >= 0.01 * total:
            assert login in got
        if n < 0.009 * total:
            assert login not in got
    for login, est in got.items():
        assert 0 <= est and abs(est - exact[login]) <= 0.001 * total


def test_churn_by_cohort_covers_every_scored_member(spark, tables_small):
    rows = jobs.churn_scores_by_cohort(spark, tables_small).collect()
    months = {}
    for r in rows:
        assert 0 <= r["churned"] <= r["members"] and 0 <= r["mean_probability"] <= 1
        months[r["cohort_month"]] = months.get(r["cohort_month"], 0) + r["members"]
    assert months == {r["cohort_month"]: r["members"] for r in jobs.subscription_cohorts(spark, tables_small).collect()}


def test_reach_counts_an_address_in_two_audiences_once(spark):
    campaigns = table(spark, "campaigns", [{"id": "c", "name": "n", "status": "Sent", "channel": "email", "audiences": ["a", "b"], "message_ids": []},
                                           {"id": "d", "name": "m", "status": "Sent", "channel": "email", "audiences": ["z"], "message_ids": []}])
    members = table(spark, "audience_members", [{"kind": "list", "audience_id": a, "profile_id": p, "email": e} for a, p, e in [
        ("a", "1", "x@y.z"), ("b", "2", "X@y.z"), ("b", "3", "w@y.z"), ("b", "", "no@y.z"), ("b", "4", None)]])
    found = eng.approx_campaign_reach(campaigns, members, table(spark, "email_events", []))
    assert {r["campaign_id"]: r["recipients_est"] for r in found.collect()} == {"c": 2.0, "d": 0.0}


def test_one_pass_over_an_address_gives_its_label_and_features(spark):
    """All addresses are made up."""
    from memberlens.models.propensity import _per_email

    counts = spark.createDataFrame([("a@x.example", 1, 2, 0), ("a@x.example", 2, 0, 0), ("a@x.example", 3, 5, 5), ("b@x.example", 3, 1, 0)],
                                   "email string, rank int, opened bigint, clicked bigint")
    got = {r["email"]: (r["received"], r["opened_campaigns"], r["clicked_campaigns"], r["clicks"], r["label"])
           for r in _per_email(counts, (1, 2)).collect()}
    assert got == {"a@x.example": (2, 1, 0, 0, 1), "b@x.example": (0, 0, 0, 0, None)}
