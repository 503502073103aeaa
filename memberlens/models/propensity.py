"""Open propensity: the chance that a recipient opens the next newsletter.

Training pairs each recipient of the latest chosen newsletter with what was
known before it: opens, clicks and receipts over the earlier newsletters, and
whether the recipient's email belongs to a live or paying member.  The label
is whether they opened the latest one.  The fitted model then scores every
recipient with features over the latest newsletters (including that one), as
the prediction for the next send.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.text import normalize_email
from memberlens.plans import engagement as eng
from memberlens.plans import loyalty
from memberlens.plans import subscriptions as subs

FEATURES = ("received", "opened_campaigns", "clicked_campaigns", "opens", "clicks",
            "live_member", "paying_member")


def _per_email(counts: DataFrame, ranks: tuple[int, int]) -> DataFrame:
    """One row per email of ``counts``: features over the newsletters of these ranks, and
    ``label``, whether it opened the latest one (null if it didn't receive that)."""
    inside = F.col("rank").between(*ranks)
    return counts.groupBy("email").agg(
        F.count_if(inside).cast("double").alias("received"),
        F.count_if(inside & (F.col("opened") > 0)).cast("double").alias("opened_campaigns"),
        F.count_if(inside & (F.col("clicked") > 0)).cast("double").alias("clicked_campaigns"),
        F.log1p(F.sum(F.when(inside, F.col("opened")).otherwise(0))).alias("opens"),
        F.log1p(F.sum(F.when(inside, F.col("clicked")).otherwise(0))).alias("clicks"),
        F.max(F.when(F.col("rank") == 1, (F.col("opened") > 0).cast("double"))).alias("label"))


def engagement_propensity(campaigns, members, events, users, posts, postmeta,
                          history: int = 6,
                          params: eng.EngagementParams = eng.EngagementParams()) -> DataFrame:
    """One row per recipient email of the recent newsletters: its features and
    ``open_probability`` for the next newsletter, plus the label used in
    training where the email received the latest one."""
    engine = eng.Engagement(campaigns, members, events,
                            replace(params, n=history + 1))
    ranked = engine.chosen.select("campaign_id", "rank")

    def counts(source: eng.Engagement) -> DataFrame:
        return source.totals("campaign_id").join(F.broadcast(ranked), "campaign_id")

    # Earlier newsletters go on collecting opens after the latest one is sent; those
    # would tell the model its label.
    sent = engine.chosen.where("rank = 1").select(F.col("anchor").alias("_sent"))
    known = events.join(F.broadcast(sent), F.col("datetime") < F.col("_sent")).drop("_sent")
    before = eng.Engagement(campaigns, members, known,
                            replace(engine.params, metric_ids=tuple(engine.metric_ids.items())))
    accounts = users.select(F.col("ID").alias("user_id"),
                            normalize_email(F.col("user_email")).alias("email"))
    live = loyalty.live_owners(posts, postmeta, users).select("user_id").distinct()
    paying = subs.paying_members(posts, postmeta, users).select("user_id")
    state = (accounts.join(live.withColumn("live_member", F.lit(1.0)), "user_id", "left")
             .join(paying.withColumn("paying_member", F.lit(1.0)), "user_id", "left")
             .groupBy("email").agg(F.max(F.coalesce("live_member", F.lit(0.0))).alias("live_member"),
                                   F.max(F.coalesce("paying_member", F.lit(0.0)))
                                   .alias("paying_member")))

    def with_state(emails: DataFrame) -> DataFrame:
        return emails.join(state, "email", "left").fillna(0.0, subset=list(FEATURES))

    # Read for its labels and again for the scores.
    recent = _per_email(counts(engine), (1, history)).persist(StorageLevel.MEMORY_AND_DISK)
    latest = recent.where("label is not null").select("email", "label")
    # Fitting passes over its rows several times.
    train = with_state(_per_email(counts(before), (2, history + 1)).drop("label").join(latest, "email")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]).fit(train)
    train.unpersist()
    before.release()
    return model.transform(with_state(recent)).select(
        "email", *FEATURES, vector_to_array("probability")[1].alias("open_probability"),
        F.col("label").alias("opened_latest"))
