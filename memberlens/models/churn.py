"""Churn model: which subscribers cancel, from their activity.

Features come from the member 360 view (subscriptions, logins, recency of the
last login, points, unlocked modules, all-time opens and clicks); no
subscription status is used.  A logistic regression is fitted with Spark ML on
the non-holdout members only, scored for everyone, and evaluated by the area
under the ROC curve on the holdout.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.text import BILLING_PERIOD_LABELS, fill_missing, map_labels
from memberlens.functions.times import month_start
from memberlens.plans import subscriptions as subs
from memberlens.plans.logins import ntz_literal
from memberlens.plans.members import member_360

CHURN_STATUSES = ("wc-cancelled", "wc-expired")
FEATURES = ("subscriptions", "logins", "days_since_login", "never_logged_in", "points_added",
            "points_deducted", "unlocked", "opened", "clicked")


@dataclass
class ChurnResult:
    scores: DataFrame
    model: PipelineModel
    holdout_auc: float | None


def churn_training_set(users, posts, postmeta, log, points, events, members,
                       as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Population, label, holdout flag and features, one row per member with a
    first subscription."""
    owned = subs.subscription_owners(posts, postmeta, users)
    started = owned.where(F.col("post_status") != subs.PENDING)
    latest = started.groupBy("user_id").agg(
        F.max(F.struct("post_date", "subscription_id", "post_status")).alias("_l"))
    label = latest.select("user_id",
                          F.col("_l.post_status").isin(*CHURN_STATUSES).alias("churned"))
    wide = member_360(users, posts, postmeta, log, points, events, members)
    seconds = F.unix_timestamp(ntz_literal(as_of)) - F.unix_timestamp(F.col("last_login"))
    feats = wide.select(
        "user_id",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in
          ("subscriptions", "logins", "points_added", "points_deducted", "unlocked",
           "opened", "clicked")],
        F.coalesce(F.log1p(F.greatest(seconds / 86400.0, F.lit(0.0))), F.lit(0.0))
        .alias("days_since_login"),
        F.col("last_login").isNull().cast("double").alias("never_logged_in"))
    return (label.join(feats, "user_id")
            .withColumn("in_holdout", F.pmod(F.col("user_id"), F.lit(5)) == 0))


def churn_model(training: DataFrame, model_path: str | None = None) -> ChurnResult:
    """Fit on non-holdout rows, score every row, report holdout AUC, and save
    the fitted pipeline with its feature list when ``model_path`` is given."""
    data = training.withColumn("label", F.col("churned").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ])
    model = pipeline.fit(data.where(~F.col("in_holdout")))
    scored = model.transform(data).select(
        "user_id", "churned", "in_holdout",
        vector_to_array("probability")[1].alias("churn_probability"), "rawPrediction", "label")
    holdout = scored.where(F.col("in_holdout"))
    auc = None
    if holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(holdout)
    if model_path:
        model.write().overwrite().save(f"{model_path}/pipeline")
        meta = json.dumps({"features": list(FEATURES), "holdout_auc": auc})
        training.sparkSession.createDataFrame([(meta,)], "value STRING") \
            .coalesce(1).write.mode("overwrite").text(f"{model_path}/features")
    return ChurnResult(scores=scored.select("user_id", "churned", "in_holdout",
                                            "churn_probability"),
                       model=model, holdout_auc=auc)


def churn_by_cohort(scores: DataFrame, first_subscriptions: DataFrame) -> DataFrame:
    """Churn probability by month and payment plan of the first subscription, over every
    scored user, held out or not."""
    period = fill_missing(F.col("billing_period"), "")
    return (scores.join(first_subscriptions, "user_id")
            .groupBy(month_start(F.col("post_date")).alias("cohort_month"), map_labels(period, BILLING_PERIOD_LABELS).alias("payment_plan"))
            .agg(F.count(F.lit(1)).alias("members"), F.count_if("churned").alias("churned"),
                 F.avg("churn_probability").alias("mean_probability")))
