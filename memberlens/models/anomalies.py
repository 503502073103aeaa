"""Login anomaly scores and heavy typed logins.

Scores are unsupervised: each attempt gets a few interpretable signals of a
credential attack, each standardised over all attempts, and the score is
their mean.  Per-address and per-login statistics are grouped aggregations
joined back to the attempts, so a hot login such as ``admin`` is one row on
the statistics side.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNALS = ("failed", "ip_failure_rate", "ip_logins", "login_ips", "new_ip_for_account",
           "odd_hour", "odd_text")


def login_anomaly_scores(log: DataFrame, users: DataFrame) -> DataFrame:
    """One row per attempt: its signals and ``score`` (higher is stranger)."""
    ok = F.coalesce(F.col("login_result") == 1, F.lit(False))
    attempts = log.select("id", "uid", "user_login", "time", "ip", ok.alias("_ok"),
                          F.hour("time").alias("_h"))
    per_ip = attempts.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        (F.count_if(~F.col("_ok")) / F.count(F.lit(1))).alias("ip_failure_rate"),
        F.log1p(F.count_distinct("user_login")).alias("ip_logins"))
    per_login = attempts.groupBy("user_login").agg(
        F.log1p(F.count_distinct("ip")).alias("login_ips"))
    first_seen = (attempts.where((F.col("uid") > 0) & F.col("ip").isNotNull())
                  .groupBy("uid", "ip").agg(F.min("time").alias("_first")))
    per_hour = (attempts.where(F.col("uid") > 0)
                .groupBy("uid", "_h").agg(F.count(F.lit(1)).alias("_hn")))
    per_uid = attempts.where(F.col("uid") > 0).groupBy("uid").agg(F.count(F.lit(1)).alias("_un"))
    odd_text = (F.length("user_login") > 60) | F.col("user_login").rlike(r"['\";<>=]|--|\bOR\b")
    known = users.select(F.col("ID").alias("uid"), F.lit(True).alias("_known"))
    enriched = (attempts.join(per_ip, "ip", "left").join(per_login, "user_login", "left")
                .join(first_seen, ["uid", "ip"], "left")
                .join(per_hour, ["uid", "_h"], "left")
                .join(per_uid, "uid", "left").join(known, "uid", "left"))
    signals = enriched.select(
        "id", "uid", "user_login", "time", "ip",
        (~F.col("_ok")).cast("double").alias("failed"),
        F.coalesce("ip_failure_rate", F.lit(0.0)).alias("ip_failure_rate"),
        F.coalesce("ip_logins", F.lit(0.0)).alias("ip_logins"),
        F.coalesce("login_ips", F.lit(0.0)).alias("login_ips"),
        F.coalesce((F.col("time") == F.col("_first")) & F.col("_known"), F.lit(False))
        .cast("double").alias("new_ip_for_account"),
        F.coalesce(1.0 - F.col("_hn") / F.col("_un"), F.lit(0.0)).alias("odd_hour"),
        odd_text.cast("double").alias("odd_text"))
    signals = signals.persist()
    # One row of means and deviations, used as constants in the score.
    stats = signals.agg(*[F.mean(s).alias(f"m_{s}") for s in SIGNALS],
                        *[F.stddev_pop(s).alias(f"s_{s}") for s in SIGNALS]).first()
    scored = signals
    zs = [(F.col(s) - F.lit(stats[f"m_{s}"] or 0.0)) / F.lit(stats[f"s_{s}"])
          if stats[f"s_{s}"] else F.lit(0.0) for s in SIGNALS]
    total = zs[0]
    for z in zs[1:]:
        total = total + z
    return scored.select("id", "uid", "user_login", "time", "ip", *SIGNALS,
                         (total / len(SIGNALS)).alias("score"))


def _partition_heavy(capacity: int):
    """Per partition: exact counts of typed logins, keeping only those above the
    partition's share ``rows / (capacity + 1)``; also emits the row count."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for b in batches:
            rows += len(b)
            vc = b["user_login"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        cut = rows / (capacity + 1)
        out = pd.DataFrame({"user_login": pd.Series(dtype="object"),
                            "n": pd.Series(dtype="int64"), "rows": pd.Series(dtype="int64")})
        if counts is not None:
            kept = counts[counts > cut]
            out = pd.DataFrame({"user_login": kept.index.astype(object),
                                "n": kept.values.astype("int64"), "rows": 0})
        total = pd.DataFrame({"user_login": [None], "n": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return run


def approx_heavy_logins(log: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Typed logins with at least ``share`` of all failed attempts, in one pass.

    Each partition counts its failures and drops logins at or below
    ``rows / (capacity + 1)`` of its own rows, with ``capacity`` chosen so the
    summed loss is under ``error / 2`` of all failures.  Only the survivors
    (at most ``capacity`` per partition) are shuffled.  A login is reported
    when its estimate reaches ``share - error / 2``, so every login with
    ``share`` is found and none below ``share - error``; estimates are low by
    less than ``error / 2`` and never negative.
    """
    capacity = int(2 / error) + 1
    failed = log.where(~F.coalesce(F.col("login_result") == 1, F.lit(False))).select("user_login")
    summary = failed.mapInPandas(_partition_heavy(capacity),
                                 "user_login STRING, n BIGINT, rows BIGINT").persist()
    totals = summary.agg(F.sum("rows").alias("F")).first()
    total = totals["F"] or 0
    per_login = (summary.where(F.col("rows") == 0).groupBy("user_login")
                 .agg(F.sum("n").alias("failures_est")))
    return per_login.where(F.col("failures_est") >= F.lit((share - error / 2) * total)) \
        .select("user_login", F.col("failures_est").cast("bigint"))
