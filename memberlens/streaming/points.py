"""Streaming upsert of members' points balances from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.streaming.common import ChangeLog, drain

SUMS = ("added", "deducted", "expired")


def stream_points_balance(stream: DataFrame, table_path: str, checkpoint: str,
                          compact_every: int = 50) -> DataFrame:
    """Per-account added, deducted and expired points, upserted by account.

    The sums live in Structured Streaming's state store (exactly once through
    the checkpoint); every micro-batch emits the accounts it changed with their
    full sums, and the balance table takes them as its newest rows per account.
    """
    spark = stream.sparkSession
    pts = F.coalesce(F.col("user_points"), F.lit(0))
    sums = stream.groupBy("user_id").agg(*[
        F.sum(F.when(F.col("points_status") == s, pts).otherwise(0)).cast("bigint").alias(s)
        for s in SUMS])
    table = ChangeLog(spark, table_path, ["user_id"], SUMS, mode="latest",
                      compact_every=compact_every)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)

    drain(sums.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "user_id BIGINT, added BIGINT, deducted BIGINT, "
                                         "expired BIGINT, balance BIGINT")
    return current.select("user_id", *SUMS,
                          (F.col("added") - F.col("deducted") - F.col("expired")).alias("balance"))
