"""Streaming jobs over email events: de-duplication, running counts and the
continuously republished engagement report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.properties import message_id
from memberlens.functions.times import utc_date
from memberlens.plans import engagement as eng
from memberlens.sinks.publish import publish_table
from memberlens.sinks.versioned import VersionedTable
from memberlens.streaming.common import ChangeLog, drain, last_applied, run_for_state

EVENT_LATENESS = "5 days"


def dedup_events(stream: DataFrame, lateness: str = EVENT_LATENESS) -> DataFrame:
    """Each event id once: repeats arriving within ``lateness`` of event time are
    dropped by state kept in the checkpoint, and that state expires with the
    watermark, so it stays bounded."""
    return stream.withWatermark("datetime", lateness).dropDuplicatesWithinWatermark(["event_id"])


def stream_event_dedup(stream: DataFrame, sink: str, checkpoint: str,
                       lateness: str = EVENT_LATENESS) -> DataFrame:
    """Write de-duplicated events to a Parquet table (exactly once through the
    file sink's commit log) and return its content once the stream is drained."""
    out = dedup_events(stream, lateness).select("event_id", "metric_id", "profile_id", "datetime")
    drain(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return stream.sparkSession.read.schema(out.schema).parquet(sink)


def stream_engagement_counts(stream: DataFrame, metric_ids: dict[str, str], table_path: str,
                             checkpoint: str, lateness: str = EVENT_LATENESS) -> DataFrame:
    """Running opens and clicks per (UTC day, message id, label).

    The maintained table holds event counts per (day, message, label, profile)
    as a change log of per-batch increments that add up; the result groups it,
    so distinct profiles stay exact.  Each micro-batch is applied once by its
    batch id, and its cost is the size of the batch, not of the table.
    """
    spark = stream.sparkSession
    label = F.lit(None).cast("string")
    for lab, mid in metric_ids.items():
        label = F.when(F.col("metric_id") == mid, F.lit(lab)).otherwise(label)
    keys = ["day", "message_id", "label", "profile_id"]
    rows = (dedup_events(stream, lateness)
            .where(F.col("metric_id").isin(*metric_ids.values()) if metric_ids else F.lit(False))
            .select(utc_date(F.col("datetime")).alias("day"),
                    F.coalesce(message_id(F.col("event_properties")), F.lit("")).alias("message_id"),
                    label.alias("label"), "profile_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(batch: DataFrame, batch_id: int) -> None:
        inc = batch.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("events"))
        table.append(inc, batch_id)

    table = ChangeLog(spark, table_path, keys, ["events"], mode="sum")
    drain(rows.writeStream.foreachBatch(apply), checkpoint)
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "day DATE, message_id STRING, label STRING, "
                                         "events BIGINT, profiles BIGINT")
    return (current.groupBy("day", "message_id", "label")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.count_distinct("profile_id").alias("profiles")))


def stream_campaign_engagement(stream: DataFrame, campaigns: DataFrame, members: DataFrame,
                               store_path: str, publish_path: str, checkpoint: str,
                               params: eng.EngagementParams = eng.EngagementParams(),
                               lateness: str = EVENT_LATENESS) -> DataFrame:
    """Keep the engagement report current while events stream in.

    New events are appended once each to a month-partitioned store, clustered
    by time; after every micro-batch the report is recomputed over the store
    (its time filter skips row groups outside the chosen campaigns' windows)
    and republished by staged replacement,
    so fallback decisions follow the events seen so far.
    """
    spark = stream.sparkSession
    store = VersionedTable(spark, store_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _apply(batch, batch_id)
        finally:
            batch.unpersist()

    def _apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_applied(store):
            run_for_state(batch)
        else:
            fresh = batch.withColumn("month", F.trunc(utc_date(F.col("datetime")), "month"))
            store.commit(store.stage(fresh, partition_by=["month"], cluster_by="datetime"),
                         note=str(batch_id))
        if batch_id <= last_applied(VersionedTable(spark, publish_path)):
            return
        report = eng.Engagement(campaigns, members, _store_events(store), params)
        publish_table(report.totals(), publish_path, allow_empty=True, note=str(batch_id))
        report.release()

    drain(dedup_events(stream, lateness).writeStream.foreachBatch(apply), checkpoint)
    events = _store_events(store)
    if events is None:
        return spark.createDataFrame([], "email STRING, opened BIGINT, clicked BIGINT")
    return eng.Engagement(campaigns, members, events, params).totals()


def _store_events(store: VersionedTable) -> DataFrame | None:
    events = store.read_all()
    return None if events is None else events.drop("month")
