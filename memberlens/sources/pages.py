"""Imports of exported email-service pages (JSON, one page per line).

Pages are read in parallel with declared schemas; folder names carry what the
exporter knew from the request (channel, audience kind and id, metric id) and
come back through partition discovery, typed as text.

A page that is not valid JSON, for instance one that was cut off, fails the import, because
leaving it out would only lower the numbers in the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.times import parse_instant, utc_date
from memberlens.operators.relational import broadcast_bounded

CAMPAIGN_LIST_SCHEMA = (
    "data ARRAY<STRUCT<id: STRING, attributes: STRUCT<name: STRING, status: STRING, "
    "send_time: STRING, created_at: STRING>>>, links STRUCT<next: STRING>, channel STRING")

CAMPAIGN_DETAIL_SCHEMA = (
    "data STRUCT<id: STRING, attributes: STRUCT<name: STRING, status: STRING, "
    "send_time: STRING, audiences: STRUCT<included: ARRAY<STRING>>>, "
    "relationships: STRUCT<`campaign-messages`: STRUCT<data: ARRAY<STRUCT<id: STRING>>>>>")

AUDIENCE_PAGE_SCHEMA = (
    "data ARRAY<STRUCT<id: STRING, attributes: STRUCT<email: STRING>>>, "
    "links STRUCT<next: STRING>, kind STRING, audience_id STRING")

METRIC_PAGE_SCHEMA = "data ARRAY<STRUCT<id: STRING, attributes: STRUCT<name: STRING>>>"

EVENT_PAGE_SCHEMA = (
    "data ARRAY<STRUCT<id: STRING, attributes: STRUCT<datetime: STRING, "
    "event_properties: MAP<STRING, STRING>>, relationships: STRUCT<profile: "
    "STRUCT<data: STRUCT<id: STRING>>>>>, links STRUCT<next: STRING>, metric_id STRING")

EVENT_TIMES_SCHEMA = "data ARRAY<STRUCT<id: STRING, attributes: STRUCT<datetime: STRING>>>"


def _pages(spark: SparkSession, schema: str, path: str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_campaigns(spark: SparkSession, list_path: str) -> DataFrame:
    """Campaign list pages (one folder per ``channel=``) flattened to id, name,
    status and times; a missing name or status becomes ''."""
    pages = _pages(spark, CAMPAIGN_LIST_SCHEMA, list_path)
    return pages.select("channel", F.explode("data").alias("c")).select(
        F.col("c.id").alias("id"),
        F.coalesce(F.col("c.attributes.name"), F.lit("")).alias("name"),
        F.coalesce(F.col("c.attributes.status"), F.lit("")).alias("status"),
        "channel",
        F.col("c.attributes.send_time").alias("send_time"),
        F.col("c.attributes.created_at").alias("created_at"))


def read_campaign_details(spark: SparkSession, detail_path: str) -> DataFrame:
    """Campaign detail documents (``data`` is one object): included audience ids
    in order, and message ids without empty or null ones."""
    no_ids = F.array().cast("array<struct<id:string>>")
    return _pages(spark, CAMPAIGN_DETAIL_SCHEMA, detail_path).select(
        F.col("data.id").alias("id"),
        F.coalesce(F.col("data.attributes.audiences.included"),
                   F.array().cast("array<string>")).alias("audiences"),
        F.filter(F.transform(F.coalesce(F.col("data.relationships.`campaign-messages`.data"),
                                        no_ids),
                             lambda m: m["id"]),
                 lambda m: m.isNotNull() & (m != "")).alias("message_ids"))


def read_campaign_pages(spark: SparkSession, list_path: str, detail_path: str) -> DataFrame:
    """One row per campaign: list pages joined with detail documents on id.

    A campaign can be on two pages if the list changed during the export; where its entries
    differ, the greatest by its columns in order stays."""
    listed = _one_per_id(read_campaigns(spark, list_path))
    details = _one_per_id(read_campaign_details(spark, detail_path))
    return listed.join(details, "id", "left").select(
        "id", "name", "status", "channel", "send_time", "created_at",
        F.coalesce("audiences", F.array().cast("array<string>")).alias("audiences"),
        F.coalesce("message_ids", F.array().cast("array<string>")).alias("message_ids"))


def _one_per_id(rows: DataFrame) -> DataFrame:
    others = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.max(F.struct(*others)).alias("_row")).select("id", "_row.*")


def read_audience_pages(spark: SparkSession, path: str) -> DataFrame:
    """Audience member rows from pages under ``kind=…/audience_id=…`` folders.

    Every entry is a row (repeats stay); an audience whose pages hold no entry
    gives one row with null profile and email, marking that it exists."""
    pages = _pages(spark, AUDIENCE_PAGE_SCHEMA, path)
    entries = pages.select("kind", "audience_id", F.explode("data").alias("m")).select(
        "kind", "audience_id", F.col("m.id").alias("profile_id"),
        F.col("m.attributes.email").alias("email"))
    sizes = pages.groupBy("kind", "audience_id").agg(
        F.sum(F.coalesce(F.size("data"), F.lit(0))).alias("_n"))
    empty = sizes.where(F.col("_n") == 0).select(
        "kind", "audience_id", F.lit(None).cast("string").alias("profile_id"),
        F.lit(None).cast("string").alias("email"))
    return entries.unionByName(empty)


def read_metric_pages(spark: SparkSession, path: str) -> DataFrame:
    """The metric catalogue: ``(metric_id, metric_name)``, one row per id."""
    return (_pages(spark, METRIC_PAGE_SCHEMA, path)
            .select(F.explode("data").alias("m"))
            .select(F.col("m.id").alias("metric_id"),
                    F.col("m.attributes.name").alias("metric_name"))
            .groupBy("metric_id").agg(F.max("metric_name").alias("metric_name")))


def _moved_copies(spark: SparkSession, events_path: str) -> DataFrame:
    """``_id, _first``: events whose copies differ in time, with the earliest of their times.
    Hardly any do, and only ids and times are read and shuffled to find them."""
    return (_pages(spark, EVENT_TIMES_SCHEMA, events_path).select(F.explode("data").alias("e"))
            .select(F.col("e.id").alias("event_id"), parse_instant(F.col("e.attributes.datetime")).alias("datetime"))
            .groupBy("event_id").agg(F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
            .where(F.col("_first") < F.col("_last")).select(F.col("event_id").alias("_id"), "_first"))


def read_event_pages(spark: SparkSession, events_path: str, metrics_path: str):
    """Typed events from pages under ``metric_id=…`` folders.

    Returns ``(events, quarantine)``: events hold each event id once with its
    UTC instant and day, metric name from the catalogue, a null profile when absent
    and an empty map for null properties; rows whose time does not parse go to
    quarantine instead.

    Events come in ranges of time, sorted by day, so they can be written in folders by day
    as they are: each task fills few folders and a busy day is still written by several tasks.
    """
    pages = _pages(spark, EVENT_PAGE_SCHEMA, events_path)
    rows = pages.select("metric_id", F.explode("data").alias("e")).select(
        F.col("e.id").alias("event_id"), "metric_id",
        F.col("e.relationships.profile.data.id").alias("profile_id"),
        F.col("e.attributes.datetime").alias("datetime_text"),
        parse_instant(F.col("e.attributes.datetime")).alias("datetime"),
        F.coalesce(F.col("e.attributes.event_properties"),
                   F.create_map().cast("map<string,string>")).alias("event_properties"))
    metrics = read_metric_pages(spark, metrics_path)
    moved = _moved_copies(spark, events_path)
    # Copies of one time meet in the shuffle that puts events in order of time, so whole
    # events are shuffled, and sorted, only once.
    good = (rows.where(F.col("datetime").isNotNull()).drop("datetime_text")
            .join(broadcast_bounded(moved, moved.count()), F.col("event_id").eqNullSafe(F.col("_id")), "left")
            .where(F.col("_first").isNull() | (F.col("datetime") == F.col("_first"))).drop("_id", "_first")
            .repartitionByRange("datetime", "event_id").withColumn("day", utc_date(F.col("datetime")))
            .dropDuplicates(["day", "datetime", "event_id"])
            .join(broadcast_bounded(metrics, metrics.count()), "metric_id", "left")
            .select("event_id", "metric_id", "metric_name", "profile_id", "datetime",
                    "event_properties", "day"))
    bad = rows.where(F.col("datetime").isNull()).select(
        "event_id", "metric_id", "profile_id", "datetime_text")
    return good, bad


def import_email_events(spark: SparkSession, events_path: str, metrics_path: str,
                        destination: str) -> DataFrame:
    """Import event pages into a day-partitioned event table, with unparseable
    rows written to a quarantine table beside it; returns the imported events."""
    from memberlens.sinks.versioned import VersionedTable

    good, bad = read_event_pages(spark, events_path, metrics_path)
    events = VersionedTable(spark, f"{destination}/events")
    events.replace(good, partition_by=["day"])
    VersionedTable(spark, f"{destination}/quarantine").replace(bad)
    return events.current().drop("day")
