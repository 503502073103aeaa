"""From exported email-service pages to the engagement report in one run.

An export is a folder of JSON pages, one page per line::

    campaigns/channel=email/…          campaign lists
    campaign_details/…                 one document per campaign
    profiles/kind=…/audience_id=…/…    audience members
    metrics/…                          the metric catalogue
    events/metric_id=…/…               events

Each run writes the imported tables and the report to a fresh folder and then switches to it
with one commit.  Readers never see tables of two exports side by side, and after a failed
run they still see the export before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.plans import engagement as eng
from memberlens.sinks.publish import read_csv_table, write_csv
from memberlens.sinks.versioned import VersionedTable
from memberlens.sources.pages import (
    read_audience_pages,
    read_campaign_pages,
    read_event_pages,
    read_metric_pages,
)
from memberlens.sources.tables import Tables, table_path

REPORT = "campaign_engagement.csv"


def import_pages(spark: SparkSession, exports: str, folder: str) -> None:
    """Write the tables ``campaigns``, ``audience_members``, ``metrics``, ``email_events`` (in
    folders by UTC day) and ``rejected_events``, whose time can't be read, below ``folder``."""
    exports = exports.rstrip("/")
    events, rejected = read_event_pages(spark, f"{exports}/events", f"{exports}/metrics")
    for name, table in (
            ("campaigns", read_campaign_pages(spark, f"{exports}/campaigns", f"{exports}/campaign_details")),
            ("audience_members", read_audience_pages(spark, f"{exports}/profiles")),
            ("metrics", read_metric_pages(spark, f"{exports}/metrics")),
            ("rejected_events", rejected)):
        table.write.parquet(table_path(folder, name))
    events.write.partitionBy("day").parquet(table_path(folder, "email_events"))


def engagement_from_exports(spark: SparkSession, exports: str, destination: str,
                            params: eng.EngagementParams = eng.EngagementParams()) -> DataFrame:
    """Import all pages below ``exports``, report opens and clicks per recipient from them, and
    make both the current content of ``destination``.  Returns the report as published."""
    target = VersionedTable(spark, destination)
    version = target.new_version()
    folder = f"{target.path}/{version}"
    import_pages(spark, exports, folder)
    tables = Tables(spark, folder)
    pipeline = eng.Engagement(tables.campaigns, tables.audience_members, tables.email_events, params)
    write_csv(pipeline.totals(), f"{folder}/{REPORT}", eng.CAMPAIGN_ENGAGEMENT_HEADERS, eng.CAMPAIGN_ENGAGEMENT_ORDER)
    pipeline.release()
    target.commit(version)
    return published_engagement(spark, destination)


def imported_tables(spark: SparkSession, destination: str) -> str | None:
    """The folder with the tables of the latest complete run, for any other report."""
    target = VersionedTable(spark, destination)
    commit = target.latest_commit()
    return None if commit is None else f"{target.path}/{commit['version']}"


def published_engagement(spark: SparkSession, destination: str) -> DataFrame | None:
    """The report of the latest complete run."""
    folder = imported_tables(spark, destination)
    if folder is None:
        return None
    report = read_csv_table(spark, f"{folder}/{REPORT}", list(eng.CAMPAIGN_ENGAGEMENT_HEADERS))
    return report.withColumns({c: F.col(c).cast("bigint") for c in ("opened", "clicked")})
