"""Checked loads of the raw tables and incremental loads of the event store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.sinks.versioned import VersionedTable
from memberlens.sources.schemas import NOT_NULL, SITE_TABLES, UNIQUE_FIRST_COLUMN, schema_of
from memberlens.sources.tables import table_path


def typed_scan(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Read a raw table with the file's own schema and cast every declared
    column to its declared type; ``_bad_type`` marks rows where a present value
    does not fit (a missing column reads as null)."""
    raw = spark.read.parquet(table_path(root, name))
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols, bad = [], F.lit(False)
    for field in schema_of(name).fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cast = F.col(field.name).try_cast(field.dataType)
            cols.append(cast.alias(field.name))
            bad = bad | (F.col(field.name).isNotNull() & cast.isNull())
    return raw.select(*cols, bad.alias("_bad_type"))


def flag_rows(df: DataFrame, name: str) -> DataFrame:
    """The table with a ``reason`` column: null for rows that meet the declared
    rules, else why the row is set aside.

    A row is set aside when a value does not fit its declared type (the
    ``_bad_type`` flag of ``typed_scan``, when present), a never-null column is
    null, or the table's first column is a unique key and the row's key occurs
    more than once (every copy is set aside).  Duplicate keys are found with a
    grouped count joined back, so a key with many copies is reduced map-side
    before the shuffle.
    """
    cols = [c for c in df.columns if c != "_bad_type"]
    bad_type = F.col("_bad_type") if "_bad_type" in df.columns else F.lit(False)
    bad_null = F.lit(False)
    for c in NOT_NULL.get(name, ()):
        bad_null = bad_null | F.col(c).isNull()
    flagged = df.select(*cols, bad_type.alias("_bad_type"), bad_null.alias("_bad_null"))
    if name in UNIQUE_FIRST_COLUMN:
        key = cols[0]
        dups = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                .where(F.col("count") > 1).select(key, F.lit(True).alias("_dup")))
        flagged = flagged.join(dups, key, "left")
    else:
        flagged = flagged.withColumn("_dup", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("_bad_type"), F.lit("value does not fit its type"))
              .when(F.col("_bad_null"), F.lit("null in a required column"))
              .when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("repeated key")))
    return flagged.select(*cols, reason.alias("reason"))


def check_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``(rows that pass, rows set aside with their reason)``; see ``flag_rows``."""
    flagged = flag_rows(df, name)
    cols = [c for c in flagged.columns if c != "reason"]
    return (flagged.where(F.col("reason").isNull()).select(*cols),
            flagged.where(F.col("reason").isNotNull()))


def relational_table_load(spark: SparkSession, source_root: str, target_root: str,
                          tables: Sequence[str] = SITE_TABLES) -> DataFrame:
    """Load each raw site table with its declared schema, write the rows that
    pass the checks and the quarantined rest, and report the counts.

    Rows are counted on the written versions, where Parquet answers a count
    from file footers without reading the data again.
    """
    report = []
    for name in tables:
        # Persisted while both outputs are written, so the scan and the
        # duplicate check run once per table.
        flagged = flag_rows(typed_scan(spark, name, source_root), name).persist()
        try:
            cols = [c for c in flagged.columns if c != "reason"]
            loaded = VersionedTable(spark, f"{target_root}/{name}")
            loaded.replace(flagged.where(F.col("reason").isNull()).select(*cols))
            quarantine = VersionedTable(spark, f"{target_root}/_quarantine/{name}")
            quarantine.replace(flagged.where(F.col("reason").isNotNull()))
        finally:
            flagged.unpersist()
        report.append((name, loaded.current().count(), quarantine.current().count(),
                       len(schema_of(name).fields)))
    return spark.createDataFrame(report, "table_name STRING, rows BIGINT, quarantined BIGINT, "
                                         "columns INT")


def arrival_batches(df: DataFrame, batch_rows: int) -> DataFrame:
    """Number a table's rows in arrival (file and row) order into batches of
    ``batch_rows``; adds ``_batch``.  Uses the Parquet row index, so no sort."""
    files = (df.select(F.col("_metadata.file_path").alias("_f")).distinct()
             .orderBy("_f").collect())
    # One row per input file: offsets come from per-file row counts.
    counts = {r["_f"]: r["n"] for r in df.groupBy(F.col("_metadata.file_path").alias("_f"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for r in files:
        offsets.append((r["_f"], total))
        total += counts[r["_f"]]
    spark = df.sparkSession
    off = spark.createDataFrame(offsets, "_f STRING, _offset BIGINT")
    with_pos = df.select("*", F.col("_metadata.file_path").alias("_f"),
                         F.col("_metadata.row_index").alias("_row"))
    return (with_pos.join(F.broadcast(off), "_f")
            .withColumn("_batch", F.floor((F.col("_offset") + F.col("_row")) / F.lit(batch_rows)))
            .drop("_f", "_row", "_offset"))


def new_events(numbered: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Each event id that the store lacks, once, in the first batch that brings it.

    Batches are told apart by ``_batch``, so this is the merge of all of them by event id,
    however many there are."""
    others = [c for c in numbered.columns if c not in ("event_id", "_batch")]
    fresh = (numbered.groupBy("event_id").agg(F.min(F.struct("_batch", *others)).alias("_first"))
             .select("event_id", *[f"_first.{c}" for c in (*others, "_batch")]))
    if stored is None:
        return fresh
    known = stored.select(F.col("event_id").alias("_known"))
    return fresh.join(known, F.col("event_id").eqNullSafe(F.col("_known")), "left_anti")


def incremental_events_load(events: DataFrame, store_path: str,
                            batch_rows: int = 1_000_000) -> DataFrame:
    """Append events to the store batch by batch in arrival order, keyed by
    event id.  A rerun goes on with the events whose ids the store lacks, so
    neither a restart, a source that has grown, nor another batch size
    duplicates or loses events.  Returns the store's content."""
    store = VersionedTable(events.sparkSession, store_path)
    cols = ["event_id", "metric_id", "profile_id", "datetime"]
    numbered = arrival_batches(events, batch_rows).select(*cols, "_batch")
    # All batches are merged and written by one job; after that, each is committed by itself.
    staged = store.stage_each(new_events(numbered, store.read_all()), "_batch")
    store.commit_each((version, str(batch)) for batch, version in staged)
    content = store.read_all()
    return (events.where(F.lit(False)) if content is None else content).select(*cols)
