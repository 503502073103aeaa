"""Build small raw tables for tests from a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from memberlens.sources.schemas import schema_of


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table with its declared schema; columns a row leaves out are null."""
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
