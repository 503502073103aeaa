"""Entity-attribute-value tables turned into columns.

The site stores optional attributes as ``(entity id, meta_key, meta_value)``
rows, and a key can repeat for one entity.  Reports use one value per
(entity, key): the greatest non-null one.  The pivot is a single grouped
aggregation with map-side partial aggregation, so an entity with many rows
never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attribute_columns(meta: DataFrame, id_col: str, keys: Sequence[str],
                      out_id: str | None = None,
                      aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per entity having any of ``keys``; one column per key holding the
    greatest non-null value (null when the entity lacks it)."""
    aliases = aliases or {}
    rows = meta.where(F.col("meta_key").isin(*keys) & F.col("meta_value").isNotNull())
    return rows.groupBy(F.col(id_col).alias(out_id or id_col)).agg(*[
        F.max(F.when(F.col("meta_key") == k, F.col("meta_value"))).alias(aliases.get(k, k))
        for k in keys
    ])


def attribute_value(meta: DataFrame, id_col: str, key: str, out_id: str,
                    out_col: str) -> DataFrame:
    """The greatest non-null value of one key per entity."""
    return (meta.where((F.col("meta_key") == key) & F.col("meta_value").isNotNull())
            .groupBy(F.col(id_col).alias(out_id))
            .agg(F.max("meta_value").alias(out_col)))


def has_attribute(meta: DataFrame, id_col: str, key: str, out_id: str) -> DataFrame:
    """Entities that have at least one row for ``key`` (null values included)."""
    return (meta.where(F.col("meta_key") == key)
            .select(F.col(id_col).alias(out_id)).distinct())
