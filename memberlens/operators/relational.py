"""Small relational operators shared by the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Largest table broadcast on purpose; beyond it joins are left to adaptive
# execution, which broadcasts only what it measured to be small.
BROADCAST_ROWS_LIMIT = 1_000_000


def broadcast_bounded(df: DataFrame, row_bound: int,
                      limit: int = BROADCAST_ROWS_LIMIT) -> DataFrame:
    """Broadcast ``df`` when ``row_bound`` (an upper bound on its rows, counted
    on the small input it comes from) is within ``limit``; otherwise leave the
    join strategy to Spark."""
    return F.broadcast(df) if row_bound <= limit else df


def project_report(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Keep ``columns`` (source name -> display header), renamed, in that order;
    helper columns are dropped."""
    return df.select(*[F.col(src).alias(header) for src, header in columns.items()])


def exclude_ids(df: DataFrame, col: str, excluded: Sequence[int]) -> DataFrame:
    """Drop rows whose ``col`` is null or one of ``excluded`` (a literal set
    Catalyst turns into a hash lookup)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*excluded))


def rows_since(df: DataFrame, col: str, since: str | dt.datetime) -> DataFrame:
    """Rows at or after ``since`` (inclusive), on a site time without zone; the
    literal bound reaches the Parquet scan."""
    if isinstance(since, str):
        since = dt.datetime.fromisoformat(since)
    return df.where(F.col(col) >= F.lit(since).cast("timestamp_ntz"))


def drop_blank_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or ''."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "")
    return df.where(cond)


def join_users(facts: DataFrame, users: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Inner join to accounts on ``facts[key] = users.ID``: facts of unknown
    accounts vanish."""
    return facts.join(users.select(F.col("ID").alias(key), *columns), key)


def lookup_users(facts: DataFrame, users: DataFrame, key: str,
                 columns: Mapping[str, str]) -> DataFrame:
    """Left join to accounts: facts of unknown accounts stay, with nulls."""
    picked = [F.col(src).alias(dst) for src, dst in columns.items()]
    return facts.join(users.select(F.col("ID").alias(key), *picked), key, "left")


def attach_counts(df: DataFrame, counts: DataFrame, key: str | Sequence[str],
                  count_cols: Sequence[str]) -> DataFrame:
    """Left join to an aggregate, with missing counts as 0."""
    keys = [key] if isinstance(key, str) else list(key)
    joined = df.join(counts, keys, "left")
    return joined.select(*[c for c in joined.columns if c not in count_cols],
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in count_cols])


def sort_report(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Ascending sort, nulls first (Spark's default for ascending order); no
    keys leaves the order as it is."""
    return df.orderBy(*keys) if keys else df


def sort_case_insensitive(df: DataFrame, col: str) -> DataFrame:
    return df.orderBy(F.lower(F.col(col)), F.col(col))


def with_count_equal_to(df: DataFrame, count_col: str, required: DataFrame,
                        required_col: str) -> DataFrame:
    """Relational division by counting: keep rows whose ``count_col`` equals
    the single value of a one-row ``required`` table.  The one-row side is
    broadcast, so both counts come from one plan and one snapshot."""
    return df.join(F.broadcast(required), df[count_col] == required[required_col])


def product_lines(items: DataFrame, itemmeta: DataFrame, products: Sequence[str],
                  line_items_only: bool = False) -> DataFrame:
    """``(order_item_id, order_id)`` of lines with a ``_product_id`` among
    ``products`` (text); one row per line however often the attribute repeats."""
    lines = items
    if line_items_only:
        lines = lines.where(F.col("order_item_type") == "line_item")
    wanted = itemmeta.where((F.col("meta_key") == "_product_id")
                            & F.col("meta_value").isin(*products))
    return lines.select("order_item_id", "order_id").join(wanted, "order_item_id", "left_semi")
