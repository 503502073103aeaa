"""Publishing reports: CSV export, staged table replacement, text grids,
batching for row-limited destinations, and typing text cells back.

Published content is text: every value is rendered as a string (null as '')
and never evaluated, so a typed login such as ``=1+1`` stays text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.operators.relational import project_report, sort_report
from memberlens.sinks.versioned import VersionedTable


class EmptyPublishError(RuntimeError):
    """Raised instead of replacing a destination with zero rows."""


def as_text(df: DataFrame, headers: Mapping[str, str] | None = None) -> DataFrame:
    """Every column as text, null as '', optionally renamed to display headers.

    Dates render as yyyy-MM-dd and times as yyyy-MM-dd HH:mm:ss.
    """
    cols = []
    for field in df.schema.fields:
        name = field.name
        col = F.col(f"`{name}`")
        kind = field.dataType.typeName()
        if kind == "date":
            text = F.date_format(col, "yyyy-MM-dd")
        elif kind in ("timestamp", "timestamp_ntz"):
            text = col.cast("string")  # with its fraction of a second, if it has one
        else:
            text = col.cast("string")
        out = headers.get(name, name) if headers else name
        cols.append(F.coalesce(text, F.lit("")).alias(out))
    if headers:
        keep = set(headers.values())
        cols = [c for c, f in zip(cols, df.schema.fields) if headers.get(f.name, f.name) in keep]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str],
              order_by: Sequence[str]) -> None:
    """Write a report as CSV with a header row, ordered, replacing the previous
    file set.  Quotes are doubled, values are quoted only when needed (empty
    text is written as ``""`` so a one-column empty row is not a blank line)
    and no whitespace is trimmed."""
    text = as_text(project_report(sort_report(df, order_by), headers))
    (text.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n")
     .csv(path))


def read_csv_table(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV written by ``write_csv`` (or any RFC 4180 file with a header)
    as text columns: doubled quotes and quoted newlines are understood."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
            .option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path).fillna(""))


@dataclass(frozen=True)
class PublishResult:
    rows: int
    columns: int
    version: str


def publish_table(df: DataFrame, destination: str, allow_empty: bool = False,
                  headers: Mapping[str, str] | None = None, note: str = "") -> PublishResult:
    """Replace a destination's whole content with ``df`` as text.

    The new content is staged first and counted; zero rows are refused unless
    ``allow_empty``.  Only then is it committed, so a failure at any point
    leaves the previous content, and nothing from an earlier, wider or longer
    publication survives the switch.
    """
    table = VersionedTable(df.sparkSession, destination)
    text = as_text(df, headers)
    version = table.stage(text)
    staged = table.read_version(version)
    rows = staged.count()
    if rows == 0 and not allow_empty:
        raise EmptyPublishError(f"refusing to replace {destination} with zero rows")
    table.commit(version, note)
    return PublishResult(rows=rows, columns=len(text.columns), version=version)


def read_published(spark, destination: str) -> DataFrame | None:
    return VersionedTable(spark, destination).current()


def text_grid(df: DataFrame, headers: Mapping[str, str], order_by: Sequence[str]) -> DataFrame:
    """A report as sheet rows: ``(row_no, cells)`` with the header as row 1."""
    from memberlens.operators.ranking import number_rows

    typed = df.select(*headers.keys(), *[c for c in order_by if c not in headers])
    numbered = as_text(number_rows(typed, [F.col(c) for c in order_by], "row_no"))
    body = numbered.select((F.col("row_no").cast("bigint") + 1).alias("row_no"),
                           F.array(*[F.col(c) for c in headers.keys()]).alias("cells"))
    header = df.sparkSession.createDataFrame([(1, list(headers.values()))],
                                             "row_no BIGINT, cells ARRAY<STRING>")
    return header.unionByName(body)


def table_shape(grid: DataFrame, cells: str = "cells") -> DataFrame:
    """One row: grid rows (header included), widest row, and whether the grid
    has no data rows."""
    return grid.agg(F.count(F.lit(1)).alias("rows"),
                    F.coalesce(F.max(F.size(F.col(cells))), F.lit(0)).cast("int").alias("width")) \
        .withColumn("empty", F.col("rows") <= 1)


def _parse_cell(cell: Column, kind: str, fmt: str | None) -> Column:
    if kind == "date":
        return F.when(cell.rlike(r"^\d{4}-\d{2}-\d{2}\z"),
                      F.try_to_timestamp(cell, F.lit(fmt or "yyyy-MM-dd")).cast("date"))
    if kind in ("bigint", "int", "long"):
        return F.when(cell.rlike(r"^-?[0-9]+\z"), cell.try_cast(kind))
    if kind == "double":
        return cell.try_cast("double")
    return cell


def coerce_cells(df: DataFrame, types: Mapping[str, str],
                 formats: Mapping[str, str] | None = None) -> DataFrame:
    """Turn text cells into typed values by a declared schema.

    A cell that parses exactly as its type becomes that value; otherwise null,
    and ``parse_errors`` counts the row's cells that failed, empty ones included.  Text
    columns stay text unchanged; nothing is ever evaluated as a formula.
    """
    formats = formats or {}
    out, errors = [], []
    for name in df.columns:
        kind = types.get(name, "string")
        cell = F.col(name)
        if kind == "string":
            out.append(cell.alias(name))
            continue
        parsed = _parse_cell(cell, kind, formats.get(name))
        out.append(parsed.alias(name))
        errors.append(F.when(cell.isNotNull() & parsed.isNull(), 1).otherwise(0))
    total = sum(errors[1:], errors[0]) if errors else F.lit(0)
    return df.select(*out, total.cast("int").alias("parse_errors"))


def write_batches(df: DataFrame, destination: str, position: str,
                  batch_size: int = 50_000, batches_per_job: int = 8) -> DataFrame:
    """Cut rows numbered by ``position`` (1-based) into sheet batches.

    Sheet row 1 is the header, so data row p is sheet row p + 1 and batch
    ``floor((sheet_row - 1) / batch_size)``; batch 0 holds the header and the
    first ``batch_size - 1`` rows.  Batches are written a few per job, each
    group committed with the batch numbers it holds; a rerun skips committed
    batches, so a restart finishes the same batches and writes no row twice.
    Returns the committed rows with ``sheet_row``, ``batch`` and ``start_row``.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    spark = df.sparkSession
    sheet_row = F.col(position) + F.lit(1)
    batch = F.floor((sheet_row - 1) / F.lit(batch_size))
    placed = df.select("*", sheet_row.alias("sheet_row"), batch.alias("batch"),
                       (batch * F.lit(batch_size) + 1).alias("start_row"))
    table = VersionedTable(spark, destination)
    done = _committed_batches(table)
    # One row per batch: the number of batches is rows / batch_size.
    wanted = sorted(r["batch"] for r in placed.select("batch").distinct().collect())
    pending = [b for b in wanted if b not in done]
    for i in range(0, len(pending), batches_per_job):
        group = pending[i:i + batches_per_job]
        version = table.stage(placed.where(F.col("batch").isin(*group)), partition_by=["batch"])
        table.commit(version, note=",".join(str(b) for b in group))
    written = read_batches(spark, destination)
    return placed.where(F.lit(False)) if written is None else written


def _committed_batches(table: VersionedTable) -> set[int]:
    done = set()
    for record in table.commit_records():
        done.update(int(b) for b in (record["note"] or "").split(",") if b)
    return done


def read_batches(spark, destination: str) -> DataFrame | None:
    """All committed batches of a destination written by ``write_batches``."""
    return VersionedTable(spark, destination).read_all()
