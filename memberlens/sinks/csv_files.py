"""Publish CSV files of any size, with line breaks inside quoted cells.

Whether a line break ends a record depends on all quotes before it.  So the quotes of each
split of the file are counted first; an odd number of them before a split means that it
starts inside a quoted cell.  After that every split is read on its own, and only the
records that cross from one split to the next are put together afterwards.

Cells follow RFC 4180: those with commas, quotes or line breaks are quoted, and quotes inside
are doubled.  A record that breaks these rules is an error, because it would shift the meaning
of all quotes after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.operators.relational import broadcast_bounded
from memberlens.session import scratch_path
from memberlens.sinks.publish import EmptyPublishError
from memberlens.sinks.versioned import VersionedTable

CELL = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^",]*))(,|\Z)')
ROWS_AT_ONCE = 10_000
RECORD = "file string, split bigint, place bigint, goes_on boolean, follows boolean, text string, cells array<string>"
RECORD_ARROW = pa.schema([("file", pa.string()), ("split", pa.int64()), ("place", pa.int64()), ("goes_on", pa.bool_()),
                          ("follows", pa.bool_()), ("text", pa.string()), ("cells", pa.list_(pa.string()))])


def cells_of(record: str) -> list[str]:
    """The cells of one record, which may hold line breaks."""
    record, at, cells = record.removesuffix("\r"), 0, []
    while cell := CELL.match(record, at):
        cells.append(cell[2] if cell[1] is None else cell[1].replace('""', '"'))
        at = cell.end()
        if not cell[3]:
            return cells
    raise ValueError(f"not a CSV record: {record[:200]!r}")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file, or of a folder's files in the order of their names."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")))


def _split_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The splits that start inside a quoted cell: one small row per split is looked at."""
    quotes = F.sum(F.char_length("value") - F.char_length(F.replace("value", F.lit('"'))))
    inside, within, last_file = set(), False, None
    for row in lines.groupBy("file", "split").agg(quotes.alias("quotes")).orderBy("file", "split").toLocalIterator():
        if within and row["file"] != last_file:
            break
        if within:
            inside.add((row["file"], row["split"]))
        within, last_file = within ^ bool(row["quotes"] % 2), row["file"]
    if within:
        raise ValueError(f"a quoted cell is still open at the end of {last_file}")
    return inside


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, split, place, cells`` of every record, which sort in the file's order."""
    lines = _lines(spark, path)
    inside = _split_quotes(lines)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        split, place, quoted, follows, parts = None, 0, False, False, []

        def add(goes_on: bool) -> None:
            text = "\n".join(parts)
            apart = goes_on or follows
            rows.append((*split, place, goes_on, follows, text if apart else None, None if apart else cells_of(text)))

        for batch in batches:
            for value, *key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != split:
                    if parts:
                        add(True)
                    quoted = follows = tuple(key) in inside
                    split, place, parts = key, 0, []
                parts.append(value)
                quoted ^= value.count('"') % 2
                if not quoted:
                    add(False)
                    place, follows, parts = place + 1, False, []
            if len(rows) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pylist([dict(zip(RECORD_ARROW.names, r, strict=True)) for r in rows], RECORD_ARROW)
                rows.clear()
        if parts:
            add(True)
        yield pa.RecordBatch.from_pylist([dict(zip(RECORD_ARROW.names, r, strict=True)) for r in rows], RECORD_ARROW)

    scratch = scratch_path(spark, "csv_records")
    lines.mapInArrow(records, RECORD).write.parquet(scratch)
    found = spark.read.schema(RECORD).parquet(scratch)
    whole = found.where("not goes_on and not follows").select("file", "split", "place", "cells")
    # At most two parts per split: a record starts with the last part that follows nothing.
    order = Window.partitionBy("file").orderBy("split", "place")
    start = F.last(F.when(~F.col("follows"), F.struct("split", "place")), ignorenulls=True).over(order)
    crossing = (found.where("goes_on or follows").withColumn("start", start)
                .groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("split", "place", "text"))).alias("parts"))
                .select("file", "start.*", F.array_join("parts.text", "\n").alias("text")))
    return whole.unionByName(crossing.mapInArrow(_joined, "file string, split bigint, place bigint, cells array<string>"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = pa.array([cells_of(text) for text in batch.column("text").to_pylist()], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], cells], ["file", "split", "place", "cells"])


def publish_csv_file(spark: SparkSession, path: str, destination: str, allow_empty: bool = False) -> DataFrame:
    """Replace the content of ``destination`` with the records of a CSV file.

    Returns ``sheet_row, cells`` as published: the records numbered from 1, the header being
    the first, with every cell as the text it has in the file, and '' where a record is shorter
    than the widest one.  A file without records after its header is refused unless
    ``allow_empty``; whatever fails, the destination keeps what it had."""
    records = read_records(spark, path)
    splits = records.groupBy("file", "split").agg(
        F.max("place").alias("last"), F.count(F.lit(1)).alias("records"), F.max(F.size("cells")).alias("width")).persist()
    total = splits.agg(F.count(F.lit(1)).alias("splits"), F.sum("records").alias("records"), F.max("width").alias("width")).first()
    if (total["records"] or 0) < 2 and not allow_empty:
        splits.unpersist()
        raise EmptyPublishError(f"{path} has no records to publish in {destination}")
    # One row per split, so a single task can number them.
    before = F.coalesce(F.sum("records").over(Window.orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Places count from 0, or from 1 where a split starts with the end of another's record.
    offset = (before - (F.col("last") + 1 - F.col("records")) + 1).alias("offset")
    numbered = records.join(broadcast_bounded(splits.select("file", "split", offset), total["splits"]), ["file", "split"])
    missing = F.array_repeat(F.lit(""), F.lit(total["width"] or 0) - F.size("cells"))
    table = VersionedTable(spark, destination)
    version = table.stage(numbered.select((F.col("offset") + F.col("place")).alias("sheet_row"), F.concat("cells", missing).alias("cells")))
    splits.unpersist()
    table.commit(version)
    return table.current()
