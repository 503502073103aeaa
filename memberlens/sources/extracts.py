"""Readers for text extracts: headerless tab-separated database dumps and CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TWO_BACKSLASHES = r"\\\\"  # as a pattern


def decode_field(col: Column) -> Column:
    """Undo the extract's escapes: ``\\\\`` backslash, ``\\t`` tab, ``\\n`` newline;
    the whole field ``NULL`` is null."""
    # Between escaped backslashes, so that a backslash and a t aren't mistaken for a tab.
    parts = F.transform(F.split(col, TWO_BACKSLASHES, -1), lambda part: F.replace(
        F.replace(part, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")))
    text = F.array_join(parts, "\\")
    return F.when(col == "NULL", F.lit(None).cast("string")).otherwise(text)


def read_tsv_extract(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headerless, unquoted, tab-separated extract into typed columns.

    Lines end with a newline only (a raw carriage return is data).  Fields are
    split on the literal tab, decoded, and cast to the declared types; the
    text ``NULL`` is null.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = decode_field(F.get(parts, i))
        cols.append((raw if field.dataType.typeName() == "string"
                     else raw.try_cast(field.dataType)).alias(field.name))
    return lines.select(*cols)
