"""From a table of documents to training tokens, in five stages.

Documents without a language go, then exact and near copies; the rest is mixed by
source and encoded in pieces.  Each stage's result is written as Parquet and read again by
the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.exact_copies import find_copies
from memberlens.llm.language_mixture import UNKNOWN, learn_languages, predict_languages
from memberlens.llm.near_copies import group_near_copies
from memberlens.llm.pieces import encoding
from memberlens.llm.source_mixing import WORD, mix_sources
from memberlens.llm.tables import documents, in_small_batches, stored


ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, from the row's place in its file.
    Neither a missing nor a repeated ``doc_id`` then matters."""
    docs = in_small_batches(docs)
    number = (F.shiftright(F.xxhash64("_metadata.file_path"), 1) + F.col("_metadata.row_index")).alias(ROW)
    try:
        return docs.select("*", number)
    except AnalysisException:  # not read from files
        return stored(docs, "rows").select("*", number)


def _by_row(rows: DataFrame) -> DataFrame:
    """``rows`` as the operators take them, with the row's number for its ``doc_id``."""
    return rows.withColumn("doc_id", F.col(ROW))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those whose numbers are listed, and without the numbers."""
    return rows.join(dropped.select(ROW), ROW, "left_anti").select(*[c for c in rows.columns if c != ROW])


def _one_of_each(rows: DataFrame, groups: DataFrame, first: Callable[[Column], Column], *order: Column) -> DataFrame:
    """Keep the row of each group (``doc_id`` holds the row's number) that ``first`` takes
    in the given order.  Equal ids are ordered by text, so that the same rows stay each time."""
    groups = stored(groups.select(F.col("doc_id").alias(ROW), "group"), "row_groups")
    ranked = rows.select(ROW, F.struct(*order, F.xxhash64("text").alias("text"), ROW).alias("rank"))
    kept = groups.join(ranked, ROW).groupBy("group").agg(first(F.col("rank")).alias("rank")).select(f"rank.{ROW}")
    return _without(rows, groups.join(kept, ROW, "left_anti"))


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without text or letters."""
    rows = _numbered(docs)
    languages = predict_languages(_by_row(rows), learn_languages(docs))
    return _without(rows, languages.where(F.col("lang_pred") == UNKNOWN).select(F.col("doc_id").alias(ROW)))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of exact copies: that with the largest id."""
    rows = _numbered(docs)
    return _one_of_each(rows, find_copies(_by_row(rows)).withColumnRenamed("keep_id", "group"), F.max, F.col("doc_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the least id."""
    rows = _numbered(docs)
    return _one_of_each(rows, group_near_copies(_by_row(rows)).withColumnRenamed("component_id", "group"), F.min,
                        F.col("doc_id").isNull().alias("missing"), F.col("doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources: a document appears as often as the mix draws it, whole or in part,
    in the order of the mix's shards."""
    numbered = _numbered(docs)
    rows, mix = mix_sources(numbered, carried=(ROW,))
    drawn = mix.groupBy("row_id", "pass").agg(F.min("shard").alias("shard"), F.min("position").alias("position"),
                                              F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
    drawn = stored(drawn.join(rows.select("row_id", "size", ROW), "row_id"), "draws")
    joined = numbered.join(drawn.select(ROW, *[F.col(c).alias(f"_{c}") for c in ("shard", "position", "first_word", "words", "size")]), ROW)
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("_first_word").cast("int") + 1, F.col("_words").cast("int")), " ")
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(part)
    columns = [F.col(c) if c not in ("text", "n_chars") else text.alias("text") if c == "text"
               else F.char_length(text).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    return joined.repartition("_shard").sortWithinPartitions("_position").select(*columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of every document in the mix."""
    return encoding(docs)


STAGES = [
    ("language", with_language),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("source_mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
