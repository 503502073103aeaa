"""Reading documents and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlens.session import scratch_path

BATCH_BYTES = 4 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on hands rows to Python in batches of a few megabytes.

    By default a batch has 10,000 rows however long their texts are, and both the executor
    and its Python workers keep whole batches in memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then survive the loss of an executor without repeating the work
    that led here, and may read the rows more than once.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
