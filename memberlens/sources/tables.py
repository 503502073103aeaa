"""Scans of the raw tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Scans use the
declared schema, so Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def scan_jdbc_table(spark: SparkSession, name: str, url: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read one raw table from a database over JDBC, cast to its declared
    schema.  With a numeric ``partition_column`` and bounds the read is split
    into ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                       for f in schema_of(name).fields])


class Tables:
    """Lazy access to the raw tables below one folder: ``Tables(spark, root).wp_users``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, name, self.root)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
