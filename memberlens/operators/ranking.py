"""Ranking, numbering and top-k operators.

None of these puts a whole table through one task:

* ``first_per_key`` is an aggregation (``min`` over a struct), combined map-side,
  so a key holding a third of all rows is reduced before the shuffle.
* ``number_rows`` gives global positions from a range-partitioned, checkpointed
  copy plus a tiny table of per-partition offsets.
* ``latest_n`` finds the cut-off day from daily counts first, so only the rows
  near the cut are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.session import checkpoint_root


def first_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[str],
                  keep: Sequence[str]) -> DataFrame:
    """The row with the least ``order_by`` tuple for each ``key``.

    ``order_by`` must end in a unique column so the choice is deterministic.
    Returns ``key`` plus ``order_by`` and ``keep`` columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(order_by) + [c for c in keep if c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]))


def number_rows(df: DataFrame, order_by: Sequence[Column], out_col: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Give every row its global 1-based position in ``order_by`` order.

    ``order_by`` must be a total order (end in a unique column); then the
    numbering is the same under any partitioning.  The range-partitioned copy is
    checkpointed to the shared checkpoint folder before it is counted, because
    range bounds are sampled and could differ between two evaluations.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    # Row index inside its partition: monotonically_increasing_id is
    # (partition id << 33) + index, and rows sit in sorted order.
    local = ranged.withColumn(
        "_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window over at most n rows.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, subset=["_offset"])
    numbered = local.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out_col, F.col("_offset") + F.col("_idx") + F.lit(1)) \
        .drop("_pid", "_mid", "_idx", "_offset")


def day_cutoff(day_counts: DataFrame, day_col: str, count_col: str, limit: int):
    """Given rows per day, the newest day D such that the rows on days >= D
    reach ``limit``; ``None`` when all rows fit.  The input has one row per day,
    so it is small and bounded by the span of the data, not its volume."""
    w = Window.orderBy(F.col(day_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = day_counts.select(day_col, F.sum(count_col).over(w).alias("_cum"))
    hit = running.where(F.col("_cum") >= limit).agg(F.max(day_col).alias("d")).first()
    return None if hit is None else hit["d"]
