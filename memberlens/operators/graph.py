"""Connected components of an undirected graph given as a DataFrame of edges.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a
grouped ``min`` (combined map-side, so a node with a huge neighbourhood is
reduced before the shuffle) and a join; the edge set shrinks towards one star
per component, whose centre is the component's least node.  The loop runs
until the edge set stops changing, so the result never depends on a fixed
iteration count.  Edges are checkpointed every round to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("a"), F.col("lo").alias("b")) \
        .unionByName(edges.select(F.col("lo").alias("a"), F.col("hi").alias("b")))
    mins = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (both.join(mins, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(mins, "hi")
    to_centre = joined.where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = mins.select("hi", F.col("m").alias("lo"))
    return to_centre.unionByName(centre).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node named by ``edges``; the component is
    the least node (by code point) connected to it.  Self-loops declare
    isolated nodes."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    pairs = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    nodes = pairs.select(F.col("x").alias("node")).unionByName(
        pairs.select(F.col("y").alias("node"))).distinct()
    current = (pairs.where(F.col("x") != F.col("y"))
               .select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo"))
               .distinct()).checkpoint(eager=True)
    size = current.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        nxt_size = nxt.count()
        if nxt_size == size and nxt.subtract(current).isEmpty():
            current = nxt
            break
        current, size = nxt, nxt_size
    else:
        raise RuntimeError("connected components did not converge")
    return (nodes.join(current.withColumnRenamed("hi", "node"), "node", "left")
            .select("node", F.coalesce(F.col("lo"), F.col("node")).alias("component")))
