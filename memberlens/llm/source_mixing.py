"""Mixing sources to target weights, without Python in the tasks.

Every source's documents are laid end to end in a permuted order and cut into
blocks of words.  A source's quota is the stretch of that line which its target
pays for; a target above the source's size starts the line again.  A splitting tree
deals the blocks to output shards: each node halves its blocks, drawing how many of
each source go left from the multivariate hypergeometric distribution.  A shard
then owns one run of blocks per source, no two shards share a block, and rows are
shuffled inside a shard only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.tables import documents, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
BLOCK_WORDS = 4096
LEVELS = 4
EXACT_DRAWS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources by code point, null last, get the weights in turn.  A target stops at
    ``most`` times its source's size, and the excess goes to the others by weight.  In
    order of the level at which sources stop, the level that spends the whole budget
    shows after one running sum, so nothing is repeated until it settles.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("stop", F.col("source_size") * most / F.col("weight"))
    order = Window.orderBy("stop", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    below = F.coalesce(F.sum(F.col("source_size") * most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - below) / rest
    levels = ranked.withColumn("level", level)
    # the first source that its share doesn't fill sets the level for all after it
    final = F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(everything)
    return levels.withColumn("final", final).select("source", "source_size", F.least(
        F.col("source_size") * most, F.coalesce(F.col("final") * F.col("weight"), F.col("source_size") * most)).alias("target"))


def _unit(*parts: Column) -> Column:
    """A repeatable number from 0 up to 1 for each combination of the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _left_quotas(quotas: DataFrame, level: int, seed: int) -> DataFrame:
    """Split each node (``node, source, blocks``) in two of equal size.

    Sources take turns: each draws from the hypergeometric distribution given what the
    earlier ones left.  A source of up to ``EXACT_DRAWS`` blocks draws them one by one;
    a larger one uses the normal limit, kept within what is possible.
    """
    node = quotas.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct(F.col("source_no"), F.col("blocks")))).alias("parts"), F.sum("blocks").alias("total"))
    odd = F.when(_unit(F.col("node"), F.lit(level), F.lit(seed)) < 0.5, F.col("total") % 2).otherwise(0)
    node = node.withColumn("half", F.floor(F.col("total") / 2) + odd)

    def draw(state: Column, part: Column) -> Column:
        total, room, blocks = state["total"], state["room"], part["blocks"]

        def unit(i: Column) -> Column:
            return _unit(F.col("node"), part["source_no"], i, F.lit(level), F.lit(seed))

        one_by_one = F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(blocks, F.lit(EXACT_DRAWS))).cast("int")),
                                 F.lit(0).cast("bigint"), lambda got, i: got + F.when(
                                     (i <= blocks) & (unit(i) * (total - i + 1) < room - got), 1).otherwise(0))
        mean = blocks * room / F.greatest(total, F.lit(1))
        spread = F.sqrt(mean * (1 - room / F.greatest(total, F.lit(1))) * (total - blocks) / F.greatest(total - 1, F.lit(1)))
        normal = F.aggregate(F.sequence(F.lit(1), F.lit(12)), F.lit(-6.0), lambda s, i: s + unit(i))
        many = F.greatest(F.greatest(F.lit(0), room - (total - blocks)),
                          F.least(F.least(blocks, room), F.round(mean + spread * normal).cast("bigint")))
        left = F.when(blocks <= EXACT_DRAWS, one_by_one).otherwise(many).cast("bigint")
        return F.struct((total - blocks).alias("total"), (room - left).alias("room"), F.concat(
            state["left"], F.array(left)).alias("left"))

    start = F.struct(F.col("total"), F.col("half").cast("bigint").alias("room"), F.array().cast("array<bigint>").alias("left"))
    drawn = node.select("node", "parts", F.aggregate("parts", start, draw)["left"].alias("left"))
    each = drawn.select("node", F.explode(F.arrays_zip("parts", "left")).alias("x")).select(
        "node", F.col("x.parts.source_no").alias("source_no"), F.col("x.parts.blocks").alias("all"), F.col("x.left").alias("left"))
    return each.select("source_no", F.explode(F.array(
        F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("blocks")),
        F.struct((F.col("node") * 2 + 1).alias("node"), (F.col("all") - F.col("left")).alias("blocks")))).alias("x")).select(
        "x.node", "source_no", "x.blocks")


def shard_quotas(quotas: DataFrame, levels: int = LEVELS, seed: int = 0) -> DataFrame:
    """``shard, source_no, first_block, end_block``: each shard's run of blocks of each source."""
    nodes = quotas.select(F.lit(0).cast("bigint").alias("node"), "source_no", "blocks")
    for level in range(levels):
        nodes = _left_quotas(nodes, level, seed)
    end = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("node"))
    return nodes.select(F.col("node").alias("shard"), "source_no", (end - F.col("blocks")).alias("first_block"),
                        end.alias("end_block")).where("end_block > first_block")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
                block_words: int = BLOCK_WORDS, levels: int = LEVELS, seed: int = 0, carried: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Two tables: one row per document with its ``size``, ``source_size`` and ``target``,
    and the mix itself, one row per drawn stretch:
    ``row_id, pass, shard, position, first_word, words``.

    ``position`` orders a shard.  Sizes count words; a null text has none and is never
    drawn, and a null source is a source.  Rows that repeat a ``doc_id`` are told apart
    by ``row_id``; ``carried`` names columns of ``docs`` that the first table keeps.  The
    same rows, seed and settings give the same mix.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                       F.monotonically_increasing_id().alias("row_id"), *carried)
    rows = stored(rows, "mixing_sizes").withColumn("place", F.xxhash64("doc_id", "size", F.lit(seed)))
    rows = rows.withColumn("cell", F.shiftrightunsigned("place", 52))
    # 4,096 cells per source: the line's offsets need no task that holds a whole source
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    before = F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell")) - F.col("cell_size")
    cells = cells.withColumn("cell_start", before)
    sources = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, share, most)
    sources = stored(sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                     .withColumn("quota", F.round("target").cast("bigint"))
                     .withColumn("blocks", F.ceil(F.col("quota") / block_words)), "mixing_targets")

    def of_source(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
        renamed = other.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in other.columns if c not in keys])
        on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return df.join(renamed, on, "left").drop(*[f"_{k}" for k in keys])

    described = of_source(rows, sources, "source")
    in_cell = F.sum("size").over(Window.partitionBy("source", "cell").orderBy("place", "doc_id", "row_id")) - F.col("size")
    placed = of_source(described, cells.select("source", "cell", "cell_start"), "source", "cell") \
        .withColumn("start", F.col("cell_start") + in_cell).where("size > 0")
    # each pass over the line draws the words below the quota, block by block
    passes = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1)))) \
        .withColumn("from", F.col("start") + F.col("pass") * F.col("source_size")) \
        .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("quota"))).where("to > from")
    pieces = passes.withColumn("block", F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})"))) \
        .withColumn("first", F.greatest("from", F.col("block") * block_words)) \
        .withColumn("last", F.least("to", (F.col("block") + 1) * block_words))
    shards = shard_quotas(sources.select("source_no", "blocks"), levels, seed)
    per_source = shards.groupBy("source_no").agg(F.sort_array(F.collect_list(F.struct("end_block", "shard"))).alias("shards"))
    mix = pieces.join(per_source, "source_no").select(
        "row_id", "pass", F.expr("filter(shards, s -> s.end_block > block)[0].shard").alias("shard"),
        F.xxhash64("row_id", "pass", "block", F.lit(seed)).alias("position"),
        (F.col("first") - F.col("from")).alias("first_word"), (F.col("last") - F.col("first")).alias("words"))
    return described.select("row_id", "doc_id", "source", "size", "source_size", "target", *carried), mix


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    rows, mix = mix_sources(documents(spark, tables_dir))
    taken = mix.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"))
