"""Passages that documents share, word for word or nearly so.

For each of a few hash functions, a document's five-word shingles form a Cartesian
tree: a node is the least hash of a stretch, and every part of that stretch that holds
the node has the same min-hash.  Such compact windows stand for all passages of at
least ``WORDS`` words at once.  Windows with the same min-hash may still hold different
passages around it, so each is joined to the earliest window that agrees with it word for
word, for runs of several lengths and places around the min-hash.  Passages alike enough
always share such runs, and a document that only has a phrase of the passage, or an older
version of it, doesn't hide a later one that has it all.  Documents that meet get the
stretches in question compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import documents, stored
from memberlens.llm.words import BASE, LOWER_ASCII, WORDS_PER_SHINGLE, mixed, powers, shingles, slices, text_bytes, word_hashes, word_spans

WORDS = 50
HASHES = 6
PERCENT = 75
GAP = 12
SEEDS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64))
# Shingles before and after the min-hash in each run.  Any 46 shingles around it hold one of the longest.
RUNS = ((7, 0), (0, 7), (22, 0), (0, 22), (33, 0), (22, 11), (11, 22), (0, 33))
UNDO = np.uint64(pow(int(BASE), -1, 1 << 64))
WINDOW = "hash bigint, doc_id bigint, first int, last int, runs array<int>"
PASSAGE = "doc_id bigint, first_word int, words int, other_id bigint, other_first_word int, other_words int, similarity double"


def _least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the least value of every stretch of ``width`` values."""
    place = np.uint64((1 << 28) - 1)
    least, reach = (values & ~place) | np.arange(len(values), dtype=np.uint64), 1
    if len(values) < width:
        return np.empty(0, np.int64)
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    at = (least & place).astype(np.int64)
    return at[np.append(True, at[1:] != at[:-1])]


def compact_windows(values: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """``first, middle, last`` of every node of the Cartesian tree that spans at least
    ``width`` values.  A node's ancestors span more than it does, so only the least
    values of stretches of that width need a place on the stack."""
    nodes, stack, before = [], [], -1
    chosen = _least_places(values, width).tolist()
    levels = values[chosen].tolist()
    for place, level in [*zip(chosen, levels, strict=True), (len(values), -1)]:
        while stack and stack[-1][1] > level:
            middle, _, first = stack.pop()
            if place - first >= width:
                nodes.append((first, middle, place - 1))
        before = stack[-1][0] if stack else -1
        stack.append((place, level, before + 1))
    return nodes


def _runs(hashes: np.ndarray, first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> pa.Array:
    """A hash of each of the ``RUNS`` around ``middle``; null where it leaves the window."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes)), dtype=np.uint64)])
    undo = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), UNDO)), dtype=np.uint64)
    found, outside = np.zeros((len(middle), len(RUNS)), np.int32), np.ones((len(middle), len(RUNS)), bool)
    for k, (before, after) in enumerate(RUNS):
        fits = np.flatnonzero((middle - before >= first) & (middle + after <= last))
        start, end = middle[fits] - before, middle[fits] + after + 1
        found[fits, k] = (mixed((total[end] - total[start]) * undo[start]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        outside[fits, k] = False
    return pa.ListArray.from_arrays(pa.array(np.arange(len(middle) + 1, dtype=np.int32) * len(RUNS)), pa.array(found.ravel(), mask=outside.ravel()))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = WORDS - WORDS_PER_SHINGLE + 1
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        data = LOWER_ASCII[data]
        first, end, row = word_spans(data, offsets)
        hashes, row, _ = shingles(word_hashes(data, first, end), row, batch.num_rows)
        at = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
        keys, docs, spans = [], [], []
        for seed in SEEDS:
            values = mixed(hashes ^ seed)
            for i in np.flatnonzero(np.diff(at) >= width).tolist():
                own = values[at[i]:at[i + 1]]
                found = compact_windows(own, width)
                spans += found
                keys.append(own[[m for _, m, _ in found]])
                docs += [i] * len(found)
        spans = np.array(spans, np.int64).reshape(-1, 3)
        runs = _runs(hashes, *(spans + at[np.array(docs, np.int64)][:, None]).T)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64)),
                                          batch.column("doc_id").take(pa.array(docs, pa.int64())), *[pa.array(spans[:, k].astype(np.int32)) for k in (0, 2)], runs],
                                         [f.split()[0] for f in WINDOW.split(", ")])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the stretches that each document is asked for."""
    for batch in batches:
        rows = []
        for text, asked in zip(batch.column("text").to_pylist(), batch.column("asked").to_pylist(), strict=True):
            data, offsets = text_bytes(pa.array([text]))
            first, end, _ = word_spans(data, offsets)
            raw = data.tobytes()
            rows += [(a["later"], a["earlier"], a["own"], a["first"],
                      raw[first[a["first"]]:end[min(a["last"] + WORDS_PER_SHINGLE, len(end)) - 1]].decode()) for a in asked]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.string()))], ["later", "earlier", "own", "first", "words"])


def shared_stretches(own: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """First place and length, in both sequences of shingles, of each shared passage, with
    the Jaccard similarity of its two sides.  A stretch that isn't alike enough is divided
    where it misses most."""
    _, at_own, at_other = np.intersect1d(own, other, return_indices=True)
    place = dict(zip(own[at_own].tolist(), at_other.tolist(), strict=True))
    found = np.flatnonzero(np.isin(own, own[at_own]))
    open_parts = np.split(found, np.flatnonzero(np.diff(found) > GAP) + 1)[::-1]
    while open_parts:
        part = open_parts.pop()
        if not len(part) or part[-1] - part[0] + WORDS_PER_SHINGLE < WORDS:
            continue
        a, b = int(part[0]), int(part[-1])
        there = np.sort([place[v] for v in own[part].tolist()])
        near = there[np.abs(there - there[len(there) // 2]) <= b - a + GAP]
        c, d = int(near[0]), int(near[-1])
        one, two = np.unique(own[a:b + 1]), np.unique(other[c:d + 1])
        both = len(np.intersect1d(one, two, assume_unique=True))
        if both * 100 >= (len(one) + len(two) - both) * PERCENT:
            yield a, b - a + 1, c, d - c + 1, both / (len(one) + len(two) - both)
        elif len(part) > 1:
            cut = int(np.diff(part).argmax()) + 1
            open_parts += [part[cut:], part[:cut]]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared passages of each pair, whose two stretches come one after the other."""
    held = None
    for batch in slices(batches, text="words"):
        data, offsets = text_bytes(batch.column("words"))
        data = LOWER_ASCII[data]
        first, end, row = word_spans(data, offsets)
        values, row, _ = shingles(word_hashes(data, first, end), row, batch.num_rows)
        at = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
        rows = []
        for i, (later, earlier, own, start) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("later", "earlier", "own", "first")), strict=True)):
            stretch = values[at[i]:at[i + 1]]
            if own and held and held[:2] == (later, earlier):
                for a, n, c, m, alike in shared_stretches(stretch, held[3]):
                    rows.append((later, start + a, n + WORDS_PER_SHINGLE - 1, earlier, held[2] + c, m + WORDS_PER_SHINGLE - 1, alike))
            elif not own:
                held = (later, earlier, start, stretch.copy())
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], [f.split()[0] for f in PASSAGE.split(", ")])


def find_shared_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of a document that an earlier one (smaller ``doc_id``) also has.

    ``doc_id, first_word, words`` place it in the later document, ``other_id,
    other_first_word, other_words`` in the earlier; ``similarity`` compares the sets of
    five-word shingles of both sides and is at least 0.75.  A passage has at least 50
    words.  Words are split at ASCII white space, with A to Z lower-cased.  Each passage is
    held against the earliest document that has it, so a passage in many documents gives
    one row for each but the first.  Null and short texts and null ids have none; rows that
    repeat a ``doc_id`` aren't compared with each other.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    windows = texts.mapInArrow(_windows, WINDOW)
    shared = windows.selectExpr("*", "min(doc_id) over (partition by hash) < max(doc_id) over (partition by hash) as shared").where("shared")
    runs = shared.select("hash", "doc_id", "first", "last", F.posexplode("runs").alias("place", "run")).where("run is not null")
    met = runs.selectExpr("*", "min(struct(doc_id, first, last)) over (partition by hash, place, run) as base").where("base.doc_id < doc_id")
    pairs = stored(met.groupBy(F.col("doc_id").alias("later"), F.col("base.doc_id").alias("earlier")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.min("base.first").alias("base_first"), F.max("base.last").alias("base_last")), "passage_pairs")
    asked = pairs.select("later", "earlier", F.explode(F.array(
        F.struct(F.col("later").alias("doc_id"), F.lit(True).alias("own"), "first", "last"),
        F.struct(F.col("earlier").alias("doc_id"), F.lit(False).alias("own"), F.col("base_first").alias("first"), F.col("base_last").alias("last")))).alias("x"))
    # a document that many others repeat answers in several rows
    asked = asked.groupBy("x.doc_id", F.pmod(F.xxhash64("later"), F.lit(64)).alias("share")).agg(
        F.collect_list(F.struct("later", "earlier", "x.own", "x.first", "x.last")).alias("asked"))
    stretches = texts.dropDuplicates(["doc_id"]).join(asked, "doc_id").mapInArrow(
        _stretches, "later bigint, earlier bigint, own boolean, first int, words string")
    found = stretches.repartition("later", "earlier").sortWithinPartitions("later", "earlier", "own").mapInArrow(_compared, PASSAGE)
    # what an earlier document has too is told of that one only
    own = found.groupBy("doc_id").agg(F.collect_list(F.struct(*found.columns)).alias("found"))
    return own.select(F.inline(F.expr("""filter(found, p -> not exists(found, q -> q.other_id < p.other_id
        and q.first_word <= p.first_word and q.first_word + q.words >= p.first_word + p.words))""")))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that occur in more than one document."""
    return find_shared_passages(documents(spark, tables_dir))
