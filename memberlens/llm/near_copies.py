"""Near copies: an exact join of documents by the Jaccard similarity of their shingles.

Jaccard distance is a metric, and documents at least 0.75 similar share one of the
shingles that come first in any fixed order (a quarter of each set, and one more).  The
order here puts widespread shingles last, so common passages bring few together.
Every such shingle therefore names a pivot, the least set that holds it, and a document
joins the region of each pivot it meets this way: documents on the boundary of several
regions are in all of them, so both ends of a link always meet somewhere.  Regions first
compare small bitmaps, whose distance never exceeds that of the sets, and only documents
that may still have a partner send their texts.  Inside a
region, what isn't covered by shingles of others drops out; a pivot connects all within
the radius, and every document outside the largest connected part becomes a pivot in
turn, compared with those that the triangle inequality leaves within reach.  Pairs
inside a part are never listed.  Documents with equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.counting import corpus_counts
from memberlens.llm.tables import documents, stored
from memberlens.llm.words import LOWER_ASCII, mixed, shingles, slices, text_bytes, word_hashes, word_spans
from memberlens.operators.graph import connected_components

PERCENT = 75
CELLS = 1 << 22


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every row in ascending order, end to end, and their offsets."""
    data, offsets = text_bytes(column)
    data = LOWER_ASCII[data]
    first, end, row = word_spans(data, offsets)
    hashes, row, _ = shingles(word_hashes(data, first, end), row, len(column))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(column)))])


def _set_keys(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number per set; 0 for empty sets."""
    keys = np.zeros(len(at) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        keys[filled] = mixed(np.add.reduceat(mixed(sets + np.uint64(1)), at[filled])) | np.uint64(1)
    return keys.view(np.int64)


def _cells(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(42)).astype(np.int64)


def _widespread(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """In how many slices of the input different sets share a shingle, by hashed cell."""
    table = np.zeros(CELLS, np.int64)
    for batch in slices(batches):
        sets, at = shingle_sets(batch.column("text"))
        new = np.zeros(batch.num_rows, bool)
        new[np.unique(_set_keys(sets, at), return_index=True)[1]] = True
        values, times = np.unique(sets[np.repeat(new, np.diff(at))], return_counts=True)
        np.add.at(table, _cells(values[times > 1]), 1)
    return {"slices": table}


def parity_bitmaps(sets: np.ndarray, at: np.ndarray) -> pa.Array:
    """For each set, the parity of its shingles in each of two to four times as many cells
    as it has shingles (a power of two, at least 64).  Two sets differ in at least as many
    shingles as their bitmaps differ in bits, also after halves are folded together."""
    sizes = np.diff(at)
    widths = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(widths)])
    cell = np.repeat(starts[:-1], sizes) + (sets & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.zeros(starts[-1], bool)
    places, times = np.unique(cell, return_counts=True)
    odd[places] = times & 1
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((starts // 8).astype(np.int32)), pa.py_buffer(np.packbits(odd, bitorder="little"))])


def may_link(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Which sets of a region may have a partner in it.  Sets come in ascending order of
    size; linked ones differ so little in size that their bitmaps are equally wide or one is
    twice as wide."""
    possible = np.zeros(len(sizes), bool)
    widths = np.array([len(b) // 8 for b in bitmaps])
    for width in np.unique(widths):
        narrow = np.flatnonzero(widths == width)
        wide = np.flatnonzero(widths == 2 * width)
        members = np.concatenate([narrow, wide])
        bits = np.frombuffer(b"".join(bitmaps[i] for i in narrow), np.uint64).reshape(-1, width)
        if len(wide):
            halves = np.frombuffer(b"".join(bitmaps[i] for i in wide), np.uint64).reshape(-1, 2, width)
            bits = np.concatenate([bits, halves[:, 0] ^ halves[:, 1]])
        size = sizes[members]
        first = np.searchsorted(size, -(-size * PERCENT // 100))
        last = np.searchsorted(size, size * 100 // PERCENT, "right")
        for i in range(len(members)):
            if possible[members[i]]:
                continue
            near = slice(first[i], last[i])
            apart = np.bitwise_count(bits[near] ^ bits[i]).sum(1, dtype=np.int64)
            found = apart * (100 + PERCENT) <= (100 - PERCENT) * (size[near] + size[i])
            if found.sum() > 1:  # a set always finds itself
                possible[members[near][found]] = True
    return possible


def _possible_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Region rows that may have a partner, for rows sorted by region, size and set."""
    waiting: list[pa.RecordBatch] = []

    def checked() -> pa.RecordBatch:
        region = pa.Table.from_batches(waiting).combine_chunks()
        keys = region.column("set_key").to_numpy()
        region = region.filter(pa.array(np.append(True, keys[1:] != keys[:-1])))  # splits may send one set twice
        kept = may_link(region.column("n_shingles").to_numpy(), region.column("bitmap").to_pylist())
        return region.select(["set_key", "pivot"]).filter(pa.array(kept)).combine_chunks()

    for batch in batches:
        pivots = batch.column("pivot").to_numpy()
        edges = [0, *(np.flatnonzero(pivots[1:] != pivots[:-1]) + 1).tolist(), len(pivots)]
        found = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start == end:
                continue
            if waiting and waiting[0].column("pivot")[0].as_py() != pivots[start]:
                found.append(checked())
                waiting.clear()
            waiting.append(batch.slice(start, end - start))
        if found:
            yield from pa.concat_tables(found).combine_chunks().to_batches()
    if waiting:
        yield from checked().to_batches()


def _described(ranks: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set key, size and bitmap of each row, and the shingles by which it looks for pivots;
    of rows of one split with equal sets, the first has the bitmap and looks."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            sets, at = shingle_sets(batch.column("text"))
            keys, sizes = _set_keys(sets, at), np.diff(at)
            reach = np.where(sizes > 0, sizes - -(-sizes * PERCENT // 100) + 1, 0)
            for i, key in enumerate(keys.tolist()):
                if key in seen:
                    reach[i] = 0
                seen.add(key)
            bitmaps = pc.if_else(pa.array(reach > 0), parity_bitmaps(sets, at), None)
            row = np.repeat(np.arange(len(sizes)), sizes)
            sets = sets[np.lexsort((ranks.value[_cells(sets)], row))]  # stable: equal ranks stay in order of their hashes
            leading = sets[np.arange(len(sets)) - at[row] < reach[row]].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys), pa.array(sizes.astype(np.int64)), bitmaps,
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(reach)]).astype(np.int32)), pa.array(leading))],
                ["doc_id", "set_key", "n_shingles", "bitmap", "leading"])

    return described


def key_bit(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of a table of 64-bit masks that stands for each key, and the bit in it."""
    keys = keys.view(np.uint64)
    return _cells(keys), np.int64(1) << ((keys >> np.uint64(36)) & np.uint64(63)).astype(np.int64)


def wanted_keys(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """A bit for each key, such as that of a set whose text is needed."""
    table = np.zeros(CELLS, np.int64)
    for batch in batches:
        np.bitwise_or.at(table, *key_bit(batch.column(0).to_numpy()))
    return {"mask": table}


def _keyed_texts(wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The packed text of each different set that is wanted, and of a few that share its bit."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            keys = _set_keys(*shingle_sets(batch.column("text")))
            cell, bit = key_bit(keys)
            new = (wanted.value[cell] & bit) != 0
            new[new] = [k not in seen and not seen.add(k) for k in keys[new].tolist()]
            texts = [t.encode() for t in batch.column("text").filter(pa.array(new)).fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array([len(t) for t in texts], pa.int64()),
                                              pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())], ["set_key", "bytes", "packed"])

    return keyed


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Region rows with their texts, a few at a time."""
    for batch in batches:
        for part in range(0, batch.num_rows, 256):
            rows = batch.slice(part, 256)
            texts = [pa.decompress(p, n, "zstd", asbytes=True).decode() for n, p in zip(
                rows.column("bytes").to_pylist(), rows.column("packed").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column("pivot"), rows.column("set_key"), pa.array(texts, pa.string())], ["pivot", "set_key", "text"])


def linked_sets(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets of a region which are alike, directly or in steps."""
    alive = np.arange(len(sets))
    while True:
        sizes = np.array([len(sets[i]) for i in alive])
        shingle, times = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True)[1:]
        owner = np.repeat(np.arange(len(alive)), sizes)
        covered = np.bincount(owner[times[shingle] > 1], minlength=len(alive)) * 100 >= sizes * PERCENT
        if covered.all():
            break
        alive = alive[covered]
        if len(alive) < 2:
            return []
    at, part, links = np.cumsum(sizes) - sizes, np.arange(len(alive)), []
    done, near = np.zeros(len(alive), bool), np.zeros(len(alive))
    held = np.zeros(len(times), bool)
    pivot, radius = 0, 1 - PERCENT / 100
    while pivot is not None:
        own = shingle[at[pivot]:at[pivot] + sizes[pivot]]
        within = np.flatnonzero(np.abs(near - near[pivot]) <= radius + 1e-9) if done.any() else np.arange(len(alive))
        held[own] = True
        common = np.zeros(len(alive), np.int64)
        if len(within) * 4 > len(alive):
            common[:] = np.add.reduceat(held[shingle].astype(np.int64), at)
        else:
            common[within] = [held[shingle[at[i]:at[i] + sizes[i]]].sum() for i in within]
        held[own] = False
        union = sizes + sizes[pivot] - common
        for i in np.flatnonzero((common * 100 >= union * PERCENT) & (part != part[pivot])):
            if part[i] != part[pivot]:
                links.append((int(alive[pivot]), int(alive[i])))
                part[part == part[i]] = part[pivot]
        if not done.any():
            near = 1 - common / union
        done[pivot] = True
        largest = np.bincount(part).argmax()
        left = np.flatnonzero(~done & (part != largest))
        pivot = int(left[0]) if len(left) else None
    return links


def _region_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each region, for rows sorted by region."""
    region, keys, sets = None, [], []
    links: list[tuple[int, int]] = []

    def flush() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["src", "dst"])
        links.clear()
        return found

    for batch in slices(_unpacked(batches)):
        values, at = shingle_sets(batch.column("text"))
        for i, (pivot, key) in enumerate(zip(batch.column("pivot").to_pylist(), batch.column("set_key").to_pylist(), strict=True)):
            if pivot != region:
                if len(keys) > 1:
                    links += [(keys[a], keys[b]) for a, b in linked_sets(sets)]
                region, keys, sets = pivot, [], []
            if key not in keys[-1:]:  # splits may send one set twice
                keys.append(key)
                sets.append(values[at[i]:at[i + 1]].copy())
        yield flush()
    if len(keys) > 1:
        links += [(keys[a], keys[b]) for a, b in linked_sets(sets)]
    yield flush()


def group_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are split at ASCII white space with A to Z lower-cased; a set holds a
    document's distinct runs of five words, or its whole sequence if that is shorter.
    Two documents link when their sets' intersection is at least 75% of their union, and
    ``component_id`` is the least ``doc_id`` reachable by links.  Null texts and texts
    without words have no shingles and stay alone.  Sets are told apart by 64-bit
    hashes.  Rows that repeat a ``doc_id`` are answered one by one; other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    slices_with = corpus_counts(texts.select("text"), _widespread, CELLS).get("slices", np.zeros(CELLS, np.int64))
    ranks = docs.sparkSession.sparkContext.broadcast(np.minimum(slices_with, 255).astype(np.uint8))
    described = texts.mapInArrow(_described(ranks), "doc_id bigint, set_key bigint, n_shingles bigint, bitmap binary, leading array<bigint>")
    rows = stored(described.drop("leading"), "shingle_sets")
    met = described.select("set_key", "n_shingles", F.explode("leading").alias("shingle")) \
        .selectExpr("set_key", "n_shingles", "min(set_key) over (partition by shingle) as pivot", "count(*) over (partition by shingle) as sets") \
        .where("sets > 1").drop("sets").distinct()
    # sets that nothing in the region matches in size can't link there
    sized = "over (partition by pivot order by n_shingles, set_key)"
    regions = stored(met.selectExpr("set_key", "pivot", "n_shingles", f"lag(n_shingles) {sized} as smaller", f"lead(n_shingles) {sized} as larger")
                     .where(f"100 * smaller >= {PERCENT} * n_shingles or {PERCENT} * larger <= 100 * n_shingles").select("set_key", "pivot"), "regions")
    outlined = rows.where("bitmap is not null").select("set_key", "n_shingles", "bitmap").join(regions, "set_key")
    possible = stored(outlined.repartition("pivot").sortWithinPartitions("pivot", "n_shingles", "set_key")
                      .mapInArrow(_possible_members, "set_key bigint, pivot bigint"), "possible_members")
    wanted = docs.sparkSession.sparkContext.broadcast(corpus_counts(possible.select("set_key"), wanted_keys, CELLS).get("mask", np.zeros(CELLS, np.int64)))
    members = texts.mapInArrow(_keyed_texts(wanted), "set_key bigint, bytes bigint, packed binary").join(possible, "set_key")
    links = members.repartition("pivot").sortWithinPartitions("pivot", "set_key").mapInArrow(_region_links, "src bigint, dst bigint")
    parts = connected_components(stored(links.distinct(), "links"))
    least = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    in_part = least.join(parts.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    of_part = in_part.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = in_part.join(of_part, "component").select("set_key", "component_id")
    return rows.select("doc_id", "n_shingles", "set_key").join(ids, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other."""
    return group_near_copies(documents(spark, tables_dir))
