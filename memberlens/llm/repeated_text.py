"""Repeated text: removing every byte of a passage that has occurred before.

A passage is any string of ``LENGTH`` bytes.  Of the short strings inside each passage
the one with the least hash is its anchor, so equal passages share their anchor and
neighbouring passages mostly share one too.  Passages next to each other with one
anchor form a run.  A run that occurs again as a whole is settled by its hash.  Where
one anchor has runs that differ, as at the edges of copied text, their bytes are
fetched and their suffixes sorted: prefix hashes and a binary search find how far two
suffixes agree, the bytes are then compared, and suffixes that agree far enough stand
together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import documents, stored
from memberlens.llm.words import BASE, BYTE_VALUE, mixed, powers, slices, text_bytes

LENGTH = 100
ANCHOR = 32
PLACE_BITS = 28
RUN = "anchor bigint, content bigint, doc_id bigint, start int, passages int, lead int"

_inverse = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    """Powers of the inverse of the polynomial base, modulo 2**64."""
    global _inverse
    if len(_inverse) < n:
        steps = np.full(max(n, 1 << 16), pow(int(BASE), -1, 1 << 64), np.uint64)
        steps[0] = 1
        _inverse = np.cumprod(steps, dtype=np.uint64)
    return _inverse[:n]


def passage_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, row, first byte in the row, number of passages and
    distance to the anchor of every run."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int32, np.int32, np.int32))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(len(data)), out=total[1:])
    back = _inverse_powers(len(data) + 1)
    grams = mixed((total[ANCHOR:] - total[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    reach, width = 1, LENGTH - ANCHOR + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:reach - width], least[width - reach:])
    at = (least & place).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(count), "right") - 1
    whole = np.arange(count) + LENGTH <= offsets[row + 1]
    begins = whole.copy()
    begins[1:] &= (at[1:] != at[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
    first = np.flatnonzero(begins)
    running = np.append(0, np.cumsum(whole))
    passages = np.diff(np.append(running[first], running[-1]))
    lead = at[first] - first
    content = mixed((total[first + passages + LENGTH - 1] - total[first]) * back[first] + (lead * 128 + passages).astype(np.uint64))
    return (grams[at[first]].view(np.int64), content.view(np.int64), row[first], (first - offsets[row[first]]).astype(np.int32),
            passages.astype(np.int32), lead.astype(np.int32))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        anchor, content, row, start, passages, lead = passage_runs(*text_bytes(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), batch.column("doc_id").take(pa.array(row)),
                                          pa.array(start), pa.array(passages), pa.array(lead)], [f.split()[0] for f in RUN.split(", ")])


class Suffixes:
    """Suffixes of byte strings, compared by prefix hashes."""

    PRIME = (1 << 61) - 1

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.hashes = [list(accumulate(s, lambda h, b: (h * 911_382_323 + b + 1) % self.PRIME, initial=0)) for s in strings]

    def common(self, i: int, j: int) -> int:
        """How many bytes two strings share from their start: a binary search over hashes,
        confirmed on the bytes (a collision makes it shorter)."""
        one, two = self.hashes[i], self.hashes[j]
        low, high = 0, min(len(one), len(two)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            if one[middle] == two[middle]:
                low = middle
            else:
                high = middle - 1
        while self.strings[i][:low] != self.strings[j][:low]:
            low -= 1
        return low

    def order(self) -> tuple[list[int], list[int]]:
        """Sorted order, by merging, and how many bytes each string shares with the one before."""
        def compare(i: int, j: int) -> int:
            n = self.common(i, j)
            return (self.strings[i][n:n + 1] > self.strings[j][n:n + 1]) - (self.strings[i][n:n + 1] < self.strings[j][n:n + 1])

        order = sorted(range(len(self.strings)), key=cmp_to_key(compare))
        return order, [0, *(self.common(i, j) for i, j in zip(order, order[1:], strict=False))]


def later_passages(runs: list[tuple[tuple[int, int], int, bytes]]) -> Iterator[tuple[int, int]]:
    """Of runs around one anchor (place, distance to the anchor, bytes), the places
    (document, start) of passages that also have an earlier place."""
    order, common = Suffixes([text[lead:] for _, lead, text in runs]).order()
    for left in range(max(lead for _, lead, _ in runs) + 1):  # passages that start so many bytes before the anchor
        seen: dict[bytes, tuple[int, int]] = {}
        places = []
        for i, shared in zip(order, common, strict=True):
            if shared < LENGTH - left:
                seen = {}
            (doc, start), lead, text = runs[i]
            if left <= lead and lead - left + LENGTH <= len(text):
                key, place = text[lead - left:lead], (doc, start + lead - left)
                places.append((place, seen, key))
                seen[key] = min(place, seen.get(key, place))
        yield from (place for place, group, key in places if group[key] < place)


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs that each document is asked for."""
    for batch in batches:
        rows = []
        for doc, text, asked in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "asked")), strict=True):
            text = (text or "").encode()
            rows += [(a["anchor"], doc, a["start"], a["lead"], text[a["start"]:a["start"] + a["passages"] + LENGTH - 1]) for a in asked]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
            (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], ["anchor", "doc_id", "start", "lead", "bytes"])


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages among rows sorted by anchor."""
    anchor, runs = None, []

    def found() -> pa.RecordBatch:
        places = list(later_passages(runs)) if len(runs) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[0] for p in places], pa.int64()), pa.array([p[1] for p in places], pa.int32()),
                                           pa.array([1] * len(places), pa.int32())], ["doc_id", "start", "passages"])

    for batch in batches:
        for key, doc, start, lead, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != anchor:
                if len(runs) > 1:
                    yield found()
                anchor, runs = key, []
            runs.append(((doc, start), lead, text))
    yield found()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document without the bytes of its repeated passages."""
    for batch in batches:
        rows, gone = [], batch.column("gone")
        begins, passages = (pc.struct_field(gone.flatten(), name).to_numpy(zero_copy_only=False) for name in ("start", "passages"))
        ends, at = begins + passages + LENGTH - 1, 0
        for text, count in zip(batch.column("text").to_pylist(), gone.value_lengths().to_pylist(), strict=True):
            text, own = (text or "").encode(), slice(at, at + (count or 0))
            at = own.stop
            edges = np.zeros(len(text) + 1, np.int32)
            if count:
                np.add.at(edges, np.minimum(begins[own], len(text)), 1)
                np.add.at(edges, np.minimum(ends[own], len(text)), -1)
            out = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~out].tobytes()
            rows.append((len(text), int(out.sum()), int((np.diff(out, prepend=False) & out).sum()), hashlib.sha256(kept).hexdigest(), kept))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    Texts count as UTF-8 bytes, null as empty.  A byte goes if any passage that covers it
    also starts earlier: in a smaller ``doc_id``, or further up in the same document;
    ``kept`` is what remains, as bytes.  A null ``doc_id`` comes last.  Rows that repeat a
    ``doc_id`` are one place in that order and lose the same stretches, so exact repeats
    stay alike.  Other columns are ignored.
    """
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(last)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = texts.mapInArrow(_runs, RUN).repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
    alike = "partition by anchor, content order by doc_id, start"
    judged = runs.selectExpr("*", f"first(struct(doc_id, start)) over ({alike}) <> struct(doc_id, start) as again") \
        .selectExpr("*", "min(content) over (partition by anchor) <> max(content) over (partition by anchor) as mixed") \
        .where("again or mixed").drop("content", "mixed")
    judged = stored(judged, "passage_runs")
    asked = judged.where("not again").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "passages", "lead")).alias("asked"))
    edges = texts.join(asked, "doc_id").mapInArrow(_fetched, "anchor bigint, doc_id bigint, start int, lead int, bytes binary")
    edges = edges.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_settled, "doc_id bigint, start int, passages int")
    gone = stored(judged.where("again").select("doc_id", "start", "passages").unionByName(edges)
                  .groupBy("doc_id").agg(F.collect_list(F.struct("start", "passages")).alias("gone")), "repeats")
    cut = texts.join(gone, "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") < last, F.col("doc_id")))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when passages that occurred before are removed."""
    return remove_repeats(documents(spark, tables_dir)).drop("kept")
