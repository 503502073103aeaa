"""Exact copies, found with a cuckoo-filter index over text digests.

Texts are copies of each other when they are equal after lower-casing A to Z;
null counts as empty.  The index keeps one live entry per distinct text.  Every
input split first indexes its own rows, so a text that fills a third of the table
reaches the merging task as one entry per split.  The answer goes back to the rows
by digest and one of 64 salts, so that the rows of a large group stay spread out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import documents, stored

SALTS = 64
ENTRY = "text_sha256 string, keep_id bigint, group_size bigint, salts bigint, withdrawn boolean"


class CuckooIndex:
    """A cuckoo filter of 16-bit tags whose buckets also hold the entries.

    A tag that matches is only a hint: the lookup then compares the entry's whole
    digest, so there are no false hits.  When no free slot is found within
    ``MAX_MOVES`` moves, the table doubles and is filled again from its entries.
    """

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 256):
        self._reset(buckets)

    def _reset(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [0] * (buckets * self.SLOTS)
        self.entries = [None] * (buckets * self.SLOTS)

    def _places(self, digest: str) -> tuple[int, int, int]:
        tag = int(digest[:4], 16) or 1
        bucket = int(digest[4:16], 16) & self.mask
        return tag, bucket, self._other(bucket, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & self.mask)

    def _slot(self, digest: str) -> int | None:
        tag, one, two = self._places(digest)
        for bucket in (one, two):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.tags[slot] == tag and self.entries[slot][0] == digest:
                    return slot
        return None

    def find(self, digest: str) -> list | None:
        """The live entry of a digest, or None."""
        slot = self._slot(digest)
        return None if slot is None else self.entries[slot]

    def insert(self, entry: list) -> None:
        """Add an entry (a list that starts with its digest) that isn't live yet."""
        tag, bucket, other = self._places(entry[0])
        for move in range(self.MAX_MOVES):
            for place in (bucket, other):
                for slot in range(place * self.SLOTS, (place + 1) * self.SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.entries[slot] = tag, entry
                        return
            slot = other * self.SLOTS + move % self.SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            entry, self.entries[slot] = self.entries[slot], entry
            bucket, other = other, self._other(other, tag)
        live = [*self.live(), entry]
        self._reset(2 * (self.mask + 1))
        for kept in live:
            self.insert(kept)

    def delete(self, digest: str) -> bool:
        """Remove a digest; False if it wasn't live."""
        slot = self._slot(digest)
        if slot is None:
            return False
        self.tags[slot], self.entries[slot] = 0, None
        return True

    def live(self) -> Iterator[list]:
        return (e for e in self.entries if e is not None)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(pc.ascii_lower(batch.column("text")), "").cast(pa.large_binary())
        sha = [hashlib.sha256(memoryview(t.as_buffer())).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sha, pa.string())],
                                         ["doc_id", "text_sha256"])


def _live_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the entries of a partition in their order; a withdrawn digest deletes its entry."""
    index = CuckooIndex()
    for batch in batches:
        for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = index.find(entry[0])
            if entry[4]:
                index.delete(entry[0])
            elif found is None:
                index.insert(list(entry))
            else:
                ids = [i for i in (found[1], entry[1]) if i is not None]
                found[1], found[2], found[3] = max(ids, default=None), found[2] + entry[2], found[3] | entry[3]
    live, names = list(index.live()), [f.split()[0] for f in ENTRY.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    for at in range(0, len(live), 10_000):
        columns = zip(*live[at:at + 10_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def find_copies(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Of equal texts the row with the largest ``doc_id`` stays.  ``withdrawn`` may list
    digests (``text_sha256``) to delete from the index: their documents get a null
    ``keep_id``, size 0 and aren't kept.  Rows that repeat a ``doc_id`` with the same
    text count each and share one answer; a null ``doc_id`` is kept only where no copy
    has an id.  Other columns are ignored, and no rows give no rows.
    """
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(_digests, "doc_id bigint, text_sha256 string"), "text_digests")
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    entries = rows.select("text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
                          F.expr("shiftleft(1L, salt)").alias("salts"), F.lit(False).alias("withdrawn"))
    entries = entries.mapInArrow(_live_entries, ENTRY)
    if withdrawn is not None:
        entries = entries.unionByName(withdrawn.select("text_sha256", F.lit(True).alias("withdrawn")),
                                      allowMissingColumns=True)
    live = (entries.repartition("text_sha256").sortWithinPartitions("withdrawn")
            .mapInArrow(_live_entries, ENTRY))
    spread = live.select("text_sha256", "keep_id", "group_size", F.explode(
        F.expr(f"filter(sequence(0, {SALTS - 1}), s -> (shiftright(salts, s) & 1L) = 1L)")).alias("salt"))
    return rows.join(spread, ["text_sha256", "salt"], "left").select(
        "doc_id", "keep_id", F.coalesce("group_size", F.lit(0).cast("bigint")).alias("group_size"),
        (F.col("group_size").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return find_copies(documents(spark, tables_dir))
