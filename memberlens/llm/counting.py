"""Corpus counts in hashed tables of a fixed size.

Every input split counts into sparse tables of its own.  Their parts are then added
up by table and slab, so each task adds a small range of cells, and what reaches the
driver is bounded by the tables' size, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLAB = 1 << 16
PART = "name string, slab int, cells binary, counts binary"


def _parts(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for name, table in tables.items():
        for slab in range(0, len(table), SLAB):
            cells = np.flatnonzero(table[slab:slab + SLAB]).astype(np.uint16)
            if len(cells):
                counts = table[slab:slab + SLAB][cells].view(np.uint64)
                counts = counts.astype(np.min_scalar_type(counts.max()))
                yield pa.RecordBatch.from_pydict(
                    {"name": [name], "slab": [slab // SLAB], "cells": [cells.tobytes()], "counts": [counts.tobytes()]},
                    pa.schema([("name", pa.string()), ("slab", pa.int32()), ("cells", pa.binary()), ("counts", pa.binary())]))


def _unpacked(cells: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Cells of a slab and their counts, which are as wide as the largest needs."""
    place = np.frombuffer(cells, np.uint16)
    return place, np.frombuffer(counts, f"u{len(counts) // len(place)}").astype(np.uint64).view(np.int64)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for name, slab, cells, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            table = tables.setdefault((name, slab), np.zeros(SLAB, np.int64))
            place, more = _unpacked(cells, counts)
            table[place] = table[place] | more if name.startswith("mask") else table[place] + more
    for (name, slab), table in tables.items():
        for part in _parts({name: table}):
            yield part.set_column(1, "slab", pa.array([slab], pa.int32()))


def corpus_counts(docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]],
                  cells: int) -> dict[str, np.ndarray]:
    """Add up the tables that ``count`` makes from each split of ``docs``.

    ``count`` returns int64 tables of ``cells`` cells by name.  Tables whose name
    starts with ``mask`` hold bit sets and are joined by OR.  A table that no split
    fills is missing from the result.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _parts(count(batches))

    found = docs.mapInArrow(counted, PART).repartition("name", "slab").mapInArrow(_added, PART)
    tables: dict[str, np.ndarray] = {}
    for row in found.toLocalIterator():
        table = tables.setdefault(row["name"], np.zeros(cells, np.int64))
        place, counts = _unpacked(row["cells"], row["counts"])
        table[row["slab"] * SLAB + place.astype(np.int64)] = counts
    return tables
