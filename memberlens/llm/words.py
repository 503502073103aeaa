"""Words and shingles of whole Arrow batches, as numpy arrays.

The UTF-8 bytes of many texts are handled end to end in one array, so no Python
code runs per word.  Words are runs of bytes other than the ASCII white space
characters (space and 0x09 to 0x0D); hashes are 64-bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
WORDS_PER_SHINGLE = 5

_rng = np.random.default_rng(20240229)
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_VALUE = _rng.integers(1, 2**63, WORDS_PER_SHINGLE, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and the offset at which each row
    starts (one more offset closes the last row).  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES,
           text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text each; a
    longer text comes alone.  This bounds the size of the arrays made from it."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, n in enumerate(lengths.tolist()):
            if total + n > max_bytes and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if len(lengths) > start:
            yield batch.slice(start)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the polynomial base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 16), BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and row of each word; words never cross rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    first = np.flatnonzero(inside & (edge | ~before))
    end = np.flatnonzero(before & (edge | ~inside))
    return first, end, np.searchsorted(offsets, first, "right") - 1


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes."""
    if not len(first):
        return np.empty(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data)))) \
        if first[0] == 0 else np.arange(len(data)) - np.repeat(
            np.append(0, first), np.diff(np.concatenate([[0], first, [len(data)]])))
    value = BYTE_VALUE[data] * powers(int(place.max()) + 1)[place]
    value[_IS_SPACE[data]] = 0
    return mixed(np.add.reduceat(value, first) + (end - first).astype(np.uint64))


def shingles(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of each run of five words.  A row with one to
    four words has one shingle, its whole sequence."""
    n = WORDS_PER_SHINGLE
    counts = np.bincount(row, minlength=rows)
    starts = np.concatenate([[0], np.cumsum(counts)])
    total = np.zeros(len(hashes), np.uint64)
    for j in range(n):
        last = len(hashes) - j
        if last > 0:
            same = row[j:] == row[:last]
            total[:last] += np.where(same, hashes[j:] * _PLACE_VALUE[j], np.uint64(0))
    place = np.arange(len(hashes)) - starts[row]
    full = (place + n <= counts[row]) | (place == 0)
    index = np.flatnonzero(full)
    return mixed(total[index] + np.minimum(counts[row[index]], n).astype(np.uint64)), row[index], place[index]


def by_row(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Offsets at which each row's values start, for values in row order."""
    return np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
