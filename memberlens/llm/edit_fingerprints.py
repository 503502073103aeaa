"""Document fingerprints that follow edit distance: Order MinHash, in Spark functions.

A text's k-mers are its runs of five words, each numbered by its earlier occurrences,
so repeats count.  Every slot of a fingerprint picks the two least k-mers under an order
of its own, and hashes them in the order in which the text has them: moved text
changes the fingerprint even where the words stay the same.  A slot's order is the
order of one hash, read round from the slot's own starting point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
SLOTS = 32
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _last(holds: Callable[[Column], Column], most: Column) -> Column:
    """The largest number up to ``most`` that still ``holds``, if all smaller ones do; else 0."""
    bits = F.sequence(F.ceil(F.log2(most + 1)).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(bits, F.lit(0), lambda n, bit: _with(n + F.pow(F.lit(2), bit).cast("int"), lambda more: F.when(
        (more <= most) & holds(more), more).otherwise(n)))


def _placed_hashes(words: Column) -> Column:
    """The hash of each k-mer in its high bits and its place in the low ones, ascending."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _with(hashes, lambda h: F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WORDS)]).bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("bigint")))))


def _numbered(kmers: Column) -> Column:
    """The same with repeats told apart: equal k-mers stand together, first ones first."""
    def high(i: Column) -> Column:
        return F.shiftright(F.get(kmers, i), PLACE_BITS)

    def number(x: Column, i: Column) -> Column:
        repeats = F.when((i > 0) & (high(i - 1) == high(i)), _last(lambda n: high(i - n) == high(i), i)).otherwise(0)
        return F.when(repeats == 0, x).otherwise(
            F.xxhash64(F.shiftright(x, PLACE_BITS), repeats).bitwiseAND(F.lit(~PLACE)).bitwiseOR(x.bitwiseAND(F.lit(PLACE))))

    return F.sort_array(F.transform(kmers, number))


def _slots(kmers: Column) -> Column:
    step = (1 << 64) // SLOTS
    starts = F.array(*[F.lit(k * step - (1 << 63)) for k in range(SLOTS)])

    def pair(one: Column, two: Column) -> Column:
        in_order = one.bitwiseAND(F.lit(PLACE)) <= two.bitwiseAND(F.lit(PLACE))
        first, second = F.when(in_order, one).otherwise(two), F.when(in_order, two).otherwise(one)
        return F.xxhash64(F.shiftright(first, PLACE_BITS), F.shiftright(second, PLACE_BITS))

    return F.transform(starts, lambda start: _with(
        _last(lambda n: F.get(kmers, n - 1) < start, F.size(kmers)),
        lambda n: pair(F.get(kmers, n % F.size(kmers)), F.get(kmers, (n + 1) % F.size(kmers)))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: one eight-digit hexadecimal number per slot.

    Words are split at ASCII white space; fewer than five are one k-mer.  Equal texts
    have equal fingerprints; null, empty and blank texts share that of no words.
    """
    words = F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACE), lambda w: w != "")
    slots = _with(_placed_hashes(words), lambda kmers: _with(_numbered(kmers), _slots))
    return F.array_join(F.transform(slots, lambda s: F.lpad(F.hex(s.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(one: Column, two: Column) -> Column:
    """How much two fingerprinted texts have in common, from 0 to 1.

    Slots agree if both of their k-mers do, so the root of the share of equal slots
    estimates the share of common text.
    """
    same = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substring(one, i * 8 + 1, F.lit(8)) == F.substring(two, i * 8 + 1, F.lit(8)))
    return F.sqrt(F.size(same) / F.lit(float(SLOTS)))
