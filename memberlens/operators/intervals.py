"""Interval join of timestamped facts against a small set of time windows.

A plain theta join (``ts >= start and ts < end``) becomes a nested-loop join.
Instead each window is exploded into the UTC days it touches, the facts are
equi-joined on their day, and the exact bounds are applied afterwards.  The
window side has about (days per window) x (windows) rows.  When that is under
``broadcast_rows`` it is broadcast, so the fact side is never shuffled; beyond
it the join is a shuffle on (day, salt) where every window-day is copied to all
salts, so one busy day is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions.times import instant_day_number

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_SALTS = 32


def window_days(windows: DataFrame, start: str, end: str) -> DataFrame:
    """Windows with one row per UTC day number they overlap, in ``_day``."""
    return windows.withColumn(
        "_day", F.explode(F.sequence(instant_day_number(F.col(start)),
                                     instant_day_number(F.col(end)))))


def join_in_windows(facts: DataFrame, ts: str, windows: DataFrame, start: str,
                    end: str, window_rows: int, salt_key: str,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """All (fact, window) pairs with ``start <= ts < end``.

    ``window_rows`` is the number of windows (already counted by the caller on
    a small table); it decides between the broadcast and the salted plan.
    ``salt_key`` is a fact column that spreads one day over the salts.
    """
    days = window_days(windows, start, end)
    keyed = facts.withColumn("_day", instant_day_number(F.col(ts)))
    bounds = (F.col(ts) >= F.col(start)) & (F.col(ts) < F.col(end))
    if window_rows * 64 <= broadcast_rows:
        joined = keyed.join(F.broadcast(days), "_day").where(bounds)
        return joined.drop("_day")
    salted_days = days.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted_facts = keyed.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)))
    joined = salted_facts.join(salted_days, ["_day", "_salt"]).where(bounds)
    return joined.drop("_day", "_salt")
