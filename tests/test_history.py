"""Member history over several nights, each a run of its own."""

from __future__ import annotations

import datetime as dt

import pytest

from memberlens.plans.history import record_night


def day(n):
    return dt.date(2025, 1, n)


def test_versions_over_nights(spark, scratch):
    def run(n, rows):
        found = record_night(spark.createDataFrame(rows, "user_id bigint, email string, full_name string"), day(n), scratch)
        return sorted((r["user_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["email"], r["full_name"]) for r in found.collect())

    assert run(1, [(1, "a", "Ann"), (2, "b", None), (3, "c", "Cy")]) == [(1, 1, None, "a", "Ann"), (2, 1, None, "b", None), (3, 1, None, "c", "Cy")]
    second = [(1, 1, 2, "a", "Ann"), (1, 2, None, "a2", "Ann"), (2, 1, None, "b", None), (3, 1, 2, "c", "Cy")]
    assert run(2, [(1, "a2", "Ann"), (2, "b", None)]) == second
    assert run(2, [(1, "a2", "Ann"), (2, "b", None)]) == second
    # The same night with corrected details, then a gap of two nights.
    assert run(2, [(1, "a", "Ann"), (2, "b", "Bo")]) == [
        (1, 1, None, "a", "Ann"), (2, 1, 2, "b", None), (2, 2, None, "b", "Bo"), (3, 1, 2, "c", "Cy")]
    assert run(5, [(1, "a", "Ann"), (3, "c", "Cy")]) == [
        (1, 1, None, "a", "Ann"), (2, 1, 2, "b", None), (2, 2, 5, "b", "Bo"), (3, 1, 2, "c", "Cy"), (3, 5, None, "c", "Cy")]
    with pytest.raises(ValueError, match="before the latest"):
        run(4, [])
    assert run(6, [])[-1] == (3, 5, 6, "c", "Cy")
