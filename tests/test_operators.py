"""Properties of the reusable operators, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from memberlens.functions.times import utc_hour, utc_iso_weekday
from memberlens.models.anomalies import approx_heavy_logins
from memberlens.operators.graph import connected_components
from memberlens.operators.intervals import join_in_windows
from memberlens.operators.ranking import first_per_key, number_rows
from tests.builders import table, ts


def test_number_rows_is_dense_and_partition_independent(spark):
    rnd = random.Random(7)
    data = [(rnd.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(data, "k INT, id INT")
    expected = [i for _, i in sorted(data)]
    for parts in (1, 3, 8):
        out = number_rows(df.repartition(parts), [F.col("k"), F.col("id")], partitions=parts)
        rows = sorted((r["row_no"], r["id"]) for r in out.collect())
        assert [n for n, _ in rows] == list(range(1, 501))
        assert [i for _, i in rows] == expected


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "k INT")
    assert number_rows(df, [F.col("k")]).count() == 0


def test_first_per_key_breaks_ties_by_last_column(spark):
    df = spark.createDataFrame([(1, 5, 30, "c"), (1, 5, 20, "b"), (1, 6, 10, "a"), (2, 1, 1, "z")],
                               "u INT, d INT, id INT, s STRING")
    out = {r["u"]: (r["id"], r["s"]) for r in first_per_key(df, "u", ["d", "id"], ["s"]).collect()}
    assert out == {1: (20, "b"), 2: (1, "z")}


def _brute_pairs(facts, windows):
    return sorted((f[0], w[0]) for f in facts for w in windows if w[1] <= f[1] < w[2])


def test_interval_join_matches_brute_force_both_plans(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    facts = [(f"e{i}", base + dt.timedelta(seconds=rnd.randint(0, 90 * 86400)))
             for i in range(400)]
    windows = []
    for j in range(12):
        start = base + dt.timedelta(seconds=rnd.randint(0, 60 * 86400))
        windows.append((f"w{j}", start, start + dt.timedelta(days=rnd.randint(0, 20),
                                                             seconds=rnd.randint(0, 86399))))
    fdf = spark.createDataFrame(facts, "id STRING, ts TIMESTAMP")
    wdf = spark.createDataFrame(windows, "wid STRING, s TIMESTAMP, e TIMESTAMP")
    want = _brute_pairs(facts, windows)
    for limit in (10_000_000, 1):  # broadcast plan, then the salted shuffle plan
        got = join_in_windows(fdf, "ts", wdf, "s", "e", window_rows=len(windows),
                              salt_key="id", broadcast_rows=limit)
        assert sorted((r["id"], r["wid"]) for r in got.collect()) == want


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(150)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(120)]
    edges += [(f"chain{i:02d}", f"chain{i + 1:02d}") for i in range(30)]  # a long path
    edges += [("solo", "solo")]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == want


def test_utc_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 1, 7, 0, 5, tzinfo=dt.timezone.utc),)],
                               "t TIMESTAMP")
    out = [(r[0], r[1]) for r in df.select(utc_iso_weekday(F.col("t")), utc_hour(F.col("t"))).collect()]
    assert out == [(1, 23), (7, 0)]


def test_heavy_logins_bounds(spark):
    rnd = random.Random(5)
    rows = []
    weights = {"admin": 3000, "root": 200, "test": 95, "guest": 89}
    for login, n in weights.items():
        rows += [login] * n
    rows += [f"user{rnd.randint(0, 5000)}" for _ in range(6000)]
    rnd.shuffle(rows)
    log = table(spark, "wp_simple_login_log", [
        {"id": i, "uid": 0, "user_login": u, "time": ts("2024-01-01 00:00:00"), "login_result": 0}
        for i, u in enumerate(rows)]).repartition(7)
    total = len(rows)
    exact = {}
    for u in rows:
        exact[u] = exact.get(u, 0) + 1
    got = {r["user_login"]: r["failures_est"] for r in approx_heavy_logins(log).collect()}
    for login, n in exact.items():
        if n >= 0.01 * total:
            assert login in got
        if n < 0.009 * total:
            assert login not in got
    for login, est in got.items():
        assert 0 <= est and abs(est - exact[login]) <= 0.001 * total


def test_ids_and_instants_must_match_whole_texts(spark):
    from memberlens.functions.text import digits_to_long
    from memberlens.functions.times import parse_instant
    from memberlens.sources.extracts import decode_field

    row = spark.createDataFrame([("12\n", "12", "12:30", "2024", "2024-05-01T10:00:00+02:00", "\\\\t\\t")],
                                "a string, b string, c string, d string, e string, f string").select(
        digits_to_long(F.col("a")), digits_to_long(F.col("b")), parse_instant(F.col("c")), parse_instant(F.col("d")),
        parse_instant(F.col("e")).cast("string"), decode_field(F.col("f"))).first()
    assert tuple(row) == (None, 12, None, None, "2024-05-01 08:00:00", "\\t\t")
