"""Publishing, CSV, batching, cell typing and extract reading.

Row contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberlens.sinks import publish
from memberlens.sinks.versioned import VersionedTable
from memberlens.sources.extracts import read_tsv_extract

TRICKY = ["plain", "a,b", 'say "hi"', "tab\there", "line\nbreak", "  spaced  ", "", "=1+1"]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(TRICKY)], "id INT, value STRING")
    path = f"{scratch}/out"
    publish.write_csv(df, path, {"id": "Id", "value": "Value"}, ["id"])
    back = publish.read_csv_table(spark, path, ["Id", "Value"])
    assert sorted((int(r["Id"]), r["Value"]) for r in back.collect()) == list(enumerate(TRICKY))


def test_one_column_empty_value_round_trip(spark, scratch):
    df = spark.createDataFrame([("",), ("x",)], "value STRING")
    path = f"{scratch}/empty"
    publish.write_csv(df, path, {"value": "Value"}, ["value"])
    back = publish.read_csv_table(spark, path, ["Value"])
    assert sorted(r["Value"] for r in back.collect()) == ["", "x"]


def test_publish_replaces_and_refuses_empty(spark, scratch):
    dest = f"{scratch}/dest"
    wide = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")],
                                 "id INT, v STRING, extra STRING")
    publish.publish_table(wide, dest)
    narrow = spark.createDataFrame([(9, None)], "id INT, v STRING")
    result = publish.publish_table(narrow, dest)
    assert (result.rows, result.columns) == (1, 2)
    back = publish.read_published(spark, dest)
    assert back.columns == ["id", "v"]
    assert [tuple(r) for r in back.collect()] == [("9", "")]
    with pytest.raises(publish.EmptyPublishError):
        publish.publish_table(narrow.limit(0), dest)
    assert [tuple(r) for r in publish.read_published(spark, dest).collect()] == [("9", "")]


def test_uncommitted_version_is_invisible(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.replace(spark.createDataFrame([(1,)], "x INT"))
    table.stage(spark.createDataFrame([(2,)], "x INT"))  # staged, never committed
    assert [r["x"] for r in table.current().collect()] == [1]


def test_batches_cover_every_row_once_and_resume(spark, scratch):
    rows = spark.createDataFrame([(p, f"r{p}") for p in range(1, 6)], "position BIGINT, v STRING")
    dest = f"{scratch}/batches"
    out = publish.write_batches(rows, dest, "position", batch_size=2, batches_per_job=1)
    got = sorted((r["position"], r["batch"], r["start_row"]) for r in out.collect())
    assert got == [(1, 0, 1), (2, 1, 3), (3, 1, 3), (4, 2, 5), (5, 2, 5)]
    again = publish.write_batches(rows, dest, "position", batch_size=2, batches_per_job=1)
    assert again.count() == 5


def test_batches_resume_after_partial_run(spark, scratch):
    rows = spark.createDataFrame([(p,) for p in range(1, 8)], "position BIGINT")
    dest = f"{scratch}/partial"
    publish.write_batches(rows.where("position <= 3"), dest, "position", batch_size=2,
                          batches_per_job=1)
    out = publish.write_batches(rows, dest, "position", batch_size=2, batches_per_job=1)
    assert sorted(r["position"] for r in out.collect()) == list(range(1, 8))


def test_coerce_cells_keeps_text_and_counts_errors(spark):
    cells = spark.createDataFrame([("2024-01-31", "12", "=SUM(A1)"), ("2024-13-01", "x", "@me"),
                                   ("", "", "")], "d STRING, n STRING, t STRING")
    out = publish.coerce_cells(cells, {"d": "date", "n": "bigint"}).collect()
    assert tuple(out[0]) == (dt.date(2024, 1, 31), 12, "=SUM(A1)", 0)
    assert tuple(out[1]) == (None, None, "@me", 2)
    assert tuple(out[2]) == (None, None, "", 2)


def test_table_shape(spark):
    grid = spark.createDataFrame([(1, ["A", "B"]), (2, ["x", "y", "z"])], "row_no INT, cells ARRAY<STRING>")
    assert tuple(publish.table_shape(grid).first()) == (2, 3, False)
    assert tuple(publish.table_shape(grid.limit(1)).first()) == (1, 2, True)


def test_tsv_extract_decoding(spark, scratch):
    path = f"{scratch}/x.tsv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("1\t7\tk\tNULL\n")
        fh.write("2\t7\tk\ta\\tb\\nc\\\\d\\\\t\n")
        fh.write("3\t7\tk\t\n")
        fh.write("4\t7\tk\t  x\rz\n")
    out = read_tsv_extract(spark, path, "umeta_id BIGINT, user_id BIGINT, meta_key STRING, "
                                        "meta_value STRING")
    got = {r["umeta_id"]: r["meta_value"] for r in out.collect()}
    assert got == {1: None, 2: "a\tb\nc\\d\\t", 3: "", 4: "  x\rz"}


def test_as_text_renders_dates_and_nulls(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 3), None, 5)], "d DATE, s STRING, n BIGINT")
    assert tuple(publish.as_text(df).first()) == ("2024-02-03", "", "5")
    assert publish.as_text(df).select(F.col("n")).schema[0].dataType.typeName() == "string"


def test_checked_load_quarantines_bad_rows(spark, scratch):
    from memberlens.sources.loading import relational_table_load

    root = f"{scratch}/tables"
    # Made-up rules table: id 2 repeats, id 3 has a null slug, id 'x' is not a number.
    spark.createDataFrame([("1", "a", 5, "r1"), ("2", "b", 5, "r2"), ("2", "b", 5, "r2"),
                           ("3", None, 5, "r3"), ("x", "c", 5, "r4")],
                          "id STRING, trigger_slug STRING, trigger_points BIGINT, rule_name STRING") \
        .write.parquet(f"{root}/wp_wlpoints_point_rules.parquet")
    out = relational_table_load(spark, root, f"{scratch}/loaded", ["wp_wlpoints_point_rules"])
    assert [tuple(r) for r in out.collect()] == [("wp_wlpoints_point_rules", 1, 4, 4)]


def test_incremental_load_resumes_without_duplicates(spark, tables_small, scratch):
    from memberlens.sources.loading import incremental_events_load
    from memberlens.sources.tables import scan_table
    from memberlens.sinks.versioned import VersionedTable

    events = scan_table(spark, "email_events", tables_small)
    store = f"{scratch}/store"
    first = incremental_events_load(events, store, batch_rows=300)
    distinct = events.select("event_id").distinct().count()
    assert first.count() == distinct
    batches = len(VersionedTable(spark, store).commit_records())
    again = incremental_events_load(events, store, batch_rows=300)
    assert again.count() == distinct
    assert len(VersionedTable(spark, store).commit_records()) == batches > 1


def test_incremental_load_takes_rows_added_later_and_other_batch_sizes(spark, tables_small, scratch):
    from memberlens.sources.loading import incremental_events_load
    from memberlens.sources.tables import scan_table

    events = scan_table(spark, "email_events", tables_small)
    events.limit(100).coalesce(1).write.parquet(f"{scratch}/early")
    early = spark.read.schema(events.schema).parquet(f"{scratch}/early")
    incremental_events_load(early, f"{scratch}/store", batch_rows=1_000)
    everything = incremental_events_load(events, f"{scratch}/store", batch_rows=700)
    assert everything.count() == events.select("event_id").distinct().count()


def test_incremental_load_costs_no_job_per_batch(spark, scratch):
    from memberlens.sources.loading import incremental_events_load
    from memberlens.sinks.versioned import VersionedTable

    def jobs_of(name, batch_rows):
        spark.sparkContext.setJobGroup(name, name)
        loaded = incremental_events_load(events, f"{scratch}/{name}", batch_rows)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
        assert sorted(r["event_id"] for r in loaded.collect()) == sorted(f"e{i}" for i in range(300))
        return jobs, [r["note"] for r in VersionedTable(spark, f"{scratch}/{name}").commit_records()]

    # the last 100 rows are copies of the first ones
    rows = spark.range(0, 400, 1, 1).selectExpr(
        "concat('e', id % 300) event_id", "'m' metric_id", "'Opened Email' metric_name", "'p' profile_id",
        "timestamp_seconds(id % 300) datetime", "cast(null as map<string,string>) event_properties")
    rows.write.parquet(f"{scratch}/events")
    events = spark.read.parquet(f"{scratch}/events")
    try:
        few, many = jobs_of("few", 200), jobs_of("many", 10)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert few[1] == ["0", "1"] and many[1] == [str(n) for n in range(30)]
    assert many[0] <= few[0] + 2


def test_published_text_keeps_fractions_of_a_second_and_grid_order(spark):
    rows = spark.sql("select id, timestamp_ntz'2024-01-02 03:04:05.25' as at from range(1, 13)")
    grid = {r["row_no"]: r["cells"] for r in publish.text_grid(rows, {"id": "ID", "at": "At"}, ["id"]).collect()}
    assert [grid[n][0] for n in range(1, 14)] == ["ID", *map(str, range(1, 13))]
    assert grid[2][1] == "2024-01-02 03:04:05.25"


def test_batches_of_an_empty_report(spark, scratch):
    rows = spark.createDataFrame([], "position BIGINT")
    assert publish.write_batches(rows, f"{scratch}/none", "position").columns == ["position", "sheet_row", "batch", "start_row"]
