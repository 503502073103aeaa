"""CSV files cut at any place against the standard library's reader."""

from __future__ import annotations

import csv
import io
import random

import pytest

from memberlens.sinks.csv_files import cells_of, publish_csv_file
from memberlens.sinks.publish import EmptyPublishError
from memberlens.sinks.versioned import VersionedTable

# Made up for the tests.
PIECES = ["a", "", " x ", '"', '""', ",", "\n", "\r\n", "\n\n", "=1+1", "007", "é🙂", "\\", "NULL", "long " * 60]


def written(rows, end="\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


def published(spark, text, tmp_path, **options):
    path = tmp_path / "file.csv"
    path.write_bytes(text.encode())
    found = publish_csv_file(spark, str(path), str(tmp_path / "sheet"), **options)
    return [r["cells"] for r in found.orderBy("sheet_row").collect()], [r["sheet_row"] for r in found.orderBy("sheet_row").collect()]


@pytest.mark.parametrize(("seed", "split_bytes", "end"), [(1, 150, "\n"), (3, 400, "\r\n"), (4, 1 << 27, "\n")])
def test_equals_a_plain_reader(spark, tmp_path, seed, split_bytes, end):
    rng = random.Random(seed)
    rows = [["first", "second"], *[["".join(rng.choices(PIECES, k=rng.randint(1, 3))) for _ in range(rng.randint(1, 5))] for _ in range(25)]]
    text = written(rows, end)
    want = [row or [""] for row in csv.reader(io.StringIO(text, newline=""))]
    width = max(map(len, want))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        cells, numbers = published(spark, text, tmp_path)
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert cells == [row + [""] * (width - len(row)) for row in want]
    assert numbers == list(range(1, len(want) + 1))


def test_failures_keep_the_old_content(spark, tmp_path):
    long, _ = published(spark, "a,b,c\n1,2,3\n4,5,6\n", tmp_path)
    for text, error in (("a,b\n", EmptyPublishError), ("", EmptyPublishError), ('a\n"b\n', ValueError), ('a,b\n5" x,6"\n', Exception)):
        with pytest.raises(error):
            published(spark, text, tmp_path)
        assert sorted(r["cells"] for r in VersionedTable(spark, str(tmp_path / "sheet")).current().collect()) == sorted(long)
    assert published(spark, "a\n1", tmp_path) == ([["a"], ["1"]], [1, 2])
    assert published(spark, "a,b\n", tmp_path, allow_empty=True) == ([["a", "b"]], [1])
    assert published(spark, "", tmp_path, allow_empty=True) == ([], [])


def test_cells():
    assert cells_of('a,"b ""c"", d",,"",\r') == ["a", 'b "c", d', "", "", ""]
    for wrong in ('a"b', '"a"b', '"a'):
        with pytest.raises(ValueError, match="not a CSV record"):
            cells_of(wrong)
