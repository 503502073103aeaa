"""Every report with SQL returns exactly the rows DuckDB computes
from the same raw tables, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest

from memberlens import jobs
from memberlens.plans.sql import report_sql
from tests.compare import diff, duck_connection, same_rows

# Runners whose name differs from the report they produce.
RUNNER_NAMES = {"publish_table": "publish_login_report"}
# Queries too slow for every test run (full streaming runs); covered elsewhere.
SLOW = {"stream_campaign_engagement"}

NAMES = sorted(n for n in report_sql() if n not in SLOW)


def run_and_compare(spark, root: str, name: str) -> None:
    runner = getattr(jobs, RUNNER_NAMES.get(name, name))
    df = runner(spark, root)
    rel = duck_connection(root).execute(report_sql()[name])
    cols = [d[0] for d in rel.description]
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    want = rel.fetchall()
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, tables_small, name):
    run_and_compare(spark, tables_small, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, tables_odd, name):
    run_and_compare(spark, tables_odd, name)
