"""The command line exports a report as CSV that reads back with its headers."""

from __future__ import annotations

import os
import subprocess
import sys

from memberlens.sinks.publish import read_csv_table


def test_export_one_route(spark, tables_small, scratch):
    out = f"{scratch}/csv"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run(
        [sys.executable, "-m", "memberlens", "export", "--tables", tables_small, "--out", out,
         "--routes", "Gold Stars", "--master", "local[2]"],
        cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    rows = read_csv_table(spark, f"{out}/Gold_Stars", ["Email"]).collect()
    emails = [r["Email"] for r in rows]
    assert emails == sorted(emails)
