"""SQL that states what each report returns, one ``<query>.sql`` file per report.

Each file states in plain SQL (DuckDB dialect, over the raw tables registered as
views under their names) what the Spark plan of the same name returns.  Tests
run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def report_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every report that has such SQL."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
