"""Runnable jobs: each reads the stored tables of a folder and returns a DataFrame.

* ``unseen``: the unseen-airline analysis, its reports and coverage views
* ``feed``: feed and registry profiles, estimates, identity groups
* ``catalog_rules``: the text rules applied to the catalog and registry
* ``ingest``: jobs that store what they compute (extracts, exports, ingests, state)
* ``steps``: single analysis steps run on their own

Beside the jobs, ``sql/`` holds, for many of them, an independent statement
of the same result in plain SQL over the same tables (registered as views
under their table names). Tests run it in DuckDB and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def query_sql(name: str) -> str:
    """The plain-SQL statement of a job's result."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
