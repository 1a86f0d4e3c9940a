"""Whole jobs over a data folder, and the DuckDB statements that state their results.

Each ``sql/<job>.sql`` file, kept beside the job's code (here for batch jobs, in
``wordloom.streaming`` for incremental and streaming jobs), is an independent DuckDB
statement over the raw tables (registered as views under their table names) that computes
what the job of the same name returns. The test suite runs both and compares them row for
row.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("wordloom.plans", "wordloom.streaming")


def _sql_files():
    for package in SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            for path in folder.iterdir():
                if path.name.endswith(".sql"):
                    yield path.name[:-4], path


def duckdb_sql(name: str) -> str | None:
    """The DuckDB statement for job ``name``, or None when its result has no SQL form."""
    for job, path in _sql_files():
        if job == name:
            return path.read_text()
    return None


def duckdb_sql_names() -> list[str]:
    return sorted(job for job, _ in _sql_files())
