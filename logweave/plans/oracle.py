"""Reference SQL kept beside the jobs.

Each ``<name>.sql`` file in this folder states, in plain SQL over the raw
tables (registered as views under their table names), what the job of the same
name returns. The SQL is written for DuckDB and reads the source columns
directly, so it shares no parsing code with the Spark jobs; tests run both and
compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def read_sql(name: str) -> str:
    """The reference SQL for a job."""
    return (_HERE / f"{name}.sql").read_text()
