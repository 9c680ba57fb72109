"""Reference SQL kept beside the jobs, as DuckDB queries over the same tables.

Each file states what one job returns in plain SQL over views named after the
tables (``activity``, ``activity_updates``, ...). The test suite runs both and
compares the rows; the jobs themselves never use these files.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of the reference query stored as ``<name>.sql`` beside the jobs."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of every stored reference query."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
