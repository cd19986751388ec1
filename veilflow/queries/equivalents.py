"""Reference implementations of the queries in DuckDB SQL, used as an independent check on the Spark jobs.

Each statement expects the raw tables to be registered as views with the same names. The SQL is written to be
easy to verify on small data, not to scale.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
SHARED_VIEWS = SQL_FOLDER / "shared_views.sql"


def get_query_sql(query_name: str, folder: Path = SQL_FOLDER) -> str:
    """Return the complete SQL statement for the named query, including the shared views."""
    statement = (folder / f"{query_name}.sql").read_text(encoding="utf-8")
    return f"{SHARED_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
