"""Plain-SQL statements of what some queries return, for checking the Spark plans.

Each `.sql` file in `ledgerline/sql/` is named for the query it states and runs
in DuckDB over the same tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
