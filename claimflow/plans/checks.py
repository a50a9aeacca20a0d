"""SQL statements (DuckDB dialect) that state what some queries return.

Each ``sql/<name>.sql`` file computes the result of the query of the same name
directly from the stored tables, registered as views under their table names.
They serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def check_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def check_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
