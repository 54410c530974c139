"""DataFrame operators: staging, KPIs, export normalisation, ledgers, quality and model.

``sql/`` holds, for queries whose result SQL can state, the same result as a
DuckDB query over tables registered under their own names; tests compare the
Spark operators with it.
"""

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_text(name: str) -> str:
    """The SQL statement of a query's result, by query name."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
