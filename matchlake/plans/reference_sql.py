"""Reference SQL for the jobs, one ``.sql`` file per job in ``sql/``.

Each file states a job's result in plain SQL (DuckDB dialect) over the input
tables registered as views under their table names. The statements are
written in the literal shape of the definitions (separate counts, explicit
joins, whole-match windows), so they check the Spark plans independently.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
