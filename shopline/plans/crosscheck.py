"""DuckDB statements of what the reports return, used to cross-check the Spark jobs.

``models.sql`` defines the staging, mart and event models as common table
expressions over the raw tables (registered as views under their own names);
each ``<report>.sql`` beside it is the report's final SELECT over those models.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def crosscheck_names() -> list[str]:
    """Reports that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "models")


def crosscheck_sql(name: str) -> str:
    """One DuckDB statement computing report ``name`` from the raw tables."""
    models = (SQL_DIR / "models.sql").read_text()
    report = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {models}\n{report}"
