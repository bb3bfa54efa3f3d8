"""Jobs: each takes a Spark session and the folder of input tables and
returns a DataFrame.  Reference SQL for DuckDB, where a job's result can be
stated in SQL, lives in ``sql/<job>.sql`` beside the job modules."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
