"""Expected-result SQL, in DuckDB's dialect, stating what each job returns.

Each ``sql/<job>.sql`` file computes the job's expected rows directly from
the tables, registered as views under their table names.  The tests run
the job on Spark and the SQL on DuckDB and compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
