"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

The tables are expected as views under their own names.  Tests run each file
in DuckDB over the same parquet tables and compare the rows with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
