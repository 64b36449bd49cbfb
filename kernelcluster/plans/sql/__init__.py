"""Reference SQL (DuckDB dialect) stating what a query returns, one ``<query>.sql`` file per query.

The SQL reads the stored tables as views named after them and is used by the
test suite to check the Spark jobs on small tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def has_reference_sql(name: str) -> bool:
    return (_HERE / f"{name}.sql").is_file()


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
