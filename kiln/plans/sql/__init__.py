"""Reference SQL (DuckDB dialect) that states what some jobs return, one ``<job>.sql`` file each.

Tests run each file over the same Parquet tables, registered as views under their table names,
and compare the result with the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
