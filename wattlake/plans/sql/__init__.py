"""DuckDB formulations of the jobs, used to cross-check their results.

``clean_tables.sql`` defines the clean tables (P, ID, L, G, M) over the raw
landing tables registered as views under their own names; each
``<job>.sql`` file is the final query of one job on top of them.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "clean_tables")


def duckdb_sql(name: str) -> str:
    """Complete DuckDB query text for job ``name``."""
    return _read("clean_tables").rstrip() + "\n" + _read(name)
