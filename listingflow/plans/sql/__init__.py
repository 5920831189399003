"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each file is a single SELECT over views named after the tables.  Tests run
them with DuckDB on small data and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
