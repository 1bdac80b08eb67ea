"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file reads the input tables as views under their own
names and returns the rows the job of the same name should return. The
test suite runs them with DuckDB and compares the results with the Spark
jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text of reference query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
