"""SQL statements (DuckDB dialect) of what jobs return, one ``<job>.sql`` file beside the jobs.

Each file computes its job's result independently of Spark, over the input
tables registered as views under their own names; the test suite compares
the two.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return resources.files("kerbside.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have an SQL statement."""
    return sorted(p.name[:-4] for p in resources.files("kerbside.plans").iterdir() if p.name.endswith(".sql"))
