"""Reference SQL (DuckDB dialect) that states what a job returns.

Each ``sql/<job>.sql`` file is a plain statement over views named after the raw
tables; the test suite runs it beside the Spark job and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("tessera.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("tessera.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
