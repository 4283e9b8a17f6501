"""Jobs and queries composed from the operators.

Each query function takes ``(spark, root)``, where ``root`` is a folder holding
the input tables as ``{root}/{table}.parquet``, and returns a DataFrame.
Reference SQL for a query (DuckDB dialect, over views named like the tables)
lives beside the code in ``sql/{query}.sql`` and is used by the tests to
check results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
