"""The panel analyses, each a function from DataFrames to a DataFrame.

Functions named ``*_job`` take a Spark session and the folder holding the
panel's Parquet tables, read what they need and return the result; the other
functions take DataFrames and can be composed freely. Reference SQL for DuckDB
that states what a job returns sits beside the modules as ``<job>.sql``; the
tables that many of them start from are written once, in ``shared``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL over views households, products, trips and purchases that
    returns the same rows as the job ``name``."""
    folder = resources.files(__package__)
    text = folder.joinpath(f"{name}.sql").read_text()
    for part in folder.joinpath("shared").iterdir():
        text = text.replace(f"{{{part.name[:-4]}}}", part.read_text().rstrip())
    return text


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
