"""Preparing text corpora for training language models: near-duplicate search,
filtering, redaction, formatting and packing."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL over views of the corpus tables that returns the rows of the search ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
