"""Lazy access to the panel tables stored as Parquet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference and fixes column types, so a file
    written with a wider type fails loudly instead of changing results.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Panel:
    """The four panel tables as lazy DataFrames."""

    households: DataFrame
    products: DataFrame
    trips: DataFrame
    purchases: DataFrame


def read_panel(spark: SparkSession, folder: str) -> Panel:
    """Open all four tables of a panel folder; nothing is read until an action."""
    return Panel(*(read_table(spark, folder, n)
                   for n in ("households", "products", "trips", "purchases")))
