"""Combine one-row aggregates into one row without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Columns of several one-row DataFrames side by side.

    The first frame carries the row; each other frame becomes one scalar
    subquery returning its row as a struct, which Spark runs once and inlines
    as a value, so no Cartesian product is planned. The struct is projected
    once and its fields are read in a second projection, so a frame with many
    columns still runs once.
    """
    packed = [other.select(F.struct(*other.columns).alias("v")).scalar() for other in others]
    staged = first.select(*first.columns,
                          *(p.alias(f"_row_{i}") for i, p in enumerate(packed)))
    cols = [F.col(c) for c in first.columns]
    for i, other in enumerate(others):
        cols.extend(F.col(f"_row_{i}").getField(c).alias(c) for c in other.columns)
    return staged.select(*cols)
