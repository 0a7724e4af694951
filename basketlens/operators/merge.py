"""Merge a batch of rows into a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(current: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``batch``, plus the batch's rows.

    A key new to the table is inserted; a key already present is replaced by
    the batch's row. The batch is first cut to one row per key. Merging the same
    batch twice gives the same table.
    """
    incoming = batch.dropDuplicates(keys)
    if current is None:
        return incoming
    kept = current.join(incoming.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(incoming)


def latest_per_key(changes: DataFrame, keys: list[str], version: str) -> DataFrame:
    """For each key, the row with the largest ``version``, without that column.

    Used to read change logs in which every write repeats the whole current row
    of a key. The pick is an aggregation, so it runs partially before the
    shuffle and a key written many times never gathers all its rows in one
    place. NULL key values form keys of their own.
    """
    others = [c for c in changes.columns if c not in keys and c != version]
    picked = (changes.groupBy(*keys)
              .agg(F.max_by(F.struct(*others), F.col(version)).alias("_row")))
    return picked.select(*keys, *(F.col("_row").getField(c).alias(c) for c in others))
