"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key, taken from that key's rows.

    For tables whose rows with equal keys are copies, any copy is the row.
    The aggregation runs partially before the shuffle, so a key repeated many
    times is collapsed inside each map task and never piles up in one reducer.
    """
    return df.dropDuplicates(keys)
