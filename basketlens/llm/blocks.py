"""Comparing all members of large groups block by block.

A group of any size is cut into blocks of bounded size, and one task holds one
pair of blocks. Pairs of members are only looked at inside the task, which
returns what ties them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINKS = "member long, root long, n_links long"


def block_pairs(rows: DataFrame, group: list[str], size: int) -> DataFrame:
    """Send each row of a group to every pair ``i <= j`` of blocks that its own ``block`` is in."""
    blocks = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(*group, F.ceil(F.col("n") / size).cast("int").alias("blocks")))
    return (rows.join(blocks, group)
            .withColumn("block", F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
            .drop("blocks", "other"))


def fitting_block_pairs(rows: DataFrame, group: str, level: Column, size: int) -> DataFrame:
    """Like ``block_pairs``, but in groups beyond one block only members whose levels differ by 0 or 1 meet.

    Blocks are numbered by level first. A group has as many levels as its members' sizes have
    steps of one factor, so their list is short.
    """
    levels = (rows.groupBy(group, level.alias("level")).agg(F.count(F.lit(1)).alias("n")).groupBy(group)
              .agg(F.sum("n").alias("members"),
                   F.collect_list(F.struct("level", F.ceil(F.col("n") / size).cast("int").alias("blocks")))
                   .alias("levels")).where("members > 1"))
    one = F.expr("array(struct(0 as level, 1 as blocks))")
    number = "shiftleft(bigint(x.level), 32)"
    return (rows.withColumn("level", level).join(levels, group)
            .withColumn("level", F.when(F.col("members") > size, F.col("level")).otherwise(0))
            .withColumn("levels", F.when(F.col("members") > size, F.col("levels")).otherwise(one))
            .withColumn("block", F.expr(f"""aggregate(levels, 0L, (a, x) -> if(x.level = level,
                {number} + pmod(xxhash64(member), x.blocks), a))"""))
            .withColumn("other", F.explode(F.expr(f"""flatten(transform(
                filter(levels, x -> abs(x.level - level) <= 1),
                x -> transform(sequence(0, x.blocks - 1), k -> {number} + k)))""")))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
            .drop("level", "levels", "members", "other"))


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is tied to."""
    own = np.arange(len(linked))
    while True:
        least = np.minimum(own, np.where(linked, own[None, :], len(own)).min(axis=1, initial=len(own)))
        least = least[least]
        if (least == own).all():
            return own
        own = least


def tied(ids: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Per linked member its smallest tie and how many rows its links stand for; ids ascend."""
    some = linked.any(axis=1)
    return pa.table([pa.array(ids[some], pa.int64()), pa.array(ids[roots(linked)][some], pa.int64()),
                     pa.array((linked @ copies)[some], pa.int64())], ["member", "root", "n_links"])


def list_rows(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column of a table, one after the other, and the bounds of each row."""
    column = table.column(name).combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    bounds = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), bounds - bounds[0]
