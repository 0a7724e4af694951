"""Meeting every query with every row, block by block.

Queries and rows are dealt into blocks of bounded size. One task holds one block
of either, so memory stays level however many there are, and each row travels
once for every block of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["row_block", "query_block"]


def _blocks(n: int, size: int) -> int:
    return max(1, -(-n // size))


def meet(rows: DataFrame, queries: DataFrame, rows_held: int, queries_held: int,
         compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(rows, queries)`` over all pairs of blocks.

    Both sides should be stored tables: they are counted first, and rows are dealt
    out by their place in the files, which is the same whenever a task is repeated.
    Block numbers have one type on both sides, as equal numbers of different types
    are sent to different tasks.
    """
    n_rows, n_queries = _blocks(rows.count(), rows_held), _blocks(queries.count(), queries_held)

    def dealt(side: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (side.withColumn(own, (F.monotonically_increasing_id() % n).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))).groupBy(*CELL))

    return (dealt(rows, "row_block", n_rows, "query_block", n_queries)
            .cogroup(dealt(queries, "query_block", n_queries, "row_block", n_rows)).applyInArrow(compare, schema))
