"""Streaming sales per product over arriving purchase lines.

Every line counts, repeats included. The running sums are kept per product in
update mode; the aggregation runs partially inside each task before the
shuffle, so the few products that carry a large share of all lines reach their
reducer as one partial row per task, not as all their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.plans.loyalty import MONEY_SUM
from basketlens.streaming.sinks import ChangeLog, current_values
from basketlens.streaming.trips import COMPACT_EVERY, start_query

SALES_KEYS = ["prod_id"]


def product_sales(purchases: DataFrame) -> DataFrame:
    """``prod_id, n_lines, quantity, spend``; sums are NULL when nothing was known."""
    return purchases.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("price_paid").cast(MONEY_SUM).alias("spend"))


def start_product_sales(purchases: DataFrame, changes: str, checkpoint: str,
                        available_now: bool = False, interval: str = "1 minute",
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep running units, lines and spend per product."""
    writer = product_sales(purchases).writeStream.outputMode("update") \
        .foreachBatch(ChangeLog(changes, SALES_KEYS, compact_every))
    return start_query(writer, checkpoint, available_now, interval)


def read_product_sales(spark: SparkSession, changes: str) -> DataFrame:
    """``prod_id, n_lines, quantity, spend`` as of the last committed batch."""
    current = current_values(spark, changes, SALES_KEYS)
    if current is None:
        return spark.createDataFrame([], f"prod_id bigint, n_lines bigint, quantity bigint, "
                                         f"spend {MONEY_SUM}")
    return current.select("prod_id", "n_lines", "quantity", "spend")
