"""Data quality: judge and clean a delivery before analysis.

Copies of a trip or household share their key and are identical, so keeping
one row per key removes them. Lines and trips that point at missing records
are listed rather than silently dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import WINDOW_END, WINDOW_START, month_of
from basketlens.operators.dedupe import one_per_key
from basketlens.session import output_root
from basketlens.sources.store import replace_table, write_version
from basketlens.sources.tables import read_table

TRIP_COLUMNS = ["trip_id", "hh_id", "trip_date", "retailer", "store_code", "store_zip3",
                "total_spent"]


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip id.

    Copies of a trip are equal rows, so a row filter gives the same answer for
    every copy: filter before calling this, and the filter reaches the scan.
    """
    return one_per_key(trips, ["trip_id"]).select(*TRIP_COLUMNS)


def trip_copies(trips: DataFrame) -> DataFrame:
    """``trip_id, hh_id, month, copies``: one row per trip id and its number of rows.

    Rows with equal trip ids are copies, so any row gives the household and
    date; ``max`` picks it deterministically, so a recomputed task after a lost
    executor yields the same rows. The count is taken inside each map task
    before the shuffle, so a trip delivered millions of times reaches its
    reducer as one row per task.
    """
    return trips.groupBy("trip_id").agg(
        F.max("hh_id").alias("hh_id"), F.max(month_of("trip_date")).alias("month"),
        F.count(F.lit(1)).alias("copies"))


def dedupe_households(households: DataFrame) -> DataFrame:
    """One row per household id; text is kept as stored."""
    return one_per_key(households, ["hh_id"])


def quarantine_reason(start: dt.date = WINDOW_START, end: dt.date = WINDOW_END):
    """Why a trip row is unusable, naming the first failing test, else NULL."""
    date = F.col("trip_date")
    return (F.when(F.col("hh_id").isNull(), F.lit("missing_household"))
            .when(date.isNull(), F.lit("missing_date"))
            .when((date < F.lit(start)) | (date > F.lit(end)), F.lit("outside_window")))


def split_trips(trips: DataFrame, start: dt.date = WINDOW_START,
                end: dt.date = WINDOW_END) -> tuple[DataFrame, DataFrame]:
    """(clean trips one per id, bad rows with a ``reason`` column)."""
    tagged = trips.withColumn("reason", quarantine_reason(start, end))
    clean = dedupe_trips(tagged.where(F.col("reason").isNull()).drop("reason"))
    bad = tagged.where(F.col("reason").isNotNull())
    return clean, bad


def trip_quality_report(trips: DataFrame, households: DataFrame,
                        start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """``issue, n_rows``: trip rows with each data problem, always eight rows.

    Row-level issues are counted in one pass. Repeats are counted per trip id
    and unknown households per household id, each after a partial aggregation,
    and the three one-row results are stacked.
    """
    date, total, store = F.col("trip_date"), F.col("total_spent"), F.col("store_code")
    row_issues = trips.agg(
        F.count_if(F.col("hh_id").isNull()).alias("missing_household"),
        F.count_if(date.isNull()).alias("missing_date"),
        F.count_if((date < F.lit(start)) | (date > F.lit(end))).alias("outside_window"),
        F.count_if(store.isNull() | (store == 0)).alias("unknown_store"),
        F.count_if(total.isNull()).alias("missing_total"),
        F.count_if(total < 0).alias("negative_total"),
    )
    stacked = row_issues.unpivot([], row_issues.columns, "issue", "n_rows")
    repeats = (trips.groupBy("trip_id").agg(F.count("*").alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_rows"))
               .select(F.lit("repeated_trip").alias("issue"), "n_rows"))
    unknown = (trips.where(F.col("hh_id").isNotNull()).groupBy("hh_id")
               .agg(F.count("*").alias("n"))
               .join(households.select("hh_id").distinct(), "hh_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
               .select(F.lit("unknown_household").alias("issue"), "n_rows"))
    return stacked.unionByName(repeats).unionByName(unknown)


def orphan_purchase_lines(purchases: DataFrame, trips: DataFrame) -> DataFrame:
    """Purchase lines whose trip id is missing from trips, unchanged.

    Trip ids are made distinct first, which collapses copies of a trip inside
    each map task, so a trip delivered many times is shuffled as one row per
    task.
    """
    return purchases.join(trips.select("trip_id").distinct(), "trip_id", "left_anti")


def unknown_product_lines(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """``prod_id, n_lines, quantity`` for products missing from products.

    Lines are summed per product before the anti join, so a product with a
    large share of all lines arrives at the join as one row per map task.
    """
    per_product = purchases.groupBy("prod_id").agg(F.count("*").alias("n_lines"),
                                                   F.sum("quantity").alias("quantity"))
    return per_product.join(products.select("prod_id"), "prod_id", "left_anti")


def households_without_record(trips: DataFrame, households: DataFrame) -> DataFrame:
    """``hh_id, n_trips, first_date, last_date`` of shoppers with no record."""
    per_household = (trips.where(F.col("hh_id").isNotNull()).groupBy("hh_id")
                     .agg(F.count("*").alias("n_trips"), F.min("trip_date").alias("first_date"),
                          F.max("trip_date").alias("last_date")))
    return per_household.join(households.select("hh_id").distinct(), "hh_id", "left_anti")


# ---- jobs over a panel folder -------------------------------------------------

def dedupe_trips_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the one-row-per-trip table and return it."""
    return replace_table(dedupe_trips(read_table(spark, folder, "trips")),
                         out or output_root(spark), "trips_deduplicated")


def dedupe_households_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the one-row-per-household table and return it."""
    return replace_table(dedupe_households(read_table(spark, folder, "households")),
                         out or output_root(spark), "households_deduplicated")


def quarantine_trips_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean trips and the quarantined rows; return the clean trips."""
    root = out or output_root(spark)
    clean, bad = split_trips(read_table(spark, folder, "trips"))
    write_version(bad, root, "trips_quarantine")
    return replace_table(clean, root, "trips_clean")


def trip_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_quality_report(read_table(spark, folder, "trips"),
                               read_table(spark, folder, "households"))


def orphan_purchase_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_purchase_lines(read_table(spark, folder, "purchases"),
                                 read_table(spark, folder, "trips"))


def unknown_product_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_product_lines(read_table(spark, folder, "purchases"),
                                 read_table(spark, folder, "products"))


def households_without_record_job(spark: SparkSession, folder: str) -> DataFrame:
    return households_without_record(read_table(spark, folder, "trips"),
                                     read_table(spark, folder, "households"))
