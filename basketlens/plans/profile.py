"""Dataset profile: how big the panel is and how promotions show up in it.

Counts are global aggregates. Distinct counts over the fact tables aggregate
partially inside each map task, so repeated keys (a trip's many lines, copies
of a trip) are collapsed before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import month_of
from basketlens.operators.combine import one_row
from basketlens.operators.dedupe import one_per_key
from basketlens.sources.tables import read_table

UNKNOWN_STORE = 0
# Log2 of the nominal entries of the distinct-count (theta) sketches. A sketch
# counts exactly up to 16384 distinct values, so small groups are never off by
# a hash collision; above that its relative standard error is about
# 1 / sqrt(16384) = 0.8%, which keeps estimates well inside a 5% error. A
# sketch holds at most a few hundred KB, whatever the size of its group.
SKETCH_LG_ENTRIES = 14


def _distinct_estimate(column: str, lg_entries: int) -> F.Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries)).cast("double")


def trip_count(trips: DataFrame) -> DataFrame:
    """``n_rows, n_trip_ids``: all trip rows and those with a trip id."""
    return trips.agg(F.count("*").alias("n_rows"), F.count("trip_id").alias("n_trip_ids"))


def household_count(households: DataFrame) -> DataFrame:
    """``n_households``: distinct household ids."""
    return households.agg(F.count_distinct("hh_id").alias("n_households"))


def store_count(trips: DataFrame, unknown_store: int = UNKNOWN_STORE) -> DataFrame:
    """``n_stores``: distinct known store codes per retailer, summed.

    A NULL retailer is a group of its own; with no known store the sum is NULL.
    """
    known = trips.where(F.col("store_code").isNotNull() & (F.col("store_code") != unknown_store))
    per_retailer = known.groupBy("retailer").agg(F.count_distinct("store_code").alias("n"))
    return per_retailer.agg(F.sum("n").alias("n_stores"))


def product_count(products: DataFrame) -> DataFrame:
    """``n_products``: distinct product ids."""
    return products.agg(F.count_distinct("prod_id").alias("n_products"))


def products_per(products: DataFrame, level: str) -> DataFrame:
    """``<level>, n_products``: distinct products per non-NULL hierarchy value."""
    return (products.where(F.col(level).isNotNull()).groupBy(level)
            .agg(F.count_distinct("prod_id").alias("n_products")))


def modules_per_department(products: DataFrame) -> DataFrame:
    """``department, n_modules``: distinct non-NULL modules per department."""
    return (products.where(F.col("department").isNotNull()).groupBy("department")
            .agg(F.count_distinct("module").alias("n_modules")))


def promotion_summary(trips: DataFrame, purchases: DataFrame) -> DataFrame:
    """``n_trips, n_itemized_trips, n_promo_trips``.

    Trips in the trip table, trips with purchase lines, and trips with a line
    whose coupon is non-zero. Lines are not matched to trips. One aggregation
    per trip id answers both line counts.
    """
    visits = trips.agg(F.count_distinct("trip_id").alias("n_trips"))
    return one_row(visits, _line_counts(purchases))


def _line_counts(purchases: DataFrame) -> DataFrame:
    """``n_itemized_trips, n_promo_trips`` from one aggregation per trip id."""
    per_trip = purchases.groupBy("trip_id").agg(
        F.bool_or(F.col("coupon_value") != 0).alias("promo"))
    return per_trip.agg(F.count("trip_id").alias("n_itemized_trips"),
                        F.count_if(F.col("promo")).alias("n_promo_trips"))


def _trip_and_store_counts(trips: DataFrame, unknown_store: int = UNKNOWN_STORE) -> DataFrame:
    """``n_trip_rows, n_trip_ids, n_stores`` in one pass over trips.

    Trips are grouped by retailer and known store code (unknown stores share
    the NULL code); the groups are few and combine inside each map task. Row
    and id counts add up over the groups, and each known store of a retailer
    is one group, as in ``store_count``.
    """
    known = F.col("store_code").isNotNull() & (F.col("store_code") != unknown_store)
    groups = trips.groupBy("retailer", F.when(known, F.col("store_code")).alias("store")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("trip_id").alias("n_ids"))
    return groups.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_trip_rows"),
        F.coalesce(F.sum("n_ids"), F.lit(0)).alias("n_trip_ids"),
        F.sum(F.when(F.col("store").isNotNull(), F.lit(1))).cast("bigint").alias("n_stores"))


def dataset_profile(trips: DataFrame, households: DataFrame, products: DataFrame,
                    purchases: DataFrame) -> DataFrame:
    """One row profiling the whole panel; each table is scanned once."""
    trip_side = _trip_and_store_counts(trips)
    hierarchy = products.agg(
        F.count_distinct("prod_id").alias("n_products"),
        F.count_distinct("category").alias("n_categories"),
        F.count_distinct("module").alias("n_modules"),
        F.count_distinct("department").alias("n_departments"),
    )
    row = one_row(trip_side, household_count(households), hierarchy, _line_counts(purchases))
    return row.select("n_trip_rows", "n_trip_ids", "n_households", "n_stores", "n_products",
                      "n_categories", "n_modules", "n_departments", "n_itemized_trips",
                      "n_promo_trips")


def approx_households_per_retailer(trips: DataFrame,
                                   lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """``retailer, n_households_est``: sketch estimate of distinct households."""
    return (trips.where(F.col("retailer").isNotNull()).groupBy("retailer")
            .agg(_distinct_estimate("hh_id", lg_entries).alias("n_households_est")))


def approx_stores_per_retailer(trips: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES,
                               unknown_store: int = UNKNOWN_STORE) -> DataFrame:
    """``retailer, n_stores_est``: sketch estimate of distinct known stores."""
    known = trips.where(F.col("retailer").isNotNull() & F.col("store_code").isNotNull()
                        & (F.col("store_code") != unknown_store))
    return known.groupBy("retailer").agg(
        _distinct_estimate("store_code", lg_entries).alias("n_stores_est"))


def approx_products_per_month(trips: DataFrame, purchases: DataFrame,
                              lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """``month, n_products_est``: sketch estimate of distinct products bought.

    Sketches merge, so each map task sends one small sketch per month instead
    of its product ids. Copies of a trip add no products, so trips are cut to
    one row per id before lines meet them.
    """
    visits = one_per_key(trips.select("trip_id", month_of("trip_date").alias("month")),
                         ["trip_id"])
    lines = purchases.select("trip_id", "prod_id").join(visits, "trip_id")
    return lines.groupBy("month").agg(
        _distinct_estimate("prod_id", lg_entries).alias("n_products_est"))


# ---- jobs over a panel folder -------------------------------------------------

def trip_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_count(read_table(spark, folder, "trips"))


def household_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return household_count(read_table(spark, folder, "households"))


def store_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_count(read_table(spark, folder, "trips"))


def product_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_count(read_table(spark, folder, "products"))


def products_per_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_per(read_table(spark, folder, "products"), "category")


def products_per_module_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_per(read_table(spark, folder, "products"), "module")


def products_per_department_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_per(read_table(spark, folder, "products"), "department")


def modules_per_department_job(spark: SparkSession, folder: str) -> DataFrame:
    return modules_per_department(read_table(spark, folder, "products"))


def promotion_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_summary(read_table(spark, folder, "trips"),
                             read_table(spark, folder, "purchases"))


def dataset_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_profile(read_table(spark, folder, "trips"),
                           read_table(spark, folder, "households"),
                           read_table(spark, folder, "products"),
                           read_table(spark, folder, "purchases"))


def approx_households_per_retailer_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_households_per_retailer(read_table(spark, folder, "trips"))


def approx_stores_per_retailer_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_stores_per_retailer(read_table(spark, folder, "trips"))


def approx_products_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_products_per_month(read_table(spark, folder, "trips"),
                                     read_table(spark, folder, "purchases"))
