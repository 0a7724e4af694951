"""Private label and income: store-brand share and spending by income group.

Purchase lines are the largest table and a handful of products carry a large
part of them. Lines are therefore matched to trips first and summed per
(cell, product) inside each map task before anything meets the product table.
By the time lines are joined to products, each product, however popular,
arrives as a few rows per cell.

Every copy of a trip and of a household record counts, as if the raw rows were
joined. Copies are collapsed first into one row per id that carries how many
copies there were, and sums are multiplied by that count, so a trip delivered
many times never repeats its lines once per copy: a join's output is at most
the size of its larger input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    PRIVATE_LABEL_BRAND,
    WINDOW_END,
    WINDOW_START,
    income_group,
    is_private_label,
    month_of,
    ratio,
)
from basketlens.operators.histogram import shared_bin_histogram
from basketlens.plans.quality import dedupe_households, dedupe_trips, trip_copies
from basketlens.session import output_root
from basketlens.sources.store import export_csv, replace_table
from basketlens.sources.tables import read_table

INCOME_CUTS = (10, 20)
GROCERY_PATTERN = "%GROCERY%"


def income_groups(households: DataFrame, cuts=INCOME_CUTS) -> DataFrame:
    """``hh_id, hh_income, income_group`` for every household row."""
    return households.select("hh_id", "hh_income",
                             income_group("hh_income", cuts).alias("income_group"))


def private_label_by_department(products: DataFrame, brand: str = PRIVATE_LABEL_BRAND) -> DataFrame:
    """``department, n_products``: private-label product rows per department."""
    return (products.where(is_private_label("brand", brand) & F.col("department").isNotNull())
            .groupBy("department").agg(F.count("*").alias("n_products")))


def _private_label_ids(products: DataFrame, brand: str) -> DataFrame:
    return products.where(is_private_label("brand", brand)).select(
        "prod_id", F.lit(True).alias("private_label"))


def _monthly_share(trips: DataFrame, purchases: DataFrame, products: DataFrame, brand: str,
                   measure: str) -> DataFrame:
    """Private-label ``measure`` over all ``measure`` per month of the trip.

    Lines are marked where they are read, or split by adaptive execution when
    one product has many, then summed per trip; only those sums meet the trips.
    """
    marked = purchases.select("trip_id", "prod_id", measure).join(
        _private_label_ids(products, brand), "prod_id", "left")
    per_trip = marked.groupBy("trip_id").agg(
        F.sum(F.when(F.col("private_label"), F.col(measure))).alias("pl"),
        F.sum(measure).alias("all"))
    per_month = (per_trip.join(trip_copies(trips), "trip_id").groupBy("month")
                 .agg(*(F.sum(F.col(c) * F.col("copies")).alias(c) for c in ("pl", "all"))))
    return per_month.where(F.col("pl").isNotNull()).select("month", ratio("pl", "all").alias("share"))


def private_label_quantity_share(trips: DataFrame, purchases: DataFrame, products: DataFrame,
                                 brand: str = PRIVATE_LABEL_BRAND) -> DataFrame:
    """``month, share``: private-label units over all units bought."""
    return _monthly_share(trips, purchases, products, brand, "quantity")


def private_label_spend_share(trips: DataFrame, purchases: DataFrame, products: DataFrame,
                              brand: str = PRIVATE_LABEL_BRAND) -> DataFrame:
    """``month, share``: private-label line spend over all line spend."""
    return _monthly_share(trips, purchases, products, brand, "price_paid")


def _household_records(households: DataFrame, cuts) -> DataFrame:
    """``hh_id, income_group, records``: one row per household id and its number of rows."""
    return households.groupBy("hh_id").agg(
        F.max(income_group("hh_income", cuts)).alias("income_group"),
        F.count(F.lit(1)).alias("records"))


def _trip_income(trips: DataFrame, households: DataFrame, cuts) -> DataFrame:
    """``trip_id, hh_id, month, income_group, weight`` for trips of recorded
    households, one row per trip id. ``weight`` is how many rows the raw join of
    trips with households gives for the trip: its copies times its household's
    records."""
    return (trip_copies(trips).join(_household_records(households, cuts), "hh_id")
            .select("trip_id", "hh_id", "month", "income_group",
                    (F.col("copies") * F.col("records")).alias("weight")))


def income_monthly_spend(households: DataFrame, trips: DataFrame, cuts=INCOME_CUTS) -> DataFrame:
    """``income_group, month, total_spent``: trip totals per income group and month.

    Trips are summed per household-month first and household records are
    counted per id, so the join meets at most thirteen rows per household on
    one side and one on the other; a repeated record multiplies the sum.
    """
    per_household = (trips.groupBy("hh_id", month_of("trip_date").alias("month"))
                     .agg(F.sum("total_spent").alias("spent")))
    return (per_household.join(_household_records(households, cuts), "hh_id")
            .groupBy("income_group", "month")
            .agg(F.sum(F.col("spent") * F.col("records")).cast("decimal(22,2)")
                 .alias("total_spent")))


def private_label_share_by_income(households: DataFrame, trips: DataFrame, purchases: DataFrame,
                                  products: DataFrame, brand: str = PRIVATE_LABEL_BRAND,
                                  cuts=INCOME_CUTS) -> DataFrame:
    """``income_group, month, share``: private-label line spend over all trip spend.

    The denominator includes trips without lines. Both sides are aggregated to
    (income_group, month) before they meet, so trip totals are never repeated
    once per line. Lines are cut to private-label products first (a small set
    of ids, which adaptive execution broadcasts when its measured size allows),
    so only those lines are shuffled, summed per trip.
    """
    visits = _trip_income(trips, households, cuts)
    per_trip = (purchases.select("trip_id", "prod_id", "price_paid")
                .join(_private_label_ids(products, brand).select("prod_id"), "prod_id",
                      "left_semi")
                .groupBy("trip_id").agg(F.sum("price_paid").alias("spend")))
    numerator = (per_trip.join(visits, "trip_id")
                 .groupBy("income_group", "month")
                 .agg(F.sum(F.col("spend") * F.col("weight")).alias("pl")))
    denominator = income_monthly_spend(households, trips, cuts)
    return (numerator.join(denominator, ["income_group", "month"], "left")
            .where(F.col("income_group").isNotNull() & F.col("month").isNotNull()
                   & F.col("pl").isNotNull())
            .select("income_group", "month", ratio("pl", "total_spent").alias("share")))


def household_grocery_spend(households: DataFrame, trips: DataFrame, purchases: DataFrame,
                            products: DataFrame, pattern: str = GROCERY_PATTERN,
                            cuts=INCOME_CUTS) -> DataFrame:
    """``hh_id, month, income_group, spend``: grocery line spend per household-month.

    Lines are cut to grocery products first (a semi join on the product id, so
    a popular product's lines are split over several tasks by skew handling),
    then summed per trip inside each map task, and only those per-trip sums
    meet the trips. A line of no grocery product is never shuffled twice.
    """
    visits = _trip_income(trips, households, cuts)
    grocery = products.where(F.col("department").ilike(pattern)).select("prod_id")
    per_trip = (purchases.select("trip_id", "prod_id", "price_paid")
                .join(grocery, "prod_id", "left_semi")
                .groupBy("trip_id").agg(F.sum("price_paid").alias("spend")))
    return (per_trip.join(visits, "trip_id")
            .groupBy("hh_id", "month", "income_group")
            .agg(F.sum(F.col("spend") * F.col("weight")).alias("spend")))


def grocery_spend_by_income(households: DataFrame, trips: DataFrame, purchases: DataFrame,
                            products: DataFrame, pattern: str = GROCERY_PATTERN,
                            cuts=INCOME_CUTS) -> DataFrame:
    """``month, income_group, avg_spend``: mean grocery spend per household that
    bought groceries; absent households are not zeros. NULL income is kept."""
    spend = household_grocery_spend(households, trips, purchases, products, pattern, cuts)
    return spend.groupBy("month", "income_group").agg(
        F.avg(F.col("spend").cast("double")).alias("avg_spend"))


def grocery_spend_overall(by_income: DataFrame) -> DataFrame:
    """``income_group, avg_spend``: unweighted mean over the months of a group."""
    return by_income.groupBy("income_group").agg(F.avg("avg_spend").alias("avg_spend"))


def grocery_spend_distribution(households: DataFrame, trips: DataFrame, purchases: DataFrame,
                               products: DataFrame, bins: int = 20,
                               pattern: str = GROCERY_PATTERN, cuts=INCOME_CUTS) -> DataFrame:
    """Histogram of household-month grocery spend per income group on shared bins."""
    spend = household_grocery_spend(households, trips, purchases, products, pattern, cuts)
    return shared_bin_histogram(spend, "income_group", "spend", bins)


def approx_household_spend_quartiles(households: DataFrame, trips: DataFrame,
                                     start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                                     accuracy: int = 1000, cuts=INCOME_CUTS) -> DataFrame:
    """``income_group, p25, p50, p75`` of households' yearly trip spend.

    Quantile sketches with rank error about 1 / ``accuracy`` of each group's
    size; households are counted once and trips once per id.
    """
    # copies of a trip are equal, so filtering before de-duplication keeps the
    # same trips and lets the date test reach the Parquet scan
    inside = dedupe_trips(trips.where(F.col("trip_date").between(F.lit(start), F.lit(end))))
    yearly = (inside.groupBy("hh_id").agg(F.sum("total_spent").alias("spend"))
              .where(F.col("spend").isNotNull()))
    groups = income_groups(dedupe_households(households), cuts).select("hh_id", "income_group")
    quartiles = F.percentile_approx(F.col("spend").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (yearly.join(groups, "hh_id").groupBy("income_group").agg(quartiles.alias("q"))
            .select("income_group", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


# ---- jobs over a panel folder -------------------------------------------------

def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def income_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_groups(*_tables(spark, folder, "households"))


def private_label_by_department_job(spark: SparkSession, folder: str) -> DataFrame:
    return private_label_by_department(*_tables(spark, folder, "products"))


def private_label_quantity_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return private_label_quantity_share(*_tables(spark, folder, "trips", "purchases", "products"))


def private_label_spend_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return private_label_spend_share(*_tables(spark, folder, "trips", "purchases", "products"))


def income_monthly_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return income_monthly_spend(*_tables(spark, folder, "households", "trips"))


def private_label_share_by_income_job(spark: SparkSession, folder: str) -> DataFrame:
    return private_label_share_by_income(
        *_tables(spark, folder, "households", "trips", "purchases", "products"))


def grocery_spend_by_income_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replace the stored result table, export it as CSV and return it."""
    root = out or output_root(spark)
    result = replace_table(grocery_spend_by_income(
        *_tables(spark, folder, "households", "trips", "purchases", "products")),
        root, "grocery_spend_by_income")
    export_csv(result.orderBy("month", "income_group"), root, "grocery_spend_by_income_csv")
    return result


def grocery_spend_overall_job(spark: SparkSession, folder: str) -> DataFrame:
    return grocery_spend_overall(grocery_spend_by_income(
        *_tables(spark, folder, "households", "trips", "purchases", "products")))


def grocery_spend_distribution_job(spark: SparkSession, folder: str,
                                   out: str | None = None) -> DataFrame:
    """Store household-month grocery spend once; the range and the counts read it."""
    spend = replace_table(household_grocery_spend(
        *_tables(spark, folder, "households", "trips", "purchases", "products")),
        out or output_root(spark), "household_grocery_spend")
    return shared_bin_histogram(spend, "income_group", "spend")


def approx_household_spend_quartiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_household_spend_quartiles(*_tables(spark, folder, "households", "trips"))
