"""Shopping cadence: when households shop, how long they stay away, how often.

A household's shopping days are its distinct trip dates plus both ends of the
observation window, so a long absence at the start or end of the year counts
as a gap too. Per-household windows sort at most one row per distinct date,
which the date domain bounds no matter how many trips a household makes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import WINDOW_END, WINDOW_START, month_of, round_half_up_ratio
from basketlens.plans.quality import trip_copies
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table

GAP_DAYS = 90


def shopping_days(trips: DataFrame, start: dt.date = WINDOW_START,
                  end: dt.date = WINDOW_END) -> DataFrame:
    """``hh_id, day``: each household's distinct trip dates plus ``start`` and ``end``.

    Households are the non-NULL ``hh_id`` with at least one trip row; dates
    outside the window are kept. The three candidate days of a trip are
    de-duplicated inside each map task before the shuffle.
    """
    candidates = F.explode(F.array(F.col("trip_date"), F.lit(start), F.lit(end)))
    return (trips.where(F.col("hh_id").isNotNull())
            .select("hh_id", candidates.alias("day"))
            .where(F.col("day").isNotNull())
            .distinct())


def padded_days(trips: DataFrame, start: dt.date = WINDOW_START,
                end: dt.date = WINDOW_END) -> DataFrame:
    """``shopping_days`` with the window ends as constant columns."""
    return shopping_days(trips, start, end).select(
        "hh_id", "day", F.lit(start).alias("window_start"), F.lit(end).alias("window_end"))


def gaps_from_days(days: DataFrame, days_apart: int = GAP_DAYS) -> DataFrame:
    """Consecutive days of a household more than ``days_apart`` days apart."""
    following = F.lead("day").over(Window.partitionBy("hh_id").orderBy("day"))
    return (days.select("hh_id", F.col("day").alias("gap_start"), following.alias("gap_end"))
            .withColumn("gap_days", F.datediff("gap_end", "gap_start"))
            .where(F.col("gap_days") > days_apart))


def shopping_gaps(trips: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                  days: int = GAP_DAYS) -> DataFrame:
    """``hh_id, gap_start, gap_end, gap_days`` for every stretch of more than
    ``days`` days without shopping, leading and trailing stretches included."""
    return gaps_from_days(shopping_days(trips, start, end), days)


def intervals_from_days(days: DataFrame) -> DataFrame:
    """Mean distance between consecutive days; the distances telescope to
    ``(last - first) / (count - 1)``, so no window is needed."""
    return days.groupBy("hh_id").agg(
        F.try_divide(F.datediff(F.max("day"), F.min("day")).cast("double"),
                     (F.count("day") - 1).cast("double")).alias("avg_days"))


def mean_trip_interval(trips: DataFrame, start: dt.date = WINDOW_START,
                       end: dt.date = WINDOW_END) -> DataFrame:
    """``hh_id, avg_days``: mean days between consecutive shopping days."""
    return intervals_from_days(shopping_days(trips, start, end))


def lapsed_household_count(trips: DataFrame, start: dt.date = WINDOW_START,
                           end: dt.date = WINDOW_END, days: int = GAP_DAYS) -> DataFrame:
    """One row: households with at least one gap of more than ``days`` days."""
    return shopping_gaps(trips, start, end, days).agg(
        F.count_distinct("hh_id").alias("n_households"))


def avg_items_per_month(trips: DataFrame, purchases: DataFrame) -> DataFrame:
    """``month, avg_items``: mean units per household over households with lines.

    Lines are summed per trip first (a trip's lines arrive together, so the
    partial sum shrinks them before the shuffle) and trips are cut to one row
    per id with their number of copies; every copy counts, so units are
    multiplied by it. Both sides of the join are then unique per trip id, so a
    trip delivered many times never lands in one task as all of its copies.
    Lines without a trip form the NULL-month row.
    """
    per_trip = purchases.groupBy("trip_id").agg(F.sum("quantity").alias("units"))
    visits = trip_copies(trips)
    counted = F.col("units") * F.coalesce(F.col("copies"), F.lit(1))
    per_household = (per_trip.join(visits, "trip_id", "left")
                     .groupBy("hh_id", "month").agg(F.sum(counted).alias("units")))
    return per_household.groupBy("month").agg(F.avg("units").alias("avg_items"))


def avg_trips_per_month(trips: DataFrame) -> DataFrame:
    """``month, avg_trips``: mean trips per household over households that
    shopped that month, rounded half up to two decimals."""
    per_household = trips.groupBy("hh_id", month_of("trip_date").alias("month")).agg(
        F.count("trip_id").alias("n"))
    return (per_household.groupBy("month")
            .agg(F.sum("n").alias("trips"), F.count("*").alias("households"))
            .select("month", round_half_up_ratio("trips", "households").alias("avg_trips")))


def trip_months(trips: DataFrame) -> DataFrame:
    """``hh_id, trip_id, month, total_spent`` for every trip row."""
    return trips.select("hh_id", "trip_id", month_of("trip_date").alias("month"), "total_spent")


# ---- jobs over a panel folder -------------------------------------------------

def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def shopping_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return shopping_days(_trips(spark, folder))


def shopping_gaps_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Gaps computed from the stored padded household-day table."""
    days = replace_table(padded_days(_trips(spark, folder)), out or output_root(spark),
                         "household_days")
    return gaps_from_days(days.select("hh_id", "day"))


def mean_trip_interval_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Intervals computed from the stored padded household-day table."""
    days = replace_table(padded_days(_trips(spark, folder)), out or output_root(spark),
                         "household_days")
    return intervals_from_days(days.select("hh_id", "day"))


def lapsed_household_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return lapsed_household_count(_trips(spark, folder))


def avg_items_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_items_per_month(_trips(spark, folder), read_table(spark, folder, "purchases"))


def avg_trips_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return avg_trips_per_month(_trips(spark, folder))


def trip_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return trip_months(_trips(spark, folder))
