"""Household segments: cluster households by how they spread their spend.

Each shopping household gets a profile of shares and spreads:

* ``top1_share`` / ``top2_share``: the largest / two largest retailers' part of
  the year's trip spend (how loyal the household is);
* ``n_retailers``: retailers it used;
* ``active_months``: share of the 12 months in which it shopped;
* ``monthly_cv``: coefficient of variation of its spend over the 12 months
  (0 for an even spender, large for one that shops in bursts);
* ``private_label_share``: private-label part of its itemized line spend;
* ``trips_per_month``: trips per active month;
* ``yearly_spend``: the year's trip spend;
* ``spend_per_person``: the same per household member; a household of unknown
  size counts as one of the panel's mean size.

Profiles are built from de-duplicated trips with aggregations that shrink
inside each task before their shuffle (per household and retailer, per
household and month, per trip), and stored once so the clustering's passes
read a compact table. K-means (Spark ML) runs on the standardized, log-scaled
profile; its iterations are distributed aggregations over that table.

Sums are exact decimals, households are dealt out by id before clustering and
segments are numbered by their centre's spend, so the way the input is
partitioned doesn't change the segments.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import is_private_label, month_of, ratio
from basketlens.plans.quality import dedupe_households, dedupe_trips
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table

PROFILE_COLUMNS = ["top1_share", "top2_share", "n_retailers", "active_months", "monthly_cv",
                   "private_label_share", "trips_per_month", "yearly_spend", "spend_per_person"]
# what households are grouped by; spend counts per person, not per household
CLUSTERED = [c for c in PROFILE_COLUMNS if c != "yearly_spend"]
# columns that span orders of magnitude are clustered on log(1 + x)
LOG_SCALED = ("n_retailers", "trips_per_month", "spend_per_person")
SEGMENTS = 5
SEED = 7
MAX_ITERATIONS = 300
HOUSEHOLDS_PER_TASK = 500_000
MONTHS = 12


def _positive(c: str):
    """Spend that counts toward shares: returns and unknown totals count as 0."""
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("decimal(12,2)")


def _retailer_profile(unique_trips: DataFrame) -> DataFrame:
    per_retailer = (unique_trips.groupBy("hh_id", "retailer")
                    .agg(F.sum(_positive("total_spent")).alias("spend")))
    rank = F.row_number().over(Window.partitionBy("hh_id")
                               .orderBy(F.col("spend").desc(), F.col("retailer").asc_nulls_last()))
    ranked = per_retailer.withColumn("rank", rank)
    return ranked.groupBy("hh_id").agg(
        F.sum("spend").alias("yearly_spend"),
        F.sum(F.when(F.col("rank") == 1, F.col("spend"))).alias("top1"),
        F.sum(F.when(F.col("rank") <= 2, F.col("spend"))).alias("top2"),
        F.count("retailer").alias("n_retailers"))


def _month_profile(unique_trips: DataFrame) -> DataFrame:
    per_month = (unique_trips.where(F.col("trip_date").isNotNull())
                 .groupBy("hh_id", month_of("trip_date").alias("month"))
                 .agg(F.sum(_positive("total_spent")).alias("spend"),
                      F.count(F.lit(1)).alias("trips")))
    mean = F.col("month_sum").cast("double") / MONTHS
    variance = F.greatest(F.col("month_sumsq").cast("double") / MONTHS - mean * mean, F.lit(0.0))
    return (per_month.groupBy("hh_id")
            .agg(F.sum("spend").alias("month_sum"),
                 F.sum(F.col("spend") * F.col("spend")).alias("month_sumsq"),
                 F.count(F.lit(1)).alias("months"), F.sum("trips").alias("dated_trips"))
            .select("hh_id",
                    (F.col("months") / MONTHS).alias("active_months"),
                    F.when(mean > 0, F.sqrt(variance) / mean).otherwise(0.0).alias("monthly_cv"),
                    (F.col("dated_trips") / F.col("months")).alias("trips_per_month")))


def _private_label_profile(unique_trips: DataFrame, purchases: DataFrame,
                           products: DataFrame) -> DataFrame:
    # Product ids are unique. Nothing stands between the shuffle and the join, so
    # adaptive execution can split the lines of a very popular product.
    labels = products.select("prod_id", is_private_label("brand").alias("pl"))
    per_trip = (purchases.select("trip_id", "prod_id", _positive("price_paid").alias("paid"))
                .join(labels, "prod_id", "left")
                .groupBy("trip_id")
                .agg(F.sum(F.when(F.col("pl"), F.col("paid")).otherwise(0)).alias("pl_paid"),
                     F.sum("paid").alias("paid")))
    return (per_trip.join(unique_trips.select("trip_id", "hh_id"), "trip_id")
            .groupBy("hh_id")
            .agg(F.sum("pl_paid").alias("pl_paid"), F.sum("paid").alias("paid"))
            .select("hh_id", ratio("pl_paid", "paid").alias("private_label_share")))


def _share_of_year(part: str):
    return ratio(part, "yearly_spend")


def household_profiles(trips: DataFrame, purchases: DataFrame, products: DataFrame,
                       households: DataFrame) -> DataFrame:
    """``hh_id`` plus ``PROFILE_COLUMNS`` for every household with a trip row.

    Ratios over a zero denominator (no positive spend, no itemized lines, no
    dated trips) are 0.
    """
    unique_trips = dedupe_trips(trips.where(F.col("hh_id").isNotNull()))
    retailer = _retailer_profile(unique_trips)
    sizes = dedupe_households(households).select("hh_id", "hh_size")
    mean_size = sizes.agg(F.avg("hh_size")).scalar()
    profile = (retailer.select("hh_id", _share_of_year("top1").alias("top1_share"),
                               _share_of_year("top2").alias("top2_share"),
                               F.col("n_retailers").cast("double").alias("n_retailers"),
                               "yearly_spend")
               .join(_month_profile(unique_trips), "hh_id", "left")
               .join(_private_label_profile(unique_trips, purchases, products), "hh_id", "left")
               .join(sizes, "hh_id", "left")
               .withColumn("spend_per_person", ratio(
                   "yearly_spend", F.coalesce("hh_size", mean_size, F.lit(1)))))
    return profile.select("hh_id", *(F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
                                     for c in PROFILE_COLUMNS))


def segment_households(profiles: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """``hh_id, segment`` plus the profile: k-means on the standardized profile.

    Segment 0 has the smallest spend per person at its centre.
    """
    tasks = 1 + profiles.count() // HOUSEHOLDS_PER_TASK
    scaled = (profiles.select("hh_id", *PROFILE_COLUMNS, *(
        (F.log1p(F.col(c)) if c in LOG_SCALED else F.col(c)).alias(f"_x_{c}") for c in CLUSTERED))
        .repartition(tasks, "hh_id").sortWithinPartitions("hh_id"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_x_{c}" for c in CLUSTERED], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, featuresCol="_features",
               predictionCol="_cluster"),
    ])
    model = pipeline.fit(scaled)
    clusters = model.stages[-1]
    if clusters.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(f"k-means still moved after {MAX_ITERATIONS} iterations")
    centers = [tuple(reversed(c)) for c in clusters.clusterCenters()]  # spend per person first
    order = sorted(range(len(centers)), key=centers.__getitem__)
    number = F.array(*(F.lit(order.index(i)) for i in range(len(centers))))
    return model.transform(scaled).select("hh_id", number[F.col("_cluster")].alias("segment"),
                                          *PROFILE_COLUMNS)


def segment_summary(segments: DataFrame) -> DataFrame:
    """``segment, n_households`` and the mean of every profile column."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_households"),
        *(F.avg(c).alias(f"avg_{c}") for c in PROFILE_COLUMNS))


def household_segments_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profile every shopping household, cluster the profiles and store both tables."""
    root = out or output_root(spark)
    profiles = household_profiles(*(read_table(spark, folder, name) for name in (
        "trips", "purchases", "products", "households")))
    stored = replace_table(profiles, root, "household_profiles")
    return replace_table(segment_households(stored), root, "household_segments")


def segment_summary_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Size and mean profile of each household segment."""
    return segment_summary(household_segments_job(spark, folder, out))
