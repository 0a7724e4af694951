"""Lapse prediction: which households will go more than 90 days without shopping?

The label is the lapse of ``cadence.shopping_gaps`` over the whole year: a
household lapses when any two consecutive shopping days (window ends included)
are more than 90 days apart. The features use only what is known at the end of
the early period (the window's first 13 weeks by default) plus demographics:

* early trips, distinct shopping days, spend and retailers;
* ``days_since_last``: days from the last early trip to the cutoff (the whole
  early period when there was none), the classic recency signal;
* ``first_day``: days from the window start to the first early trip;
* units bought early, and the parts of early lines with a coupon and on a deal;
* household size and income code (a missing one counts as the panel's middle
  value and is flagged), and race, Hispanic-origin and residence codes as
  one-hot indicators (a missing code gets its own indicator).

A household without any trip in the early period is already in a gap that
started at the window start, so its answer is known, not predicted: it is
reported with probability 1 and ``early_active`` false, and the model is
fitted and judged only on early-active households. A logistic regression
(Spark ML) is fitted on about 80% of those and scores all of them; the held-out
20% is chosen by a hash of the household id, so a household's side never
changes between runs. ``lapse_model_quality`` reports area under the ROC curve
and accuracy on the held-out side.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import WINDOW_END, WINDOW_START, ratio
from basketlens.plans.cadence import GAP_DAYS, shopping_gaps
from basketlens.plans.quality import dedupe_households, dedupe_trips
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table

EARLY_DAYS = 91
HELD_OUT_PERCENT = 20
MAX_ITERATIONS = 500
NUMERIC = ["early_trips", "early_days", "early_spend", "early_retailers", "days_since_last",
           "first_day", "early_units", "coupon_share", "deal_share", "hh_size", "hh_income",
           "no_size", "no_income"]
CODED = ["hh_race", "hh_is_latinx", "hh_residence_type"]


def lapse_labels(trips: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                 days: int = GAP_DAYS) -> DataFrame:
    """``hh_id, lapsed`` (1.0 or 0.0) for every household with a trip row."""
    shoppers = trips.where(F.col("hh_id").isNotNull()).select("hh_id").distinct()
    lapsed = shopping_gaps(trips, start, end, days).select("hh_id").distinct()
    return (shoppers.join(lapsed.withColumn("lapsed", F.lit(1.0)), "hh_id", "left")
            .select("hh_id", F.coalesce("lapsed", F.lit(0.0)).alias("lapsed")))


def early_baskets(early: DataFrame, purchases: DataFrame) -> DataFrame:
    """``hh_id, early_units, coupon_share, deal_share`` from the lines of ``early`` trips.

    Lines are summed per trip inside each map task before they meet the trips.
    """
    per_trip = purchases.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.count_if(F.col("coupon_value") != 0).alias("coupons"),
        F.count_if(F.col("deal_flag") != 0).alias("deals"))
    return (per_trip.join(early.select("trip_id", "hh_id"), "trip_id").groupBy("hh_id")
            .agg(F.sum("units").alias("early_units"),
                 ratio(F.sum("coupons"), F.sum("lines")).alias("coupon_share"),
                 ratio(F.sum("deals"), F.sum("lines")).alias("deal_share")))


def early_features(trips: DataFrame, households: DataFrame, purchases: DataFrame,
                   start: dt.date = WINDOW_START, early_days: int = EARLY_DAYS) -> DataFrame:
    """``hh_id`` plus ``NUMERIC`` and ``CODED`` columns for every household with a trip row."""
    cutoff = start + dt.timedelta(days=early_days - 1)
    unique = dedupe_trips(trips.where(F.col("hh_id").isNotNull()))
    early = unique.where(F.col("trip_date").between(F.lit(start), F.lit(cutoff)))
    behaviour = early.groupBy("hh_id").agg(
        F.count(F.lit(1)).alias("early_trips"),
        F.count_distinct("trip_date").alias("early_days"),
        F.sum(F.coalesce(F.col("total_spent").cast("double"), F.lit(0.0))).alias("early_spend"),
        F.count_distinct("retailer").alias("early_retailers"),
        F.datediff(F.lit(cutoff), F.max("trip_date")).alias("days_since_last"),
        F.datediff(F.min("trip_date"), F.lit(start)).alias("first_day"))
    people = dedupe_households(households).select("hh_id", "hh_size", "hh_income", *CODED)
    shoppers = unique.select("hh_id").distinct()
    joined = shoppers.join(behaviour, "hh_id", "left").join(
        early_baskets(early, purchases), "hh_id", "left").join(people, "hh_id", "left")
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
              for c in ("early_trips", "early_days", "early_spend", "early_retailers", "early_units",
                        "coupon_share", "deal_share")]
    filled += [F.coalesce(F.col(c).cast("double"), F.lit(float(early_days))).alias(c)
               for c in ("days_since_last", "first_day")]
    # missing size or income: the column's typical middle value, and a flag
    filled += [F.coalesce(F.col("hh_size").cast("double"), F.lit(2.0)).alias("hh_size"),
               F.coalesce(F.col("hh_income").cast("double"), F.lit(16.0)).alias("hh_income"),
               F.col("hh_size").isNull().cast("double").alias("no_size"),
               F.col("hh_income").isNull().cast("double").alias("no_income")]
    coded = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in CODED]
    return joined.select("hh_id", *filled, *coded)


def held_out(hh_id: str = "hh_id", percent: int = HELD_OUT_PERCENT):
    """True for the households kept out of training."""
    return F.pmod(F.xxhash64(F.col(hh_id)), F.lit(100)) < percent


def predict_lapses(features: DataFrame, labels: DataFrame) -> DataFrame:
    """``hh_id, early_active, held_out, lapsed, probability, predicted`` per household."""
    data = (features.join(labels, "hh_id").withColumn("held_out", held_out())
            .withColumn("early_active", F.col("early_trips") > 0))
    active = data.where(F.col("early_active"))
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=CODED, outputCols=[f"_{c}_onehot" for c in CODED],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC, outputCol="_numeric"),
        StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_scaled", *(f"_{c}_onehot" for c in CODED)],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="lapsed", regParam=0.01,
                           maxIter=MAX_ITERATIONS),
    ])
    model = pipeline.fit(active.where(~F.col("held_out")))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        warnings.warn(f"the lapse model still moved after {MAX_ITERATIONS} iterations")
    columns = ["hh_id", "early_active", "held_out", F.col("lapsed").cast("int").alias("lapsed")]
    scored = model.transform(active).select(
        *columns, vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"))
    known = data.where(~F.col("early_active")).select(
        *columns, F.lit(1.0).alias("probability"), F.lit(1).alias("predicted"))
    return scored.unionByName(known)


def lapse_model_quality(predictions: DataFrame) -> DataFrame:
    """One row on the held-out early-active households: ``n, base_rate, accuracy, auc``.

    The AUC comes from Spark ML's evaluator, which bins the scores on the
    executors; the counts are one aggregation.
    """
    test = predictions.where(F.col("held_out") & F.col("early_active"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="lapsed",
                                        metricName="areaUnderROC").evaluate(
        test.select(F.col("probability"), F.col("lapsed").cast("double").alias("lapsed")))
    return test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("lapsed").alias("base_rate"),
        F.avg((F.col("lapsed") == F.col("predicted")).cast("double")).alias("accuracy"),
    ).withColumn("auc", F.lit(float(auc)))


def lapse_prediction_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build and store the features and labels, fit on the training side, score
    every household.

    The pipeline reads its input once per stage it fits and once to score;
    storing both tables first means the gap windows behind the labels run
    once, and a lost executor recomputes from the stored tables, not from trips.
    """
    trips = read_table(spark, folder, "trips")
    root = out or output_root(spark)
    features = replace_table(early_features(trips, read_table(spark, folder, "households"),
                                            read_table(spark, folder, "purchases")),
                             root, "lapse_features")
    labels = replace_table(lapse_labels(trips), root, "lapse_labels")
    return predict_lapses(features, labels)


def lapse_model_quality_job(spark: SparkSession, folder: str, out: str | None = None
                            ) -> DataFrame:
    """Held-out quality of the lapse model fitted on this panel."""
    return lapse_model_quality(lapse_prediction_job(spark, folder, out))
