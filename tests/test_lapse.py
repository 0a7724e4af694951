"""Lapse labels against the gap rule, and held-out accuracy on a planted signal."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketlens.plans.lapse import early_features, lapse_labels, lapse_model_quality
from basketlens.plans.lapse import predict_lapses
from basketlens.sources.schemas import HOUSEHOLDS, PURCHASES, TRIPS

START = dt.date(2003, 12, 27)


def _made_up_panel(n: int = 400):
    """Made-up households: even ids shop weekly all year; odd ids shop every
    20 days early on and then stop for good after about four months."""
    trips, households = [], []
    tid = 0
    for hh in range(n):
        households.append((hh, 1 + hh % 4, 1 + hh % 2, "00123", "CA", 10 + hh % 15,
                           1 + hh % 5, 1 + hh % 7))
        step, last = (7, 365) if hh % 2 == 0 else (20, 120)
        for day in range(hh % 5, last, step):
            tid += 1
            trips.append((tid, hh, START + dt.timedelta(days=day), 1, 1, "100", Decimal("10.00")))
    return trips, households


def test_labels_follow_the_gap_rule(spark):
    trips, _ = _made_up_panel(20)
    labels = {r.hh_id: r.lapsed for r in lapse_labels(spark.createDataFrame(trips, TRIPS))
              .collect()}
    assert labels == {hh: float(hh % 2) for hh in range(20)}


def test_held_out_accuracy(spark):
    trips, households = _made_up_panel()
    trips_df = spark.createDataFrame(trips, TRIPS)
    features = early_features(trips_df, spark.createDataFrame(households, HOUSEHOLDS),
                              spark.createDataFrame([], PURCHASES))
    predictions = predict_lapses(features, lapse_labels(trips_df)).cache()
    assert predictions.count() == 400
    quality = lapse_model_quality(predictions).first()
    assert quality.n > 40
    assert quality.accuracy >= 0.95 and quality.auc >= 0.95
    assert predictions.where(F.col("probability").isNull()).count() == 0


def test_signal_in_purchase_lines_is_learned(spark):
    """Made-up households with equal early trips; those that lapse buy on coupons only."""
    trips, lines = [], []
    for hh in range(400):
        lapses = hh % 3 == 0
        for day in range(0, 120 if lapses else 365, 15):
            trips.append((len(trips), hh, START + dt.timedelta(days=day), 1, 1, "100", Decimal(10)))
            lines.append((len(lines), 1, 1, Decimal(9), Decimal(1 if lapses else 0), 0))
    trips_df = spark.createDataFrame(trips, TRIPS)
    people = spark.createDataFrame([(0, None, None, None, None, None, None, None)], HOUSEHOLDS)
    labels = lapse_labels(trips_df)
    auc = [lapse_model_quality(predict_lapses(early_features(
        trips_df, people, spark.createDataFrame(bought, PURCHASES)), labels)).first().auc
        for bought in ([], lines)]
    assert auc[0] < 0.6 and auc[1] > 0.95
