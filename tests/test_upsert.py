"""Merging trip batches into the versioned trips table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.plans import upsert
from basketlens.plans.upsert import read_trips_table, upsert_trips
from basketlens.sources.schemas import TRIPS

D = dt.date
M = Decimal

# Made-up trips: trip 2 arrives in both batches, trip 3 twice within one batch.
BATCH_1 = [(1, 10, D(2004, 1, 1), 7, 1, "100", M("1.00")),
           (2, 10, D(2004, 1, 2), 7, 1, "100", M("2.00"))]
BATCH_2 = [(2, 10, D(2004, 1, 2), 7, 1, "100", M("2.00")),
           (3, 11, None, None, 0, None, None),
           (3, 11, None, None, 0, None, None)]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batches_leave_one_row_per_trip(spark, scratch):
    upsert_trips(spark, spark.createDataFrame(BATCH_1, TRIPS), scratch)
    upsert_trips(spark, spark.createDataFrame(BATCH_2, TRIPS), scratch)
    assert [r[0] for r in _bag(read_trips_table(spark, scratch))] == [1, 2, 3]


def test_rerunning_a_batch_changes_nothing(spark, scratch):
    upsert_trips(spark, spark.createDataFrame(BATCH_1, TRIPS), scratch)
    upsert_trips(spark, spark.createDataFrame(BATCH_2, TRIPS), scratch)
    once = _bag(read_trips_table(spark, scratch))
    upsert_trips(spark, spark.createDataFrame(BATCH_2, TRIPS), scratch)
    assert _bag(read_trips_table(spark, scratch)) == once


def test_batch_row_replaces_stored_row(spark, scratch):
    upsert_trips(spark, spark.createDataFrame(BATCH_1, TRIPS), scratch)
    corrected = [(1, 10, D(2004, 1, 1), 7, 1, "100", M("1.50"))]
    upsert_trips(spark, spark.createDataFrame(corrected, TRIPS), scratch)
    assert _bag(read_trips_table(spark, scratch))[0][-1] == M("1.50")


def test_empty_table_before_first_merge(spark, scratch):
    assert read_trips_table(spark, scratch).count() == 0


def test_corrected_trip_moving_month_leaves_one_row(spark, scratch):
    upsert_trips(spark, spark.createDataFrame(BATCH_1 + BATCH_2, TRIPS), scratch)
    moved = [(1, 10, D(2004, 3, 1), 7, 1, "100", M("1.00")),
             (3, 11, D(2004, 5, 5), None, 0, None, None)]
    upsert_trips(spark, spark.createDataFrame(moved, TRIPS), scratch)
    rows = _bag(read_trips_table(spark, scratch))
    assert [r[0] for r in rows] == [1, 2, 3]
    assert rows[0][2] == D(2004, 3, 1) and rows[2][2] == D(2004, 5, 5)


def test_month_emptied_by_a_correction_disappears(spark, scratch):
    upsert_trips(spark, spark.createDataFrame(BATCH_1, TRIPS), scratch)
    moved = [(1, 10, D(2004, 2, 1), 7, 1, "100", M("1.00")),
             (2, 10, D(2004, 2, 2), 7, 1, "100", M("2.00"))]
    upsert_trips(spark, spark.createDataFrame(moved, TRIPS), scratch)
    assert _bag(read_trips_table(spark, scratch)) == moved


@pytest.mark.parametrize("month", [1, 2])
def test_merge_that_fails_while_writing_leaves_the_table(spark, scratch, monkeypatch, month):
    """The second case also moves every stored trip out of its month."""
    upsert_trips(spark, spark.createDataFrame(BATCH_1, TRIPS), scratch)
    before = _bag(read_trips_table(spark, scratch))
    batch = spark.createDataFrame([(1, 10, D(2004, month, 9), 7, 1, "100", M("5.00")),
                                   (2, 10, D(2004, month, 9), 7, 1, "100", M("6.00"))], TRIPS)
    write = upsert._write_months

    def failing(trips, *where):
        stop = F.when(F.col("trip_id") == 2, F.raise_error(F.lit("stopped")).cast("int"))
        return write(trips.withColumn("retailer", stop.otherwise(F.col("retailer"))), *where)

    monkeypatch.setattr(upsert, "_write_months", failing)
    with pytest.raises(Exception, match="stopped"):
        upsert_trips(spark, batch, scratch)
    assert _bag(read_trips_table(spark, scratch)) == before
    monkeypatch.undo()
    upsert_trips(spark, batch, scratch)
    assert _bag(read_trips_table(spark, scratch)) == _bag(batch)
