"""Versioned table writes and the CSV hand-over."""

from __future__ import annotations

import os
from decimal import Decimal

from basketlens.sources.store import export_csv, latest_version, read_latest, replace_table
from basketlens.sources.store import write_version


def test_newest_committed_version_is_read(spark, scratch):
    first = write_version(spark.createDataFrame([(1,)], "x int"), scratch, "t")
    second = write_version(spark.createDataFrame([(2,)], "x int"), scratch, "t")
    assert latest_version(spark, scratch, "t") == f"file:{second}" or \
        latest_version(spark, scratch, "t").endswith(os.path.basename(second))
    assert [r.x for r in read_latest(spark, scratch, "t").collect()] == [2]
    # a newer write that never committed is ignored
    os.remove(os.path.join(second, "_SUCCESS"))
    assert [r.x for r in read_latest(spark, scratch, "t").collect()] == [1]
    assert first != second


def test_missing_table_reads_as_none(spark, scratch):
    assert read_latest(spark, scratch, "absent") is None


def test_replace_table_returns_the_stored_rows(spark, scratch):
    df = spark.createDataFrame([(1, Decimal("2.50"))], "k int, v decimal(12,2)")
    stored = replace_table(df, scratch, "t")
    assert [tuple(r) for r in stored.collect()] == [(1, Decimal("2.50"))]
    assert stored.schema == df.schema


def test_csv_hand_over_round_trip(spark, scratch):
    # made-up text with a comma, quotes and an empty value
    rows = [(1, 'a, "quoted" b', 2.5), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, s string, v double")
    path = export_csv(df, scratch, "out")
    back = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
            .schema(df.schema).csv(path))
    assert sorted(tuple(r) for r in back.collect()) == rows
