"""How often the purchase-line analyses shuffle and hash their lines, on made-up rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from basketlens.plans.lines import usable_lines
from basketlens.plans.repurchases import daily_baskets, price_response
from basketlens.plans.suggestions import module_days
from basketlens.sources.schemas import PRODUCTS, PURCHASES, TRIPS

LINES = [(1, 5, 1, None, None, None)] * 3 + [(1, 5, 2, None, None, None), (2, 5, 1, None, None, None)]
TRIP = (1, 9, dt.date(2004, 1, 1), 7, 1, "100", None)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_lines_go_without_a_hash_table(spark):
    found = usable_lines(spark.createDataFrame(LINES, PURCHASES), spark.createDataFrame([TRIP], TRIPS))
    assert sorted((r.trip_id, r.quantity, r.hh_id) for r in found.collect()) == [(1, 1, 9), (1, 2, 9)]
    assert "HashAggregate" not in _plan(found)


@pytest.mark.parametrize("answer, shuffles", [(price_response, 1), (module_days, 1), (daily_baskets, 2)])
def test_lines_are_dealt_out_by_household_no_more_than_needed(spark, answer, shuffles):
    """Days are found and numbered in two steps, as a household can have many lines."""
    lines = spark.createDataFrame(LINES, PURCHASES).join(spark.createDataFrame([TRIP], TRIPS), "trip_id")
    found = answer(lines, spark.createDataFrame([(5, "A", "B", "C", "D", 1.0, "OZ")], PRODUCTS))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*hh_id", _plan(found))) == shuffles
