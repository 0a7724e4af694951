"""The sketch-based estimates stay within their stated error of the exact
answer, which DuckDB computes by brute force over the same tables."""

from __future__ import annotations

import bisect
import os

import pytest

from basketlens.plans.private_label import approx_household_spend_quartiles_job
from basketlens.plans.profile import (approx_households_per_retailer_job,
                                      approx_products_per_month_job,
                                      approx_stores_per_retailer_job)
from panel_rows import duck_rows

EXACT_HOUSEHOLDS = """
SELECT retailer, COUNT(DISTINCT hh_id) FROM trips
WHERE retailer IS NOT NULL GROUP BY retailer
"""

EXACT_STORES = """
SELECT retailer, COUNT(DISTINCT store_code) FROM trips
WHERE retailer IS NOT NULL AND store_code IS NOT NULL AND store_code <> 0
GROUP BY retailer
"""

EXACT_PRODUCTS = """
SELECT month(t.trip_date), COUNT(DISTINCT p.prod_id)
FROM purchases p JOIN trips t ON p.trip_id = t.trip_id
GROUP BY month(t.trip_date)
"""

YEARLY_SPEND = """
WITH trip AS (SELECT DISTINCT * FROM trips),
     hh AS (SELECT DISTINCT hh_id, hh_income FROM households),
     yearly AS (
       SELECT hh_id, SUM(total_spent) AS spend FROM trip
       WHERE trip_date BETWEEN DATE '2003-12-27' AND DATE '2004-12-26'
       GROUP BY hh_id HAVING SUM(total_spent) IS NOT NULL)
SELECT CASE WHEN hh_income <= 10 THEN 1 WHEN hh_income <= 20 THEN 2
            WHEN hh_income > 20 THEN 3 END AS income_group,
       CAST(spend AS DOUBLE)
FROM yearly JOIN hh USING (hh_id)
"""

FOLDERS = ["sf0.01", "odd"]


def _within(estimates: dict, exact: dict, tolerance: float = 0.05):
    assert set(estimates) == set(exact)
    for key, count in exact.items():
        assert abs(estimates[key] - count) <= tolerance * count, (key, estimates[key], count)


@pytest.mark.parametrize("folder", FOLDERS)
def test_households_per_retailer_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r[0]: r[1] for r in approx_households_per_retailer_job(spark, path).collect()}
    _within(got, dict(duck_rows(path, EXACT_HOUSEHOLDS)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stores_per_retailer_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r[0]: r[1] for r in approx_stores_per_retailer_job(spark, path).collect()}
    _within(got, dict(duck_rows(path, EXACT_STORES)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_per_month_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r[0]: r[1] for r in approx_products_per_month_job(spark, path).collect()}
    _within(got, dict(duck_rows(path, EXACT_PRODUCTS)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_quartiles_within_one_percent_of_rank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    values: dict = {}
    for group, spend in duck_rows(path, YEARLY_SPEND):
        values.setdefault(group, []).append(spend)
    rows = approx_household_spend_quartiles_job(spark, path).collect()
    assert {r.income_group for r in rows} == set(values)
    for r in rows:
        ordered = sorted(values[r.income_group])
        n = len(ordered)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            # the value's ranks among the sorted values, ties included
            low, high = bisect.bisect_left(ordered, v), bisect.bisect_right(ordered, v)
            assert high > low, (r.income_group, q, v)
            target = q * n
            assert low - 0.01 * n <= target <= high + 0.01 * n, (r.income_group, q, v, low, high)
