"""Laws of the purchase-line analyses, and sequences against brute force, on made-up or scaled rows."""

from __future__ import annotations

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from basketlens.plans import cube, lines, repurchases
from basketlens.plans.lines import lines_and_products
from panel_rows import assert_same_rows


def test_sequences_equal_trying_every_one(spark):
    pick = random.Random(6)
    histories = [[sorted(pick.sample("abcd", pick.randint(1, 3))) for _ in range(pick.randint(1, 5))] for _ in range(12)]
    rows = [(h, n + 1, basket) for h, history in enumerate(histories) for n, basket in enumerate(history)]
    total, counts = len(rows), collections.Counter()
    for history in histories:
        for start in range(len(history)):
            ways = [()]
            for basket in history[start:]:
                ways = [(*w, m) for w in ways for m in basket]
                counts.update(set(ways))
    got = repurchases.purchase_sequences(spark.createDataFrame(rows, "hh_id long, number int, modules array<string>"), 0.1).collect()
    expected = [(list(s), n, n / total, n / counts[s[:-1]], n / counts[s[:-1]] / (counts[s[-1:]] / total))
                for s, n in counts.items() if len(s) > 1 and 10 * n >= total]
    assert max(len(s[0]) for s in expected) > 2
    assert_same_rows([(str(r.modules), *tuple(r)[1:]) for r in got], [(str(e[0]), *e[1:]) for e in expected])
    assert repurchases.purchase_sequences(spark.createDataFrame([], "hh_id long, number int, modules array<string>")).count() == 0


@pytest.fixture(scope="module")
def panel(spark, data_root):
    return tuple(df.cache() for df in lines_and_products(spark, os.path.join(data_root, "odd")))


def _scaled(bought, factor, only=None):
    changed = F.lit(True) if only is None else F.col("prod_id").isin(only)
    return bought.withColumn("price_paid", F.when(changed, F.col("price_paid") * factor).otherwise(F.col("price_paid")))


@pytest.mark.parametrize("analysis", [lines.price_index, lines.promotion_uplift, lines.brand_repeat_rate, repurchases.price_response, repurchases.deal_spells])
def test_multiplying_all_prices_changes_nothing(panel, analysis):
    bought, products = panel
    assert_same_rows(*([tuple(r) for r in analysis(b, products).collect()] for b in (_scaled(bought, 3), bought)))


def test_one_departments_prices_leave_every_index_alone(panel):
    bought, products = panel
    food = [r.prod_id for r in products.where("upper(department) = 'DRY GROCERY'").select("prod_id").collect()]
    assert_same_rows(*([tuple(r) for r in lines.price_index(b, products).collect()] for b in (_scaled(bought, 2, food), bought)))


def test_a_product_sold_only_on_promotion_changes_nothing(spark, panel):
    bought, products = panel
    new = products.limit(1).withColumn("prod_id", F.lit(-5).cast("long")).withColumn("department", F.lit("DELI"))
    extra = bought.limit(50).withColumn("prod_id", F.lit(-5).cast("long")).withColumn("coupon_value", F.lit(1)).withColumn("deal_flag", F.lit(1))
    more = lines.promotion_uplift(bought.unionByName(extra), products.unionByName(new))
    assert_same_rows([tuple(r) for r in more.collect()], [tuple(r) for r in lines.promotion_uplift(bought, products).collect()])


def test_second_trips_on_a_day_change_nothing(panel):
    bought, products = panel
    again = bought.unionByName(bought.withColumn("trip_id", -F.col("trip_id")))
    for answer in (lambda b: lines.brand_repeat_rate(b, products), lambda b: repurchases.daily_baskets(b, products).selectExpr("hh_id", "number", "string(array_sort(modules))")):
        assert_same_rows([tuple(r) for r in answer(again).collect()], [tuple(r) for r in answer(bought).collect()])


def test_private_label_drift_ignores_the_price_level(panel):
    bought, products = panel
    assert_same_rows(*([tuple(r) for r in lines.private_label_drift(lines.household_label_spend(b, products)).collect()]
                       for b in (_scaled(bought, 7), bought)))


def test_savings_ignore_the_unit_of_content(panel):
    bought, products = panel
    assert_same_rows(*([tuple(r) for r in cube.private_label_savings(bought, p).collect()]
                       for p in (products.withColumn("amount", F.col("amount") * 4), products)))
