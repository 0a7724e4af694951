"""The yearly report, the mix test and basket rules against direct computations."""

from __future__ import annotations

import glob
import itertools
import math
import os

import pytest

from basketlens.plans import cadence, cohorts, loyalty, private_label
from basketlens.plans.lines import basket_rules, purchase_facts_job
from basketlens.plans.loyalist_mix import chi_square_tail, loyalist_mix_test
from basketlens.plans.report import yearly_report_job
from basketlens.sources.schemas import HOUSEHOLDS
from basketlens.sources.store import read_latest
from panel_rows import assert_same_rows, duck_rows


def _households(spark, states):
    """Made-up households, alike but for their state."""
    return spark.createDataFrame([(i, 1 + i % 2, 1, "10001", s, 5 + i % 3, 2, 1)
                                  for i, s in enumerate(states)], HOUSEHOLDS)


def test_chi_square_tail_matches_tables():
    # the 5% and 1% points of printed chi-square tables
    for df, five, one in [(1, 3.841, 6.635), (2, 5.991, 9.210), (5, 11.070, 15.086),
                          (10, 18.307, 23.209), (49, 66.339, 74.919)]:
        assert chi_square_tail(five, df) == pytest.approx(0.05, abs=2e-5)
        assert chi_square_tail(one, df) == pytest.approx(0.01, abs=2e-5)


def test_planted_difference_is_found_and_equal_mixes_are_not(spark):
    # loyal households (ids under 200) live in NY three times as often
    states = ["NY" if i % 4 < 3 else "ca" for i in range(200)]
    states += ["ny" if i % 4 < 1 else "CA" for i in range(200)] + [None]
    cohort = spark.range(200).withColumnRenamed("id", "hh_id")
    none = cohort.where("hh_id < 0")
    rows = {(r.cohort, r.attribute): r for r in loyalist_mix_test(
        _households(spark, states), {"loyal": cohort, "nobody": none}).collect()}
    assert len(rows) == 12
    state = rows["loyal", "hh_state"]
    assert (state.n_loyal, state.n_other, state.df, state.min_expected) == (200, 200, 1, 100.0)
    assert state.statistic == pytest.approx(4 * 50 ** 2 / 100) and state.different
    assert not rows["loyal", "hh_race"].different and not rows["loyal", "hh_income"].different
    assert rows["loyal", "hh_income"].mean_loyal == pytest.approx(
        sum(5 + i % 3 for i in range(200)) / 200)
    assert rows["loyal", "hh_size"].statistic is None and rows["nobody", "hh_race"].df is None


def test_mix_test_of_no_households(spark):
    empty = spark.createDataFrame([], HOUSEHOLDS)
    rows = loyalist_mix_test(empty, {"loyal": empty.select("hh_id")}).collect()
    assert [(r.n_loyal, r.n_other, r.p_value) for r in rows] == [(0, 0, None)] * 6


def test_basket_rules_against_all_subsets(spark):
    # made-up baskets with sets at exactly the support limit of 2 in 10
    baskets = [["a", "b", "c"], ["a", "b", "c"], ["a", "b"], ["a"], ["b", "d"], ["d", "e"],
               ["d", "e"], ["c"], ["f", "a"], ["é", "a"]]
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in basket_rules(
        spark.createDataFrame([(b,) for b in baskets], "items array<string>"), 0.2, 0.4).collect()}
    count = lambda items: sum(set(items) <= set(b) for b in baskets)
    names = sorted(set(itertools.chain(*baskets)))
    expected = {}
    for size in range(2, len(names)):
        for whole in itertools.combinations(names, size):
            for one in whole if count(whole) >= 2 else ():
                rest = tuple(i for i in whole if i != one)
                confidence = count(whole) / count(rest)
                if confidence >= 0.4:
                    expected[rest, one] = (count(whole), count(whole) / 10, confidence,
                                           confidence / (count([one]) / 10))
    assert got.keys() == expected.keys() and (("a", "b"), "c") in got
    for rule, values in expected.items():
        assert got[rule] == pytest.approx(values)


def test_basket_rules_without_baskets(spark):
    assert basket_rules(spark.createDataFrame([], "items array<string>")).collect() == []


def test_facts_and_rejected_lines_are_all_distinct_lines(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    line = ["trip_id", "prod_id", "quantity", "price_paid", "coupon_value", "deal_flag"]
    facts = purchase_facts_job(spark, folder, scratch).select(*line)
    rejected = read_latest(spark, scratch, "purchase_lines_rejected")
    together = [tuple(r) for r in facts.unionByName(rejected.select(*line)).collect()]
    assert_same_rows(together, duck_rows(folder, "SELECT DISTINCT * FROM purchases"))
    unknown = duck_rows(folder, "SELECT count(*) FROM (SELECT DISTINCT * FROM purchases) "
                                "WHERE trip_id NOT IN (SELECT trip_id FROM trips)")[0][0]
    assert rejected.where("reason = 'missing_trip'").count() == unknown


def test_yearly_report_lists_every_result_in_order(spark, sf001, scratch):
    rows = yearly_report_job(spark, sf001, scratch).collect()
    reports = {name: list(group) for name, group in itertools.groupby(rows, lambda r: r.report)}
    assert len(reports) == 22 and list(reports) == sorted(reports)
    for group in reports.values():
        assert [r.position for r in group] == list(range(1, len(group) + 1))
    last = lambda r: (r is None, r or 0)
    retailers = loyalty.loyalists_per_retailer_single_job(spark, sf001).collect()
    assert [(r.item_1, r.value) for r in reports["loyalists_per_retailer_single"]] == [
        (str(k), n) for k, n in sorted(retailers, key=lambda r: (-r[1], last(r[0])))]
    origin = cohorts.cohort_by_latinx_top2_job(spark, sf001).collect()
    assert [r.value for r in reports["cohort_by_latinx_top2"]] == sorted(r[1] for r in origin)
    spend = private_label.grocery_spend_by_income_job(spark, sf001, scratch).collect()
    assert [(r.item_1, r.item_2) for r in reports["grocery_spend_by_income"]] == [
        tuple(None if k is None else str(k) for k in r[:2])
        for r in sorted(spend, key=lambda r: (last(r[0]), last(r[1])))]
    assert [r.item_1 for r in reports["loyalty_rate"]] == ["single", "top2"]
    lapsed, = reports["lapsed_household_count"]
    assert (lapsed.item_1, lapsed.value) == (
        None, cadence.lapsed_household_count_job(spark, sf001).first()[0])
    written = glob.glob(f"{scratch}/yearly_report_csv/*/report=avg_trips_per_month/*.csv")
    lines = open(written[0]).read().splitlines()
    assert len(written) == 1 and lines[0] == "position,item_1,item_2,value"
    assert [line.split(",")[0] for line in lines[1:]] == [str(i + 1) for i in range(len(lines) - 1)]
    assert all(r.value is None or math.isfinite(r.value) for r in rows)
