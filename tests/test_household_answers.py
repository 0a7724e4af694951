"""Loyal households, survival and moves between retailers against direct computations on made-up households."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketlens.plans.household_table import matched_loyalists, share_intervals
from basketlens.plans.tenure import _moves, lapse_survival, main_retailers, retailer_defection
from basketlens.sources.schemas import TRIPS

FACTS = ("hh_id long, hh_income int, hh_size int, income_group int, n_trips long, spend decimal(22,2), n_lines long, line_spend decimal(22,2), "
         "private_label_spend decimal(22,2), monthly_shopper boolean, single_loyal boolean, top2_loyal boolean")


def _facts(spark, rows):
    """Made-up households given as (income, size, loyal, trips)."""
    frame = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "hh_id long, hh_income int, hh_size int, loyal boolean, n_trips long")
    money = lambda c: F.expr(c).cast("decimal(22,2)")
    return frame.select("hh_id", "hh_income", "hh_size", F.expr("int(ceil(hh_income / 10))").alias("income_group"), "n_trips",
                        money("n_trips * 10").alias("spend"), F.lit(1).cast("long").alias("n_lines"), money("n_trips * 5").alias("line_spend"),
                        money("n_trips").alias("private_label_spend"), F.lit(True).alias("monthly_shopper"), F.col("loyal").alias("single_loyal"),
                        F.lit(False).alias("top2_loyal")).to(spark.createDataFrame([], FACTS).schema)


def test_matching_removes_a_planted_confounder(spark):
    """Trips follow income alone, and rich households are loyal more often."""
    rows = [(income, 2, k % 4 < (3 if income == 20 else 1), 100 + 10 * income + k % 5) for income in (5, 20) for k in range(200)]
    rows += [(9, 1, True, 5), (8, 1, False, 900)]
    got = {(r.cohort, r.measure): r for r in matched_loyalists(_facts(spark, rows)).collect()}
    trips = got["single", "n_trips"]
    assert (trips.n_matched, trips.n_unmatched) == (200, 1)
    loyal, others = ([r[3] for r in rows[:400] if r[2] is flag] for flag in (True, False))
    assert np.mean(loyal) - np.mean(others) > 70 and abs(trips.difference) < 2 * trips.standard_error < 1
    assert got["single", "private_label_share"].difference == pytest.approx(0)
    assert len(got) == 6 and got["top2", "spend"].n_matched == 0 and got["top2", "spend"].standard_error is None
    assert matched_loyalists(_facts(spark, rows).where("false")).count() == 6


def test_matched_error_equals_dealing_loyalty_anew(spark):
    rows = [(5, 1, k < 2, v) for k, v in enumerate([3, 9, 4, 4, 7])] + [(6, 1, k < 1, v) for k, v in enumerate([10, 1, 5])]
    got = matched_loyalists(_facts(spark, rows)).where("cohort = 'single' and measure = 'n_trips'").first()
    differences = []
    for a in itertools.combinations(range(5), 2):
        for b in itertools.combinations(range(5, 8), 1):
            total = 0
            for cell, loyal in ((range(5), a), (range(5, 8), b)):
                others = np.mean([rows[k][3] for k in cell if k not in loyal])
                total += sum(rows[k][3] - others for k in loyal)
            differences.append(total / 3)
    assert got.standard_error == pytest.approx(np.std(differences)) and got.difference == pytest.approx(differences[0])


def test_intervals_equal_drawing_households(spark):
    pick = np.random.default_rng(4)
    rows = [(int(i), 2, bool(pick.random() < 0.3), int(t)) for i, t in zip(pick.integers(1, 30, 300), pick.integers(1, 400, 300))]
    facts = _facts(spark, rows).withColumn("private_label_spend", F.when(F.col("hh_id") % 3 == 0, F.col("line_spend")).otherwise(F.col("private_label_spend")))
    got = {(r.share, r.income_group): r for r in share_intervals(facts).collect()}
    assert len(got) == 12 and share_intervals(facts.where("false")).where("n_households = 0 and lower is null").count() == 12
    values = {r.hh_id: r for r in facts.collect()}
    for (share, group), row in got.items():
        own = [v for v in values.values() if group in (0, v.income_group)]
        part = np.array([float(v.private_label_spend) if share == "private_label" else float(v.single_loyal and share == "single") for v in own])
        whole = np.array([float(v.line_spend) if share == "private_label" else 1.0 for v in own])
        drawn = pick.integers(0, len(own), (20000, len(own)))
        lower, upper = np.percentile(part[drawn].sum(1) / whole[drawn].sum(1), [2.5, 97.5])
        slack = 0.1 * (upper - lower) + (0 if share == "private_label" else 1 / len(own))
        assert row.estimate == pytest.approx(part.sum() / whole.sum()) and row.n_households == len(own)
        assert abs(row.lower - lower) <= slack and abs(row.upper - upper) <= slack, (share, group)


def _trips(spark, rows):
    """Made-up trips given as (household, day of 2004, retailer, spend)."""
    return spark.createDataFrame([(k, h, dt.date(2004, 1, 1) + dt.timedelta(days=d), r, 1, "100", None) for k, (h, d, r, _) in enumerate(rows)],
                                 TRIPS).join(spark.createDataFrame([(k, str(v)) for k, (*_, v) in enumerate(rows)], "trip_id long, paid string"), "trip_id") \
        .withColumn("total_spent", F.col("paid").cast("decimal(12,2)")).drop("paid")


def test_survival_of_households_watched_for_less_time(spark):
    """Entering on day 0, one lapses at once, one after 100 days; one that enters late is watched for 50 days."""
    last = (dt.date(2004, 9, 26) - dt.date(2004, 1, 1)).days
    steady = [(3, d, 1, 1) for d in range(0, 361, 60)]
    trips = _trips(spark, [(1, 0, 1, 1), (2, 0, 1, 1), (2, 50, 1, 1), (2, 100, 1, 1), *steady, *((4, d, 1, 1) for d in range(last - 50, 361, 40)),
                           (5, last + 1, 1, 1)])
    people = spark.createDataFrame([(k, 5) for k in (1, 2, 3, 4)], "hh_id long, hh_income int")
    got = [tuple(r) for r in lapse_survival(trips, people).orderBy("day").collect()]
    assert got == [(1, 0, 4, 1, 0.75), (1, 100, 2, 1, 0.375)]


def test_main_retailers_equal_trying_every_way():
    pick = random.Random(3)
    for _ in range(300):
        days = [{r: pick.randint(1, 5) for r in pick.sample([1, 2, 3], pick.randint(1, 3))} for _ in range(pick.randint(1, 5))]
        penalty = Fraction(pick.choice(["0", "0.1", "0.2", "0.5"]))
        whole = sum(sum(d.values()) for d in days)
        codes = sorted({r for d in days for r in d})

        def cost(way):
            changes = sum(a != b for a, b in itertools.pairwise(way))
            return sum(sum(d.values()) - d.get(r, 0) for d, r in zip(days, way)) + changes * penalty * whole

        ways = list(itertools.product(codes, repeat=len(days)))
        best = [w for w in ways if cost(w) == min(map(cost, ways))]
        expected = []
        for k in range(len(days)):
            codes_left = {w[k] for w in best}
            expected.append(expected[-1] if expected and expected[-1] in codes_left else min(codes_left))
            best = [w for w in best if w[k] == expected[-1]]
        assert main_retailers(days, penalty) == expected


def test_planted_moves_are_found(spark):
    rows = [(1, d, 7 if d < 150 else 3, 20) for d in range(0, 300, 5)] + [(1, d, 9, 5) for d in range(0, 300, 30)]
    rows += [(2, d, 7 if d % 3 else 3, 20) for d in range(0, 300, 5)] + [(3, 0, None, 9), (3, 4, 5, -1)]
    for scale in (1, 3):
        got = retailer_defection(_trips(spark, [(*r[:3], r[3] * scale) for r in rows])).collect()
        assert [tuple(r)[:4] for r in got] == [(1, dt.date(2004, 1, 1) + dt.timedelta(days=150), 7, 3)]
        assert got[0].old_share == pytest.approx(600 / 625)


def test_moves_hold_one_household_in_memory():
    visits = [{"trip_date": dt.date(2004, 1, 1) + dt.timedelta(days=k), "retailer": 1 + k // 50, "cents": 100_000 + k} for k in range(100)]
    batch = pa.table({"hh_id": range(400), "visits": pa.array([visits] * 400)}).to_batches()[0]
    tracemalloc.start()
    found = [b.num_rows for b in _moves(iter([batch]), Fraction(1, 5))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [400] and peak < 1_000_000
