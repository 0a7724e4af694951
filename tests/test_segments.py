"""Household profiles against a direct computation, and segments that
separate households built to differ."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from basketlens.plans.segments import (PROFILE_COLUMNS, household_profiles, segment_households,
                                       segment_summary)
from basketlens.sources.schemas import HOUSEHOLDS, PRODUCTS, PURCHASES, TRIPS
from basketlens.sources.tables import read_table

D = dt.date
M = Decimal


def _made_up_panel():
    """Made-up trips: household 1 shops at one retailer every month and buys
    private label; household 2 splits its spend over three retailers in two
    months; household 3 has a return, a trip without spend and a repeated trip."""
    trips, lines = [], []
    tid = 0
    for month in range(1, 13):
        tid += 1
        trips.append((tid, 1, D(2004, month, 10), 5, 1, "100", M("10.00")))
        lines.append((tid, 900, 1, M("6.00"), None, 0))
        lines.append((tid, 901, 1, M("2.00"), None, 0))
    for day, retailer, spend in [(3, 5, "30.00"), (4, 6, "20.00"), (5, 7, "50.00")]:
        tid += 1
        trips.append((tid, 2, D(2004, 2, day), retailer, 2, "200", M(spend)))
        tid += 1
        trips.append((tid, 2, D(2004, 8, day), retailer, 2, "200", M(spend)))
    trips += [(900, 3, D(2004, 5, 1), 8, 3, "300", M("-4.00")),
              (901, 3, D(2004, 5, 2), 8, 3, "300", None),
              (902, 3, D(2004, 6, 1), 9, 3, "300", M("8.00")),
              (902, 3, D(2004, 6, 1), 9, 3, "300", M("8.00")),
              (903, None, D(2004, 6, 1), 9, 3, "300", M("99.00"))]
    products = [(900, "ctl br", "DRY GROCERY", "c", "m", 1.0, "OZ"),
                (901, "ACME", "DRY GROCERY", "c", "m", 1.0, "OZ")]
    return trips, lines, products


def _direct(trips):
    """Profiles computed row by row in Python."""
    unique = {t[0]: t for t in trips if t[1] is not None}
    out = {}
    for hh in sorted({t[1] for t in unique.values()}):
        mine = [t for t in unique.values() if t[1] == hh]
        pos = lambda t: max(float(t[6] or 0), 0.0)
        by_retailer = {}
        for t in mine:
            by_retailer[t[3]] = by_retailer.get(t[3], 0.0) + pos(t)
        spends = sorted(by_retailer.values(), reverse=True)
        year = sum(spends)
        months = {}
        for t in mine:
            months.setdefault(t[2].month, []).append(pos(t))
        monthly = [sum(months.get(m, [])) for m in range(1, 13)]
        mean = sum(monthly) / 12
        sd = math.sqrt(max(sum(x * x for x in monthly) / 12 - mean * mean, 0.0))
        out[hh] = {
            "top1_share": spends[0] / year if year else 0.0,
            "top2_share": sum(spends[:2]) / year if year else 0.0,
            "n_retailers": float(len(by_retailer)),
            "active_months": len(months) / 12,
            "monthly_cv": sd / mean if mean else 0.0,
            "trips_per_month": len(mine) / len(months),
            "yearly_spend": year,
        }
    return out


def test_profiles_match_direct_computation(spark):
    trips, lines, products = _made_up_panel()
    # made up: household 1 has four members and is stored twice, 2 has two, 3 has no record
    households = [(1, 1, 1, "10001", "NY", 12, 4, 1)] * 2 + [(2, 1, 1, "10001", "NY", 12, 2, 1)]
    got = household_profiles(spark.createDataFrame(trips, TRIPS),
                             spark.createDataFrame(lines, PURCHASES),
                             spark.createDataFrame(products, PRODUCTS),
                             spark.createDataFrame(households, HOUSEHOLDS))
    rows = {r.hh_id: r.asDict() for r in got.collect()}
    expected = _direct(trips)
    assert set(rows) == set(expected) == {1, 2, 3}
    for hh, values in expected.items():
        for column, value in values.items():
            assert rows[hh][column] == pytest.approx(value), (hh, column)
    assert rows[1]["private_label_share"] == pytest.approx(0.75)
    assert rows[2]["private_label_share"] == 0.0
    assert [rows[hh]["spend_per_person"] for hh in (1, 2, 3)] == pytest.approx(
        [rows[1]["yearly_spend"] / 4, rows[2]["yearly_spend"] / 2, rows[3]["yearly_spend"] / 3])


def test_segments_separate_planted_groups(spark):
    # made-up profiles: two tight groups far apart in every column
    loyal = [(i, 0.95, 0.99, 1.0, 1.0, 0.1, 0.3, 8.0, 5000.0, 2500.0) for i in range(40)]
    spread = [(100 + i, 0.3, 0.55, 6.0, 0.5, 1.5, 0.05, 1.5, 300.0, 100.0) for i in range(40)]
    profiles = spark.createDataFrame(loyal + spread, ["hh_id", *PROFILE_COLUMNS])
    got = {r.hh_id: r.segment for r in segment_households(profiles, k=2).collect()}
    assert len({got[i] for i in range(40)}) == 1
    assert len({got[100 + i] for i in range(40)}) == 1
    assert (got[0], got[100]) == (1, 0)


def test_partitioning_does_not_change_segments(spark, sf001):
    profiles = household_profiles(*(read_table(spark, sf001, name) for name in (
        "trips", "purchases", "products", "households"))).cache()
    first, second = ({r.hh_id: r.segment for r in segment_households(profiles.repartition(n))
                      .collect()} for n in (3, 7))
    assert first == second and len(set(first.values())) > 1


def test_segment_summary_matches_direct_means(spark):
    # made-up segment assignments: three households in segment 0, one in segment 2,
    # one profile value missing
    rows = [(hh, seg, *[float(hh * (i + 1)) if not (hh == 3 and i == 0) else None
                        for i in range(len(PROFILE_COLUMNS))])
            for hh, seg in [(1, 0), (2, 0), (3, 0), (4, 2)]]
    schema = "hh_id bigint, segment int, " + ", ".join(f"{c} double" for c in PROFILE_COLUMNS)
    got = {r.segment: r for r in segment_summary(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {0, 2}
    assert got[0].n_households == 3 and got[2].n_households == 1
    for i, column in enumerate(PROFILE_COLUMNS):
        values = [hh * (i + 1) for hh in (1, 2, 3) if not (hh == 3 and i == 0)]
        assert got[0][f"avg_{column}"] == pytest.approx(sum(values) / len(values))
        assert got[2][f"avg_{column}"] == pytest.approx(4.0 * (i + 1))
