"""Properties that hold for any trips table: generated panels of a few
households, each shopping at a few retailers in some or all months."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.plans.cadence import mean_trip_interval, shopping_days
from basketlens.plans.loyalty import (loyalist_cohort, monthly_shoppers, retailer_spend,
                                      retailer_switching, single_retailer_loyalists,
                                      two_retailer_loyalists)
from basketlens.sources.schemas import TRIPS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

# one household's trips: for each month, whether it shops and a list of
# (day, retailer, spend in cents); spend is never negative
household_months = st.lists(
    st.tuples(st.booleans(),
              st.lists(st.tuples(st.integers(1, 26), st.integers(1, 3),
                                 st.integers(0, 20000)), min_size=1, max_size=3)),
    min_size=12, max_size=12)
panels = st.lists(household_months, min_size=1, max_size=4)


def _trips(spark, panel):
    rows, trip_id = [], 0
    for hh, months in enumerate(panel, start=1):
        for month, (shops, trips) in enumerate(months, start=1):
            # every household shops in the first month, so each one has a row
            if not shops and month > 1:
                continue
            for day, retailer, cents in trips:
                trip_id += 1
                rows.append((trip_id, hh, dt.date(2004, month, day), retailer, 100 + retailer,
                             "123", Decimal(cents).scaleb(-2)))
    return spark.createDataFrame(rows, TRIPS)


def _ids(df) -> set:
    return {r.hh_id for r in df.select("hh_id").collect()}


@SETTINGS
@given(panel=panels)
def test_loyalty_groups_nest_and_spend_adds_up(spark, panel):
    trips = _trips(spark, panel)
    spend = retailer_spend(trips).collect()
    totals: dict = {}
    for r in spend:
        totals.setdefault((r.hh_id, r.month), [r.month_total, Decimal(0)])[1] += r.spend
    assert all(total == parts for total, parts in totals.values())

    single = _ids(single_retailer_loyalists(trips))
    pair = _ids(two_retailer_loyalists(trips))
    cohort = _ids(loyalist_cohort(trips))
    every_month = _ids(monthly_shoppers(trips))
    assert single <= pair
    assert pair == cohort
    assert cohort <= every_month


@SETTINGS
@given(panel=panels, partitions=st.integers(1, 9))
def test_results_ignore_row_order_and_partitioning(spark, panel, partitions):
    trips = _trips(spark, panel)
    shuffled = trips.orderBy(trips.trip_id.desc()).repartition(partitions)
    for job in (single_retailer_loyalists, two_retailer_loyalists, retailer_spend):
        assert sorted(map(tuple, job(trips).collect())) == \
            sorted(map(tuple, job(shuffled).collect()))


@SETTINGS
@given(panel=panels)
def test_intervals_inside_the_window_sum_to_its_length(spark, panel):
    trips = _trips(spark, panel)
    days = {}
    for r in shopping_days(trips).collect():
        days[r.hh_id] = days.get(r.hh_id, 0) + 1
    for r in mean_trip_interval(trips).collect():
        # the window from 2003-12-27 to 2004-12-26 is 365 days long
        assert abs(r.avg_days * (days[r.hh_id] - 1) - 365) < 1e-9


def _switches_by_hand(trips) -> dict:
    spend: dict = {}
    for r in trips.where("trip_date between '2003-12-27' and '2004-12-26'").collect():
        key = (r.hh_id, (r.trip_date.year, r.trip_date.month), r.retailer)
        spend[key] = spend.get(key, Decimal(0)) + r.total_spent
    main: dict = {}
    for (hh, month, retailer), amount in spend.items():
        best = main.get((hh, month))
        # most spend wins, ties to the lower retailer code
        if best is None or (amount, -retailer) > (best[1], -best[0]):
            main[(hh, month)] = (retailer, amount)
    result: dict = {}
    for hh in {hh for hh, _ in main}:
        months = sorted(m for h, m in main if h == hh)
        chain = [main[(hh, m)][0] for m in months]
        switches = sum(1 for a, b in zip(chain, chain[1:]) if a != b)
        result[hh] = (len(months), switches, chain[0], chain[-1])
    return result


@SETTINGS
@given(panel=panels)
def test_retailer_switching_matches_a_count_by_hand(spark, panel):
    trips = _trips(spark, panel)
    got = {r.hh_id: (r.n_months, r.n_switches, r.first_retailer, r.last_retailer)
           for r in retailer_switching(trips).collect()}
    assert got == _switches_by_hand(trips)

