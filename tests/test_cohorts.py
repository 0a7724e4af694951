"""Cohort counts on a hand-made household table with repeated and missing records."""

from __future__ import annotations

from basketlens.plans.cohorts import PROFILE_ATTRIBUTES, cohort_by, cohort_counts, cohort_households
from basketlens.sources.schemas import HOUSEHOLDS


def _tables(spark):
    # made-up records: household 1 stored three times, household 2 has no
    # record, household 3 has no state
    rows = [(1, 1, 0, "10001", "NY", 12, 2, 1)] * 3 + [(3, 2, 1, "60601", None, 25, 4, 2)]
    households = spark.createDataFrame(rows, HOUSEHOLDS)
    cohort = spark.createDataFrame([(1,), (2,), (3,), (3,)], "hh_id bigint")
    return cohort, households


def test_every_record_counts_and_unmatched_members_only_count_by_state(spark):
    cohort, households = _tables(spark)
    by_state = dict(cohort_by(cohort, households, "hh_state").collect())
    assert by_state == {"NY": 3, None: 2}
    by_race = dict(cohort_by(cohort, households, "hh_race").collect())
    assert by_race == {1: 3, 2: 1, None: 0}


def test_cohort_households_repeat_records_and_keep_unmatched(spark):
    cohort, households = _tables(spark)
    rows = sorted(cohort_households(cohort, households).collect(), key=repr)
    assert [r.hh_id for r in rows].count(1) == 3
    assert [r.hh_id for r in rows].count(3) == 1
    assert sum(1 for r in rows if all(v is None for v in r)) == 1


def test_counts_of_several_cohorts_equal_single_counts(spark):
    cohort, households = _tables(spark)
    cohorts = {"all": cohort, "third": cohort.where("hh_id = 3"), "nobody": cohort.where("hh_id = 9")}
    got = {tuple(r) for r in cohort_counts(cohorts, households).collect()}
    assert got == {(name, a, None if value is None else str(value), n) for name, members in cohorts.items()
                   for a in PROFILE_ATTRIBUTES for value, n in cohort_by(members, households, a).collect()}
