"""How long households keep shopping, and when they move to another retailer."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import WINDOW_END, income_group
from basketlens.plans.cadence import GAP_DAYS
from basketlens.plans.quality import dedupe_households, split_trips
from basketlens.sources.tables import read_table

CHANGE_PENALTY = Decimal("0.2")


def lapse_survival(clean_trips: DataFrame, households: DataFrame, days: int = GAP_DAYS, end: dt.date = WINDOW_END) -> DataFrame:
    """``income_group, day, n_at_risk, n_lapsed, surviving``: the share still shopping ``day`` days after the first trip.

    A household lapses on the first day that no other follows within ``days``. Those without
    a lapse are watched until the last day on which one could be seen, and count as at risk
    up to then, so households that came late don't look more faithful (the product-limit
    estimate). After one row per household, all that remains is one row per group and day.
    """
    last = end - dt.timedelta(days=days + 1)
    visits = clean_trips.select("hh_id", "trip_date").distinct()
    following = F.lead("trip_date", 1, end).over(Window.partitionBy("hh_id").orderBy("trip_date"))
    lapse = F.min(F.when(F.datediff("following", "trip_date") > days, F.col("trip_date")))
    watched = (visits.withColumn("following", following).groupBy("hh_id").agg(F.min("trip_date").alias("entry"), lapse.alias("lapse"))
               .where(F.col("entry") <= F.lit(last))
               .select("hh_id", F.datediff(F.coalesce("lapse", F.lit(last)), "entry").alias("day"), F.col("lapse").isNotNull().alias("lapsed")))
    incomes = households.select("hh_id", income_group("hh_income").alias("income_group"))
    counts = (watched.join(incomes, "hh_id", "left").groupBy("income_group", "day")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("lapsed").alias("n_lapsed")))
    starts = counts.select("income_group", F.lit(0).alias("day"), F.lit(0).alias("n"), F.lit(0).alias("n_lapsed")).distinct()
    per_day = counts.unionByName(starts).groupBy("income_group", "day").agg(F.sum("n").alias("n"), F.sum("n_lapsed").alias("n_lapsed"))
    onwards = Window.partitionBy("income_group").orderBy(F.desc("day"))
    so_far = Window.partitionBy("income_group").orderBy("day")
    return (per_day.withColumn("n_at_risk", F.sum("n").over(onwards)).where((F.col("day") == 0) | (F.col("n_lapsed") > 0))
            .withColumn("surviving", F.product(1 - F.col("n_lapsed") / F.col("n_at_risk")).over(so_far))
            .select("income_group", "day", "n_at_risk", "n_lapsed", "surviving"))


def main_retailers(days: list[dict[int, int]], penalty: Fraction) -> list[int]:
    """The retailer of each day that costs least.

    ``days`` holds the spend per retailer of each shopping day. Spend elsewhere than at the
    day's retailer is a cost, and so is each change, ``penalty`` times the whole spend. Among
    equally cheap answers, from the first day on, the retailer stays if it can, else the lowest code counts.
    """
    whole = sum(sum(day.values()) for day in days)
    change = penalty.numerator * whole
    codes = sorted({r for day in days for r in day})
    onwards = dict.fromkeys(codes, 0)
    costs = []
    for day in reversed(days):
        spent = sum(day.values())
        moved = min(onwards.values()) + change
        onwards = {r: penalty.denominator * (spent - day.get(r, 0)) + min(onwards[r], moved) for r in codes}
        costs.append(onwards)
    chosen: list[int] = []
    for cost in reversed(costs):
        best = min(cost.values())
        if not chosen or cost[chosen[-1]] > best + change:
            chosen.append(next(r for r in codes if cost[r] == best))
        else:
            chosen.append(chosen[-1])
    return chosen


def _moves(batches: Iterator[pa.RecordBatch], penalty: Fraction) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        # one household at a time, as Python objects take many times the room of the batch
        for household, visits in zip(batch.column("hh_id").to_pylist(), batch.column("visits")):
            by_day: dict[dt.date, dict[int, int]] = {}
            for visit in visits.as_py():
                by_day.setdefault(visit["trip_date"], {})[visit["retailer"]] = visit["cents"]
            chosen = main_retailers(list(by_day.values()), penalty)
            shares, dates = [], list(by_day)
            starts = [k for k in range(len(chosen)) if k == 0 or chosen[k] != chosen[k - 1]]
            for a, b in zip(starts, [*starts[1:], len(chosen)]):
                spent = [by_day[d] for d in dates[a:b]]
                shares.append(sum(d.get(chosen[a], 0) for d in spent) / sum(sum(d.values()) for d in spent))
            found += [(household, dates[b], chosen[a], chosen[b], *shares[k:k + 2]) for k, (a, b) in enumerate(zip(starts, starts[1:]))]
        columns = list(zip(*found)) or [[]] * 6
        types = [pa.int64(), pa.date32(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                              ["hh_id", "change_date", "old_retailer", "new_retailer", "old_share", "new_share"])


def retailer_defection(clean_trips: DataFrame, penalty: Decimal = CHANGE_PENALTY) -> DataFrame:
    """``hh_id, change_date, old_retailer, new_retailer, old_share, new_share`` for each move of a household's main spend.

    Shopping days are cut into stretches with one retailer each, so that spend elsewhere and
    the price of each change add up to the least (see ``main_retailers``). ``old_share`` and
    ``new_share`` are the retailers' shares of the spend in their own stretches. Trips are
    summed per household, retailer and day first, which bounds what one household brings.
    """
    spend = (clean_trips.where(F.col("retailer").isNotNull() & (F.col("total_spent") > 0)).groupBy("hh_id", "trip_date", "retailer")
             .agg((F.sum("total_spent") * 100).cast("long").alias("cents")))
    visits = spend.groupBy("hh_id").agg(F.array_sort(F.collect_list(F.struct("trip_date", "retailer", "cents"))).alias("visits"))
    exact = Fraction(str(penalty))
    return visits.mapInArrow(lambda b: _moves(b, exact), "hh_id long, change_date date, old_retailer int, new_retailer int, "
                                                         "old_share double, new_share double")


def lapse_survival_job(spark: SparkSession, folder: str) -> DataFrame:
    return lapse_survival(split_trips(read_table(spark, folder, "trips"))[0], dedupe_households(read_table(spark, folder, "households")))


def retailer_defection_job(spark: SparkSession, folder: str) -> DataFrame:
    return retailer_defection(split_trips(read_table(spark, folder, "trips"))[0])
