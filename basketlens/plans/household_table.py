"""The one table behind household analyses, and what it says about loyal households."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import income_group, is_private_label, ratio
from basketlens.plans.cadence import shopping_gaps
from basketlens.plans.lines import usable_lines
from basketlens.plans.loyalty import concentrated_spend, loyalist_cohort, monthly_shoppers, retailer_spend, single_retailer_loyalists
from basketlens.plans.quality import dedupe_households, split_trips
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_panel

MONEY_SUM = "decimal(22,2)"
DEMOGRAPHICS = ["hh_race", "hh_is_latinx", "hh_zip_code", "hh_state", "hh_income", "hh_size", "hh_residence_type"]
COHORTS = {"single": "single_loyal", "top2": "top2_loyal"}
MEASURES = {"n_trips": "n_trips", "spend": "spend",
            "private_label_share": "case when line_spend > 0 then double(private_label_spend) / double(line_spend) end"}
#: Weighted repeats of the panel behind each interval. The ends of an interval then stray by about 1% of its length.
DRAWS = 4000


def _summed(amount: str):
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def trip_habits(clean_trips: DataFrame) -> DataFrame:
    """Per household its trips, days, spend and main retailer, from one row per trip.

    Trips are summed per retailer first, so the choice of the main retailer looks at
    one row for each retailer of a household.
    """
    paid = F.coalesce("total_spent", F.lit(0).cast("decimal(12,2)"))
    per_retailer = clean_trips.groupBy("hh_id", "retailer").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("trip_date").alias("days"), F.sum(paid).alias("paid"))
    best = F.max(F.when(F.col("retailer").isNotNull(), F.struct("paid", (-F.col("retailer")).alias("code"))))
    days = F.array_distinct(F.flatten(F.collect_list("days")))
    per_household = per_retailer.groupBy("hh_id").agg(
        F.sum("n").alias("n_trips"), days.alias("days"), F.sum("paid").cast(MONEY_SUM).alias("spend"), best.alias("best"))
    return per_household.select(
        "hh_id", "n_trips", F.size("days").cast("long").alias("n_days"), F.array_min("days").alias("first_day"),
        F.array_max("days").alias("last_day"), "spend", (-F.col("best.code")).alias("main_retailer"),
        F.when(F.col("spend") > 0, ratio("best.paid", "spend")).alias("main_share"))


def line_habits(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per household its purchase lines, their spend, the private-label part and coupon lines."""
    labels = products.where(is_private_label("brand")).select("prod_id", F.lit(True).alias("own"))
    return (lines.select("hh_id", "prod_id", "price_paid", "coupon_value").join(labels, "prod_id", "left").groupBy("hh_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), _summed("price_paid").alias("line_spend"),
                 F.coalesce(F.sum(F.when(F.col("own"), F.col("price_paid"))), F.lit(0)).cast(MONEY_SUM).alias("private_label_spend"),
                 F.count_if(F.col("coupon_value") != 0).alias("n_coupon_lines")))


def household_facts(households: DataFrame, trips: DataFrame, clean_trips: DataFrame, lines: DataFrame,
                    products: DataFrame, spend: DataFrame) -> DataFrame:
    """One row per household with a record or a clean trip: who it is, how it shops, and its groups.

    ``clean_trips`` and ``lines`` are the usable ones, ``spend`` is ``retailer_spend`` of
    all ``trips``, best stored, as three of the groups read it.
    """
    groups = {"monthly_shopper": monthly_shoppers(trips, spend=spend), "single_loyal": single_retailer_loyalists(trips, spend=spend),
              "top2_loyal": loyalist_cohort(trips, spend=spend, concentrated=concentrated_spend(trips, spend=spend)),
              "lapsed": shopping_gaps(trips)}
    facts = (dedupe_households(households).withColumn("_known", F.lit(True)).join(trip_habits(clean_trips), "hh_id", "full")
             .join(line_habits(lines, products), "hh_id", "left"))
    for name, members in groups.items():
        facts = facts.join(members.select("hh_id").distinct().withColumn(name, F.lit(True)), "hh_id", "left")
    none = {**dict.fromkeys(("n_trips", "n_days", "n_lines", "n_coupon_lines"), F.lit(0).cast("long")),
            **dict.fromkeys(("spend", "line_spend", "private_label_spend"), F.lit(0).cast(MONEY_SUM)), **dict.fromkeys(groups, F.lit(False))}
    order = ["n_trips", "n_days", "first_day", "last_day", "spend", "main_retailer", "main_share", "n_lines", "line_spend",
             "private_label_spend", "n_coupon_lines", *groups]
    return facts.select("hh_id", *DEMOGRAPHICS, income_group("hh_income").alias("income_group"),
                        *(F.coalesce(c, none[c]).alias(c) if c in none else F.col(c) for c in order))


def matched_loyalists(facts: DataFrame) -> DataFrame:
    """``cohort, measure, n_matched, n_unmatched, mean_loyal, mean_others, difference, standard_error``.

    Loyal households against other regular shoppers of the same income and size.
    Each such cell is summed once for all cohorts and measures. The standard error is that of
    dealing loyalty out anew within the cells: of n households with variance v, n1 of them loyal
    and n0 not, the loyal sum less n1 times the others' mean varies by n * n1 / n0 * v.
    """
    entries = F.explode(F.array(*(
        F.struct(F.lit(cohort).alias("cohort"), F.lit(name).alias("measure"), F.col(flag).alias("loyal"), F.expr(value).cast("double").alias("value"))
        for cohort, flag in COHORTS.items() for name, value in MEASURES.items())))
    loyal, value = F.col("e.loyal"), F.col("e.value")
    cells = (facts.where("monthly_shopper and hh_income is not null and hh_size is not null").select("hh_income", "hh_size", entries.alias("e"))
             .where(value.isNotNull()).groupBy("e.cohort", "e.measure", "hh_income", "hh_size").agg(
        F.count_if(loyal).alias("n1"), F.count_if(~loyal).alias("n0"), F.sum(F.when(loyal, value)).alias("sum1"),
        F.avg(F.when(~loyal, value)).alias("mean0"), F.var_samp(value).alias("v")))
    both = (F.col("n1") > 0) & (F.col("n0") > 0)
    totals = cells.groupBy("cohort", "measure").agg(
        F.sum(F.when(both, F.col("n1")).otherwise(0)).alias("n_matched"), F.sum(F.when(both, 0).otherwise(F.col("n1"))).alias("n_unmatched"),
        F.sum(F.when(both, F.col("sum1"))).alias("loyal"), F.sum(F.when(both, F.col("n1") * F.col("mean0"))).alias("others"),
        F.sum(F.when(both, (F.col("n1") + F.col("n0")) * F.col("n1") / F.col("n0") * F.col("v"))).alias("variance"))
    always = facts.sparkSession.createDataFrame([(c, m) for c in COHORTS for m in MEASURES], "cohort string, measure string")
    return always.join(totals, ["cohort", "measure"], "left").select(
        "cohort", "measure", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_matched", "n_unmatched")),
        ratio("loyal", "n_matched").alias("mean_loyal"), ratio("others", "n_matched").alias("mean_others"),
        ratio(F.col("loyal") - F.col("others"), "n_matched").alias("difference"),
        ratio(F.sqrt("variance"), "n_matched").alias("standard_error"))


def _weights(ids: np.ndarray, draws: int) -> np.ndarray:
    """How often each household counts in each draw: Poisson numbers of mean 1.

    They follow from the id alone, so a repeated task gives the same ones wherever the household lies.
    """
    x = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53
    steps = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
    return np.searchsorted(steps, uniform.ravel()).reshape(uniform.shape).astype(np.float64)


def _drawn(batches: Iterator[pa.RecordBatch], draws: int) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        share, group, part, whole, ids = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("share", "income_group", "part", "whole", "hh_id"))
        for first in range(0, len(ids), 1024):
            some = slice(first, first + 1024)
            weights = _weights(ids[some], draws)
            for key in set(zip(share[some], group[some])):
                own = (share[some] == key[0]) & (group[some] == key[1])
                sums[key] = sums.get(key, 0) + np.stack([part[some][own], whole[some][own]]) @ weights[own]
    for (name, number), (part, whole) in sums.items():
        yield pa.record_batch([pa.array([name] * draws), pa.array([number] * draws, pa.int32()), pa.array(range(draws), pa.int32()),
                               pa.array(part), pa.array(whole)], ["share", "income_group", "draw", "part", "whole"])


def share_intervals(facts: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``share, income_group, n_households, estimate, lower, upper``: always twelve rows.

    How far the year's loyalty and private-label shares would move with other households in
    the panel. Every household counts a random number of times in each of ``draws`` repeats of the
    panel; one pass sums all repeats, and 95% of the resulting shares lie between ``lower`` and
    ``upper``. Income group 0 holds all households.
    """
    kinds = [("single", "monthly_shopper", F.col("single_loyal").cast("double"), F.lit(1.0)),
             ("top2", "monthly_shopper", F.col("top2_loyal").cast("double"), F.lit(1.0)),
             ("private_label", "n_lines > 0", F.col("private_label_spend").cast("double"), F.col("line_spend").cast("double"))]
    entries = F.array(*(F.when(F.expr(wanted), F.struct(F.lit(name).alias("share"), part.alias("part"), whole.alias("whole")))
                        for name, wanted, part, whole in kinds))
    rows = (facts.select("hh_id", F.explode(F.array_compact(entries)).alias("e"), F.explode(F.array_compact(F.array(F.lit(0), "income_group"))).alias("income_group"))
            .select("hh_id", "income_group", "e.*"))
    drawn = (rows.mapInArrow(lambda b: _drawn(b, draws), "share string, income_group int, draw int, part double, whole double")
             .groupBy("share", "income_group", "draw").agg(F.sum("part").alias("part"), F.sum("whole").alias("whole")))
    ends = (drawn.where("whole <> 0").groupBy("share", "income_group")
            .agg(F.percentile(F.col("part") / F.col("whole"), F.array(F.lit(0.025), F.lit(0.975))).alias("ends")))
    exact = rows.groupBy("share", "income_group").agg(F.count(F.lit(1)).alias("n_households"), ratio(F.sum("part"), F.sum("whole")).alias("estimate"))
    always = facts.sparkSession.createDataFrame([(k[0], g) for k in kinds for g in range(4)], "share string, income_group int")
    known = F.col("estimate").isNotNull()
    return (always.join(exact, ["share", "income_group"], "left").join(ends, ["share", "income_group"], "left")
            .select("share", "income_group", F.coalesce("n_households", F.lit(0)).alias("n_households"), "estimate",
                    F.when(known, F.col("ends")[0]).alias("lower"), F.when(known, F.col("ends")[1]).alias("upper")))


# ---- jobs over a panel folder -------------------------------------------------

def household_facts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the household table and return it; clean trips and retailer spend are stored once before."""
    root, panel = out or output_root(spark), read_panel(spark, folder)
    clean = replace_table(split_trips(panel.trips)[0], root, "trips_clean")
    spend = replace_table(retailer_spend(panel.trips), root, "retailer_spend")
    facts = household_facts(panel.households, panel.trips, clean, usable_lines(panel.purchases, clean), panel.products, spend)
    return replace_table(facts, root, "household_facts")


def matched_loyalists_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return matched_loyalists(household_facts_job(spark, folder, out))


def share_intervals_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return share_intervals(household_facts_job(spark, folder, out))
