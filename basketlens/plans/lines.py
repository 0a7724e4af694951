"""Product analyses over one clean table of purchase lines.

``usable_lines`` keeps each distinct purchase line whose trip can be analysed,
beside its trip; the analyses start from it, and ``purchase_facts`` adds the
product and the household. Lines are summed per product wherever the question
allows before they meet the product table, so a product with a large part of
all lines arrives there as a few rows.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import (PRIVATE_LABEL_BRAND, WINDOW_END, exceeds_share,
                                          is_private_label, month_of, ratio)
from basketlens.plans.quality import dedupe_households, split_trips
from basketlens.session import output_root
from basketlens.sources.store import replace_table, write_version
from basketlens.sources.tables import read_table

FACT_COLUMNS = ["trip_id", "prod_id", "quantity", "price_paid", "coupon_value", "deal_flag",
                "hh_id", "trip_date", "retailer", "store_code", "store_zip3",
                "brand", "department", "category", "module", "amount", "units", "private_label",
                "hh_race", "hh_is_latinx", "hh_zip_code", "hh_state", "hh_income", "hh_size",
                "hh_residence_type"]
REPEAT_DAYS = 90
MIN_SUPPORT = Decimal("0.001")
MIN_CONFIDENCE = Decimal("0.1")


def usable_lines(purchases: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Distinct purchase lines with the household, date and store of their trip.

    Lines are dealt out by trip before copies go, so one shuffle serves the
    de-duplication, the join with trips and any later grouping by trip. One sort
    serves them too: it puts copies side by side, so no task keeps its lines in a
    hash table, and it can spill.
    """
    others = [c for c in purchases.columns if c != "trip_id"]
    copy = F.row_number().over(Window.partitionBy("trip_id", *others).orderBy("trip_id"))
    once = purchases.repartition("trip_id").withColumn("copy", copy).where("copy = 1").drop("copy")
    return once.join(clean_trips.drop("total_spent"), "trip_id")


def repeated_lines(purchases: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """Like ``usable_lines``, but with copies, for answers that repeated lines don't change.

    Telling copies apart takes every column; without that, only those that an answer reads are shuffled.
    """
    return purchases.join(clean_trips.drop("total_spent"), "trip_id")


def purchase_facts(lines: DataFrame, products: DataFrame, households: DataFrame,
                   brand: str = PRIVATE_LABEL_BRAND) -> DataFrame:
    """``FACT_COLUMNS`` of every usable line; ``households`` has one row per id."""
    label = F.coalesce(is_private_label("brand", brand), F.lit(False))
    return (lines.join(products, "prod_id", "left").join(households, "hh_id", "left")
            .withColumn("private_label", label).select(*FACT_COLUMNS))


def rejected_lines(purchases: DataFrame, trips: DataFrame, clean_trips: DataFrame) -> DataFrame:
    """The other distinct lines with ``reason``: ``missing_trip`` or ``bad_trip``."""
    known = trips.select("trip_id").distinct().withColumn("known", F.lit(True))
    reason = F.when(F.col("known"), "bad_trip").otherwise("missing_trip")
    return (purchases.join(clean_trips.select("trip_id"), "trip_id", "left_anti").distinct()
            .join(known, "trip_id", "left").select(*purchases.columns, reason.alias("reason")))


def price_index(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``department, month, price_index, n_products`` with like compared with like.

    Two months of a department are compared over the products sold in both:
    each product's price change counts by its mean share of their spend. A
    month's index is 100 times the geometric mean of its change against every
    month it shares a product with, itself included. A product has at most one
    entry per calendar month of the panel, so its pairs of months stay few.
    """
    sold = (lines.where((F.col("quantity") > 0) & (F.col("price_paid") > 0))
            .groupBy("prod_id", F.trunc("trip_date", "month").alias("month"))
            .agg(F.sum("price_paid").cast("double").alias("spend"),
                 F.sum("quantity").alias("quantity")))
    entry = F.struct("month", "spend", (F.col("spend") / F.col("quantity")).alias("price"))
    pairs = (sold.groupBy("prod_id").agg(F.collect_list(entry).alias("months"))
             .join(products.where(F.col("department").isNotNull())
                   .select("prod_id", F.upper("department").alias("department")), "prod_id")
             .withColumn("a", F.explode("months")).withColumn("b", F.explode("months")))
    change = F.log(F.col("b.price") / F.col("a.price"))
    changes = pairs.groupBy("department", F.col("a.month").alias("base"),
                            F.col("b.month").alias("month")).agg(
        ((F.sum(F.col("a.spend") * change) / F.sum("a.spend")
          + F.sum(F.col("b.spend") * change) / F.sum("b.spend")) / 2).alias("log_change"),
        F.count(F.lit(1)).alias("n"))
    return changes.groupBy("department", "month").agg(
        (F.exp(F.avg("log_change")) * 100).alias("price_index"),
        F.max(F.when(F.col("base") == F.col("month"), F.col("n"))).alias("n_products"))


def brand_repeat_rate(lines: DataFrame, products: DataFrame, days: int = REPEAT_DAYS,
                      end: dt.date = WINDOW_END) -> DataFrame:
    """``category, brand, n_buyers, n_repeaters, repeat_rate``.

    A household repeats when it buys the brand in that category again on a
    later day, at most ``days`` after its first. Households whose first day is
    too late to be watched that long are left out. Brands ignore case.
    """
    branded = (products.where(F.col("brand").isNotNull() & F.col("category").isNotNull())
               .select("prod_id", "category", F.upper("brand").alias("brand")))
    bought = (lines.where(F.coalesce(F.col("quantity") > 0, F.lit(True)))
              .select("hh_id", "prod_id", "trip_date").distinct().join(branded, "prod_id"))
    # a household's distinct days are bounded by the calendar
    dates = F.array_sort(F.collect_set("trip_date"))
    first, second = F.col("dates")[0], F.get("dates", F.lit(1))
    buyers = (bought.groupBy("category", "brand", "hh_id").agg(dates.alias("dates"))
              .where(F.date_add(first, days) <= F.lit(end))
              .withColumn("repeats", second <= F.date_add(first, days)))
    return (buyers.groupBy("category", "brand")
            .agg(F.count(F.lit(1)).alias("n_buyers"), F.count_if("repeats").alias("n_repeaters"))
            .withColumn("repeat_rate", ratio("n_repeaters", "n_buyers")))


def promotion_uplift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``department, promotion, n_lines, units, expected_units, uplift``.

    Promoted lines (``coupon`` and ``deal`` apart) against the mean quantity of
    the same product's lines without that promotion. Products never sold both
    ways are left out, and so are lines that don't say.
    """
    positive = lines.where(F.col("quantity") > 0)
    flags = F.explode(F.array(
        F.struct(F.lit("coupon").alias("promotion"), (F.col("coupon_value") != 0).alias("on")),
        F.struct(F.lit("deal").alias("promotion"), (F.col("deal_flag") != 0).alias("on"))))
    per_product = (positive.select("prod_id", "quantity", flags.alias("f"))
                   .groupBy("prod_id", "f.promotion").agg(
        F.count_if("f.on").alias("n_lines"), F.count_if(~F.col("f.on")).alias("n_base"),
        F.sum(F.when(F.col("f.on"), F.col("quantity"))).alias("units"),
        F.sum(F.when(~F.col("f.on"), F.col("quantity"))).alias("base_units"))
        .where((F.col("n_lines") > 0) & (F.col("n_base") > 0)))
    departments = (products.where(F.col("department").isNotNull())
                   .select("prod_id", F.upper("department").alias("department")))
    return (per_product.join(departments, "prod_id").groupBy("department", "promotion")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"),
                 F.sum(F.col("n_lines") * F.col("base_units") / F.col("n_base"))
                 .alias("expected_units"))
            .withColumn("uplift", ratio("units", "expected_units")))


def household_label_spend(lines: DataFrame, products: DataFrame,
                          brand: str = PRIVATE_LABEL_BRAND) -> DataFrame:
    """``hh_id, month, label, paid``: private-label and all line spend per household-month."""
    labels = products.select("prod_id", is_private_label("brand", brand).alias("own"))
    paid = F.coalesce(F.col("price_paid"), F.lit(0).cast("decimal(12,2)"))
    return (lines.select("hh_id", "prod_id", month_of("trip_date").alias("month"),
                         paid.alias("price"))
            .join(labels, "prod_id", "left").groupBy("hh_id", "month")
            .agg(F.sum(F.when(F.col("own"), F.col("price")).otherwise(0)).alias("label"),
                 F.sum("price").alias("paid")))


def private_label_drift(spend: DataFrame) -> DataFrame:
    """``month, share, year_share, standard_error`` from ``household_label_spend``.

    ``standard_error`` tells how far a month's share would stray from the year's
    by the chance of which households are in the panel: a month further away
    than about two of them has moved. Each household counts in every month, with
    nothing spent where it bought nothing.
    """
    monthly = spend.groupBy("month").agg(F.sum("label").alias("month_label"),
                                         F.sum("paid").alias("month_paid"))
    year = monthly.agg(F.struct(F.sum("month_label").alias("label"),
                                F.sum("month_paid").alias("paid"))).scalar()
    entry = F.struct("month", F.struct(F.col("label").cast("double").alias("label"),
                                       F.col("paid").cast("double").alias("paid")))
    households = spend.groupBy("hh_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_month"),
        F.sum("label").cast("double").alias("label"), F.sum("paid").cast("double").alias("paid"))
    shares = monthly.select(
        "month", "month_paid", ratio("month_label", "month_paid").alias("share"),
        year.getField("paid").cast("double").alias("year_paid"),
        ratio(year.getField("label"), year.getField("paid")).alias("year_share"))
    rows = (households.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .join(shares, "month")
            .withColumn("here", F.col("by_month")[F.col("month")]))
    label, paid = (F.coalesce(F.col("here").getField(c), F.lit(0.0)) for c in ("label", "paid"))
    apart = (ratio(label - F.col("share") * paid, "month_paid")
             - ratio(F.col("label") - F.col("year_share") * F.col("paid"), "year_paid"))
    n = F.count(F.lit(1))
    return (rows.withColumn("apart", apart).groupBy("month", "share", "year_share")
            .agg(F.sqrt(ratio(n, n - 1) * F.sum(F.col("apart") * F.col("apart")))
                 .alias("standard_error")))


def trip_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``items``: the distinct product modules of each trip that has any."""
    modules = products.where(F.col("module").isNotNull()).select("prod_id", "module")
    return (lines.where(F.coalesce(F.col("quantity") > 0, F.lit(True)))
            .select("trip_id", "prod_id").join(modules, "prod_id")
            .groupBy("trip_id").agg(F.collect_set("module").alias("items")).select("items"))


def basket_rules(baskets: DataFrame, min_support=MIN_SUPPORT,
                 min_confidence=MIN_CONFIDENCE) -> DataFrame:
    """``antecedent, consequent, n_baskets, support, confidence, lift``.

    Frequent sets of any size come from Spark's parallel FP-growth; every way to
    split one into a single consequent and the rest is a rule if it is confident
    enough. Both limits are inclusive and exact.
    """
    total = baskets.count()
    least = max(math.ceil(Decimal(str(min_support)) * total), 1)
    # half a basket below the limit, so that rounding cannot move it
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(total, 1),
                     numPartitions=tasks).fit(baskets)
    # stored, as each later use would mine the baskets again
    sets = replace_table(found.freqItemsets.select(F.array_sort("items").alias("items"),
                                                   F.col("freq").alias("n_baskets")),
                         output_root(baskets.sparkSession), "frequent_modules")
    rules = (sets.where(F.size("items") > 1)
             .select("items", "n_baskets", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    before = sets.select(F.col("items").alias("antecedent"), F.col("n_baskets").alias("n_before"))
    single = (sets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("consequent"), F.col("n_baskets").alias("n_after")))
    confidence = ratio("n_baskets", "n_before")
    return (rules.join(before, "antecedent").join(single, "consequent")
            .where(exceeds_share("n_baskets", "n_before", min_confidence, strict=False))
            .select("antecedent", "consequent", "n_baskets",
                    (F.col("n_baskets") / F.lit(total)).alias("support"),
                    confidence.alias("confidence"),
                    (confidence * total / F.col("n_after")).alias("lift")))


# ---- jobs over a panel folder -------------------------------------------------

def lines_and_products(spark: SparkSession, folder: str, repeats: bool = False) -> tuple[DataFrame, DataFrame]:
    """Usable lines, with copies if ``repeats``, and products of a panel folder."""
    clean, _ = split_trips(read_table(spark, folder, "trips"))
    return ((repeated_lines if repeats else usable_lines)(read_table(spark, folder, "purchases"), clean),
            read_table(spark, folder, "products"))


def purchase_facts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the line table and, apart, the rejected lines; return the line table.

    Clean trips and household records are stored first: both sides of each join
    then come straight from a scan, and a hot key's rows can be split.
    """
    root = out or output_root(spark)
    trips, purchases = (read_table(spark, folder, name) for name in ("trips", "purchases"))
    clean = replace_table(split_trips(trips)[0], root, "trips_clean")
    people = replace_table(dedupe_households(read_table(spark, folder, "households")), root,
                           "households_deduplicated")
    write_version(rejected_lines(purchases, trips, clean), root, "purchase_lines_rejected")
    facts = purchase_facts(usable_lines(purchases, clean), read_table(spark, folder, "products"),
                           people)
    return replace_table(facts, root, "purchase_facts")


def price_index_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_index(*lines_and_products(spark, folder))


def brand_repeat_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return brand_repeat_rate(*lines_and_products(spark, folder))


def promotion_uplift_job(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_uplift(*lines_and_products(spark, folder))


def private_label_drift_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store spend per household-month once; totals and deviations read it."""
    spend = household_label_spend(*lines_and_products(spark, folder))
    return private_label_drift(replace_table(spend, out or output_root(spark),
                                             "household_label_spend"))


def basket_rules_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the baskets once; counting and mining read them."""
    baskets = trip_baskets(*lines_and_products(spark, folder))
    return basket_rules(replace_table(baskets, out or output_root(spark), "trip_baskets"))
