"""How purchases follow each other: after a price change, around deals, and from
one shopping day to the next."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import WINDOW_END, WINDOW_START, ratio
from basketlens.plans.lines import lines_and_products
from basketlens.session import output_root
from basketlens.sources.store import replace_table

SPELL_GAP = 7
SPELL_SPAN = 28
MIN_SUPPORT = Decimal("0.005")


def _departments(products: DataFrame) -> DataFrame:
    return products.where(F.col("department").isNotNull()).select("prod_id", F.upper("department").alias("department"))


def price_response(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``department, price_change, n_purchases, units, previous_units, units_ratio, mean_days``.

    Each purchase (a household's lines of one product on one day) against the same
    household's last one before, by whether the unit price went up, down or stayed
    the same. Prices are compared exactly, by cross-multiplying. A household buys a
    product on 366 days at most, so the look back stays in small groups; lines are dealt
    out by these groups once, for the daily sums and the look back. Results are summed
    per product before they meet the departments.
    """
    bought = (lines.where((F.col("quantity") > 0) & (F.col("price_paid") > 0))
              .select("hh_id", "prod_id", "trip_date", "quantity", "price_paid").repartition("hh_id", "prod_id").groupBy("hh_id", "prod_id", "trip_date")
              .agg(F.sum("quantity").alias("units"), F.sum("price_paid").alias("paid")))
    now = F.struct("trip_date", "units", "paid")
    pairs = (bought.withColumn("before", F.lag(now).over(Window.partitionBy("hh_id", "prod_id").orderBy("trip_date")))
             .where(F.col("before").isNotNull()))
    new, old = (F.col(paid) * F.col(units).cast("decimal(15,0)")
                for paid, units in (("paid", "before.units"), ("before.paid", "units")))
    change = F.when(new > old, "up").when(new < old, "down").otherwise("same")
    totals = {"n_purchases": F.lit(1), "units": F.col("units"), "previous_units": F.col("before.units"),
              "days": F.datediff("trip_date", "before.trip_date")}
    per_product = pairs.groupBy("prod_id", change.alias("price_change")).agg(*(F.sum(c).alias(n) for n, c in totals.items()))
    return (per_product.join(_departments(products), "prod_id").groupBy("department", "price_change")
            .agg(*(F.sum(n).alias(n) for n in totals))
            .select("department", "price_change", "n_purchases", "units", "previous_units",
                    ratio("units", "previous_units").alias("units_ratio"), ratio("days", "n_purchases").alias("mean_days")))


def deal_spells(lines: DataFrame, products: DataFrame, gap: int = SPELL_GAP, span: int = SPELL_SPAN,
                start: dt.date = WINDOW_START, end: dt.date = WINDOW_END) -> DataFrame:
    """``department, n_spells, n_days, units_before, units_during, units_after, after_ratio``.

    A spell is a run of a product's deal days at one retailer, each at most ``gap``
    days after the one before; it counts if the ``span`` days on either side lie in
    the observation window. Sales are first summed per product, retailer and day, so
    a group holds 366 rows at most, and one sort of it serves every step.
    """
    days = (lines.where(F.col("retailer").isNotNull() & (F.col("quantity") > 0))
            .groupBy("prod_id", "retailer", F.datediff("trip_date", F.lit(start)).alias("day"))
            .agg(F.sum("quantity").alias("units"), F.coalesce(F.bool_or(F.col("deal_flag") != 0), F.lit(False)).alias("deal")))
    order = Window.partitionBy("prod_id", "retailer").orderBy("day")
    deal_day = F.when(F.col("deal"), F.col("day"))
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    earlier = F.last(deal_day, ignorenulls=True).over(order.rowsBetween(first, -1))
    later = F.first(deal_day, ignorenulls=True).over(order.rowsBetween(1, last))

    def sold(low: int, high: int):
        return F.coalesce(F.sum("units").over(order.rangeBetween(low, high)), F.lit(0))

    marked = days.select(
        "prod_id", "retailer", "day", "deal", (F.coalesce(F.col("day") - earlier > gap, F.lit(True))).alias("opens"),
        (F.coalesce(later - F.col("day") > gap, F.lit(True))).alias("closes"),
        sold(-span, -1).alias("before"), sold(1, span).alias("after"), sold(first, -1).alias("sold_earlier"), sold(first, 0).alias("sold"))
    opening = F.last(F.when(F.col("opens"), F.struct("day", "before", "sold_earlier")), ignorenulls=True).over(order.rowsBetween(first, 0))
    spells = (marked.where("deal").withColumn("opening", opening).where("closes")
              .where((F.col("opening.day") >= span) & (F.col("day") + span <= (end - start).days)))
    totals = {"n_spells": F.lit(1), "n_days": F.col("day") - F.col("opening.day") + 1, "units_before": F.col("opening.before"),
              "units_during": F.col("sold") - F.col("opening.sold_earlier"), "units_after": F.col("after")}
    return (spells.groupBy("prod_id").agg(*(F.sum(c).alias(n) for n, c in totals.items()))
            .join(_departments(products), "prod_id").groupBy("department").agg(*(F.sum(n).alias(n) for n in totals))
            .withColumn("after_ratio", ratio("units_after", "units_before")))


def daily_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``hh_id, number, modules``: what a household bought on each shopping day, days numbered in order."""
    modules = products.where(F.col("module").isNotNull()).select("prod_id", "module")
    baskets = (lines.where(F.coalesce(F.col("quantity") > 0, F.lit(True))).select("hh_id", "trip_date", "prod_id")
               .join(modules, "prod_id").groupBy("hh_id", "trip_date").agg(F.collect_set("module").alias("modules")))
    return baskets.select("hh_id", F.row_number().over(Window.partitionBy("hh_id").orderBy("trip_date")).alias("number"), "modules")


def purchase_sequences(baskets: DataFrame, min_support=MIN_SUPPORT) -> DataFrame:
    """``modules, n_baskets, support, confidence, lift`` of frequent sequences of two or more modules.

    A sequence occurs where consecutive baskets of a household hold its modules in
    order, and is frequent if that is so for ``min_support`` of all baskets. A
    sequence can only be frequent if the one without its last module is, so each
    round extends the places where frequent ones ended by the next basket. Rounds
    end when nothing is frequent any more. Places hold numbers for modules and
    sequences; their texts are only in the small tables of frequent ones. ``baskets``
    should be a stored table.
    """
    spark, root = baskets.sparkSession, output_root(baskets.sparkSession)
    total = baskets.count()
    least = max(math.ceil(Decimal(str(min_support)) * total), 1)

    n, enough = F.count(F.lit(1)).alias("n_baskets"), F.col("n_baskets") >= least
    single = baskets.select("hh_id", "number", F.explode("modules").alias("module"))
    known = replace_table(single.groupBy("module").agg(n).where(enough).withColumn("item", F.monotonically_increasing_id()), root, "module_baskets")
    items = replace_table(single.join(known.select("module", "item"), "module").select("hh_id", "number", "item"), root, "frequent_items")
    last = known.select("item", "module", F.col("n_baskets").alias("n_last"))
    ends = items.withColumnRenamed("item", "sequence")
    before = known.select(F.col("item").alias("sequence"), F.array("module").alias("start"), F.col("n_baskets").alias("n_before"))
    found = spark.createDataFrame([], "modules array<string>, n_baskets long, support double, confidence double, lift double")
    while not before.isEmpty():
        following = items.select("hh_id", (F.col("number") - 1).alias("number"), "item")
        places = ends.join(following, ["hh_id", "number"])
        longer = (places.groupBy("sequence", "item").agg(n).where(enough).join(before, "sequence").join(last, "item")
                  .withColumn("modules", F.array_append("start", F.col("module"))).withColumn("longer", F.monotonically_increasing_id()))
        longer = replace_table(longer, root, "frequent_sequences")
        confidence = ratio("n_baskets", "n_before")
        found = found.unionByName(longer.select("modules", "n_baskets", (F.col("n_baskets") / F.lit(total)).alias("support"),
                                                confidence.alias("confidence"), (confidence * total / F.col("n_last")).alias("lift")))
        ends = replace_table(places.join(longer.select("sequence", "item", "longer"), ["sequence", "item"])
                             .select("hh_id", (F.col("number") + 1).alias("number"), F.col("longer").alias("sequence")), root, "sequence_ends")
        before = longer.select(F.col("longer").alias("sequence"), F.col("modules").alias("start"), F.col("n_baskets").alias("n_before"))
    return found


def price_response_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_response(*lines_and_products(spark, folder))


def deal_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    return deal_spells(*lines_and_products(spark, folder))


def purchase_sequences_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the baskets once; every round reads them."""
    baskets = daily_baskets(*lines_and_products(spark, folder, repeats=True))
    return purchase_sequences(replace_table(baskets, out or output_root(spark), "daily_baskets"))
