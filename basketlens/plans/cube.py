"""Spend by department, category, month and income with every subtotal, and what
private label would save."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import income_group, is_private_label, month_of, ratio
from basketlens.plans.lines import lines_and_products
from basketlens.plans.quality import dedupe_households
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table

MONEY_SUM = "decimal(22,2)"
CUBE = ["department", "category", "month", "income_group"]
SUMS = ["n_lines", "units", "spend", "private_label_spend"]


def _with_subtotals(rows: DataFrame, names: list[str]) -> DataFrame:
    """Each row once for every selection of ``names``; the others are NULL and ``by_<name>`` false."""
    kept = F.explode(F.array(*(F.struct(*(F.lit(on).alias(f"by_{n}") for n, on in zip(names, chosen)))
                               for chosen in itertools.product([True, False], repeat=len(names)))))
    return rows.withColumn("_kept", kept).select(
        *(c for c in rows.columns if c not in names), "_kept.*", *(F.when(F.col(f"_kept.by_{n}"), F.col(n)).alias(n) for n in names))


def _name(counted: str, chosen) -> str:
    return "_".join([counted, *(c for c in CUBE if c in chosen)])


def _counted_once(rows: DataFrame, counted: str, within: list[str], *orders: list[str]) -> DataFrame:
    """For every beginning of an order, a column that is 1 on one row per value of ``within`` and those columns, else 0."""
    for order in orders:
        window, own = Window.partitionBy(*within).orderBy(*order), {}
        for n in range(len(order) + 1):
            values = F.struct(F.lit(0), *order[:n])
            own.setdefault(_name(counted, order[:n]), F.when(values.eqNullSafe(F.lag(values).over(window)), 0).otherwise(1))
        rows = rows.select("*", *(flag.alias(name) for name, flag in own.items() if name not in rows.columns))
    return rows


def spend_cube(lines: DataFrame, products: DataFrame, households: DataFrame) -> DataFrame:
    """``grouped_by``, the columns of ``CUBE``, ``n_lines, n_trips, n_households, units, spend, private_label_spend``.

    One row per selection of the four columns (``grouped_by`` names it) and
    combination of values; ``households`` has one row per id. Distinct trips and
    households are counted without a distinct count: one row of each trip or
    household stands for it, for every selection another. A trip lies in one month
    and one household, and a household has one income, so these marks add up. Lines
    are dealt out by household once, and only the finest cells are multiplied by
    the subtotals.
    """
    paid = F.coalesce("price_paid", F.lit(0).cast("decimal(12,2)"))
    kinds = products.select("prod_id", F.upper("department").alias("department"), "category",
                            F.coalesce(is_private_label("brand"), F.lit(False)).alias("own"))
    incomes = households.select("hh_id", income_group("hh_income").alias("income_group"))
    detail = (lines.select("trip_id", "hh_id", "prod_id", month_of("trip_date").alias("month"),
                           F.coalesce("quantity", F.lit(0)).cast("long").alias("units"), paid.alias("spend"))
              .join(kinds, "prod_id", "left").drop("prod_id").repartition("hh_id")
              .withColumn("n_lines", F.lit(1)).withColumn("private_label_spend", F.when(F.col("own"), F.col("spend")).otherwise(0)).drop("own"))
    trips = _counted_once(detail, "trips", ["hh_id", "trip_id"], ["department", "category"], ["category"])

    def group(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in (*keys, "hh_id", "trip_id")))

    per_household = _counted_once(group(trips, "hh_id", "month", "department", "category"), "households", ["hh_id"],
                                  ["month", "department", "category"], ["department", "category"], ["category", "month"])
    finest = group(per_household.join(incomes, "hh_id", "left"), *CUBE)
    selected = _with_subtotals(finest, CUBE)

    def marks(counted: str, names: list[str]):
        """The marks that belong to a row's selection."""
        found = [(chosen, _name(counted, chosen)) for n in range(len(names), -1, -1) for chosen in itertools.combinations(names, n)]
        return F.coalesce(*(F.when(F.array(*(F.col(f"by_{c}") for c in names)) == F.array(*(F.lit(c in chosen) for c in names)), F.col(name))
                            for chosen, name in found))

    cells = group(selected.select(*(f"by_{c}" for c in CUBE), *CUBE, *SUMS, marks("trips", ["department", "category"]).alias("n_trips"),
                                  marks("households", ["department", "category", "month"]).alias("n_households")),
                  *(f"by_{c}" for c in CUBE), *CUBE)
    names = F.concat_ws(",", *(F.when(F.col(f"by_{n}"), F.lit(n)) for n in CUBE))
    return cells.select(names.alias("grouped_by"), *CUBE, "n_lines", "n_trips", "n_households", "units",
                        *(F.col(c).cast(MONEY_SUM).alias(c) for c in ("spend", "private_label_spend")))


def private_label_savings(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``department, brand_spend, comparable_spend, private_label_cost, saving``.

    What the content bought from brands would have cost at the private-label price
    of the same module and unit, where there is one. Lines are summed per product
    before they meet the products.
    """
    sold = (lines.where((F.col("quantity") > 0) & (F.col("price_paid") > 0))
            .groupBy("prod_id").agg(F.sum("quantity").alias("quantity"), F.sum("price_paid").alias("spend")))
    complete = F.expr("brand is not null and department is not null and module is not null and units is not null "
                      "and amount > 0 and amount < double('Infinity')")
    kinds = products.where(complete).select("prod_id", F.upper("department").alias("department"), "module", "units", "amount",
                                            is_private_label("brand").alias("own"))
    content = (sold.join(kinds, "prod_id").withColumn("content", F.col("quantity") * F.col("amount"))
               .groupBy("department", "module", "units", "own").agg(F.sum("spend").alias("spend"), F.sum("content").alias("content")))
    prices = (content.where("own").groupBy("module", "units")
              .agg((F.sum("spend").cast("double") / F.sum("content")).alias("price")))
    brands = content.where(~F.col("own")).join(prices, ["module", "units"], "left")
    known = F.col("price").isNotNull()
    money = F.lit(0).cast(MONEY_SUM)
    return brands.groupBy("department").agg(
        F.sum("spend").cast(MONEY_SUM).alias("brand_spend"),
        F.coalesce(F.sum(F.when(known, F.col("spend"))).cast(MONEY_SUM), money).alias("comparable_spend"),
        F.coalesce(F.sum(F.col("content") * F.col("price")), F.lit(0.0)).alias("private_label_cost"),
    ).withColumn("saving", 1 - ratio("private_label_cost", "comparable_spend"))


def spend_cube_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the cube as a table and return it."""
    households = dedupe_households(read_table(spark, folder, "households"))
    return replace_table(spend_cube(*lines_and_products(spark, folder), households), out or output_root(spark), "spend_cube")


def private_label_savings_job(spark: SparkSession, folder: str) -> DataFrame:
    return private_label_savings(*lines_and_products(spark, folder))
