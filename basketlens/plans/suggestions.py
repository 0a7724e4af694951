"""Product modules that a household hasn't bought yet but probably would.

Households and modules get short vectors (implicit-feedback matrix factorisation,
Spark ML) from the number of days on which one bought the other. Households that buy
alike end up with similar vectors, and the modules closest to a household's vector
are suggested.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.plans.lines import lines_and_products
from basketlens.session import output_root
from basketlens.sources.store import replace_table

SUGGESTED = 5
RANK, ITERATIONS, REGULARISATION, CONFIDENCE = 8, 10, 1.0, 1.0


def module_days(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``hh_id, module, n_days``: on how many days a household bought a module.

    Repeated lines change nothing. One shuffle by household and module serves finding the days and counting them.
    """
    modules = products.where(F.col("module").isNotNull()).select("prod_id", "module")
    days = (lines.where(F.coalesce(F.col("quantity") > 0, F.lit(True))).select("hh_id", "trip_date", "prod_id")
            .join(modules, "prod_id").select("hh_id", "module", "trip_date").repartition("hh_id", "module").distinct())
    return days.groupBy("hh_id", "module").agg(F.count(F.lit(1)).alias("n_days"))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """``values`` with consecutive numbers from 0, as Spark ML needs small ids.

    A row's number is its place in its partition of the stored table plus the sizes of
    the partitions before, so only one row per partition is ordered.
    """
    tagged = values.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    sizes = tagged.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.join(sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")), "part")
            .select(*values.columns, (F.col("before") + F.col("place")).cast("int").alias(name)))


def module_suggestions(bought: DataFrame, k: int = SUGGESTED) -> DataFrame:
    """``hh_id, rank, module, score``: each household's ``k`` best modules that it hasn't bought.

    ``bought`` is ``module_days``, stored. The best modules of a household include some that it
    already buys, so longer lists are asked for until all have ``k`` left, or every module
    was looked at: households that buy much take part in more rounds, the others in one.
    """
    spark, root = bought.sparkSession, output_root(bought.sparkSession)
    people, modules = (replace_table(_numbered(replace_table(bought.select(c).distinct(), root, f"{c}_values"), n), root, n)
                       for c, n in (("hh_id", "household"), ("module", "item")))
    pairs = replace_table(bought.join(people, "hh_id").join(modules, "module").select("household", "item", "n_days"), root, "household_items")
    result = "household int, rank int, item int, score float"
    n_modules, found = modules.count(), spark.createDataFrame([], result)
    if n_modules:
        model = ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=7,
                    userCol="household", itemCol="item", ratingCol="n_days").fit(pairs)
        best = Window.partitionBy("household").orderBy(F.desc("score"), "item")
        waiting, asked = people.select("household"), 8 * k
        while not waiting.isEmpty():
            listed = model.recommendForUserSubset(waiting, min(asked, n_modules)).select("household", F.explode("recommendations").alias("r"))
            new = (listed.select("household", "r.item", F.col("r.rating").alias("score")).join(pairs, ["household", "item"], "left_anti")
                   .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("household", "rank", "item", "score"))
            new = replace_table(new, root, "suggested_items")
            done = new.where(F.col("rank") == k).select("household") if asked < n_modules else waiting
            found = found.unionByName(new.join(done, "household", "left_semi"))
            waiting, asked = replace_table(waiting.join(done, "household", "left_anti"), root, "households_waiting"), 4 * asked
    return found.join(people, "household").join(modules, "item").select("hh_id", "rank", "module", "score")


def module_suggestions_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Suggestions for every household with a purchase line."""
    bought = module_days(*lines_and_products(spark, folder, repeats=True))
    return module_suggestions(replace_table(bought, out or output_root(spark), "module_days"))
