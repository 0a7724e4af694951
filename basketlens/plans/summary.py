"""A one-row summary of the year's shopping behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.combine import one_row
from basketlens.plans import cadence, loyalty
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table


def loyalty_summary(trips: DataFrame, spend: DataFrame | None = None,
                    concentrated: DataFrame | None = None,
                    cohort: DataFrame | None = None) -> DataFrame:
    """``n_monthly_shoppers, n_lapsed, n_single, n_two_retailer, n_same_pair, n_cohort``.

    Pass stored ``retailer_spend``, ``concentrated_spend`` and cohort tables to
    count from them instead of recomputing.
    """
    rs = loyalty.retailer_spend(trips) if spend is None else spend
    cs = loyalty.concentrated_spend(trips, spend=rs) if concentrated is None else concentrated
    members = loyalty.loyalist_cohort(trips, spend=rs, concentrated=cs) if cohort is None else cohort
    every_month = F.col("n_months") == loyalty.PERIODS
    parts = [
        loyalty.monthly_shoppers(trips, spend=rs).agg(F.count("*").alias("n_monthly_shoppers")),
        cadence.lapsed_household_count(trips).withColumnRenamed("n_households", "n_lapsed"),
        loyalty.single_retailer_loyalists(trips, spend=rs)
        .agg(F.count_distinct("hh_id").alias("n_single")),
        # both two-retailer groups from one aggregation per household
        loyalty.concentration_by_household(cs).agg(
            F.count_if(every_month).alias("n_two_retailer"),
            F.count_if(every_month & (F.col("n_retailers") == 2)).alias("n_same_pair")),
        members.agg(F.count("*").alias("n_cohort")),
    ]
    return one_row(*parts)


def loyalty_summary_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store retailer spend, concentrated spend and the cohort, then count from them."""
    root = out or output_root(spark)
    trips = read_table(spark, folder, "trips")
    rs = replace_table(loyalty.retailer_spend(trips), root, "retailer_spend")
    cs = replace_table(loyalty.concentrated_spend(trips, spend=rs), root, "concentrated_spend")
    members = replace_table(loyalty.loyalist_cohort(trips, spend=rs, concentrated=cs), root,
                            "loyalist_cohort")
    return loyalty_summary(trips, rs, cs, members)
