"""Who the loyal households are: demographics of a cohort of households.

A cohort is a set of household ids. Members are matched to the household
table with a left join, so a member without a record still shows up (with
NULL attributes) and a member with repeated records shows up once per record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import ratio
from basketlens.operators.dedupe import one_per_key
from basketlens.plans import loyalty
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table

HOUSEHOLD_COLUMNS = ["hh_id", "hh_race", "hh_is_latinx", "hh_zip_code", "hh_state",
                     "hh_income", "hh_size", "hh_residence_type"]
# Attributes compared between a cohort and the whole panel.
PROFILE_ATTRIBUTES = ["hh_race", "hh_is_latinx", "hh_size", "hh_income",
                      "hh_residence_type", "hh_state"]


def cohort_households(cohort: DataFrame, households: DataFrame) -> DataFrame:
    """The household record of each distinct member; all NULL when it has none.

    Records of members are found with a semi join from the household table,
    whose side adaptive execution can split when one household is stored many
    times; members without any record add one row of NULLs each.
    """
    members = cohort.select(F.col("hh_id").alias("member")).distinct()
    records = households.join(members, households["hh_id"] == members["member"], "left_semi")
    missing = members.join(households.select("hh_id").distinct(),
                           members["member"] == F.col("hh_id"), "left_anti")
    nulls = missing.select(*(F.lit(None).cast(households.schema[c].dataType).alias(c)
                             for c in HOUSEHOLD_COLUMNS))
    return records.select(*HOUSEHOLD_COLUMNS).unionByName(nulls)


def cohort_by(cohort: DataFrame, households: DataFrame, attribute: str) -> DataFrame:
    """``<attribute>, n_households``: members per stored attribute value.

    Only members with a record are counted, so unmatched members add 0 to the
    NULL group; for ``hh_state`` every joined row counts, so each unmatched
    member adds 1 to the NULL group. A member counts once per record: records
    are counted per (household, value) before the join, so a household stored
    many times reaches it as one row with its count, not as all of its copies.
    """
    members = cohort.select(F.col("hh_id").alias("member")).distinct()
    records = households.groupBy("hh_id", attribute).agg(F.count(F.lit(1)).alias("records"))
    joined = members.join(records, members["member"] == records["hh_id"], "left")
    per_row = F.coalesce(F.col("records"), F.lit(1)) if attribute == "hh_state" \
        else F.col("records")
    return joined.groupBy(attribute).agg(
        F.coalesce(F.sum(per_row), F.lit(0)).alias("n_households"))


def cohort_counts(cohorts: dict[str, DataFrame], households: DataFrame,
                  attributes: list[str] | None = None) -> DataFrame:
    """``cohort, attribute, value, n_households``: ``cohort_by`` for several cohorts and attributes at once.

    Values are text. The household table is read once and meets the members once.
    """
    attributes = attributes or PROFILE_ATTRIBUTES
    members = reduce(DataFrame.unionByName, (
        members.select(F.lit(name).alias("cohort"), F.col("hh_id").alias("member")).distinct()
        for name, members in cohorts.items()))
    records = households.groupBy("hh_id", *attributes).agg(F.count(F.lit(1)).alias("records"))
    unmatched = {"hh_state": F.lit(1)}
    cells = F.explode(F.array(*(
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"),
                 F.coalesce("records", unmatched.get(a, F.lit(0))).alias("n"))
        for a in attributes)))
    return (members.join(records, F.col("member") == F.col("hh_id"), "left")
            .select("cohort", cells.alias("cell")).groupBy("cohort", "cell.attribute", "cell.value")
            .agg(F.sum("cell.n").alias("n_households")))


def cohort_vs_population(cohort: DataFrame, households: DataFrame,
                         attributes: list[str] | None = None) -> DataFrame:
    """``attribute, value, cohort_share, population_share, lift`` per value.

    The population is one record per household; the cohort is the population
    records of its members. Values are compared as text, NULL a value. The
    per-attribute totals are window sums over the small aggregated table.
    """
    attributes = attributes or PROFILE_ATTRIBUTES
    population = one_per_key(households, ["hh_id"])
    members = cohort.select("hh_id").distinct().withColumn("in_cohort", F.lit(1))
    flagged = population.join(members, "hh_id", "left")
    long = flagged.select(
        "in_cohort",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
            for a in attributes])).alias("kv"),
    ).select("kv.attribute", "kv.value", "in_cohort")
    counts = long.groupBy("attribute", "value").agg(
        F.count("in_cohort").alias("n_cohort"), F.count("*").alias("n_population"))
    per_attribute = Window.partitionBy("attribute")
    cohort_share = ratio("n_cohort", F.sum("n_cohort").over(per_attribute))
    population_share = ratio("n_population", F.sum("n_population").over(per_attribute))
    shares = counts.select("attribute", "value", cohort_share.alias("cohort_share"),
                           population_share.alias("population_share"))
    return shares.withColumn("lift", F.try_divide("cohort_share", "population_share"))


# ---- jobs over a panel folder -------------------------------------------------

def _single(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.single_retailer_loyalists(read_table(spark, folder, "trips")).select("hh_id")


def _top2(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.loyalist_cohort(read_table(spark, folder, "trips"))


def _households(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "households")


def cohort_households_single_job(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    """Store the members once; finding their records and their absence both read them."""
    members = replace_table(_single(spark, folder), out or output_root(spark), "cohort_members")
    return cohort_households(members, _households(spark, folder))


def cohort_households_top2_job(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    """Store the members once; finding their records and their absence both read them."""
    members = replace_table(_top2(spark, folder), out or output_root(spark), "cohort_members")
    return cohort_households(members, _households(spark, folder))


def cohort_by_race_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_single(spark, folder), _households(spark, folder), "hh_race")


def cohort_by_latinx_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_single(spark, folder), _households(spark, folder), "hh_is_latinx")


def cohort_by_size_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_single(spark, folder), _households(spark, folder), "hh_size")


def cohort_by_income_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_single(spark, folder), _households(spark, folder), "hh_income")


def cohort_by_residence_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_single(spark, folder), _households(spark, folder), "hh_residence_type")


def cohort_by_state_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_single(spark, folder), _households(spark, folder), "hh_state")


def cohort_by_race_top2_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_top2(spark, folder), _households(spark, folder), "hh_race")


def cohort_by_latinx_top2_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_top2(spark, folder), _households(spark, folder), "hh_is_latinx")


def cohort_by_size_top2_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_top2(spark, folder), _households(spark, folder), "hh_size")


def cohort_by_income_top2_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_top2(spark, folder), _households(spark, folder), "hh_income")


def cohort_by_residence_top2_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_top2(spark, folder), _households(spark, folder), "hh_residence_type")


def cohort_by_state_top2_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_by(_top2(spark, folder), _households(spark, folder), "hh_state")


def cohort_vs_population_job(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_vs_population(_top2(spark, folder), _households(spark, folder))
