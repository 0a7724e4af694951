"""Are loyal households different from all others?

Pearson's chi-square test of cohort membership by attribute value, over counts
that Spark aggregates per attribute value. Only the twelve resulting rows are
turned into probabilities on the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans import loyalty
from basketlens.plans.cohorts import PROFILE_ATTRIBUTES
from basketlens.plans.quality import dedupe_households
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table

COHORTS = ["single", "top2"]
MEASURED = ["hh_income", "hh_size"]
ALPHA = 0.05
RESULT = ("cohort string, attribute string, n_loyal bigint, n_other bigint, mean_loyal double, "
          "mean_other double, statistic double, df int, min_expected double, p_value double, "
          "different boolean")


def chi_square_tail(statistic: float, df: int) -> float:
    """Probability that a chi-square variable with ``df`` degrees exceeds ``statistic``.

    Whole degrees of freedom have a finite series: a Poisson sum for even
    ``df``, the same in half steps beside ``erfc`` for odd ones.
    """
    x = statistic / 2
    if x <= 0:
        return 1.0
    odd = df % 2
    steps = (i + odd / 2 for i in range(df // 2))
    terms = (math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in steps)
    return min((math.erfc(math.sqrt(x)) if odd else 0.0) + math.fsum(terms), 1.0)


def mix_counts(households: DataFrame, cohorts: dict[str, DataFrame]) -> DataFrame:
    """Per cohort and attribute: households on both sides, means, values, chi-square.

    A household without the attribute is left out of its row; states ignore case.
    """
    flagged = dedupe_households(households)
    for name, members in cohorts.items():
        flagged = flagged.join(members.select("hh_id").distinct().withColumn(name, F.lit(True)),
                               "hh_id", "left")
    values = F.explode(F.array(*(
        F.struct(F.lit(a).alias("attribute"), F.upper(F.col(a).cast("string")).alias("value"))
        for a in PROFILE_ATTRIBUTES)))
    sides = F.explode(F.array(*(F.struct(F.lit(name).alias("cohort"), F.col(f"n_{name}").alias("loyal"))
                                for name in cohorts)))
    cells = (flagged.select(*cohorts, values.alias("v")).where(F.col("v.value").isNotNull())
             .groupBy("v.attribute", "v.value")
             .agg(F.count(F.lit(1)).alias("n"), *(F.count(c).alias(f"n_{c}") for c in cohorts))
             .select("attribute", "value", "n", sides.alias("s"))
             .select("s.cohort", "attribute", "value", "n", "s.loyal",
                     (F.col("n") - F.col("s.loyal")).alias("other")))
    # chi-square over two rows of a table: sum of loyal^2 / n, set against the totals
    code = F.when(F.col("attribute").isin(MEASURED), F.col("value").try_cast("double"))
    return cells.groupBy("cohort", "attribute").agg(
        F.sum("loyal").alias("n_loyal"), F.sum("other").alias("n_other"),
        F.try_divide(F.sum(code * F.col("loyal")), F.sum("loyal")).alias("mean_loyal"),
        F.try_divide(F.sum(code * F.col("other")), F.sum("other")).alias("mean_other"),
        F.count(F.lit(1)).alias("n_values"), F.min("n").alias("rarest"),
        F.collect_list(F.struct("loyal", "n")).alias("cells"))


def loyalist_mix_test(households: DataFrame, cohorts: dict[str, DataFrame],
                      alpha: float = ALPHA) -> DataFrame:
    """One row per cohort and attribute: is its mix unlike that of all other households?

    ``different`` compares the p-value with ``alpha`` divided by the number of
    attributes, so that six tests of one cohort raise a false alarm with
    probability ``alpha`` at most. The means of income and size tell richer from
    poorer. Without two values or two sides there is nothing to test: NULL.
    """
    counts = mix_counts(households, cohorts)
    total = F.col("n_loyal") + F.col("n_other")
    share = F.col("n_loyal") / total
    deviation = F.aggregate("cells", F.lit(0.0), lambda acc, c: acc + F.pow(
        c["loyal"] - c["n"] * share, F.lit(2)) / c["n"])
    tested = (F.col("n_values") > 1) & (F.col("n_loyal") > 0) & (F.col("n_other") > 0)
    rows = counts.select(
        "cohort", "attribute", "n_loyal", "n_other", "mean_loyal", "mean_other",
        F.when(tested, deviation / (share * (1 - share))).alias("statistic"),
        F.when(tested, F.col("n_values") - 1).alias("df"),
        F.when(tested, F.col("rarest") * F.least(share, 1 - share)).alias("min_expected"))
    found = {(r.cohort, r.attribute): r for r in rows.collect()}  # two cohorts, six attributes
    result = []
    for cohort in cohorts:
        for attribute in PROFILE_ATTRIBUTES:
            r = found.get((cohort, attribute))
            row = tuple(r)[2:] if r else (0, 0, None, None, None, None, None)
            p = None if row[4] is None else chi_square_tail(row[4], row[5])
            different = None if p is None else p < alpha / len(PROFILE_ATTRIBUTES)
            result.append((cohort, attribute, *row, None if p is None else round(p, 6), different))
    return households.sparkSession.createDataFrame(result, RESULT)


def loyalist_mix_test_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store retailer spend once; both cohorts are found from it."""
    trips = read_table(spark, folder, "trips")
    spend = replace_table(loyalty.retailer_spend(trips), out or output_root(spark), "retailer_spend")
    return loyalist_mix_test(read_table(spark, folder, "households"), {
        "single": loyalty.single_retailer_loyalists(trips, spend=spend),
        "top2": loyalty.loyalist_cohort(trips, spend=spend)})
