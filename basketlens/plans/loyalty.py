"""Retailer loyalty: how much of each household's spend one or two retailers take.

Everything starts from ``retailer_spend``: spend per household, month and
retailer beside the household's whole spend that month. A household is a
single-retailer loyalist when the same retailer takes more than 80% of its
spend in every month, and a two-retailer loyalist when its two largest
retailers together do.

Plan shape: one aggregation of trips on (hh_id, month, retailer), with partial
aggregation before the shuffle, then windows on (hh_id, month). A window
partition holds one household-month, at most one row per retailer, so a
household with a huge share of all trips still splits into small partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import WINDOW_END, WINDOW_START, exceeds_share, month_of, ratio
from basketlens.operators.combine import one_row
from basketlens.operators.components import connected_components
from basketlens.plans.quality import dedupe_trips
from basketlens.session import output_root
from basketlens.sources.store import replace_table
from basketlens.sources.tables import read_table

SHARE = 0.8
PERIODS = 12
MONEY_SUM = "decimal(22,2)"


def _household_month() -> Window:
    return Window.partitionBy("hh_id", "month")


def _spend_order() -> Window:
    """Larger spend first, NULL spend last; ties to the lower retailer code, NULL last."""
    return _household_month().orderBy(F.col("spend").desc_nulls_last(),
                                      F.col("retailer").asc_nulls_last())


def retailer_spend(trips: DataFrame) -> DataFrame:
    """``hh_id, month, retailer, spend, month_total`` for every group of trip rows.

    NULL household, month or retailer form groups of their own. ``month_total``
    is the household's spend over all retailers that month, NULL when the
    household or month is unknown.
    """
    return with_month_total(spend_by_retailer(trips))


def spend_by_retailer(trips: DataFrame) -> DataFrame:
    """``hh_id, month, retailer, spend``: summed trip spend per group of trip rows."""
    return (trips.groupBy("hh_id", month_of("trip_date").alias("month"), "retailer")
            .agg(F.sum("total_spent").alias("spend")))


def with_month_total(spend: DataFrame) -> DataFrame:
    """Add ``month_total``, the household's spend over all retailers that month."""
    known = F.col("hh_id").isNotNull() & F.col("month").isNotNull()
    total = F.when(known, F.sum("spend").over(_household_month())).cast(MONEY_SUM)
    return spend.select("hh_id", "month", "retailer", "spend", total.alias("month_total"))


def single_retailer_loyalists(trips: DataFrame, share=SHARE, periods: int = PERIODS,
                              spend: DataFrame | None = None) -> DataFrame:
    """``hh_id, retailer`` where that retailer takes more than ``share`` of the
    household's spend in exactly ``periods`` months (every month)."""
    rs = retailer_spend(trips) if spend is None else spend
    passing = rs.where(F.col("month_total").isNotNull()
                       & exceeds_share("spend", "month_total", share))
    return (passing.groupBy("hh_id", "retailer").agg(F.count("*").alias("n_months"))
            .where(F.col("n_months") == periods).select("hh_id", "retailer"))


def top_retailers(trips: DataFrame, k: int | None = 2, spend: DataFrame | None = None) -> DataFrame:
    """``retailer_spend`` rows ranked 1, 2, ... within the household-month, rank <= k.

    ``k=None`` keeps every rank. The ``rank <= k`` filter on ``row_number`` lets
    Spark stop each partition's sort after k rows.
    """
    rs = retailer_spend(trips) if spend is None else spend
    ranked = rs.withColumn("rank", F.row_number().over(_spend_order()))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def top_retailer_pairs(trips: DataFrame, spend: DataFrame | None = None) -> DataFrame:
    """One row per household-month with its two largest retailers and spends.

    The second retailer and spend are NULL in a one-retailer month. The group
    by reuses the window's partitioning, so it adds no shuffle.
    """
    top = top_retailers(trips, 2, spend)

    def at(rank: int, c: str):
        return F.max(F.when(F.col("rank") == rank, F.col(c)))

    return top.groupBy("hh_id", "month").agg(
        at(1, "retailer").alias("retailer_1"),
        at(2, "retailer").alias("retailer_2"),
        at(1, "spend").alias("spend_1"),
        at(2, "spend").alias("spend_2"),
        F.max("month_total").alias("month_total"),
    )


def concentrated_months(trips: DataFrame, share=SHARE, spend: DataFrame | None = None) -> DataFrame:
    """Household-months whose top two retailers take more than ``share`` of spend.

    A missing second retailer adds 0; a NULL top spend never qualifies.
    """
    pairs = top_retailer_pairs(trips, spend)
    pair_spend = F.col("spend_1") + F.coalesce(F.col("spend_2"), F.lit(0))
    return pairs.where(F.col("month_total").isNotNull()
                       & exceeds_share(pair_spend, "month_total", share))


def concentrated_spend(trips: DataFrame, share=SHARE, spend: DataFrame | None = None) -> DataFrame:
    """The rank-1 and rank-2 retailer rows of every concentrated household-month.

    The pair's spend is a window sum over the at most two ranked rows, on the
    same partitioning as the ranking, so no join back is needed.
    """
    top = top_retailers(trips, 2, spend)
    pair_spend = F.sum("spend").over(_household_month())
    return (top.withColumn("pair_spend", pair_spend)
            .where(F.col("month_total").isNotNull()
                   & exceeds_share("pair_spend", "month_total", share))
            .select("hh_id", "month", "retailer", "spend", "month_total"))


def two_retailer_loyalists(trips: DataFrame, share=SHARE, periods: int = PERIODS,
                           same_pair: bool = False,
                           concentrated: DataFrame | None = None) -> DataFrame:
    """``hh_id`` of households concentrated on two retailers in every month.

    By default the pair may change from month to month; ``same_pair=True`` also
    requires exactly two distinct retailers over the whole year.
    """
    cs = concentrated_spend(trips, share) if concentrated is None else concentrated
    per = concentration_by_household(cs)
    keep = F.col("n_months") == periods
    if same_pair:
        keep = keep & (F.col("n_retailers") == 2)
    return per.where(keep).select("hh_id")


def concentration_by_household(concentrated: DataFrame) -> DataFrame:
    """``hh_id, n_months, n_retailers``: concentrated months and the distinct
    retailers of their top pairs, per household of ``concentrated_spend`` rows.

    Months are counted as bits of one integer, which combines inside each map
    task before the shuffle.
    """
    months = F.bit_count(F.bit_or(F.expr("shiftleft(1, month)")))
    return concentrated.groupBy("hh_id").agg(months.alias("n_months"),
                                             F.count_distinct("retailer").alias("n_retailers"))


def loyalist_cohort(trips: DataFrame, share=SHARE, periods: int = PERIODS,
                    spend: DataFrame | None = None,
                    concentrated: DataFrame | None = None) -> DataFrame:
    """Distinct ``hh_id`` loyal to one retailer or to a pair."""
    rs = retailer_spend(trips) if spend is None else spend
    cs = concentrated_spend(trips, share, rs) if concentrated is None else concentrated
    single = single_retailer_loyalists(trips, share, periods, rs).select("hh_id")
    pair = two_retailer_loyalists(trips, share, periods, concentrated=cs)
    return single.unionByName(pair).distinct()


def loyalist_spend_detail(trips: DataFrame, share=SHARE, periods: int = PERIODS,
                          cohort: DataFrame | None = None,
                          concentrated: DataFrame | None = None) -> DataFrame:
    """Concentrated retailer rows of every cohort member; a member without any
    gets one row of NULLs beside its ``hh_id``."""
    cs = concentrated_spend(trips, share) if concentrated is None else concentrated
    members = loyalist_cohort(trips, share, periods, concentrated=cs) if cohort is None else cohort
    return members.join(cs, "hh_id", "left").select(
        "hh_id", "month", "retailer", "spend", "month_total")


def loyalists_per_retailer(members: DataFrame) -> DataFrame:
    """Distinct loyal households per retailer (NULL retailer a value)."""
    return members.groupBy("retailer").agg(F.count_distinct("hh_id").alias("n_households"))


def retailer_share_of_wallet(trips: DataFrame) -> DataFrame:
    """``retailer, n_households, spend, wallet, share_of_wallet`` per known retailer.

    Over one row per trip id with a known household: ``spend`` is what the
    retailer's shoppers spent there, ``wallet`` what the same households spent
    anywhere, trips to unknown retailers included, and ``share_of_wallet`` the part of
    their wallet the retailer captures. Spend is summed per (household,
    retailer) inside each map task first; each household's wallet is a window
    over its at most one row per retailer, so no household, however active,
    brings more rows than there are retailers.
    """
    known = dedupe_trips(trips.where(F.col("hh_id").isNotNull()))
    per = known.groupBy("hh_id", "retailer").agg(F.sum("total_spent").alias("spend"))
    with_wallet = per.withColumn("wallet", F.sum("spend").over(Window.partitionBy("hh_id")))
    totals = with_wallet.where(F.col("retailer").isNotNull()).groupBy("retailer").agg(
        F.count(F.lit(1)).alias("n_households"),
        F.sum("spend").cast(MONEY_SUM).alias("spend"),
        F.sum("wallet").cast(MONEY_SUM).alias("wallet"))
    return totals.withColumn("share_of_wallet", ratio("spend", "wallet"))


def retailer_switching(trips: DataFrame) -> DataFrame:
    """``hh_id, n_months, n_switches, first_retailer, last_retailer`` per household.

    Over one row per trip id with a known household and retailer and a date in
    the observation window, a household's main retailer in a month is the one with the most spend (ties
    to the lower code, NULL spend last). ``n_switches`` counts the shopped
    months whose main retailer differs from that of the household's previous
    shopped month, in calendar order: December of the first and of the second
    year are two months.

    After spend is summed per (household, month, retailer), one shuffle by
    household feeds every later step: the month's main retailer is the first
    row of each month in a household window ordered by month and spend, the
    previous month's comes from a second window on the same partitioning, and
    the per-household counts group on it too. A window holds at most thirteen
    months times the household's retailers.
    """
    known = dedupe_trips(trips.where(F.col("hh_id").isNotNull() & F.col("retailer").isNotNull()
                                     & F.col("trip_date").between(WINDOW_START, WINDOW_END)))
    spend = (known.groupBy("hh_id", F.trunc("trip_date", "MM").alias("month"), "retailer")
             .agg(F.sum("total_spent").alias("spend")))
    by_spend = Window.partitionBy("hh_id").orderBy(
        "month", F.col("spend").desc_nulls_last(), F.col("retailer").asc())
    first_of_month = F.coalesce(F.lag("month").over(by_spend) != F.col("month"), F.lit(True))
    main = (spend.withColumn("_main", first_of_month).where(F.col("_main"))
            .select("hh_id", "month", "retailer"))
    previous = F.lag("retailer").over(Window.partitionBy("hh_id").orderBy("month"))
    moves = main.withColumn("_previous", previous)
    return moves.groupBy("hh_id").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(F.col("_previous").isNotNull() & (F.col("_previous") != F.col("retailer")))
        .alias("n_switches"),
        F.min_by("retailer", "month").alias("first_retailer"),
        F.max_by("retailer", "month").alias("last_retailer"))


def monthly_shoppers(trips: DataFrame, periods: int = PERIODS,
                     spend: DataFrame | None = None) -> DataFrame:
    """``hh_id, n_months`` of households with trips in exactly ``periods`` months.

    Months are counted as bits of one integer per household, an aggregate
    that combines inside each map task before the shuffle. Pass a stored
    ``retailer_spend`` to count from it instead of reading the trips again.
    """
    visits = trips.select("hh_id", month_of("trip_date").alias("month")) if spend is None else spend
    months = F.bit_count(F.bit_or(F.expr("shiftleft(1, month)")))
    return (visits.where(F.col("hh_id").isNotNull() & F.col("month").isNotNull())
            .groupBy("hh_id").agg(months.cast("bigint").alias("n_months"))
            .where(F.col("n_months") == periods))


def loyalty_rate(trips: DataFrame, share=SHARE, periods: int = PERIODS,
                 spend: DataFrame | None = None) -> DataFrame:
    """Percentage of every-month shoppers in each loyalist group.

    Rows ``single`` (single-retailer loyalists) and ``top2`` (the whole cohort).
    Pass a stored ``retailer_spend`` to count from it instead of recomputing.
    """
    rs = retailer_spend(trips) if spend is None else spend
    monthly = monthly_shoppers(trips, periods, rs).select("hh_id")
    groups = {
        "single": single_retailer_loyalists(trips, share, periods, rs).select("hh_id").distinct(),
        "top2": loyalist_cohort(trips, share, periods, rs),
    }
    n_monthly = monthly.agg(F.count("*").alias("n_monthly"))
    rows = None
    for name, members in groups.items():
        loyal = members.join(monthly, "hh_id", "left_semi").agg(F.count("*").alias("n_loyal"))
        row = one_row(loyal, n_monthly).select(F.lit(name).alias("cohort"), "n_loyal", "n_monthly")
        rows = row if rows is None else rows.unionByName(row)
    return rows.withColumn("pct", ratio(F.col("n_loyal") * 100, "n_monthly"))


def average_share_loyalists(trips: DataFrame, k: int = 1, share=SHARE,
                            periods: int = PERIODS) -> DataFrame:
    """Every-month shoppers whose top ``k`` retailers take at least ``share`` of
    their whole-year spend; ``share`` column is that top-k fraction.

    The reading of "at least 80% on average" over the year, against the
    month-by-month test of the loyalist groups.
    """
    monthly = monthly_shoppers(trips, periods).select("hh_id")
    per = (trips.groupBy("hh_id", "retailer").agg(F.sum("total_spent").alias("spend"))
           .join(monthly, "hh_id", "left_semi"))
    order = Window.partitionBy("hh_id").orderBy(F.col("spend").desc_nulls_last(),
                                                F.col("retailer").asc_nulls_last())
    ranked = per.withColumn("rank", F.row_number().over(order))
    totals = ranked.groupBy("hh_id").agg(
        F.sum("spend").alias("total"),
        F.sum(F.when(F.col("rank") <= k, F.col("spend"))).alias("top"))
    return (totals.where((F.col("total") > 0) & exceeds_share("top", "total", share, strict=False))
            .select("hh_id", ratio("top", "total").alias("share")))


def retailer_components(trips: DataFrame, share=SHARE, periods: int = PERIODS) -> DataFrame:
    """Groups of retailers that pair-loyal households combine.

    Two retailers are linked when a two-retailer loyalist has them as its top
    pair in a concentrated month; groups follow links transitively and are
    named by their smallest retailer code.
    """
    rs = retailer_spend(trips)
    months = concentrated_months(trips, share, rs)
    loyal = two_retailer_loyalists(trips, share, periods, concentrated=concentrated_spend(trips, share, rs))
    edges = (months.join(loyal, "hh_id", "left_semi")
             .where(F.col("retailer_1").isNotNull() & F.col("retailer_2").isNotNull())
             .select(F.col("retailer_1").alias("src"), F.col("retailer_2").alias("dst"))
             .distinct())
    return (connected_components(edges)
            .select(F.col("vertex").cast("int").alias("retailer"),
                    F.col("component").cast("int").alias("component")))


# ---- jobs over a panel folder -------------------------------------------------

def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def retailer_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return retailer_spend(_trips(spark, folder))


def single_retailer_loyalists_job(spark: SparkSession, folder: str) -> DataFrame:
    return single_retailer_loyalists(_trips(spark, folder))


def top_retailers_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_retailers(_trips(spark, folder))


def top_retailer_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_retailer_pairs(_trips(spark, folder))


def concentrated_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return concentrated_months(_trips(spark, folder))


def concentrated_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return concentrated_spend(_trips(spark, folder))


def two_retailer_loyalists_job(spark: SparkSession, folder: str) -> DataFrame:
    return two_retailer_loyalists(_trips(spark, folder))


def two_retailer_loyalists_same_pair_job(spark: SparkSession, folder: str) -> DataFrame:
    return two_retailer_loyalists(_trips(spark, folder), same_pair=True)


def loyalist_cohort_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The cohort, written as a table so later reads start from it."""
    cohort = loyalist_cohort(_trips(spark, folder))
    return replace_table(cohort, out or output_root(spark), "loyalist_cohort")


def loyalist_spend_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return loyalist_spend_detail(_trips(spark, folder))


def loyalists_per_retailer_single_job(spark: SparkSession, folder: str) -> DataFrame:
    return loyalists_per_retailer(single_retailer_loyalists(_trips(spark, folder)))


def loyalists_per_retailer_top2_job(spark: SparkSession, folder: str) -> DataFrame:
    return loyalists_per_retailer(loyalist_spend_detail(_trips(spark, folder)))


def monthly_shoppers_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_shoppers(_trips(spark, folder))


def loyalty_rate_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store retailer spend once; both loyalist groups are found from it."""
    trips = _trips(spark, folder)
    rs = replace_table(retailer_spend(trips), out or output_root(spark), "retailer_spend")
    return loyalty_rate(trips, spend=rs)


def average_share_loyalists_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_share_loyalists(_trips(spark, folder))


def retailer_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return retailer_components(_trips(spark, folder))


def retailer_share_of_wallet_job(spark: SparkSession, folder: str) -> DataFrame:
    return retailer_share_of_wallet(read_table(spark, folder, "trips"))


def retailer_switching_job(spark: SparkSession, folder: str) -> DataFrame:
    return retailer_switching(read_table(spark, folder, "trips"))
