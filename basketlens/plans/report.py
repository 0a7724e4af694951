"""The year's answers in one run: every small result listed in reading order.

Each report is an aggregate of a few rows (months, retailers, attribute codes),
so ordering one takes a single small task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.plans import cadence, cohorts, loyalty, private_label
from basketlens.session import output_root
from basketlens.sources.store import replace_table, write_version
from basketlens.sources.tables import Panel, read_panel

COHORT_ATTRIBUTES = {"race": "hh_race", "latinx": "hh_is_latinx", "size": "hh_size",
                     "income": "hh_income", "residence": "hh_residence_type", "state": "hh_state"}
SMALLEST_FIRST = "cohort_by_latinx_top2"


def _items(report: str, result: DataFrame, by_value: bool) -> DataFrame:
    """``result`` in the common layout: up to two keys, then its last column as the value."""
    keys, value = [c for c in result.columns[:-1] if not c.startswith("n_")], result.columns[-1]
    columns = [F.lit(report).alias("report"), F.col(value).cast("double").alias("value")]
    sign = 1 if report == SMALLEST_FIRST else -1
    columns.append((F.col(value) * sign if by_value else F.lit(None)).cast("double").alias("rank"))
    for i in (1, 2):
        key = F.col(keys[i - 1]) if len(keys) >= i else F.lit(None)
        text = len(keys) < i or isinstance(result.schema[keys[i - 1]].dataType, T.StringType)
        columns += [key.cast("string").alias(f"item_{i}"),
                    (F.lit(None) if text else key).cast("double").alias(f"number_{i}")]
    return result.select(*columns)


def list_reports(by_value: dict[str, DataFrame], by_key: dict[str, DataFrame]) -> DataFrame:
    """``report, position, item_1, item_2, value``: the rows of all results in order.

    Results in ``by_value`` show the largest value first, those in ``by_key``
    follow their keys; numbers sort as numbers and missing keys come last.
    """
    parts = [_items(name, df, True) for name, df in by_value.items()]
    parts += [_items(name, df, False) for name, df in by_key.items()]
    order = Window.partitionBy("report").orderBy(*(F.col(c).asc_nulls_last() for c in (
        "rank", "number_1", "item_1", "number_2", "item_2")))
    return (reduce(DataFrame.unionByName, parts).withColumn("position", F.row_number().over(order))
            .select("report", "position", "item_1", "item_2", "value"))


def _cohort_by(counts: DataFrame, group: str, attribute: str, households: DataFrame) -> DataFrame:
    return counts.where((F.col("cohort") == group) & (F.col("attribute") == attribute)).select(
        F.col("value").cast(households.schema[attribute].dataType).alias(attribute), "n_households")


def yearly_report(panel: Panel, spend: DataFrame, single: DataFrame, top2: DataFrame,
                  counts: DataFrame) -> DataFrame:
    """All reports; ``spend`` is ``retailer_spend``, ``single`` and ``top2`` the loyalist groups,
    ``counts`` their ``cohort_counts``."""
    households, products, trips, purchases = (panel.households, panel.products, panel.trips,
                                              panel.purchases)
    by_value = {f"cohort_by_{name}_{group}": _cohort_by(counts, group, attribute, households)
                for group in ("single", "top2") for name, attribute in COHORT_ATTRIBUTES.items()}
    by_value |= {
        "loyalists_per_retailer_single": loyalty.loyalists_per_retailer(single),
        "loyalists_per_retailer_top2": loyalty.loyalists_per_retailer(
            loyalty.loyalist_spend_detail(trips, cohort=top2, concentrated=loyalty.concentrated_spend(
                trips, spend=spend))),
        "private_label_by_department": private_label.private_label_by_department(products)}
    lines = (trips, purchases, products)
    return list_reports(by_value, {
        "avg_items_per_month": cadence.avg_items_per_month(trips, purchases),
        "avg_trips_per_month": cadence.avg_trips_per_month(trips),
        "private_label_quantity_share": private_label.private_label_quantity_share(*lines),
        "private_label_share_by_income": private_label.private_label_share_by_income(
            households, *lines),
        "grocery_spend_by_income": private_label.grocery_spend_by_income(households, *lines),
        "loyalty_rate": loyalty.loyalty_rate(trips, spend=spend),
        "lapsed_household_count": cadence.lapsed_household_count(trips)})


def export_reports(report: DataFrame, root: str) -> str:
    """One CSV with a header per report, in a folder named after it, rows in order."""
    in_order = report.repartition("report").sortWithinPartitions("report", "position")
    return write_version(in_order, root, "yearly_report_csv", fmt="csv", partition_by=["report"],
                         header="true", quote='"', escape='"')


def yearly_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store what several reports share, then the report; export it and return it in order."""
    root = out or output_root(spark)
    panel = read_panel(spark, folder)
    spend = replace_table(loyalty.retailer_spend(panel.trips), root, "retailer_spend")
    single = replace_table(loyalty.single_retailer_loyalists(panel.trips, spend=spend), root,
                           "single_retailer_loyalists")
    top2 = replace_table(loyalty.loyalist_cohort(panel.trips, spend=spend), root, "loyalist_cohort")
    counts = replace_table(cohorts.cohort_counts({"single": single, "top2": top2}, panel.households),
                           root, "cohort_counts")
    report = replace_table(yearly_report(panel, spend, single, top2, counts), root, "yearly_report")
    export_reports(report, root)
    return report.orderBy("report", "position")
