"""Physical plans of the batch analyses: no Cartesian product or nested-loop
join, no row-at-a-time Python function, and no window without a partition key,
which would pull a whole table into one task."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.plans.cube import spend_cube
from basketlens.sources.schemas import HOUSEHOLDS, PRODUCTS

MODULES = ["profile", "cadence", "loyalty", "cohorts", "private_label", "quality", "summary",
           "segments", "lapse", "lines", "loyalist_mix", "report"]
FORBIDDEN = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"}


def _seq(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def plan_nodes(plan):
    """Every physical node, including those of subqueries and adaptive plans."""
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.inputPlan())
        stack.extend(_seq(node.children()))
        stack.extend(_seq(node.subqueries()))


def _jobs():
    for name in MODULES:
        module = importlib.import_module(f"basketlens.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn_name.endswith("_job") and fn.__module__ == module.__name__:
                yield f"{name}.{fn_name}", fn


JOBS = dict(_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_distributed(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan()
    for node in plan_nodes(plan):
        assert node.nodeName() not in FORBIDDEN, f"{name}: {node.nodeName()}"
        if node.nodeName() == "Window":
            assert not node.partitionSpec().isEmpty(), f"{name}: {node.toString()}"


def test_check_sees_an_unpartitioned_window(spark):
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    windows = [n for n in plan_nodes(df._jdf.queryExecution().executedPlan())
               if n.nodeName() == "Window"]
    assert windows and windows[0].partitionSpec().isEmpty()


def test_check_reaches_windows_of_the_analyses(spark, data_root):
    df = JOBS["loyalty.concentrated_spend_job"](spark, os.path.join(data_root, "sf0.001"))
    windows = [n for n in plan_nodes(df._jdf.queryExecution().executedPlan())
               if n.nodeName() == "Window"]
    assert windows and all(not w.partitionSpec().isEmpty() for w in windows)


def test_subtotals_of_the_cube_are_not_shuffled_per_trip_or_household(spark):
    lines = spark.sql("""select id as trip_id, id % 3 as hh_id, id as prod_id, date'2004-03-01' as trip_date, 1 as quantity,
                         cast(2 as decimal(12,2)) as price_paid from range(9)""")
    product, household = [(1, *[None] * (len(PRODUCTS) - 1))], [(1, *[None] * (len(HOUSEHOLDS) - 1))]
    found = spend_cube(lines, spark.createDataFrame(product, PRODUCTS), spark.createDataFrame(household, HOUSEHOLDS))
    shuffles = [n.toString().split("\n")[0] for n in plan_nodes(found._jdf.queryExecution().executedPlan()) if n.nodeName() == "Exchange"]
    assert any("hh_id" in s for s in shuffles)
    assert not any("by_" in s and ("hh_id" in s or "trip_id" in s) for s in shuffles)
    total = found.where("grouped_by = ''").first()
    assert (total.n_lines, total.n_trips, total.n_households, total.spend) == (9, 9, 3, 18)
