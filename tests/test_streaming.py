"""Streaming jobs over hand-built trip and purchase files, stopped and restarted.

Each test writes a first delivery, runs the query until it has processed the
files, writes a second delivery with late and repeated rows, and runs the
query again from the same checkpoint. The results must equal the batch jobs
over all delivered rows.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from basketlens.plans.loyalty import retailer_spend
from basketlens.streaming.sinks import ChangeLog, compact_change_log, current_values

D = dt.date
M = Decimal

# Made-up trips. Household 1 shops in January and December, so it has one long
# gap until trip 5 arrives late and splits it; trip 2 arrives twice, once after
# the restart; household 3 only has a trip without a date; trip 7 has no
# household and trip 8 no retailer or spend.
FIRST = [
    (1, 1, D(2004, 1, 5), 10, 100, "012", M("20.00")),
    (2, 1, D(2004, 1, 20), 11, 101, "012", M("5.50")),
    (3, 1, D(2004, 12, 1), 10, 100, "012", M("7.25")),
    (4, 2, D(2004, 3, 3), 10, 102, "345", M("-1.00")),
    (6, 3, None, 12, 0, None, M("3.00")),
]
SECOND = [
    (2, 1, D(2004, 1, 20), 11, 101, "012", M("5.50")),
    (5, 1, D(2004, 6, 15), 11, 101, "012", M("12.00")),
    (7, None, D(2004, 6, 1), 10, 100, "012", M("1.00")),
    (8, 2, D(2004, 3, 9), None, 102, "345", None),
    (9, 2, D(2003, 11, 30), 10, 102, "345", M("4.00")),
]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up purchase lines; product 50 is the popular one, line repeats count.
LINES_FIRST = [(1, 50, 2, M("3.00"), M("0.00"), 0), (1, 50, 2, M("3.00"), M("0.00"), 0),
               (2, 51, None, None, None, 1)]
LINES_SECOND = [(3, 50, 1, M("1.50"), M("0.50"), 1), (4, 52, 4, M("8.00"), None, 0),
                (5, 50, None, M("2.00"), M("0.00"), 0)]


def test_change_log_snapshot_then_later_batches(spark, scratch):
    log = ChangeLog(os.path.join(scratch, "log"))
    schema = "k bigint, v bigint"
    log(spark.createDataFrame([(1, 10), (2, 20)], schema), 0)
    log(spark.createDataFrame([(1, 11)], schema), 1)
    compact_change_log(spark, log.path, ["k"])
    log(spark.createDataFrame([(2, 22), (3, 30)], schema), 2)
    log(spark.createDataFrame([(2, 99)], schema), 1)  # a replayed batch writes nothing
    assert _bag(current_values(spark, log.path, ["k"])) == [(1, 11), (2, 22), (3, 30)]
