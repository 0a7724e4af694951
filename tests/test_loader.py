"""CSV loading: position binding, missing markers, strict parsing, commits."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.functions.parsing import parse_field
from basketlens.sources.loader import PANEL_TABLES, append_csv, committed_loads, load_tables, read_loaded_table, read_panel_csv
from basketlens.sources.schemas import SCHEMAS

# Made-up delivery rows for the test: quoted commas and quotes, white space,
# leading zeros, the three missing markers and integers written as 12.0.
TRIPS_CSV = """,hh_id,trip_date,retailer,store_code,store_zip3,total_spent,trip_id
0,10,2004-01-05,7,123,012,12.30,1
1,NA,2004-01-06,NaN,0," 0a,""b"" ",,2
2,11,,8,NA,NaN,-3.00,3
3,11,,8,NA,NaN,-3.00,3
4,1.2e+01,2004-02-29,9.0,5,100,9999.99,4
"""

PURCHASES_CSV = """,trip_id,quantity,price_paid,coupon_value,deal_flag,prod_id
0,1,12.0,1.50,0.00,0,77
1,1,NA,,NaN,1,78
"""


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_trips_csv_loads_typed_rows(spark, scratch):
    path = _write(scratch, "trips.csv", TRIPS_CSV)
    target = os.path.join(scratch, "trips")
    result = append_csv(spark, path, "trips", target)
    assert result.rows_appended == 5 and not result.skipped
    rows = sorted(tuple(r) for r in read_loaded_table(spark, target, "trips").collect())
    assert rows == [
        (1, 10, dt.date(2004, 1, 5), 7, 123, "012", Decimal("12.30")),
        (2, None, dt.date(2004, 1, 6), None, 0, ' 0a,"b" ', None),
        (3, 11, None, 8, None, None, Decimal("-3.00")),
        (3, 11, None, 8, None, None, Decimal("-3.00")),
        (4, 12, dt.date(2004, 2, 29), 9, 5, "100", Decimal("9999.99")),
    ]


def test_integer_written_with_fraction_zero(spark, scratch):
    path = _write(scratch, "purchases.csv", PURCHASES_CSV)
    target = os.path.join(scratch, "purchases")
    append_csv(spark, path, "purchases", target)
    rows = sorted(tuple(r) for r in read_loaded_table(spark, target, "purchases").collect())
    assert rows == [(1, 77, 12, Decimal("1.50"), Decimal("0.00"), 0),
                    (1, 78, None, None, None, 1)]


@pytest.mark.parametrize("name,text,value", [
    # made-up fields: an exponent moves the point, so it decides how many decimals a number has
    ("hh_id", "1e+05", 100000), ("hh_id", "120e-1", 12), ("hh_id", "1.50e1", 15), ("hh_id", "0e-30", 0),
    ("hh_id", "-7.000", -7), ("total_spent", "1.5e-1", Decimal("0.15")), ("total_spent", "12.300", Decimal("12.30")),
    ("total_spent", "1200e-4", Decimal("0.12")), ("amount", "2.5e-3", 0.0025),
    *((name, text, None) for name in ("hh_id", "total_spent") for text in (
        "1e-30", "10.000000001", "12d", "1.5e-9", "1e-99999999999", "1e30", " 1", "1\n", "0x1F", "1e", ".", "--1")),
    ("hh_id", "15e-1", None), ("total_spent", "1.5e-2", None), ("amount", "12d", None), ("amount", "1e999", None),
])
def test_numbers_parse_exactly_or_fail(spark, name, text, value):
    kind = {f.name: f.dataType for schema in SCHEMAS.values() for f in schema}[name]
    row = spark.createDataFrame([(text,)], "field string").select(parse_field(F.col("field"), name, kind))
    if value is None:
        with pytest.raises(Exception, match="cannot parse column"):
            row.collect()
    else:
        assert row.first()[0] == value


@pytest.mark.parametrize("bad_line", [
    "0,10,2004-13-05,7,123,012,12.30,1",   # no 13th month
    "0,10,2004-01-05,seven,123,012,12.30,1",
    "0,10,2004-01-05,7,123,012,12.305,1",  # money with three decimals
    "0,10.5,2004-01-05,7,123,012,12.30,1",  # id with a fraction
    "0,1e-30,2004-01-05,7,123,012,12.30,1",  # id that a cast would round to 0
    "0,10,2004-01-05,7,123,012,1e-30,1",
])
def test_unparseable_value_fails_the_load(spark, scratch, bad_line):
    header = TRIPS_CSV.splitlines()[0]
    path = _write(scratch, "bad.csv", f"{header}\n{bad_line}\n")
    target = os.path.join(scratch, "bad")
    with pytest.raises(Exception):
        append_csv(spark, path, "trips", target)
    assert committed_loads(spark, target) == {}


@pytest.mark.parametrize("name", PANEL_TABLES)
def test_row_code_is_short_enough_to_be_compiled(spark, scratch, capsys, name):
    """The JVM only interprets methods of over 8,000 bytes, which makes a load many times slower."""
    read_panel_csv(spark, _write(scratch, f"{name}.csv", "header\n"), name).explain("codegen")
    shown = capsys.readouterr().out
    assert "WholeStageCodegen" in shown
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", shown))


def test_same_load_id_commits_once(spark, scratch):
    paths = {"trips": _write(scratch, "trips.csv", TRIPS_CSV),
             "purchases": _write(scratch, "purchases.csv", PURCHASES_CSV)}
    root = os.path.join(scratch, "tables")
    first = {r.table_name: r.n_rows for r in load_tables(spark, paths, root, "day1").collect()}
    again = {r.table_name: r.n_rows for r in load_tables(spark, paths, root, "day1").collect()}
    assert first == again == {"trips": 5, "purchases": 2}
    later = {r.table_name: r.n_rows for r in load_tables(spark, paths, root, "day2").collect()}
    assert later == {"trips": 10, "purchases": 4}


def test_uncommitted_load_is_invisible(spark, scratch):
    path = _write(scratch, "trips.csv", TRIPS_CSV)
    target = os.path.join(scratch, "trips")
    append_csv(spark, path, "trips", target, load_id="a")
    # a write that stopped before its commit mark
    spark.range(3).write.parquet(os.path.join(target, "load-b-partial"))
    os.remove(os.path.join(target, "load-b-partial", "_SUCCESS"))
    assert set(committed_loads(spark, target)) == {"a"}
    assert read_loaded_table(spark, target, "trips").count() == 5
    resumed = append_csv(spark, path, "trips", target, load_id="b")
    assert resumed.rows_appended == 5
    assert read_loaded_table(spark, target, "trips").count() == 10
