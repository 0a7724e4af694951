"""Strict text-to-type parsing for the CSV loaders.

A field that is empty, ``NA`` or ``NaN`` is a missing value. Any other field
must parse as its column's type, otherwise the load fails: a silently NULLed
id or amount would change every count computed later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that mean "missing" in the delivered CSV files.
NULL_MARKERS = ("", "NA", "NaN")

# A number as text: sign, digits with at most one point, and an exponent.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def null_markers_to_null(c: Column) -> Column:
    """The field, or NULL when it is one of the missing-value markers."""
    return F.when(~c.isin(*NULL_MARKERS), c)


def _fail(name: str, raw: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot parse column {name}: "), raw))


def _decimals_within(raw: Column, scale: int) -> Column:
    """The number text has at most ``scale`` decimals, judged by its digits.

    The last digit other than 0 tells how many decimals are written; an exponent
    moves the point by as many places. A cast can't tell: it rounds ``1e-30`` to 0.
    """
    whole = F.regexp_extract(raw, r"^[+-]?(\d*)", 1)
    fraction = F.regexp_extract(raw, r"\.(\d*?)0*(?:[eE]|\z)", 1)
    trailing = F.length(F.regexp_extract(whole, r"(0*)\z", 1))
    written = F.when(fraction != "", F.length(fraction)).otherwise(-trailing)
    shift = F.when(raw.rlike("[eE]"), F.regexp_extract(raw, r"[eE](.*)\z", 1).try_cast("int")).otherwise(0)
    zero = ~F.concat(whole, fraction).rlike("[1-9]")
    return raw.rlike(NUMBER) & F.coalesce(zero | (written - shift <= scale), F.lit(False))


def _judged(raw: Column, data_type: T.DataType, scale: int) -> Column:
    """A number in any notation, or NULL if it isn't one or has more decimals than its type.

    Few fields need it. As a function of an array's element it stays out of the code that runs for
    every row, which would otherwise be too long for the JVM to compile.
    """
    def exact(text: Column) -> Column:
        return F.when(_decimals_within(text, scale), text.try_cast("decimal(38,8)").try_cast(data_type))

    return F.get(F.transform(F.array(raw), exact), F.lit(0))


def parse_field(raw: Column, name: str, data_type: T.DataType) -> Column:
    """Parse one text field into ``data_type`` or raise on malformed text.

    Integers may be written as ``12.0`` or ``1e+05``: they go through an exact
    decimal and must have no fraction. Money must have at most two decimals.
    Dates must be ``yyyy-mm-dd``. Plainly written numbers, nearly all of a delivery,
    are told by one pattern and cast directly.
    """
    if isinstance(data_type, T.StringType):
        return raw
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        value = (F.when(raw.rlike(r"^-?\d+(\.0+)?\z"), F.substring_index(raw, ".", 1).try_cast(data_type))
                 .otherwise(_judged(raw, data_type, 0)))
    elif isinstance(data_type, T.DecimalType):
        value = (F.when(raw.rlike(rf"^-?\d+(\.\d{{1,{data_type.scale}}})?\z"), raw.try_cast(data_type))
                 .otherwise(_judged(raw, data_type, data_type.scale)))
    elif isinstance(data_type, T.DoubleType):
        number = raw.try_cast("double")
        value = F.when(raw.rlike(NUMBER) & (F.abs(number) < float("inf")), number)
    elif isinstance(data_type, T.DateType):
        value = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}\z"), raw.try_cast("date"))
    else:
        raise TypeError(f"no parser for {data_type}")
    return F.when(raw.isNotNull(), F.coalesce(value, _fail(name, raw).cast(data_type)))
