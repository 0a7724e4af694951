"""Column expressions for the panel's conventions.

Thresholds on money are compared in exact decimal arithmetic: with doubles the
order of a sum can move a household across an 80% line.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The panel's observation window: 366 dates, both ends included.
WINDOW_START = dt.date(2003, 12, 27)
WINDOW_END = dt.date(2004, 12, 26)

# Brand text that marks a private-label (store brand) product.
PRIVATE_LABEL_BRAND = "CTL BR"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_of(date="trip_date") -> Column:
    """Month of year, 1 to 12; the year is ignored."""
    return F.month(_col(date))


def decimal_literal(value) -> Column:
    """An exact decimal literal, e.g. 0.8 as DECIMAL(1,1), never a double."""
    d = value if isinstance(value, Decimal) else Decimal(str(value))
    return F.lit(d)


def exceeds_share(part, total, share, strict: bool = True) -> Column:
    """``part > share * total`` (or ``>=``) compared exactly in decimal."""
    bound = _col(total) * decimal_literal(share)
    return _col(part) > bound if strict else _col(part) >= bound


def income_group(income="hh_income", cuts=(10, 20)) -> Column:
    """Bucket an income code: 1 up to the first cut, 2 up to the second, ...

    Cuts are inclusive upper bounds; a NULL code stays NULL.
    """
    c = _col(income)
    expr = None
    for group, cut in enumerate(cuts, start=1):
        expr = F.when(c <= cut, group) if expr is None else expr.when(c <= cut, group)
    return expr.when(c > cuts[-1], len(cuts) + 1)


def is_private_label(brand="brand", label: str = PRIVATE_LABEL_BRAND) -> Column:
    """Brand equals ``label`` ignoring case only; white space is not trimmed."""
    return F.lower(_col(brand)) == F.lower(F.lit(label))


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0.

    Sums are kept exact and cast to double only for the one division.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round_half_up_ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Non-negative integer ratio rounded half up, computed in integers.

    ``floor(10^p * n / d + 1/2) = (2 * 10^p * n + d) div (2 * d)``, so ties such
    as 41/40 round up exactly instead of through a binary fraction.
    """
    scale = 10 ** places
    return (F.expr(f"({2 * scale} * {numerator} + {denominator}) div (2 * {denominator})")
            / F.lit(float(scale)))
