"""Per-group histograms on bins shared by all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shared_bin_histogram(values: DataFrame, group: str, value: str, bins: int = 20) -> DataFrame:
    """Count ``value`` per ``group`` in ``bins`` equal-width bins over the global range.

    The range is the minimum and maximum over all groups, fetched once as two
    values before the counting pass. Bin ``b`` (1-based) holds values from
    ``low + (b-1) * width`` up to the next bound; a value on a bound goes to the upper bin and the
    maximum to the last bin. Bin numbers are settled with exact decimal
    comparisons when ``value`` is a decimal, so a value on a bound is never
    moved by rounding. Only non-empty bins are returned: ``group, bin, bin_low,
    bin_high, n, density`` with density = n / the group's value count.
    """
    present = values.select(group, value).where(F.col(value).isNotNull())
    # the two bin edges are fetched once; binning then compares against exact literals
    low, high = present.agg(F.min(value), F.max(value)).first()
    if low is None:
        return values.sparkSession.createDataFrame(
            [], f"{group} {values.schema[group].dataType.simpleString()}, bin int, "
                "bin_low double, bin_high double, n bigint, density double")
    lo = F.lit(low)
    span = F.lit(high - low)
    offset = (F.col(value) - lo) * F.lit(bins)
    # first guess in floating point, then corrected with exact comparisons:
    # value is at or above bound k exactly when offset >= k * span
    guess = F.floor(offset.cast("double") / span.cast("double")).cast("long")
    below = offset < guess * span
    above = offset >= (guess + 1) * span
    k = F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)
    bin_no = (F.lit(1) if high == low else F.least(k + 1, F.lit(bins))).cast("int")
    counts = present.groupBy(group, bin_no.alias("bin")).agg(F.count("*").alias("n"))
    width = span.cast("double") / bins
    per_group = Window.partitionBy(group)
    return counts.select(
        group,
        "bin",
        (lo.cast("double") + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo.cast("double") + F.col("bin") * width).alias("bin_high"),
        "n",
        (F.col("n") / F.sum("n").over(per_group)).alias("density"),
    )
