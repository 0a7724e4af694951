"""Shared-bin histograms against a direct count."""

from __future__ import annotations

from decimal import Decimal

from basketlens.operators.histogram import shared_bin_histogram

M = Decimal


def _direct(rows, bins):
    values = [v for _, v in rows if v is not None]
    lo, hi = min(values), max(values)
    counts = {}
    for g, v in rows:
        if v is None:
            continue
        b = 1 if hi == lo else min(int((v - lo) * bins // (hi - lo)) + 1, bins)
        counts[(g, b)] = counts.get((g, b), 0) + 1
    return counts


def test_values_on_bounds_go_to_the_upper_bin(spark):
    # made-up spends: 0.00 to 10.00 in 4 bins puts 2.50, 5.00 and 7.50 on bounds
    rows = [(1, M("0.00")), (1, M("2.50")), (1, M("2.49")), (2, M("5.00")), (2, M("7.50")),
            (2, M("10.00")), (2, None), (None, M("9.99"))]
    df = spark.createDataFrame(rows, "g int, v decimal(12,2)")
    got = {(r.g, r.bin): r.n for r in shared_bin_histogram(df, "g", "v", bins=4).collect()}
    assert got == _direct(rows, 4)
    assert got[(1, 2)] == 1 and got[(2, 4)] == 2


def test_density_sums_to_one_per_group(spark):
    rows = [(i % 3, M(i) / 7) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, v decimal(12,2)")
    got = shared_bin_histogram(df, "g", "v", bins=7).collect()
    for g in range(3):
        assert abs(sum(r.density for r in got if r.g == g) - 1.0) < 1e-9


def test_single_value_and_no_values(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0)], "g int, v double")
    assert sorted((r.g, r.bin, r.n) for r in shared_bin_histogram(df, "g", "v").collect()) == \
        [(1, 1, 1), (2, 1, 1)]
    empty = spark.createDataFrame([(1, None)], "g int, v double")
    assert shared_bin_histogram(empty, "g", "v").count() == 0
