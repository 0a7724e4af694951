"""Suggestions against the most popular modules, on made-up households with three tastes."""

from __future__ import annotations

import collections

import numpy as np

from basketlens.plans.suggestions import module_suggestions


def test_suggestions_beat_the_most_popular_modules(spark):
    pick = np.random.default_rng(8)
    bought, later = {}, {}
    for household in range(240):
        liked = np.arange(12) + 12 * (household % 3) if household % 6 else np.arange(12) + 12
        chosen = pick.permutation(liked)
        bought[household], later[household] = set(chosen[:7]) | {int(pick.integers(36))}, set(chosen[7:])
    rows = [(h, f"module {m}", int(pick.integers(1, 9))) for h, own in bought.items() for m in own]
    got = module_suggestions(spark.createDataFrame(rows, "hh_id long, module string, n_days long")).collect()
    assert len(got) == 5 * 240 and {r.rank for r in got} == {1, 2, 3, 4, 5}
    assert not {(r.hh_id, r.module) for r in got} & {r[:2] for r in rows}
    hits = sum(int(r.module.split()[1]) in later[r.hh_id] for r in got)
    popular = [int(m.split()[1]) for m, _ in collections.Counter(r[1] for r in rows).most_common()]
    plain = sum(m in later[h] for h, own in bought.items() for m in [m for m in popular if m not in own][:5])
    assert hits > 1.5 * plain, (hits, plain)


def test_suggestions_of_few_modules(spark):
    """Households get what is left, even if that is nothing."""
    schema = "hh_id long, module string, n_days long"
    rows = [(1, "a", 2), (1, "b", 1), (2, "a", 1), (2, "b", 1), (2, "c", 1)]
    assert [(r.hh_id, r.rank, r.module) for r in module_suggestions(spark.createDataFrame(rows, schema)).collect()] == [(1, 1, "c")]
    assert module_suggestions(spark.createDataFrame([], schema)).count() == 0
