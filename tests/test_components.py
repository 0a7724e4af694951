"""Connected components agree with union-find on generated graphs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.operators.components import connected_components

edges = st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1, max_size=25)


def _union_find(pairs) -> dict:
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in parent if find(u) == find(v)) for v in parent}


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(pairs=edges)
def test_components_match_union_find(spark, pairs):
    df = spark.createDataFrame(pairs, "src int, dst int")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _union_find(pairs)


def test_long_chain_and_null_ends(spark):
    # a path 30 -> 29 -> ... -> 0 needs several rounds; NULL ends add no vertex
    pairs = [(i + 1, i) for i in range(30)] + [(None, 7), (40, None), (41, 42)]
    df = spark.createDataFrame(pairs, "src int, dst int")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(31)}, 41: 41, 42: 41}
