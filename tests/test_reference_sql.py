"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the regular and on the irregular data."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import basketlens.plans as plans
from basketlens.plans import reference_sql, reference_sql_names
from panel_rows import assert_same_rows, duck_rows


def _job(name: str):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"basketlens.plans.{info.name}")
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    df = _job(name)(spark, path)
    actual = [tuple(r) for r in df.collect()]
    expected = duck_rows(path, reference_sql(name))
    assert_same_rows(actual, expected)
