"""Reusable DataFrame operators the analyses are built from."""

from basketlens.operators.combine import one_row
from basketlens.operators.components import connected_components
from basketlens.operators.dedupe import one_per_key
from basketlens.operators.histogram import shared_bin_histogram
from basketlens.operators.merge import latest_per_key, merge_by_key

__all__ = ["connected_components", "latest_per_key", "merge_by_key", "one_per_key", "one_row",
           "shared_bin_histogram"]
