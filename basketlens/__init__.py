"""Household shopping-panel analytics on Spark.

The package turns four panel tables (households, products, trips and purchase
lines) into the analyses a retail-panel team runs: dataset profiles, shopping
cadence and lapses, retailer loyalty, cohort demographics, private-label share
and spending by income group. Every analysis is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans it and the work
runs on the executors.
"""

from basketlens.session import build_session, output_root
from basketlens.sources.tables import Panel, read_panel

__all__ = ["Panel", "build_session", "output_root", "read_panel"]
