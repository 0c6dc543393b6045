"""Keyed lookups.

Spark broadcasts a side whose size in bytes is small, also when that turns
out only at run time, and otherwise splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on one exact-text key; unknown keys drop out and
    repeated dimension keys multiply rows."""
    return facts.join(dimension, key, "inner")


def join_lookup(stats: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add lookup columns to per-key statistics; keys absent from the lookup drop out."""
    return stats.join(lookup, key, "inner")
