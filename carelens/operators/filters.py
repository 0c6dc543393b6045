"""Projections, derived columns and row filters.

Thin, column-parameterised helpers over single Spark calls. Filters on
columns that pass through unchanged from a scan (such as ``measure_id``) are
pushed by Catalyst into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep, order and rename columns: ``{old: new}`` in output order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def derive_column(df: DataFrame, name: str, expr: str | Column) -> DataFrame:
    """Add a column (or replace one in place) from an expression."""
    return df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every one of ``cols`` is present."""
    return df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))


def filter_in_list(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly."""
    return df.where(F.col(col).isin(list(values)))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches a SQL LIKE pattern (``_`` and ``%`` are wildcards)."""
    return df.where(F.col(col).like(pattern))


def case_when(condition: str, value: str) -> Column:
    """``value`` where ``condition`` holds, otherwise NULL."""
    return F.expr(f"CASE WHEN {condition} THEN {value} END")
