"""Aggregate expressions for correlation and straight-line fits.

Spark's ``corr`` raises a division-by-zero error under ANSI mode when a
column is constant. These forms return NULL instead and only use rows where
both inputs are present, so every statistic sees the same pairs. Inputs and
outputs are Spark SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pairs(x: str, y: str):
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    return (f"CASE WHEN {both} THEN CAST({x} AS DOUBLE) END",
            f"CASE WHEN {both} THEN CAST({y} AS DOUBLE) END")


def pair_count_sql(x: str, y: str) -> str:
    """Aggregate: number of rows where both inputs are present."""
    xs, _ = _pairs(x, y)
    return f"count({xs})"


def pearson_sql(x: str, y: str) -> str:
    """Aggregate: Pearson correlation over complete pairs.

    NULL with fewer than two pairs or when either side is constant; clamped
    to [-1, 1] against floating-point overshoot.
    """
    xs, ys = _pairs(x, y)
    r = f"try_divide(covar_pop({xs}, {ys}), stddev_pop({xs}) * stddev_pop({ys}))"
    return (f"CASE WHEN count({xs}) >= 2 AND {r} IS NOT NULL "
            f"THEN greatest(-1.0D, least(1.0D, {r})) END")


def ols_slope_sql(x: str, y: str) -> str:
    """Aggregate: least-squares slope of ``y`` on ``x`` over complete pairs."""
    xs, ys = _pairs(x, y)
    return f"CASE WHEN count({xs}) >= 2 THEN try_divide(covar_pop({xs}, {ys}), var_pop({xs})) END"


def ols_intercept_sql(x: str, y: str) -> str:
    """Aggregate: least-squares intercept of ``y`` on ``x`` over complete pairs."""
    xs, ys = _pairs(x, y)
    return (f"CASE WHEN count({xs}) >= 2 THEN "
            f"avg({ys}) - try_divide(covar_pop({xs}, {ys}), var_pop({xs})) * avg({xs}) END")


def pearson(x: str, y: str) -> Column:
    return F.expr(pearson_sql(x, y))
