"""Grouped statistics built from Spark's mergeable aggregates.

Every function is a single ``groupBy().agg()``: Spark computes partial
aggregates inside each task and shuffles one row per group and task, so a
group holding a third of all rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exact import (exact_mean_of_rounded_sql, exact_mean_sql,
                                      exact_stddev_pop_sql)
from carelens.functions.stats import pearson_sql

BIG_INT = "decimal(38,0)"


def group_profile(df: DataFrame, by: str, value: str = "score") -> DataFrame:
    """Count, exact sum, exact sum of squares, maximum and minimum per group."""
    return df.groupBy(by).agg(
        F.count(value).alias("facts"),
        F.expr(f"CAST(sum({value}) AS {BIG_INT})").alias("total"),
        F.expr(f"CAST(sum(CAST({value} AS {BIG_INT}) * {value}) AS {BIG_INT})")
         .alias("total_squares"),
        F.max(value).alias("max_score"),
        F.min(value).alias("min_score"),
    )


def range_scaled_stddev(df: DataFrame, by: str, value: str = "score",
                        places: int = 5) -> DataFrame:
    """Rows per group and population deviation divided by range.

    NULL for a constant group. The value always lies in 0..0.5.
    """
    n = f"CAST(count({value}) AS DECIMAL(38,0))"
    spread = (f"({n} * sum(CAST({value} AS DECIMAL(38,0)) * {value}) "
              f"- sum({value}) * sum({value}))")
    # sqrt(n S2 - S1^2) / n is the exact population deviation before the root.
    ratio = (f"round(CASE WHEN max({value}) > min({value}) THEN "
             f"sqrt(CAST({spread} AS DOUBLE)) / (CAST(count({value}) AS DOUBLE) * "
             f"CAST(max({value}) - min({value}) AS DOUBLE)) END, {places})")
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("count"),
                              F.expr(ratio).alias("variability"))


def distinct_count_by(df: DataFrame, by: list[str] | str, key: str,
                      name: str = "providers") -> DataFrame:
    """Number of distinct ``key`` values per group (repeats count once)."""
    by = [by] if isinstance(by, str) else by
    return df.groupBy(*by).agg(F.count_distinct(key).alias(name))


def mean_and_spread(df: DataFrame, by: list[str], value: str, count_name: str | None = None,
                    rounded_input: bool = True, places: int = 5) -> DataFrame:
    """Exact mean (``score``) and population deviation (``stddev``) per group.

    ``rounded_input`` means the values are doubles already rounded to
    ``places``; otherwise ``value`` is a whole-number decimal.
    """
    mean = (exact_mean_of_rounded_sql(value, places) if rounded_input
            else exact_mean_sql(value, 0, places))
    spread = exact_stddev_pop_sql(value, places if rounded_input else 0, places,
                                  rounded_double=rounded_input)
    aggs = [F.expr(mean).alias("score"), F.expr(spread).alias("stddev")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*by).agg(*aggs)


def correlate(df: DataFrame, x: str, y: str, places: int | None = 3,
              by: list[str] | None = None) -> DataFrame:
    """Pearson correlation of two columns over complete pairs, optionally per group."""
    r = pearson_sql(x, y)
    r = f"round({r}, {places})" if places is not None else r
    return df.groupBy(*(by or [])).agg(F.expr(r).alias("correlation"))
