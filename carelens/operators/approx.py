"""Approximate aggregates with bounded memory per group.

- Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
  sketch): each task keeps a sketch per group and only sketches are
  shuffled. With ``accuracy`` A the returned value is an input value whose
  rank is within n / A of the requested rank.
- Distinct counts use ``approx_count_distinct`` (HyperLogLog++), a fixed-size
  register array per group.
- Heavy hitters use ``approx_top_k`` (a mergeable frequent-items sketch): each
  task keeps a bounded number of counters and only those are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Per group: row count and approximate quantiles of ``value`` as doubles."""
    sketch = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    return (df.groupBy(*by)
              .agg(F.count(value).alias("facts"), sketch.alias("_q"))
              .select(*by, "facts", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_distinct(df: DataFrame, by: list[str], key: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """Per group: HyperLogLog++ estimate of distinct ``key`` values, as a double."""
    return df.groupBy(*by).agg(F.approx_count_distinct(key, rsd).cast("double").alias(name))


def heavy_hitters(df: DataFrame, key: str, support: float, error: float,
                  name: str = "rows_estimate") -> DataFrame:
    """Keys holding more than ``support`` of all rows, with estimated counts.

    Every key above ``support * N`` is reported, no key at or below
    ``(support - 2 * error) * N`` is, and each estimate is within ``error * N``
    of the true count: the sketch errs by at most 3.5 / counters of all rows.
    """
    counters = math.ceil(3.5 / error)
    found = df.select(F.col(key).cast("string").alias("key")).selectExpr(
        f"approx_top_k(key, {counters}, {counters}) AS top", "count(*) AS total")
    return (found.selectExpr("total", "inline(top)")
                 .where(F.col("count") > F.col("total") * (support - error))
                 .select(F.col("item").alias(key), F.col("count").alias(name)))
