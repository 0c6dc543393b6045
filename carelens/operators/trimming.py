"""Iterative outlier trimming of per-group scaling bounds.

Each pass computes every group's mean m and population deviation sd over
its kept values and drops the values with |x - m| > 3 sd, until a pass drops
nothing. The test runs on whole numbers: with n values, S1 their sum and S2
the sum of their squares, it is (n x - S1)^2 > 9 (n S2 - S1^2), so a value
exactly 3 deviations away stays. The kept values of a group always form an
interval, so the per-group state is its smallest and largest kept value, and
each pass that goes on removes at least one value.

The passes run over a value histogram (group, value, rows) instead of the
raw rows: its size is bounded by the distinct values per group, not by the
data, and it is checkpointed once, as is the small state after every pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exact import ratio_units_sql, units_to_double_sql
from carelens.session import reliable_checkpoint


def trimmed_bounds(df: DataFrame, by: str, value: str = "score", width: int = 3) -> DataFrame:
    """Per group: kept and removed counts, min, max and exact mean of kept values.

    ``value`` holds whole numbers; NULLs are left out.
    """
    big = "DECIMAL(38,0)"
    hist = reliable_checkpoint(df.where(F.col(value).isNotNull()).groupBy(by, F.col(value).alias("_v"))
                                 .agg(F.count(F.lit(1)).alias("_rows")))
    totals = hist.groupBy(by).agg(F.sum("_rows").alias("_total"))
    kept = hist
    distance = "(_n * _v - _s1)"
    while True:
        stats = kept.groupBy(by).agg(
            F.expr(f"CAST(sum(_rows) AS {big})").alias("_n"),
            F.expr(f"CAST(sum(_rows * _v) AS {big})").alias("_s1"),
            F.expr(f"CAST(sum(CAST(_rows * _v AS {big}) * _v) AS {big})").alias("_s2"))
        near = (kept.join(stats, by)
                    .where(f"{distance} * {distance} <= {int(width) ** 2} * (_n * _s2 - _s1 * _s1)"))
        bounds = reliable_checkpoint(
            near.groupBy(by, "_n", "_s1")
                .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum("_rows").alias("_left")))
        if bounds.where("_left < _n").isEmpty():
            break
        kept = hist.join(bounds.select(by, "_lo", "_hi"), by).where("_v BETWEEN _lo AND _hi").drop("_lo", "_hi")
    mean = units_to_double_sql(ratio_units_sql("_s1", "_n", 0, 5), 5)
    return (bounds.join(totals, by)
                  .select(by, F.col("_left").alias("kept"), (F.col("_total") - F.col("_left")).alias("removed"),
                          F.col("_lo").alias("min_score"), F.col("_hi").alias("max_score"),
                          F.expr(mean).alias("mean")))
