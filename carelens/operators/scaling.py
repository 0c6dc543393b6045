"""Per-group bounds and min-max scaling onto a 0-100 scale.

Bounds are one aggregate over the whole input (partial aggregation before
the shuffle, so a hot group costs nothing extra) and are joined back, never
computed with a window: a window partitioned by a few large groups would put
each group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exact import ratio_units_sql, units_to_decimal_sql


def group_bounds(df: DataFrame, by: str, value: str = "score") -> DataFrame:
    """Minimum, maximum and range of ``value`` per ``by``.

    Returns ``by, min_score, max_score, score_range``; the range is 0 for a
    constant group and NULL only when the group has no values.
    """
    return (df.groupBy(by)
              .agg(F.min(value).alias("min_score"), F.max(value).alias("max_score"))
              .withColumn("score_range", F.expr("max_score - min_score")))


def scaled_units_sql(value: str, lo: str, hi: str, higher_is_better: bool,
                     places: int = 3, fits_long: bool = True) -> str:
    """Integer units (``10**-places``) of the 0-100 scaled score, as SQL text.

    ``100 * (x - lo) / (hi - lo)`` (or ``(hi - x)`` when lower is better),
    rounded half away from zero; NULL when ``hi == lo``. Inputs are whole
    numbers. With at most ten digits the arithmetic fits a BIGINT; pass
    ``fits_long=False`` for longer ones.
    """
    distance = f"({value} - {lo})" if higher_is_better else f"({hi} - {value})"
    units = ratio_units_sql(f"{distance} * 100", f"({hi} - {lo})", 0, places, fits_long=fits_long)
    return f"CASE WHEN {hi} > {lo} THEN {units} END"


def _in_list(column: str, values) -> str:
    values = list(values)
    if not values:
        return "FALSE"
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


def minmax_scale(df: DataFrame, bounds: DataFrame, by: str, value: str,
                 higher: list[str], lower: list[str], places: int = 3,
                 broadcast_bounds: bool = False) -> DataFrame:
    """Scale ``value`` per group onto 0-100 using precomputed ``bounds``.

    Rows of groups in ``higher`` scale up, rows in ``lower`` scale down;
    other rows and constant groups get NULL. Returns ``df`` with ``value``
    replaced by a ``decimal(13, places)``. Pass ``broadcast_bounds=True``
    only when the bounds are known to be small (for example, filtered to a
    fixed list of groups).
    """
    b = bounds.select(by, F.col("min_score").alias("_lo"), F.col("max_score").alias("_hi"))
    if broadcast_bounds:
        b = F.broadcast(b)
    units = (f"CASE WHEN {_in_list(by, higher)} "
             f"THEN {scaled_units_sql(value, '_lo', '_hi', True, places)} "
             f"WHEN {_in_list(by, lower)} "
             f"THEN {scaled_units_sql(value, '_lo', '_hi', False, places)} END")
    return (df.join(b, by, "left")
              .withColumn(value, F.expr(units_to_decimal_sql(units, 13, places)))
              .drop("_lo", "_hi"))
