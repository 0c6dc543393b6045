"""Data-quality checks on raw and curated tables.

Each check aggregates before it joins: counting per key first leaves one row
per key, so a key that holds a third of all rows cannot skew the join that
follows. Grouping treats NULLs as equal to each other, which is what "same
row" means for dirty extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_missing_from(df: DataFrame, key: str, reference: DataFrame, ref_key: str | None = None,
                      count_name: str = "rows") -> DataFrame:
    """Keys of ``df`` equal to no key of ``reference``, with their row counts."""
    ref_key = ref_key or key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    known = reference.select(F.col(ref_key).alias(key)).where(F.col(key).isNotNull())
    return counts.join(known, key, "left_anti")


def repeated_rows(df: DataFrame, report: list[str], count_name: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULLs equal), seen two or more times.

    Returns the ``report`` columns of each group with its size.
    """
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) >= 2)
              .select(*report, count_name))


def duplicate_keys(df: DataFrame, key: str, rows_name: str = "rows",
                   variants_name: str = "variants") -> DataFrame:
    """Keys listed in two or more rows: their row count and distinct-row count."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(key)
                   .agg(F.sum("_copies").cast("long").alias(rows_name),
                        F.count(F.lit(1)).alias(variants_name))
                   .where(F.col(rows_name) >= 2))


def arrival_report(df: DataFrame, by: list[str], ts: str, cutoff: str) -> DataFrame:
    """Rows, rows at or after ``cutoff`` and first/last arrival per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(ts) >= F.lit(cutoff).cast("timestamp"), True)).alias("late_rows"),
        F.min(ts).alias("first_received"),
        F.max(ts).alias("last_received"),
    )
