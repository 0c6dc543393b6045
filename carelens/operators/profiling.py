"""Profiles of text columns: gaps, markers, distinct values and the most frequent value.

All columns of all tables are profiled in one pass. Cells are first counted per
column and value, partly in the tasks that read them, so a value that fills a
column costs no more than a rare one, and each value is examined only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_cells(df: DataFrame, columns: list[str], keep=()) -> DataFrame:
    """One row per row and column of ``df``: the ``keep`` columns, ``column_name, value``."""
    return df.select(*keep, *columns).unpivot(list(keep), columns, "column_name", "value")


def profile_columns(tables: dict[str, DataFrame], columns: dict[str, list[str]], marker: str,
                    number_sql: str) -> DataFrame:
    """One row per table and text column, also for columns of empty tables.

    ``marker`` is the text of a missing value, in lower case. ``number_sql`` is not null
    for a ``value`` that is a number.
    """
    cells = reduce(DataFrame.unionByName, [
        column_cells(df, columns[name]).select(F.lit(name).alias("table_name"), "column_name", "value")
        for name, df in tables.items()])
    values = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    def rows_where(test: str) -> str:
        return f"coalesce(sum(CASE WHEN {test} THEN n END), 0)"

    found = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.expr(rows_where("value IS NULL")).alias("nulls"),
        F.expr(rows_where(r"translate(value, ' \t\r\n', '') = ''")).alias("blank"),
        F.expr(rows_where(f"lower(trim(value)) = '{marker}'")).alias("unavailable"),
        F.expr(rows_where(f"({number_sql}) IS NOT NULL")).alias("numbers"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).cast("long").alias("min_length"),
        F.max(F.length("value")).cast("long").alias("max_length"),
        # The greatest count first, then the least text.
        F.expr("min(CASE WHEN value IS NOT NULL THEN struct(-n AS n, value AS value) END)").alias("top"))
    names = [(t, c) for t in tables for c in columns[t]]
    every = cells.sparkSession.createDataFrame(names, "table_name string, column_name string")
    counts = ["rows", "nulls", "blank", "unavailable", "numbers", "distinct_values"]
    return every.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        "min_length", "max_length", F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count"))
