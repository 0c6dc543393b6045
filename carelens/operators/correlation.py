"""Pairwise correlation between the groups of a long table.

Input rows are (entity, item, value). Each entity is first reduced to one
mean value per item, so an entity contributes at most one row per distinct
item no matter how many raw rows it has. Entities are then joined with
themselves on the entity key to form item pairs: the pairs per entity are
bounded by the square of the number of distinct items (the measure catalog),
never by the data size. Per-pair sums are aggregated partially before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.stats import pearson_sql


def entity_item_means(df: DataFrame, entity: str, item: str, value: str) -> DataFrame:
    return df.groupBy(entity, item).agg(F.avg(F.col(value).cast("double")).alias("_v"))


def pairwise_correlation(df: DataFrame, entity: str, item: str, value: str,
                         names=("measure_a", "measure_b"), count_name: str = "entities"
                         ) -> DataFrame:
    """Per item pair a < b: entities reporting both and the Pearson correlation."""
    means = entity_item_means(df, entity, item, value)
    a = means.select(entity, F.col(item).alias(names[0]), F.col("_v").alias("_x"))
    b = means.select(entity, F.col(item).alias(names[1]), F.col("_v").alias("_y"))
    pairs = a.join(b, entity).where(F.col(names[0]) < F.col(names[1]))
    return pairs.groupBy(*names).agg(F.count(F.lit(1)).alias(count_name),
                                     F.expr(pearson_sql("_x", "_y")).alias("correlation"))
