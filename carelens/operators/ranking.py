"""Sorting, top-k and ranking without funnelling rows into one task.

- ``top_k`` / ``leaderboard``: Spark plans ``orderBy().limit(k)`` as
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only
  those are merged, so numbering the k survivors is cheap.
- ``top_k_per_group``: ``row_number() <= k`` over a partitioned window; Spark
  inserts a partial per-group limit before the shuffle (``WindowGroupLimit``),
  so a hot group sends at most k rows per task.
- ``global_rank`` / ``rank_within_groups``: exact positions for every row.
  An unpartitioned window would move the whole input into one task; instead
  the rows are range-partitioned on the ordering (a hot group is split over
  many partitions), numbered inside each partition, and shifted by the row
  counts of earlier partitions, a table with one row per partition.
- ``running_totals``: the same for sums, such as the rows below each distinct score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import reliable_checkpoint


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def leaderboard(df: DataFrame, order: list[Column], k: int = 10,
                rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows numbered 1..k with no gaps or repeats."""
    best = top_k(df, order, k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(rank_col, *[c for c in best.columns])


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1 within the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
              .where(F.col(rank_col) <= k))


def _sorted_and_tagged(df: DataFrame, sort: list[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in a job of its own before the
    # shuffle; materialising the input first keeps a derived input (such as
    # a scorecard computed from all facts) from being computed twice.
    df = reliable_checkpoint(df)
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    tagged = (ranged.withColumn("_part", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()))
    # The reliable checkpoint pins the range boundaries and the in-partition
    # order, so the counting pass and the numbering pass see the same rows
    # in the same places, and a lost executor re-reads instead of re-sorting.
    return reliable_checkpoint(tagged)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` (ties broken arbitrarily but once)."""
    tagged = _sorted_and_tagged(df, order, partitions)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_mid").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: its size is bounded by the partition count.
    ranked = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return ranked.withColumn(rank_col, rank).drop("_part", "_mid", "_offset", "_first")


def rank_within_groups(df: DataFrame, groups: list[str], order: list[Column],
                       rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number the rows of every group 1..n_group in ``order``, for any group size.

    Adds ``rank_col`` and ``group_rows`` (the size of the row's group).
    """
    sort = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    tagged = _sorted_and_tagged(df, sort, partitions)
    segments = (tagged.groupBy("_part", *groups)
                      .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    before = (Window.partitionBy(*groups).orderBy("_part")
                    .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy(*groups)
    segments = (segments
                .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                .withColumn("group_rows", F.sum("_n").over(everything).cast("long"))
                .drop("_n"))
    # A group's rows are contiguous in range order, so there are at most
    # (groups + partitions) segments.
    keys = [f"_key{i}" for i in range(len(groups))]
    segments = segments.select(F.col("_part").alias("_spart"),
                               *[F.col(g).alias(k) for g, k in zip(groups, keys)],
                               "_offset", "_first", "group_rows")
    # Segments derive deterministically from the checkpointed rows, so they
    # need no checkpoint of their own.
    cond = [F.col("_part") == F.col("_spart")] + [
        F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    joined = tagged.join(segments, cond)
    rank = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")
    return (joined.withColumn(rank_col, rank)
                  .drop("_part", "_mid", "_offset", "_first", "_spart", *keys))


def running_totals(df: DataFrame, groups: list[str], order: str, value: str,
                   partitions: int | None = None) -> DataFrame:
    """For every row, the sum of ``value`` over the rows of its group that come before.

    Adds ``before`` and ``group_total``. ``order`` must differ between the rows of a
    group. A task sums the rows of one range partition, never a whole large group.
    """
    sort = [F.col(c).asc_nulls_first() for c in (*groups, order)]
    tagged = _sorted_and_tagged(df, sort, partitions)
    earlier = (Window.unboundedPreceding, -1)
    in_part = Window.partitionBy("_part", *groups).orderBy("_mid").rowsBetween(*earlier)
    by_part = Window.partitionBy(*groups).orderBy("_part").rowsBetween(*earlier)
    within = tagged.withColumn("_within", F.coalesce(F.sum(value).over(in_part), F.lit(0)))
    keys = [f"_key{i}" for i in range(len(groups))]
    # At most (groups + partitions) rows, as a group lies in neighbouring partitions.
    segments = (tagged.groupBy("_part", *groups).agg(F.sum(value).alias("_sum"))
                      .select(F.col("_part").alias("_spart"), *[F.col(g).alias(k) for g, k in zip(groups, keys)],
                              F.coalesce(F.sum("_sum").over(by_part), F.lit(0)).alias("_offset"),
                              F.sum("_sum").over(Window.partitionBy(*groups)).alias("group_total")))
    match = [F.col("_part") == F.col("_spart")] + [
        F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    return (within.join(segments, match)
                  .withColumn("before", F.col("_offset") + F.col("_within"))
                  .drop("_part", "_mid", "_within", "_spart", "_offset", *keys))
