"""Keyed upserts where the latest arrival wins.

The winner of a key is the row with the greatest ``(received_at, score
text)`` pair, NULL lowest. ``max`` over that pair is associative,
commutative and idempotent, so merging batches in any order, in any sizes,
or merging a batch twice, always gives the same table. The aggregate runs
partially inside every task, so a key with many versions is reduced before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.sources.sinks import VERSION, needs_compaction, read_layers, write_change, write_whole


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str],
                   carry: list[str] | None = None) -> DataFrame:
    """One row per key: the ``order`` and ``carry`` columns of its greatest row.

    ``order`` columns are compared in turn (NULL lowest); ``carry`` columns
    ride along from the winning row.
    """
    carry = carry or []
    winner = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_w")
    return (rows.groupBy(*keys).agg(winner)
                .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + carry]))


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: list[str],
                 order: list[str], carry: list[str] | None = None) -> DataFrame:
    """The keyed table after applying ``batch`` to ``current`` (may be None)."""
    columns = keys + order + (carry or [])
    rows = batch.select(*columns)
    if current is not None:
        rows = current.select(*columns).unionByName(rows)
    return latest_per_key(rows, keys, order, carry)


def read_latest(spark: SparkSession, path: str, schema, keys: list[str],
                order: list[str] | None = None) -> DataFrame:
    """The keyed table at ``path``: of each key the row that is greatest by ``order``,
    or the one written last."""
    rows = read_layers(spark, path, schema)
    columns = [c for c in rows.columns if c != VERSION]
    order = order or [VERSION]
    carry = [c for c in columns if c not in keys + order]
    return latest_per_key(rows, keys, order, carry).select(*columns)


def merge_into_table(batch: DataFrame, path: str, keys: list[str], order: list[str] | None = None) -> None:
    """Merge ``batch`` into the keyed table at ``path``.

    Of each key the row that is greatest by ``order`` stays, so batches may come in
    any order and more than once. Without ``order`` the row written last stays, and
    ``batch`` must have one row per key. Only the batch's rows are written. Keys are
    stored as they are: NULL, empty text and any format of a date stay different keys.
    """
    spark = batch.sparkSession
    if order:
        carry = [c for c in batch.columns if c not in keys + order]
        batch = latest_per_key(batch, keys, order, carry)
    write_change(batch, path, keys)
    if needs_compaction(spark, path):
        write_whole(read_latest(spark, path, batch.schema, keys, order), path, keys)
