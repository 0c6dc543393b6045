"""Cutting a corpus into shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each row's hash. It starts with
one shard for all rows; only shards above the byte limit split, on one more
bit, until every shard fits. Shards therefore differ in depth, and new rows
would change only the shards they overfill.

Sizes are summed per directory cell before anything else, so the directory is
found from a table with a few cells per shard; the texts move once, into their
shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace

SHARD_BYTES = 64 << 20
MOST_BITS = 60


def _prefix(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a 64-bit hash, as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(bits), 64, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def directory(rows: DataFrame, max_bytes: int, work: Workspace) -> tuple[DataFrame, int]:
    """The cells of the directory for ``rows`` (bits, bytes), and their depth.

    Each cell names its shard, the shallowest prefix that fits the limit. The
    cell of a single hash value that alone exceeds the limit has a null shard:
    more bits cannot split it.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth = min(MOST_BITS, 2 + max(0, math.ceil(math.log2(max(1, total / max_bytes)))))
    while True:
        cells = work.save(rows.groupBy(_prefix(F.col("bits"), depth).alias("cell"))
                              .agg(F.sum("bytes").alias("bytes"),
                                   (F.min("bits") != F.max("bits")).alias("splits")), "cells")
        if depth >= MOST_BITS or cells.where((F.col("bytes") > max_bytes) & F.col("splits")).isEmpty():
            break
        depth = min(MOST_BITS, depth + 4)
    levels = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    levels = levels.withColumn("prefix", F.substring("cell", F.lit(1), F.col("level")))
    fits = work.save(levels.groupBy("prefix").agg(F.sum("bytes").alias("shard_bytes"))
                           .where(F.col("shard_bytes") <= max_bytes), "fits")
    found = (levels.join(fits, "prefix")
                   .groupBy("cell").agg(F.min(F.struct("level", "prefix")).alias("leaf")))
    return work.save(cells.select("cell", "bytes").join(found, "cell", "left")
                          .select("cell", "bytes", F.col("leaf.prefix").alias("shard")), "directory"), depth


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of ``counted_shards``."""
    return counted_shards(docs, max_bytes, text_col)[0]


def counted_shards(docs: DataFrame, max_bytes: int, text_col: str = "text") -> tuple[DataFrame, int]:
    """``docs`` with the columns ``shard`` and ``n_bytes`` (UTF-8 bytes of the text), and
    about how many shards there are.

    Columns of these names are replaced.
    Rows are hashed over all their columns. Copies of one row share a hash, so
    where they exceed the limit together they are counted and dealt over
    numbered shards; a row that is larger than the limit has a shard of its
    own. Null and empty texts count as no bytes. An empty table gives no shards.
    """
    work = Workspace(docs.sparkSession, "sharding")
    own = [c for c in docs.columns if c not in ("shard", "n_bytes")]
    sized = docs.select(*own, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.xxhash64(*own).alias("_shard_bits"))
    rows = work.save(sized.select(F.col("_shard_bits").alias("bits"), F.col("n_bytes").alias("bytes")), "sizes")
    cells, depth = directory(rows, max_bytes, work)
    whole, split_bytes = cells.agg(F.countDistinct("shard"), F.expr("sum(bytes) FILTER (WHERE shard IS NULL)")).first()
    shards = whole + math.ceil((split_bytes or 0) / max_bytes)
    cells = cells.select(F.col("cell").alias("_shard_cell"), "shard")
    placed = sized.join(cells, _prefix(F.col("_shard_bits"), depth) == F.col("_shard_cell"))
    fitting = placed.where("shard IS NOT NULL").select(*own, "n_bytes", F.concat(F.lit("s"), "shard").alias("shard"))
    if split_bytes is None:
        return fitting, shards
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("n_bytes")))
    alike = placed.where("shard IS NULL").groupBy(*own, "n_bytes", "_shard_bits").agg(F.count(F.lit(1)).alias("_shard_n"))
    dealt = alike.select(*own, "n_bytes", "_shard_bits", per_shard.alias("_shard_per"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shard_n") - 1)).alias("_shard_i"))
    name = F.concat(F.lit("s"), _prefix(F.col("_shard_bits"), 64), F.lit("-"), F.floor(F.col("_shard_i") / F.col("_shard_per")))
    return fitting.unionByName(dealt.select(*own, "n_bytes", name.alias("shard"))), shards


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, text_col: str = "text") -> DataFrame:
    """Write one folder ``shard=...`` per shard below ``path`` and return the table.

    The number of write tasks follows the number of shards, so a task's share doesn't grow
    with the corpus. With four times as many, few tasks get more than one shard.
    """
    shards, count = counted_shards(docs, max_bytes, text_col)
    shards.repartition(max(1, 4 * count), "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shards.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents of a folder into shards; return where each one lies."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    written = write_shards(docs, Workspace(spark, "shards").path("files"))
    return written.select("doc_id", "shard", "n_bytes")
