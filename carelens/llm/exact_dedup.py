"""Exact deduplication against a persistent digest index.

The index is a Parquet table of text digests, bucketed and sorted by digest. A
new batch is reduced to one row per digest, sort-merge anti-joined with the
index and appended to it. The index side of that join is read bucket by bucket
and never shuffled, so a batch costs in proportion to its own size plus one
read of 40-byte index rows.

Each index row names the batch that brought it. A batch whose result was lost can
run again under its name: its own digests don't count as known, so it keeps the
same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: str) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null becomes empty.

    ``lower`` does just that, and faster, where every character is one byte.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    one_byte_each = F.octet_length(value) == F.char_length(value)
    return F.when(one_byte_each, F.lower(value)).otherwise(F.translate(value, UPPER, LOWER))


class DigestIndex:
    """The digests of all texts seen so far and the id that stands for each.

    ``path`` is the index's folder on shared storage; a folder written earlier
    is opened again if ``buckets`` is the number it was made with. The catalog
    names the index only until ``close`` or the end of a ``with`` block; its files stay.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"""
            CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS
            LOCATION '{path.rstrip('/')}/buckets-{int(buckets)}'""")
        self.buckets = buckets

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *error) -> None:
        self.close()

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, rows: DataFrame, batch: str) -> None:
        """Add the ``rows`` (digest, keep_id) whose digest is not known yet, as part of ``batch``."""
        fresh = rows.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        (fresh.select("digest", "keep_id", F.lit(batch).alias("batch"))
              .repartition(self.buckets, "digest").write.insertInto(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text", batch: str | None = None) -> DataFrame:
    """Match every row of ``docs`` with the index and add its new texts to it.

    Returns one row per input row: ``id_col``, ``keep_id`` (the id that stands
    for the text), ``group_size`` (rows of this batch with the text), ``kept``
    and ``text_sha256``. Of equal new texts the row with the largest id stays;
    of repeated rows with that id, one. A text known from an earlier batch
    keeps its earlier id and none of its new rows. Null texts count as empty,
    and a null id stays only where no other row has the text. ``batch`` names
    these rows, so that they can run again after a failure with the same
    result; without a name, every run is a batch of its own.
    """
    batch = batch or uuid.uuid4().hex
    work = Workspace(docs.sparkSession, "exact-dedup")
    rows = work.save(docs.select(
        F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(folded(text_col), 256)).alias("digest")), "digests")
    groups = work.save(
        rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"),
                                   F.count(F.lit(1)).alias("group_size"))
            .select("digest", F.col("last.id").alias("keep_id"),
                    F.col("last.row").alias("keep_row"), "group_size"), "groups")
    earlier = index.read().where(~F.col("batch").eqNullSafe(F.lit(batch)))
    known = work.save(groups.join(earlier.select("digest").hint("merge"), "digest", "left_semi")
                            .select("digest"), "known")
    index.append_new(groups, batch)
    entries = work.save(
        groups.drop("keep_id").join(index.read().drop("batch"), "digest")
              .join(known.withColumn("old", F.lit(True)), "digest", "left"), "entries")
    return (rows.join(entries, "digest")
                .select(F.col("id").alias(id_col), "keep_id", "group_size",
                        (F.col("old").isNull() & (F.col("row") == F.col("keep_row"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with the one that stands for its text."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    with DigestIndex(spark, Workspace(spark, "digest-index").path("index")) as index:
        return deduplicate(docs, index)


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text", batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    The few rows that go are anti-joined by id and digest, so the texts are
    not shuffled unless those rows are many. Repeated rows that agree in id
    and text are reduced to one. ``batch`` is that of ``deduplicate``.
    """
    judged = Workspace(docs.sparkSession, "drop-copies").save(
        deduplicate(docs, index, id_col, text_col, batch), "judged")
    names = [f"_dedup_{i}" for i in range(2)]
    gone = judged.where(~F.col("kept")).select(F.col(id_col).alias(names[0]),
                                               F.col("text_sha256").alias(names[1]))
    stay = judged.where("kept").select(F.col(id_col).alias(names[0]), F.col("text_sha256").alias(names[1]))
    twice = gone.join(stay.withColumnsRenamed({names[0]: "_i", names[1]: "_t"}),
                      F.col(names[0]).eqNullSafe(F.col("_i")) & (F.col(names[1]) == F.col("_t")), "left_semi")
    same = (docs[id_col].cast("long").eqNullSafe(F.col(names[0]))
            & (F.sha2(folded(text_col), 256) == F.col(names[1])))
    rest = docs.join(gone, same, "left_anti")
    if twice.isEmpty():
        return rest
    once = docs.join(twice, same, "left_semi").withColumn("_dedup_text", folded(text_col))
    return rest.unionByName(once.dropDuplicates([id_col, "_dedup_text"]).drop("_dedup_text"))
