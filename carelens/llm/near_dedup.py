"""Near-duplicate documents by weighted MinHash, banding and verification.

Documents are bags of five-word shingles. Signatures (see
``weighted_minhash``) are cut into bands; documents that agree in a band share
a bucket and are candidates. At the similarity sought, 0.8, a pair misses all
of the 32 bands of 4 components once in twenty million times.

Buckets can hold a large part of the corpus, so pairs are never rows of a table.
First a few members of every bucket, its hubs, are compared with the rest; links
that verify join documents into classes. This settles buckets of up to nine
documents and those that hold one class. In the others, all remaining members of
different classes are compared. A task does so for a block of members at a time
and returns only which classes belong together.

Comparison with hubs starts with short sketches, which rule out most pairs within
the join; for the others the whole shingle bags are compared. These are packed
once, for the documents that share a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.components import connected_components, follow
from carelens.llm.storage import Workspace
from carelens.llm.weighted_minhash import band_keys, numbered, shingles, signatures, similarity, sketches
from carelens.llm.workers import tidy

THRESHOLD = 0.8
COMPONENTS, BAND_ROWS = 128, 4
#: Members of a bucket that are compared with all others first.
HUBS = 8
#: Shingles in a block of a bucket's members, about.
BLOCK_SHINGLES = 500_000
#: Shingles and points of signatures that are in memory at once, about.
_POINTS_AT_ONCE = 300_000


def fingerprint(docs: DataFrame) -> DataFrame:
    """Digest of the shingle bag, band keys and sketch of every row of ``docs`` (id, text).

    All three are null for texts without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, start, size = [], 0, 0
            texts = batch.column(1)
            for k in range(len(batch)):
                held.append(shingles(texts[k].as_py()))
                size += len(held[-1]) + 10 * COMPONENTS
                if size >= _POINTS_AT_ONCE or k == len(batch) - 1:
                    yield columns(batch.column(0).slice(start, len(held)), held)
                    held, start, size = [], k + 1, 0

    def columns(ids: pa.Array, bags: list[np.ndarray]) -> pa.RecordBatch:
        digests = [hashlib.blake2b(np.sort(b).tobytes(), digest_size=16).digest() if len(b) else None for b in bags]
        full = [b for b in bags if len(b)]
        signed = signatures(full, COMPONENTS) if full else np.empty((0, COMPONENTS), np.uint64)
        bands, short = iter(band_keys(signed, BAND_ROWS)), iter(sketches(signed))
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(digests, pa.binary()),
             pa.array([next(bands) if len(b) else None for b in bags], pa.list_(pa.int64())),
             pa.array([next(short) if len(b) else None for b in bags], pa.list_(pa.int64()))],
            ["id", "digest", "bands", "sketch"])

    return docs.mapInArrow(tidy(run), "id long, digest binary, bands array<long>, sketch array<long>")


def most_different_bits(threshold: float) -> int:
    """Sketch bits in which a pair at the threshold differs, and five deviations more."""
    apart = 1 - threshold
    mean, variance = 2 * apart, 5 * apart - 4 * apart ** 2
    return int(COMPONENTS * mean + 5 * (COMPONENTS * variance) ** 0.5)


def shingle_bags(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id``, packed shingle bag and its size of the ``docs`` (id, text) whose ids are in ``ids``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [numbered(shingles(text.as_py())).tobytes() for text in batch.column(1)]
            sizes = pa.array([len(bag) // 8 for bag in bags], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bags, pa.binary()), sizes], ["id", "bag", "size"])

    return docs.join(ids, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(tidy(pack), "id long, bag binary, size long")


def verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) of ids whose shingle bags are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [similarity(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)) >= threshold
                     for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    bags = bags.select("id", "bag")
    with_bags = (pairs.join(bags.withColumnsRenamed({"id": "b", "bag": "y"}), "b")
                      .join(bags.withColumnsRenamed({"id": "a", "bag": "x"}), "a"))
    return with_bags.select("a", "b", "x", "y").mapInArrow(tidy(check), "a long, b long")


def joined_classes(members: DataFrame, bags: DataFrame, threshold: float,
                   block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Pairs (a, b) of classes that similar ``members`` (key, id, class) of one bucket connect.

    Within a bucket, every member outside its largest class is compared with all
    others, unless links have joined it to that class before. Large buckets are
    cut into blocks; a tile is a block of such outsiders beside a block of members.
    """
    def compare(tile: pa.Table) -> pa.Table:
        size, label = tile["size"].to_numpy(), tile["class"].to_numpy().copy()
        main, outside = tile["main"][0].as_py(), tile["outside"].to_numpy()
        shingle = np.unique(np.frombuffer(b"".join(tile["bag"].to_pylist()), np.uint64), return_inverse=True)[1]
        end = np.cumsum(size)
        start, inside, found = end - size, np.zeros(len(shingle), np.int32), []
        for k in np.flatnonzero(outside):
            if label[k] == main:
                continue
            own = shingle[start[k]:end[k]]
            inside[own] = 1
            both = np.add.reduceat(inside[shingle], start)
            inside[own] = 0
            near = np.unique(label[both / (size + size[k] - both) >= threshold])
            if len(near) > 1:
                to = main if main in near else near[0]
                found += [(to, other) for other in near if other != to]
                label[np.isin(label, near)] = to
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    sized = members.join(bags.select("id", "size"), "id")
    mixed = (sized.groupBy("key", "class").agg(F.sum("size").alias("size"))
                  .groupBy("key").agg(F.max(F.struct("size", "class")).alias("most"), F.sum("size").alias("size"),
                                      F.count("*").alias("classes"))
                  .where("classes > 1")
                  .selectExpr("key", "most.class AS main", f"ceil(size / {block_shingles}) AS blocks",
                              f"ceil((size - most.size) / {block_shingles}) AS outer_blocks"))
    placed = members.join(mixed, "key").selectExpr(
        "*", "pmod(xxhash64(id), blocks) AS block", "pmod(xxhash64(id, 1), outer_blocks) AS outer_block")
    beside = "transform(sequence(0L, outer_blocks - 1), k -> k * blocks + block)"
    across = "transform(sequence(0L, blocks - 1), k -> outer_block * blocks + k)"
    tiles = placed.withColumn("tile", F.explode(F.expr(
        f"IF(class = main, {beside}, array_union({beside}, {across}))")))
    return (tiles.selectExpr("key", "tile", "id", "class", "main",
                             "class != main AND tile DIV blocks = outer_block AS outside")
                 .join(bags, "id").groupBy("key", "tile").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id of its class.

    A class holds all documents connected by links of ``threshold`` or more. A
    text of fewer than five words is one shingle; null texts and texts without
    words are in no class but their own. Different texts need different ids.
    """
    work = Workspace(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = work.save(fingerprint(docs), "fingerprints")
    texts = work.save(rows.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "texts")
    keys = texts.select("id", F.explode("bands").alias("key"))
    shared = work.save(keys.groupBy("key").agg((F.min("id") < F.max("id")).alias("shared"))
                           .where("shared").select("key"), "buckets")
    members = work.save(keys.join(shared, "key").join(texts.select("id", "sketch"), "id"), "members")

    bags = work.save(shingle_bags(docs, work.save(members.select("id").distinct(), "candidates")), "bags")

    different = "aggregate(zip_with(sketch, hub_sketch, (x, y) -> bit_count(x ^ y)), 0, (s, n) -> s + n)"
    order = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("id"), "id"))
    members = work.save(members.withColumn("hub", order <= HUBS), "ordered")
    hubs = members.where("hub").select("key", F.col("id").alias("hub_id"), F.col("sketch").alias("hub_sketch"))
    pairs = work.save(members.join(hubs, "key").where("id != hub_id")
                             .where(f"{different} <= {most_different_bits(threshold)}")
                             .select(F.least("id", "hub_id").alias("a"), F.greatest("id", "hub_id").alias("b"))
                             .distinct(), "pairs")
    classes = connected_components(work.save(verified(pairs, bags, threshold), "links"), work)
    rest = work.save(members.where("NOT hub").join(classes.withColumnRenamed("node", "id"), "id", "left")
                            .select("key", "id", F.coalesce("component", "id").alias("class")), "rest")
    joined = connected_components(work.save(joined_classes(rest, bags, threshold), "joined"), work)
    classes = follow(classes, "component", joined).union(joined)

    named = texts.select("digest", "id")
    named = work.save(named.join(classes.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", F.coalesce("component", "id").alias("class_id")), "classes")
    return (rows.select("id", "digest").join(named, "digest", "left")
                .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their class, with all their columns."""
    gone = Workspace(docs.sparkSession, "near-dedup").save(
        near_duplicates(docs, threshold, id_col, text_col).where(F.col(id_col) != F.col("class_id"))
        .select(F.col(id_col).alias("_near_gone_id")), "gone")
    return docs.join(gone, docs[id_col] == F.col("_near_gone_id"), "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of a folder."""
    return near_duplicates(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
