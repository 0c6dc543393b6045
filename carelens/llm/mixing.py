"""Mixing sources to target weights by Poisson replication.

Every source has a repetition rate: its target share of the mixture over its
present share. A document is repeated as often as a Poisson distribution with
that mean says at a point drawn from the document's hash, so each document is
decided on its own, and a rerun decides alike. The copies are then shuffled
across the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.storage import Workspace

#: A rate above this is drawn as a sum of equal parts, each with a point of its
#: own; the sum has the same distribution, and no term underflows.
LARGEST_PART = 16.0


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Bytes of text per source, one more per document."""
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("bytes"))


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Target weights that raise each source's size to ``exponent``.

    1 keeps the present shares and 0 gives every source the same share.
    """
    return sizes.select("source", F.pow(F.col("bytes").cast("double"), F.lit(float(exponent))).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean number of copies per document of each source, for a mixture as large as the input.

    Sources without a weight get rate 0 and leave the mixture.
    """
    joined = sizes.join(weights.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")), "left")
    joined = joined.select("source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = joined.agg(F.sum("bytes").alias("_bytes"), F.sum("weight").alias("_weight"))
    return (joined.crossJoin(F.broadcast(total))  # one row
                  .select("source", F.coalesce(F.expr(
                      "try_divide(weight, _weight) * _bytes / bytes"), F.lit(0.0)).alias("rate")))


def poisson_count(rate: str, key: list[str], seed: int) -> Column:
    """A Poisson number with mean ``rate``, fixed by the key columns and the seed."""
    point = f"(shiftrightunsigned(xxhash64({int(seed)}, part, {', '.join(f'`{k}`' for k in key)}), 11) + 0.5D) / 9007199254740992D"
    # Invert the distribution: add terms until their sum passes the point. The
    # last term that changes the sum lies below mean + 12 * sqrt(mean) + 24.
    drawn = f"""
        aggregate(sequence(1, cast(mean + 12 * sqrt(mean) + 24 AS INT)),
                  named_struct('n', 0, 'term', exp(-mean), 'sum', exp(-mean)),
                  (s, k) -> named_struct(
                      'n', s.n + IF(point > s.sum, 1, 0), 'term', s.term * mean / k,
                      'sum', s.sum + s.term * mean / k),
                  s -> s.n)"""
    parts = f"greatest(1, cast(ceil({rate} / {LARGEST_PART}D) AS INT))"
    drawn = drawn.replace("point", f"({point})").replace("mean", f"({rate} / {parts})")
    return F.expr(f"CASE WHEN {rate} > 0 THEN aggregate(transform(sequence(1, {parts}), part -> {drawn}), "
                  f"0, (a, b) -> a + b) ELSE 0 END")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5,
                seed: int = 7, source_col: str = "source", id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` repeated to the target ``weights`` (source, weight) and shuffled.

    Without ``weights``, sizes raised to ``exponent`` serve. Adds the column
    ``copy``, counted from 1. Null is a source like any other; documents with
    null or empty texts are mixed too. Repeated rows with one id get the same
    number of copies.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sizes = work.save(source_sizes(docs, source_col, text_col), "sizes")
    weights = weights if weights is not None else tempered_weights(sizes, exponent)
    rates = work.save(repetition_rates(sizes, weights)
                      .withColumnsRenamed({"source": "_mix_source", "rate": "_mix_rate"}), "rates")
    own = [docs[c] for c in docs.columns if c != "copy"]
    counted = (docs.join(rates, docs[source_col].eqNullSafe(F.col("_mix_source")))
                   .select(*own, poisson_count("_mix_rate", [id_col], seed).alias("_mix_n")))
    copies = counted.where("_mix_n > 0").withColumn("copy", F.explode(F.expr("sequence(1, _mix_n)")))
    shuffled = copies.drop("_mix_n").withColumn("_mix_order", F.xxhash64(F.lit(seed), id_col, "copy"))
    return (shuffled.repartition("_mix_order").sortWithinPartitions("_mix_order").drop("_mix_order"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder, with small sources repeated and large ones thinned."""
    return mix_sources(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
