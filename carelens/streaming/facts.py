"""Streaming jobs over landing folders of fact rows.

Fact extracts land as Parquet files in one folder per source; each job reads
them with Spark's file stream source (new files are picked up in arrival
order, ``max_files`` files per micro-batch) and records its progress in a
checkpoint folder, so a restarted job resumes where it stopped.

Exactly-once output comes from one of two mechanisms:

- the file sink (``curate_stream``), whose commit log makes every
  micro-batch appear once even if a batch is re-run after a failure;
- keyed upserts in ``foreachBatch`` whose result does not depend on how
  often a batch is applied (latest-wins merges, running totals replaced by
  their current value).

``run_available`` drives a query with the ``availableNow`` trigger: it
processes everything that has landed, in as many micro-batches as the
source limits allow, and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.plans.curation import curated_score_sql
from carelens.schemas import raw_schema


def fact_stream(spark: SparkSession, folder: str, source: str,
                max_files: int | None = None) -> DataFrame:
    """Raw fact rows landing in ``folder`` as a stream, tagged with ``source``."""
    reader = spark.readStream.schema(raw_schema(source))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder).withColumn("source", F.lit(source))


def curated_rows(raw: DataFrame) -> DataFrame:
    """Raw fact rows (with ``source``) curated by the rules of their source."""
    score = (f"CASE WHEN source = 'effective_care' "
             f"THEN {curated_score_sql('effective_care')} "
             f"ELSE {curated_score_sql('readmissions')} END")
    return raw.withColumn("curated_score", F.expr(score))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has caught up and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def curate_stream(raw: DataFrame, facts_path: str, quarantine_path: str,
                  checkpoint_root: str) -> list[StreamingQuery]:
    """Append curated facts and rejected rows to two Parquet tables.

    Both sinks are file sinks with their own checkpoints: a restart resumes
    from the last committed batch and no row is lost or written twice.
    """
    rows = curated_rows(raw)
    good = (rows.where("curated_score IS NOT NULL")
                .select("provider_id", "measure_id", F.col("curated_score").alias("score")))
    bad = (rows.where("curated_score IS NULL")
               .select("source", "provider_id", "measure_id",
                       F.col("score").alias("raw_score"), "received_at"))
    queries = []
    for df, path, name in ((good, facts_path, "facts"), (bad, quarantine_path, "quarantine")):
        queries.append(df.writeStream.format("parquet").outputMode("append")
                         .option("checkpointLocation", f"{checkpoint_root}/{name}")
                         .trigger(availableNow=True).start(path))
    return queries
