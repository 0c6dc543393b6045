"""The streaming jobs: curation, bounds, scorecard, arrivals, upserts, volumes.

Each job takes the two landing folders (care and readmission fact rows as
Parquet files), an output folder holding its tables and checkpoints, and an
optional per-batch file limit. It runs until everything landed so far is
processed and returns its output table. Run it again over the same output
folder after more files land (or after a stop) and it resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.merge import merge_into_table, read_latest
from carelens.plans import facts as fr
from carelens.plans import scorecard as sc
from carelens.streaming.facts import curate_stream, curated_rows, fact_stream, run_available
from carelens.session import reliable_checkpoint
from carelens.sources.sinks import current_version, refresh_table
from carelens.sources.tables import read_table

RAW_STREAM_COLUMNS = ["source", "provider_id", "measure_id", "score", "received_at",
                      "measure_start_date", "measure_end_date"]


def raw_fact_stream(spark: SparkSession, care_dir: str, readmissions_dir: str,
                    max_files: int | None = None) -> DataFrame:
    """Both landing folders as one stream of raw fact rows with ``source``."""
    care = fact_stream(spark, care_dir, "effective_care", max_files)
    readm = fact_stream(spark, readmissions_dir, "readmissions", max_files)
    return (care.select(*RAW_STREAM_COLUMNS)
                .unionByName(readm.select(*RAW_STREAM_COLUMNS)))


def _start_batches(df: DataFrame, out_dir: str, name: str, handler, mode: str = "update"):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Handlers read their batch several times; source and state are read once.
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    query = (df.writeStream.outputMode(mode)
               .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
               .foreachBatch(handle).trigger(availableNow=True).start())
    return run_available(query)


def stream_curate_procedures(spark: SparkSession, care_dir: str, readmissions_dir: str,
                             out_dir: str, max_files: int | None = None) -> DataFrame:
    """Curate arriving fact rows into the curated fact table (plus a quarantine)."""
    raw = raw_fact_stream(spark, care_dir, readmissions_dir, max_files)
    for query in curate_stream(raw, f"{out_dir}/procedures", f"{out_dir}/quarantine",
                               f"{out_dir}/_checkpoints"):
        run_available(query)
    return read_table(spark, f"{out_dir}/procedures")


def stream_measure_bounds(spark: SparkSession, care_dir: str, readmissions_dir: str,
                          out_dir: str, max_files: int | None = None) -> DataFrame:
    """Per-measure bounds kept in streaming state, upserted after every batch."""
    table = f"{out_dir}/measure_bounds"
    rows = curated_rows(raw_fact_stream(spark, care_dir, readmissions_dir, max_files))
    bounds = (rows.where("curated_score IS NOT NULL").groupBy("measure_id")
                  .agg(F.min("curated_score").alias("min_score"),
                       F.max("curated_score").alias("max_score")))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        merge_into_table(batch, table, ["measure_id"])

    _start_batches(bounds, out_dir, "bounds", apply)
    return read_latest(spark, table, bounds.schema, ["measure_id"]).select(
        "measure_id", "min_score", "max_score",
        F.expr("CAST(max_score - min_score AS DECIMAL(11,0))").alias("score_range"))


def stream_arrivals_per_day(spark: SparkSession, care_dir: str, readmissions_dir: str,
                            out_dir: str, max_files: int | None = None) -> DataFrame:
    """Rows received per source and UTC day.

    No watermark: a late row still counts in the day it was received, and
    the state is one counter per source and day. The table ``closed_days``
    beside the result holds the days after which a later one has begun; a late
    row corrects them.
    """
    table = f"{out_dir}/arrivals_per_day"
    raw = raw_fact_stream(spark, care_dir, readmissions_dir, max_files)
    days = (raw.groupBy("source", F.window("received_at", "1 day").alias("_w"))
               .agg(F.count(F.lit(1)).alias("rows"))
               .select("source", F.col("_w.start").alias("day_start"), "rows"))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        merge_into_table(batch, table, ["source", "day_start"])
        counted = read_latest(spark, table, days.schema, ["source", "day_start"])
        latest = counted.agg(F.max("day_start")).first()[0]
        refresh_table(counted.where(F.col("day_start") < F.lit(latest)), f"{out_dir}/closed_days")

    _start_batches(days, out_dir, "arrivals", apply)
    return read_latest(spark, table, days.schema, ["source", "day_start"])


def stream_latest_fact_merge(spark: SparkSession, care_dir: str, readmissions_dir: str,
                             out_dir: str, max_files: int | None = None) -> DataFrame:
    """Upsert arriving rows into the keyed fact table, latest arrival winning."""
    table = f"{out_dir}/latest_facts"
    raw = raw_fact_stream(spark, care_dir, readmissions_dir, max_files)
    keyed = raw.select(*fr.MERGE_KEYS, "received_at", F.col("score").alias("raw_score"))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        fr.merge_facts_into(batch, table)

    _start_batches(keyed, out_dir, "latest", apply, mode="append")
    return fr.latest_fact_view(fr.stored_facts(spark, table))


def stream_provider_fact_counts(spark: SparkSession, care_dir: str, readmissions_dir: str,
                                out_dir: str, max_files: int | None = None) -> DataFrame:
    """Running raw rows per source and distinct measures of every provider."""
    counts_table = f"{out_dir}/provider_measure_rows"
    summary_table = f"{out_dir}/provider_fact_counts"
    raw = raw_fact_stream(spark, care_dir, readmissions_dir, max_files)
    keys = ["provider_id", "source", "measure_id"]
    counts = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))

    def summarised(rows: DataFrame) -> DataFrame:
        return rows.groupBy("provider_id").agg(
            F.sum(F.when(F.col("source") == "effective_care", F.col("rows")).otherwise(0))
             .cast("long").alias("care_rows"),
            F.sum(F.when(F.col("source") == "readmissions", F.col("rows")).otherwise(0))
             .cast("long").alias("readmission_rows"),
            F.count_distinct("measure_id").alias("measures"))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        merge_into_table(batch, counts_table, keys)
        touched = batch.select("provider_id").distinct()
        current = read_latest(spark, counts_table, counts.schema, keys).join(touched, "provider_id", "left_semi")
        merge_into_table(summarised(current), summary_table, ["provider_id"])

    _start_batches(counts, out_dir, "provider_counts", apply)
    summary = summarised(read_latest(spark, counts_table, counts.schema, keys))
    return read_latest(spark, summary_table, summary.schema, ["provider_id"])


def stream_composite_score(spark: SparkSession, care_dir: str, readmissions_dir: str,
                           out_dir: str, max_files: int | None = None,
                           spec: sc.ScoringSpec = sc.HOSPITAL_PRESET) -> DataFrame:
    """Keep the provider scorecard current as facts arrive.

    Streaming state is a histogram of curated scorecard facts per provider,
    measure and score. After every batch the histogram is upserted and the
    providers the batch can change are rescored against the bounds of the
    whole histogram: the batch's own providers, plus every provider of a
    measure whose bounds moved, since moved bounds rescale earlier rows too.
    The histogram grows with distinct scores per provider and measure, not
    with the number of rows.
    """
    hist_table = f"{out_dir}/scorecard_counts"
    bounds_table = f"{out_dir}/scorecard_bounds"
    score_table = f"{out_dir}/composite_score"
    keys = ["provider_id", "measure_id", "score"]
    rows = curated_rows(raw_fact_stream(spark, care_dir, readmissions_dir, max_files))
    counts = (rows.where("curated_score IS NOT NULL")
                  .where(F.col("measure_id").isin(list(spec.quality + spec.penalties)))
                  .groupBy("provider_id", "measure_id", F.col("curated_score").alias("score"))
                  .agg(F.count(F.lit(1)).alias("rows")))

    def apply(batch: DataFrame, _batch_id: int) -> None:
        merge_into_table(batch, hist_table, keys)
        hist = read_latest(spark, hist_table, counts.schema, keys)
        bounds = reliable_checkpoint(sc.spec_bounds_from_counts(hist, spec))
        if not current_version(spark, bounds_table):
            merge_into_table(sc.composite_from_counts(hist, spec, bounds=bounds), score_table, ["provider_id"])
            refresh_table(bounds, bounds_table)
            return
        old = read_table(spark, bounds_table)
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ("measure_id", "_lo", "_hi")]
        # One row per scaled measure of the spec whose bounds changed.
        moved = (bounds.alias("n").join(old.alias("o"), same, "left_anti")
                       .select("measure_id"))
        affected = (batch.select("provider_id")
                         .unionByName(hist.join(moved, "measure_id", "left_semi")
                                          .select("provider_id"))
                         .distinct())
        subset = hist.join(affected, "provider_id", "left_semi")
        merge_into_table(sc.composite_from_counts(subset, spec, bounds=bounds), score_table, ["provider_id"])
        refresh_table(bounds, bounds_table)

    _start_batches(counts, out_dir, "composite", apply)
    scores = sc.composite_from_counts(read_latest(spark, hist_table, counts.schema, keys), spec)
    return read_latest(spark, score_table, scores.schema, ["provider_id"])
