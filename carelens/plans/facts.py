"""Reports on the fact tables: data quality, profiles, lookups and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.exact import exact_mean_sql, exact_stddev_pop_sql
from carelens.operators.aggregates import group_profile
from carelens.operators.approx import approx_distinct, approx_quantiles, heavy_hitters
from carelens.operators.correlation import pairwise_correlation
from carelens.operators.merge import merge_into_table, merge_latest, read_latest
from carelens.operators.quality import (arrival_report, duplicate_keys, keys_missing_from,
                                        repeated_rows)
from carelens.operators.scaling import group_bounds
from carelens.operators.trimming import trimmed_bounds
from carelens.plans.curation import curated_score_sql, raw_facts

# The extract's cut-off: rows received at or after it arrived late.
EXTRACT_CUTOFF = "2024-11-07T00:00:00Z"

MERGE_KEYS = ["source", "provider_id", "measure_id", "measure_start_date", "measure_end_date"]
MERGE_ORDER = ["received_at", "raw_score"]
KEYED_SCHEMA = ", ".join(f"{k} string" for k in MERGE_KEYS) + ", received_at timestamp, raw_score string"


def orphan_provider_facts(facts: DataFrame, hospitals_raw: DataFrame) -> DataFrame:
    """Fact providers with no hospital row, with their curated fact counts."""
    return keys_missing_from(facts, "provider_id", hospitals_raw, count_name="fact_rows")


def unlisted_measures(facts: DataFrame, measure_dates: DataFrame) -> DataFrame:
    """Fact measures missing from the measure list, with their fact counts."""
    return keys_missing_from(facts, "measure_id", measure_dates, count_name="fact_rows")


def repeated_fact_rows(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Raw fact rows delivered more than once, per source."""
    report = ["source", "provider_id", "measure_id", "score", "received_at"]
    return (repeated_rows(care.withColumn("source", F.lit("effective_care")), report)
            .unionByName(repeated_rows(readmissions.withColumn("source",
                                                               F.lit("readmissions")), report)))


def hospital_duplicate_ids(hospitals_raw: DataFrame) -> DataFrame:
    """Provider ids listed more than once: rows and distinct rows."""
    return duplicate_keys(hospitals_raw, "provider_id")


def late_arrival_report(care: DataFrame, readmissions: DataFrame,
                        cutoff: str = EXTRACT_CUTOFF) -> DataFrame:
    """Rows, late rows and arrival span per source and measure."""
    raw = raw_facts(care, readmissions, "measure_id", "received_at")
    return arrival_report(raw, ["source", "measure_id"], "received_at", cutoff)


def provider_measure_counts(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Raw rows per source and distinct measures per provider."""
    raw = raw_facts(care, readmissions, "provider_id", "measure_id")
    return raw.groupBy("provider_id").agg(
        F.count(F.when(F.col("source") == "effective_care", True)).alias("care_rows"),
        F.count(F.when(F.col("source") == "readmissions", True)).alias("readmission_rows"),
        F.count_distinct("measure_id").alias("measures"))


def facts_with_hospital(facts: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Every curated fact with its hospital rows' name and state.

    Spark broadcasts the hospital columns if they are small in bytes; else
    adaptive execution splits the partition of a provider that holds a large
    share of the facts.
    """
    return (facts.join(hospitals.select("provider_id", "name", "state"), "provider_id")
                 .select("provider_id", "measure_id", "score", "name", "state"))


def facts_with_measure_name(facts: DataFrame, measures: DataFrame) -> DataFrame:
    """Every curated fact with the description of its measure."""
    lookup = measures.select("measure_id", F.col("name").alias("measure_name"))
    return (facts.join(lookup, "measure_id")
                 .select("provider_id", "measure_id", "score", "measure_name"))


def state_measure_profile(facts_by_state: DataFrame) -> DataFrame:
    """Facts, exact mean, deviation and range per (state, measure)."""
    return facts_by_state.groupBy("state", "measure_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.expr(exact_mean_sql("score")).alias("mean"),
        F.expr(exact_stddev_pop_sql("score")).alias("stddev"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"))


def measure_coverage_by_state(facts_by_state: DataFrame) -> DataFrame:
    """Distinct providers per (state, measure) with a usable score."""
    return (facts_by_state.groupBy("state", "measure_id")
                          .agg(F.count_distinct("provider_id").alias("providers")))


def measure_profile(facts: DataFrame) -> DataFrame:
    """Count, exact sum and sum of squares, maximum and minimum per measure."""
    return group_profile(facts, "measure_id")


def measure_bounds(facts: DataFrame) -> DataFrame:
    """Minimum, maximum and range of every measure's scores."""
    return group_bounds(facts, "measure_id").select(
        "measure_id", "min_score", "max_score",
        F.col("score_range").cast("decimal(11,0)").alias("score_range"))


def readmission_outliers(readmissions_curated: DataFrame, width: int = 3) -> DataFrame:
    """Rows more than ``width`` population deviations from their measure's mean.

    With n rows, S1 the sum and S2 the sum of squares of a measure, a score x
    is an outlier when (n x - S1)^2 > width^2 (n S2 - S1^2); the test runs on
    exact integers, and z = (n x - S1) / sqrt(n S2 - S1^2).
    """
    big = "DECIMAL(38,0)"
    stats = (readmissions_curated.groupBy("measure_id")
             .agg(F.expr(f"CAST(count(score) AS {big})").alias("_n"),
                  F.expr(f"CAST(sum(score) AS {big})").alias("_s1"),
                  F.expr(f"CAST(sum(CAST(score AS {big}) * score) AS {big})").alias("_s2"))
             .withColumn("_spread", F.expr("_n * _s2 - _s1 * _s1")))
    distance = "(_n * score - _s1)"
    return (readmissions_curated.join(stats, "measure_id")
            .where(f"_spread > 0 AND {distance} * {distance} > {width * width} * _spread")
            .select("provider_id", "measure_id", "score",
                    F.expr(f"round(CAST({distance} AS DOUBLE) / sqrt(CAST(_spread AS DOUBLE)), 3)")
                     .alias("z")))


def measure_pair_correlation(facts: DataFrame) -> DataFrame:
    """Correlation of provider mean scores for every pair of measures."""
    return pairwise_correlation(facts, "provider_id", "measure_id", "score",
                                count_name="providers")


def approx_measure_coverage(facts: DataFrame) -> DataFrame:
    """HyperLogLog estimate of distinct providers per measure."""
    return approx_distinct(facts, ["measure_id"], "provider_id", "providers_estimate")


def approx_score_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of every measure's scores."""
    return approx_quantiles(facts, ["measure_id"], "score", [0.5, 0.9], ["p50", "p90"])


def approx_final_score_deciles(scores: DataFrame) -> DataFrame:
    """Approximate national deciles 1..9 of the final score."""
    probs = [d / 10 for d in range(1, 10)]
    sketch = F.percentile_approx("final_score", probs, 10000).alias("_q")
    return (scores.agg(sketch)
                  .select(F.posexplode("_q").alias("_i", "value"))
                  .select((F.col("_i") + 1).cast("int").alias("decile"), "value"))


def approx_heavy_reporters(care: DataFrame, readmissions: DataFrame,
                           support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Providers holding more than ``support`` of all raw fact rows (one pass)."""
    raw = raw_facts(care, readmissions, "provider_id")
    return heavy_hitters(raw, "provider_id", support, error)


def trimmed_measure_bounds(facts: DataFrame) -> DataFrame:
    """Per measure bounds after repeatedly trimming scores beyond 3 deviations."""
    return trimmed_bounds(facts, "measure_id", "score", 3)


def keyed_fact_rows(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Raw fact rows in the layout of the keyed fact table."""
    return raw_facts(care, readmissions, "provider_id", "measure_id", "measure_start_date",
                     "measure_end_date", "received_at", F.col("score").alias("raw_score"))


def merge_facts(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of keyed fact rows: the latest arrival per key wins."""
    return merge_latest(current, batch, MERGE_KEYS, MERGE_ORDER)


def merge_facts_into(batch: DataFrame, table_path: str) -> None:
    """Upsert a batch into the keyed fact table stored at ``table_path``."""
    merge_into_table(batch.select(*MERGE_KEYS, *MERGE_ORDER), table_path, MERGE_KEYS, MERGE_ORDER)


def stored_facts(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed fact table stored at ``table_path``."""
    return read_latest(spark, table_path, KEYED_SCHEMA, MERGE_KEYS, MERGE_ORDER)


def latest_fact_view(keyed: DataFrame) -> DataFrame:
    """The keyed table with each winner's score curated by its source's rules."""
    score = (f"CASE WHEN source = 'effective_care' "
             f"THEN {curated_score_sql('effective_care', 'raw_score')} "
             f"ELSE {curated_score_sql('readmissions', 'raw_score')} END")
    return keyed.select(*MERGE_KEYS, "received_at", F.expr(score).alias("score"))


def facts_with_window(care: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Curated facts with the start and end dates of their reporting window."""
    from carelens.plans.curation import curate_fact_source
    keep = [F.expr("CAST(try_to_timestamp(measure_start_date, 'MM/dd/yyyy') AS DATE)")
             .alias("window_start"),
            F.expr("CAST(try_to_timestamp(measure_end_date, 'MM/dd/yyyy') AS DATE)")
             .alias("window_end")]
    return (curate_fact_source(care, "effective_care", keep=keep)
            .unionByName(curate_fact_source(readmissions, "readmissions", keep=keep)))


def measure_window_trend(facts_by_window: DataFrame) -> DataFrame:
    """Per measure and reporting window: facts, providers, exact mean score and
    its change from the measure's previous window.

    The window function runs over the aggregated table (one row per measure
    and window), never over the facts.
    """
    per_window = facts_by_window.groupBy("measure_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("provider_id").alias("providers"),
        F.expr(exact_mean_sql("score")).alias("mean"))
    earlier = Window.partitionBy("measure_id").orderBy(
        F.col("window_start").asc_nulls_first(), F.col("window_end").asc_nulls_first())
    change = F.expr("round(mean - _previous, 5)")
    return (per_window.withColumn("_previous", F.lag("mean").over(earlier))
                      .withColumn("change", change).drop("_previous"))
