"""Job entry points: each takes a session and a folder of raw extracts.

A job reads the extracts it needs from ``root`` (``<root>/<name>.parquet``),
builds one lazy plan and returns the result as a DataFrame. Jobs that need
curated rows only also take a folder written by ``build_curated`` as ``root``
and then parse no raw text. Jobs that must
persist a table (curated tables, the stored scorecard, quarantines) write it
under a fresh folder inside the session's checkpoint root, or under
``out_dir`` when given, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.exact import (exact_mean_sql, exact_stddev_pop_sql, ratio_units_sql,
                                      units_to_double_sql)
from carelens.functions.text import (parse_decimal_sql, parse_score_sql, replace_sentinel_sql,
                                     rewrite_labels_sql)
from carelens.operators import filters as flt
from carelens.operators.joins import join_lookup
from carelens.operators.profiling import profile_columns
from carelens.operators.scaling import group_bounds, minmax_scale
from carelens.plans import comparisons as cmp
from carelens.plans import curation as cur
from carelens.plans import facts as fr
from carelens.plans import models as md
from carelens.plans import providers as pv
from carelens.plans import releases as rel
from carelens.plans import runs as pl
from carelens.plans import scorecard as sc
from carelens.plans import surveys as sv
from carelens.schemas import RAW_COLUMNS, TIMESTAMP_COLUMNS
from carelens.session import work_dir
from carelens.sources.csv import land_extracts
from carelens.sources.sinks import current_version, refresh_table, write_table
from carelens.sources.tables import Extracts, LandedExtracts, read_extract, read_table, table_scan


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, purpose)


def _built(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table that ``build_curated`` stored in ``root``; None in a folder of extracts."""
    stored = current_version(spark, f"{root.rstrip('/')}/{name}")
    return pl.read_curated(spark, root, name) if stored else None


def curated_facts(spark: SparkSession, root: str) -> DataFrame:
    """The curated long fact table of a release (lazy, not stored)."""
    if (built := _built(spark, root, "procedures")) is not None:
        return built
    ex = Extracts(spark, root)
    return cur.curate_procedures(ex.effective_care, ex.readmissions)


def scoring_facts(spark: SparkSession, root: str) -> DataFrame:
    """Curated facts with unparsable scores kept as NULL, for the scorecard,
    whose aggregates skip NULLs: each score is parsed once per row."""
    if (built := _built(spark, root, "procedures")) is not None:
        return built
    ex = Extracts(spark, root)
    return cur.curate_procedures(ex.effective_care, ex.readmissions, keep_unparsed=True)


def curated_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Provider dimension: id, name, state and numeric rating (lazy)."""
    if (built := _built(spark, root, "hospitals")) is not None:
        return built
    return cur.curate_hospitals(Extracts(spark, root).hospital_general)


def curated_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measure lookup from id to description (lazy)."""
    if (built := _built(spark, root, "measures")) is not None:
        return built
    return cur.curate_measures(Extracts(spark, root).measure_dates)


def curated_surveys(spark: SparkSession, root: str) -> DataFrame:
    """Survey base and consistency scores of rows having both (lazy)."""
    if (built := _built(spark, root, "surveys")) is not None:
        return built
    return cur.curate_surveys(Extracts(spark, root).survey_responses)


def _stored(df: DataFrame, spark: SparkSession, out_dir: str | None, name: str) -> DataFrame:
    path = f"{_out(spark, out_dir, 'curated')}/{name}"
    refresh_table(df, path)
    return read_table(spark, path)


# Curation -----------------------------------------------------------------

def curate_hospitals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Provider dimension, stored (replacing an earlier one) and read back."""
    return _stored(curated_hospitals(spark, root), spark, out_dir, "hospitals")


def curate_measures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Measure lookup, stored and read back."""
    return _stored(curated_measures(spark, root), spark, out_dir, "measures")


def curate_effective_care(spark: SparkSession, root: str) -> DataFrame:
    """Typed process-of-care facts."""
    return cur.curate_effective_care(Extracts(spark, root).effective_care)


def curate_readmissions(spark: SparkSession, root: str) -> DataFrame:
    """Typed death and return-rate facts."""
    return cur.curate_readmissions(Extracts(spark, root).readmissions)


def curate_procedures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The curated fact table, stored and read back."""
    return _stored(curated_facts(spark, root), spark, out_dir, "procedures")


def curate_surveys(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Survey score components, stored and read back."""
    return _stored(curated_surveys(spark, root), spark, out_dir, "surveys")


def score_parse_quarantine(spark: SparkSession, root: str,
                           out_dir: str | None = None) -> DataFrame:
    """Raw fact rows curation rejects, stored beside the curated facts."""
    ex = Extracts(spark, root)
    return _stored(cur.quarantine(ex.effective_care, ex.readmissions), spark, out_dir,
                   "quarantine")


# Scorecard ----------------------------------------------------------------

def scaled_quality_facts(spark: SparkSession, root: str) -> DataFrame:
    """Quality facts on the common 0-100 better-is-higher scale."""
    return sc.scaled_quality_facts(scoring_facts(spark, root))


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: quality mean over the configured measures, penalty, spread, final score."""
    return sc.composite_score(scoring_facts(spark, root))


def scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard plan (not stored)."""
    return sc.hospital_scores(composite_score(spark, root), curated_hospitals(spark, root))


def hospital_scores(spark: SparkSession, root: str, out_dir: str | None = None,
                    refresh: bool = False) -> DataFrame:
    """The stored scorecard. Refuses to replace an existing one unless ``refresh``."""
    path = f"{_out(spark, out_dir, 'scorecard')}/hospital_scores"
    write_table(scorecard(spark, root), path, mode="overwrite" if refresh else "error")
    return read_table(spark, path)


def best_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """The ten best scorecard rows, ranked."""
    return sc.best_hospitals(scorecard(spark, root))


def hospital_rank_all(spark: SparkSession, root: str) -> DataFrame:
    """Every scorecard row with its national position."""
    return sc.hospital_rank_all(scorecard(spark, root))


def top_hospitals_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The three best scorecard rows of every state."""
    return sc.top_hospitals_per_state(scorecard(spark, root))


def state_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean and population deviation of the final score per state."""
    return sc.state_scores(scorecard(spark, root))


def best_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten states with the highest mean final score, ranked."""
    return sc.best_states(state_scores(spark, root))


def state_score_median(spark: SparkSession, root: str) -> DataFrame:
    """Median final score and hospital count per state."""
    return sc.state_score_median(scorecard(spark, root))


def scores_by_type_and_ownership(spark: SparkSession, root: str) -> DataFrame:
    """Final-score mean and spread per hospital type and ownership."""
    return sc.scores_by_type_and_ownership(composite_score(spark, root),
                                           Extracts(spark, root).hospital_general)


def measure_variability(spark: SparkSession, root: str) -> DataFrame:
    """The ten measures varying most relative to their range, described."""
    return sc.measure_variability(curated_facts(spark, root), curated_measures(spark, root))


def measure_variability_all(spark: SparkSession, root: str) -> DataFrame:
    """Rows and range-scaled deviation of every measure."""
    return sc.measure_variability_all(curated_facts(spark, root))


def measure_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Measures reported by more than 100 distinct providers."""
    return sc.measure_coverage(curated_facts(spark, root), more_than=100)


def missing_measures(spark: SparkSession, root: str) -> DataFrame:
    """Configured quality measures each provider did not report."""
    return sc.missing_measures(curated_facts(spark, root))


def penalty_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Mortality and readmission penalties per provider, shown apart."""
    return sc.penalty_by_family(curated_facts(spark, root))


def scaled_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Scaled quality facts per measure in ten bands."""
    return sc.scaled_score_histogram(scaled_quality_facts(spark, root))


# Surveys ------------------------------------------------------------------

def survey_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean survey score per provider with hospital name, rating and state."""
    return sv.survey_scores(curated_surveys(spark, root), curated_hospitals(spark, root))


def top_survey_scores(spark: SparkSession, root: str) -> DataFrame:
    """The ten best mean survey scores."""
    return sv.top_survey_scores(survey_scores(spark, root))


def rating_survey_corr(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of star rating (unrated as 0) and survey score."""
    return sv.rating_survey_corr(survey_scores(spark, root))


def rating_survey_corr_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Rating/survey correlation and hospital count per state."""
    return sv.rating_survey_corr_by_state(survey_scores(spark, root))


def state_survey_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of survey scores per state."""
    return sv.state_survey_scores(survey_scores(spark, root))


def quality_survey_corr(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Correlation of final and survey scores, read from the stored scorecard.

    A scorecard under ``out_dir`` is used as it is; one is stored only if none exists.
    """
    out = _out(spark, out_dir, "scorecard")
    path = f"{out}/hospital_scores"
    stored = read_table(spark, path) if current_version(spark, path) else hospital_scores(spark, root, out)
    return sv.quality_survey_corr(stored, survey_scores(spark, root))


def scorecard_survey_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Final score and survey score of every matching provider pair."""
    return sv.scorecard_survey_pairs(scorecard(spark, root), survey_scores(spark, root))


def survey_quality_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of survey score on final score."""
    return sv.survey_quality_regression(scorecard(spark, root), survey_scores(spark, root))


def state_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Hospital rows per (state, curated rating)."""
    return (curated_hospitals(spark, root).groupBy("state", "rating")
            .agg(F.count(F.lit(1)).alias("hospitals")))


def survey_dimension_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well each part of the patient survey agrees with the final score."""
    return sv.survey_dimension_agreement(Extracts(spark, root).survey_responses, scorecard(spark, root))


# Comparisons and releases ---------------------------------------------------

def measure_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far the ranking moves when each quality measure is left out."""
    return cmp.measure_influence(scoring_facts(spark, root))


def provider_vs_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital's score per measure beside those of its state and the nation."""
    return cmp.provider_vs_peers(curated_facts(spark, root), curated_hospitals(spark, root))


def hospital_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The stored history of hospitals, brought up to date with a folder's releases.

    A new history takes all earlier releases at once and then the newest one, as each
    later run adds it.
    """
    path = f"{_out(spark, out_dir, 'history')}/hospital_history"
    raw = read_extract(spark, root, "hospital_general_releases")
    newest = raw.agg(F.max("release")).first()[0]
    if not rel.known_releases(spark, path):
        rel.add_releases(spark, path, raw.where(F.col("release") < newest))
    return rel.add_releases(spark, path, raw)


def scorecard_release_diff(spark: SparkSession, root: str) -> DataFrame:
    """Providers whose rank or final score changed from one release to the next."""
    return rel.scorecard_release_diff(
        *[read_extract(spark, root, f"{t}_releases") for t in ("effective_care", "readmissions", "hospital_general")])


def fact_release_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Facts added, withdrawn or corrected between releases, as stored under ``out_dir``.

    A copy of the earliest release is stored beside them and brought up to the newest
    one by the changes alone.
    """
    out = _out(spark, out_dir, "fact-changes")
    raw = [read_extract(spark, root, f"{t}_releases") for t in ("effective_care", "readmissions")]
    refresh_table(rel.fact_release_changes(*raw), f"{out}/changes")
    changes = read_table(spark, f"{out}/changes")
    rel.store_first_release(*raw, f"{out}/facts")
    rel.apply_fact_changes(changes, f"{out}/facts")
    return changes


def repeat_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far repeated, re-sent and monthly fact rows move the ranking."""
    latest = fr.latest_fact_view(fr.merge_facts(None, fr.keyed_fact_rows(*_raw(spark, root))))
    return cmp.repeat_influence(scoring_facts(spark, root), latest)


def excess_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Deaths and unplanned returns beyond what the national rate would give."""
    return cmp.excess_outcomes(Extracts(spark, root).readmissions)


# Providers ------------------------------------------------------------------

def provider_directory(spark: SparkSession, root: str) -> DataFrame:
    """One address record per provider, settled over all extracts."""
    ex = Extracts(spark, root)
    return pv.provider_directory(ex.hospital_general, ex.effective_care, ex.readmissions, ex.survey_responses)


def hospital_report_cards(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One published record per hospital; a rerun replaces all of them."""
    path = f"{_out(spark, out_dir, 'report-cards')}/hospital_report_cards"
    refresh_table(pv.hospital_report_cards(scoring_facts(spark, root), curated_hospitals(spark, root),
                                           curated_surveys(spark, root), curated_measures(spark, root)), path)
    return read_table(spark, path)


def extract_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every text column of the five raw extracts."""
    ex = Extracts(spark, root)
    columns = {t: [c for c in names if c not in TIMESTAMP_COLUMNS] for t, names in RAW_COLUMNS.items()}
    return profile_columns({t: ex.read(t) for t in columns}, columns, "not available", parse_score_sql("value"))


# Fact reports --------------------------------------------------------------

def _raw(spark: SparkSession, root: str):
    ex = Extracts(spark, root)
    return ex.effective_care, ex.readmissions


def facts_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Curated facts keeping the state text of their own raw row."""
    return cur.facts_with_state(*_raw(spark, root))


def orphan_provider_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact providers with no hospital row, with fact counts."""
    return fr.orphan_provider_facts(curated_facts(spark, root), curated_hospitals(spark, root))


def unlisted_measures(spark: SparkSession, root: str) -> DataFrame:
    """Fact measures missing from the measure list, with fact counts."""
    return fr.unlisted_measures(curated_facts(spark, root), curated_measures(spark, root))


def repeated_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw fact rows delivered more than once, per source."""
    return fr.repeated_fact_rows(*_raw(spark, root))


def hospital_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Provider ids listed more than once in the hospital extract."""
    return fr.hospital_duplicate_ids(Extracts(spark, root).hospital_general)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, late rows and arrival span per source and measure."""
    return fr.late_arrival_report(*_raw(spark, root))


def provider_measure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per source and distinct measures per provider."""
    return fr.provider_measure_counts(*_raw(spark, root))


def facts_with_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Every curated fact with its hospital's name and state."""
    return fr.facts_with_hospital(curated_facts(spark, root), curated_hospitals(spark, root))


def facts_with_measure_name(spark: SparkSession, root: str) -> DataFrame:
    """Every curated fact with its measure's description."""
    return fr.facts_with_measure_name(curated_facts(spark, root), curated_measures(spark, root))


def state_measure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Facts, mean, spread and range per state and measure."""
    return fr.state_measure_profile(facts_by_state(spark, root))


def measure_coverage_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting providers per state and measure."""
    return fr.measure_coverage_by_state(facts_by_state(spark, root))


def measure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, exact sums and range of every measure's scores."""
    return fr.measure_profile(curated_facts(spark, root))


def measure_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and range of every measure's scores."""
    return fr.measure_bounds(curated_facts(spark, root))


def readmission_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readmission rows more than three deviations from their measure's mean."""
    return fr.readmission_outliers(curate_readmissions(spark, root))


def measure_pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of provider means for every pair of measures."""
    return fr.measure_pair_correlation(curated_facts(spark, root))


def approx_measure_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct providers per measure (HyperLogLog)."""
    return fr.approx_measure_coverage(curated_facts(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile per measure."""
    return fr.approx_score_quantiles(curated_facts(spark, root))


def approx_final_score_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate national deciles of the final score."""
    return fr.approx_final_score_deciles(scorecard(spark, root))


def approx_heavy_reporters(spark: SparkSession, root: str) -> DataFrame:
    """Providers holding more than 1% of raw fact rows, in one bounded pass."""
    return fr.approx_heavy_reporters(*_raw(spark, root))


def trimmed_measure_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per-measure bounds after iteratively trimming 3-deviation outliers."""
    return fr.trimmed_measure_bounds(curated_facts(spark, root))


def apply_fact_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge a batch of raw fact rows into the keyed fact table at ``table_path``."""
    fr.merge_facts_into(batch, table_path)


def latest_fact_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert all raw fact rows of a release into a keyed fact table and read it."""
    path = f"{_out(spark, out_dir, 'keyed-facts')}/latest_facts"
    apply_fact_batch(spark, path, fr.keyed_fact_rows(*_raw(spark, root)))
    return fr.latest_fact_view(fr.stored_facts(spark, path))


# Whole runs -----------------------------------------------------------------

def build_curated(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Curated tables of a release, written (or replaced) under ``out_dir``."""
    return pl.build_curated(spark, Extracts(spark, root), _out(spark, out_dir, "curated"))


def reports_from_curated(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All published reports in one table, read from stored curated tables alone.

    ``root`` is a folder that ``build_curated`` wrote. From a folder of extracts the
    curated tables are built first, under ``out_dir``.
    """
    if _built(spark, root, "procedures") is None:
        out = _out(spark, out_dir, "curated")
        build_curated(spark, root, out)
        root = out
    return pl.answers_from_curated(spark, root)


def scorecard_end_to_end(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Curated tables, stored scorecard and the four reports of a release."""
    return pl.scorecard_end_to_end(spark, Extracts(spark, root), _out(spark, out_dir, "run"))


def land_and_check(spark: SparkSession, root: str, files: dict[str, str],
                   landing_root: str) -> DataFrame:
    """Land CSV extracts (``{table: file}``) and compare them with the release's tables."""
    landed = land_extracts(spark, files, landing_root)
    return pl.landing_report(spark, pl.raw_sources(Extracts(spark, root), list(files)), landed)


def land_and_register(spark: SparkSession, files: dict[str, str],
                      landing_root: str) -> DataFrame:
    """Land CSV extracts and declare a catalog table over each landed folder."""
    return pl.register_landed(spark, land_extracts(spark, files, landing_root))


# Models -----------------------------------------------------------------------

def hospital_peer_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Peer group of every hospital from its scaled quality profile."""
    return md.hospital_peer_clusters(scaled_quality_facts(spark, root),
                                     curated_hospitals(spark, root))


def rating_from_measures_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted star rating for every unrated hospital."""
    facts = curated_facts(spark, root)
    penalties = facts.where(F.col("measure_id").isin(list(sc.HOSPITAL_PRESET.penalties)))
    return md.rating_from_measures_model(sc.scaled_quality_facts(facts), penalties,
                                         curated_hospitals(spark, root))


def rank_bootstrap_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap interval of every scorecard row's rank."""
    return md.rank_bootstrap_intervals(curated_facts(spark, root),
                                       curated_hospitals(spark, root))


# Building blocks ----------------------------------------------------------------
# Single steps of the scorecard, each runnable on its own over a release.

_SPEC = sc.HOSPITAL_PRESET


def extracts_by_name(spark: SparkSession, root: str,
                     view: str = "carelens_measure_dates") -> DataFrame:
    """The measure list read through a catalog name instead of a path."""
    Extracts(spark, root).measure_dates.createOrReplaceTempView(view)
    return cur.curate_measures(table_scan(spark, view))


def survey_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each curated survey row with its total (base plus consistency)."""
    return flt.derive_column(curated_surveys(spark, root), "total",
                             "base_score + consistency_score")


def quality_facts(spark: SparkSession, root: str) -> DataFrame:
    """Curated facts of the scorecard's fourteen quality measures."""
    return flt.filter_in_list(curated_facts(spark, root), "measure_id", _SPEC.quality)


def facts_like_pattern(spark: SparkSession, root: str, pattern: str = "OP_5") -> DataFrame:
    """Curated facts whose measure id matches a LIKE pattern (``OP_5`` also
    matches ``OPX5``)."""
    return flt.filter_like(curated_facts(spark, root), "measure_id", pattern)


def penalty_column(spark: SparkSession, root: str) -> DataFrame:
    """Curated facts with a ``penalty_score`` set only on penalty measures."""
    return curated_facts(spark, root).withColumn(
        "penalty_score", flt.case_when(sc.measure_in_sql(_SPEC.penalties), "score"))


def described_variability(spark: SparkSession, root: str) -> DataFrame:
    """Variability of every listed measure with its description (no limit)."""
    measures = curated_measures(spark, root).select(
        "measure_id", F.col("name").alias("description"))
    return join_lookup(sc.measure_variability_all(curated_facts(spark, root)), measures,
                       "measure_id")


def quality_means(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: sum of scaled quality scores over the fourteen configured
    measures, divided by fourteen, rounded to 5 places."""
    scaled = sc.scaled_quality_facts(curated_facts(spark, root))
    units = ratio_units_sql("sum(CAST(score * 1000 AS DECIMAL(38,0)))", str(_SPEC.divisor),
                            3, 5)
    return scaled.groupBy("provider_id").agg(
        F.expr(units_to_double_sql(units, 5)).alias("quality_score"))


def penalty_means(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: exact mean of its pooled penalty scores, 5 places."""
    facts = flt.filter_in_list(curated_facts(spark, root), "measure_id", _SPEC.penalties)
    return facts.groupBy("provider_id").agg(F.expr(exact_mean_sql("score")).alias("penalty"))


def provider_survey_means(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: exact decimal mean of survey totals (no hospital join)."""
    return sv.provider_survey_means(curated_surveys(spark, root))


def quality_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per provider: population deviation of its scaled quality scores, 5 places."""
    scaled = sc.scaled_quality_facts(curated_facts(spark, root))
    return scaled.groupBy("provider_id").agg(
        F.expr(exact_stddev_pop_sql("score", 3)).alias("stddev"))


def sorted_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The whole scorecard in final-score order (a distributed range sort)."""
    return scorecard(spark, root).orderBy(*sc.hospital_order())


def rating_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw rating text with the unavailable marker rewritten to 0."""
    return Extracts(spark, root).hospital_general.select(
        "provider_id", "hospital_overall_rating",
        F.expr(replace_sentinel_sql("hospital_overall_rating")).alias("rating_text"))


def volume_band_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw care scores with volume-band labels rewritten to their codes."""
    return Extracts(spark, root).effective_care.select(
        "provider_id", "measure_id", "score",
        F.expr(rewrite_labels_sql("score")).alias("encoded"))


def parsed_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every raw fact score with its parsed whole-number value (NULL if none)."""
    raw = cur.raw_facts(*_raw(spark, root), "provider_id", "measure_id", "score")
    return raw.withColumn("parsed", F.expr(parse_decimal_sql("score")))


def integer_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard rows with the rating as an integer and the scores as doubles."""
    return scorecard(spark, root).select(
        "provider_id", F.col("rating").cast("int").alias("rating"),
        F.col("final_score").cast("double").alias("final_score"))


def scaled_measures(spark: SparkSession, root: str, higher: bool = True) -> DataFrame:
    """Scaled facts of the higher-is-better (or lower-is-better) measures."""
    ids = _SPEC.higher if higher else _SPEC.lower
    facts = flt.filter_in_list(curated_facts(spark, root), "measure_id", ids)
    bounds = group_bounds(facts, "measure_id")
    return minmax_scale(facts, bounds, "measure_id", "score",
                        list(_SPEC.higher), list(_SPEC.lower), broadcast_bounds=True)


def scaled_higher_measures(spark: SparkSession, root: str) -> DataFrame:
    """Scaled facts of the higher-is-better measures."""
    return scaled_measures(spark, root, higher=True)


def scaled_lower_measures(spark: SparkSession, root: str) -> DataFrame:
    """Scaled facts of the lower-is-better measures."""
    return scaled_measures(spark, root, higher=False)


def measure_window_trend(spark: SparkSession, root: str) -> DataFrame:
    """How each measure's mean score moves from one reporting window to the next."""
    return fr.measure_window_trend(fr.facts_with_window(*_raw(spark, root)))


def state_penalty_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mean mortality and readmission penalties of the hospitals in each state."""
    return sc.state_penalty_rollup(sc.penalty_by_family(curated_facts(spark, root)),
                                   curated_hospitals(spark, root))


def scorecard_from_csv(spark: SparkSession, files: dict[str, str], out_dir: str) -> DataFrame:
    """Land CSV extracts (``{table: file}``) and run the whole scorecard from them.

    Landed folders, curated tables, the stored scorecard and the reports all
    go under ``out_dir``; rerunning replaces each of them as a whole.
    """
    root = out_dir.rstrip("/")
    land_extracts(spark, files, f"{root}/landed")
    return pl.scorecard_end_to_end(spark, LandedExtracts(spark, f"{root}/landed"),
                                   f"{root}/run")
