"""Each scorecard job against its reference SQL on DuckDB.

The SQL restates the rules independently of the DataFrame code; both run
over the same sample releases, including the ``odd`` release whose tables
carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from carelens.plans import jobs
from carelens.plans import reference_sql as ref

from .compare import assert_matches_sql
from .conftest import release

# (job, reference SQL, float tolerance). Deviations and correlations are
# floating-point results rounded at the end; both engines may land on
# either side of a rounding tie, so they get a last-digit tolerance.
CASES = [
    ("curate_effective_care", ref.CURATE_EFFECTIVE_CARE_SQL, 0),
    ("curate_readmissions", ref.CURATE_READMISSIONS_SQL, 0),
    ("curated_facts", ref.CURATE_PROCEDURES_SQL, 0),
    ("curated_hospitals", ref.CURATE_HOSPITALS_SQL, 0),
    ("curated_measures", ref.CURATE_MEASURES_SQL, 0),
    ("curated_surveys", ref.CURATE_SURVEYS_SQL, 0),
    ("scaled_quality_facts", ref.SCALED_QUALITY_FACTS_SQL, 0),
    ("composite_score", ref.COMPOSITE_SCORE_SQL, 1.1e-5),
    ("scorecard", ref.HOSPITAL_SCORES_SQL, 1.1e-5),
    ("best_hospitals", ref.BEST_HOSPITALS_SQL, 1.1e-5),
    ("hospital_rank_all", ref.HOSPITAL_RANK_ALL_SQL, 1e-9),
    ("top_hospitals_per_state", ref.TOP_HOSPITALS_PER_STATE_SQL, 1e-9),
    ("state_scores", ref.STATE_SCORES_SQL, 1.1e-5),
    ("best_states", ref.BEST_STATES_SQL, 1.1e-5),
    ("scores_by_type_and_ownership", ref.SCORES_BY_TYPE_AND_OWNERSHIP_SQL, 1.1e-5),
    ("state_score_median", ref.STATE_SCORE_MEDIAN_SQL, 1e-9),
    ("measure_variability", ref.MEASURE_VARIABILITY_SQL, 1.1e-5),
    ("measure_variability_all", ref.MEASURE_VARIABILITY_ALL_SQL, 1.1e-5),
    ("measure_coverage", ref.MEASURE_COVERAGE_SQL, 0),
    ("missing_measures", ref.MISSING_MEASURES_SQL, 0),
    ("penalty_by_family", ref.PENALTY_BY_FAMILY_SQL, 1e-9),
    ("scaled_score_histogram", ref.SCALED_SCORE_HISTOGRAM_SQL, 0),
    ("survey_scores", ref.SURVEY_SCORES_SQL, 0),
    ("top_survey_scores", ref.TOP_SURVEY_SCORES_SQL, 0),
    ("rating_survey_corr", ref.RATING_SURVEY_CORR_SQL, 1.1e-3),
    ("rating_survey_corr_by_state", ref.RATING_SURVEY_CORR_BY_STATE_SQL, 1.1e-3),
    ("state_survey_scores", ref.STATE_SURVEY_SCORES_SQL, 1.1e-5),
    ("scorecard_survey_pairs", ref.SCORECARD_SURVEY_PAIRS_SQL, 1e-9),
    ("quality_survey_corr", ref.QUALITY_SURVEY_CORR_SQL, 1.1e-3),
    ("survey_quality_regression", ref.SURVEY_QUALITY_REGRESSION_SQL, 1e-7),
    ("state_rating_distribution", ref.STATE_RATING_DISTRIBUTION_SQL, 0),
    ("sorted_scorecard", ref.SORTED_SCORECARD_SQL, 0),
    ("orphan_provider_facts", ref.ORPHAN_PROVIDER_FACTS_SQL, 0),
    ("unlisted_measures", ref.UNLISTED_MEASURES_SQL, 0),
    ("repeated_fact_rows", ref.REPEATED_FACT_ROWS_SQL, 0),
    ("hospital_duplicate_ids", ref.HOSPITAL_DUPLICATE_IDS_SQL, 0),
    ("late_arrival_report", ref.LATE_ARRIVAL_REPORT_SQL, 0),
    ("provider_measure_counts", ref.PROVIDER_MEASURE_COUNTS_SQL, 0),
    ("facts_with_hospital", ref.FACTS_WITH_HOSPITAL_SQL, 0),
    ("facts_with_measure_name", ref.FACTS_WITH_MEASURE_NAME_SQL, 0),
    ("state_measure_profile", ref.STATE_MEASURE_PROFILE_SQL, 1.1e-5),
    ("measure_coverage_by_state", ref.MEASURE_COVERAGE_BY_STATE_SQL, 0),
    ("measure_profile", ref.MEASURE_PROFILE_SQL, 0),
    ("measure_bounds", ref.MEASURE_BOUNDS_SQL, 0),
    ("readmission_outliers", ref.READMISSION_OUTLIERS_SQL, 1.1e-3),
    ("measure_pair_correlation", ref.MEASURE_PAIR_CORRELATION_SQL, 1e-9),
    ("score_parse_quarantine", ref.SCORE_PARSE_QUARANTINE_SQL, 0),
    ("latest_fact_merge", ref.LATEST_FACT_MERGE_SQL, 0),
    ("extracts_by_name", ref.CURATE_MEASURES_SQL, 0),
    ("survey_totals", ref.SURVEY_TOTALS_SQL, 0),
    ("quality_facts", ref.QUALITY_FACTS_SQL, 0),
    ("facts_like_pattern", ref.FACTS_LIKE_PATTERN_SQL, 0),
    ("penalty_column", ref.PENALTY_COLUMN_SQL, 0),
    ("described_variability", ref.DESCRIBED_VARIABILITY_SQL, 1.1e-5),
    ("quality_means", ref.QUALITY_MEANS_SQL, 0),
    ("penalty_means", ref.PENALTY_MEANS_SQL, 0),
    ("provider_survey_means", ref.PROVIDER_SURVEY_MEANS_SQL, 0),
    ("quality_spread", ref.QUALITY_SPREAD_SQL, 1.1e-5),
    ("rating_text", ref.RATING_TEXT_SQL, 0),
    ("volume_band_codes", ref.VOLUME_BAND_CODES_SQL, 0),
    ("parsed_scores", ref.PARSED_SCORES_SQL, 0),
    ("integer_ratings", ref.INTEGER_RATINGS_SQL, 0),
    ("scaled_higher_measures", ref.SCALED_HIGHER_MEASURES_SQL, 0),
    ("scaled_lower_measures", ref.SCALED_LOWER_MEASURES_SQL, 0),
    ("measure_window_trend", ref.MEASURE_WINDOW_TREND_SQL, 1e-9),
    ("survey_dimension_agreement", ref.SURVEY_DIMENSION_AGREEMENT_SQL, 1.1e-3),
    ("measure_influence", ref.MEASURE_INFLUENCE_SQL, 0),
    ("provider_vs_peers", ref.PROVIDER_VS_PEERS_SQL, 1e-9),
    ("hospital_history", ref.HOSPITAL_HISTORY_SQL, 0),
    ("scorecard_release_diff", ref.SCORECARD_RELEASE_DIFF_SQL, 0),
    ("reports_from_curated", ref.REPORTS_FROM_CURATED_SQL, 1.1e-3),
    ("fact_release_changes", ref.FACT_RELEASE_CHANGES_SQL, 0),
    ("repeat_influence", ref.REPEAT_INFLUENCE_SQL, 0),
    ("excess_outcomes", ref.EXCESS_OUTCOMES_SQL, 1e-9),
    ("provider_directory", ref.PROVIDER_DIRECTORY_SQL, 0),
    ("hospital_report_cards", ref.HOSPITAL_REPORT_CARDS_SQL, 0),
    ("extract_profile", ref.EXTRACT_PROFILE_SQL, 0),
    ("state_penalty_rollup", ref.STATE_PENALTY_ROLLUP_SQL, 1e-9),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sample, job, sql, tol):
    root = release(sample)
    df = getattr(jobs, job)(spark, root)
    assert_matches_sql(df, root, sql, tol=tol or 1e-12)
