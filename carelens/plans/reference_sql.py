"""Reference SQL for the scorecard queries, written for DuckDB.

Each constant is a standalone query over the raw extracts registered as
views under their table names. The statements restate each job's rules in
plain SQL, independently of the DataFrame code, and the test suite compares
the two on the sample releases. Integer arithmetic on HUGEINT reproduces the
exact half-away-from-zero rounding of ``carelens.functions.exact``.
"""

from __future__ import annotations

from carelens.plans.scorecard import HOSPITAL_PRESET as _SPEC
from carelens.schemas import IDENTITY_COLUMNS, RAW_COLUMNS, SURVEY_DIMENSIONS, TIMESTAMP_COLUMNS


def _ids(ids) -> str:
    return ", ".join(f"'{i}'" for i in ids)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _parse(expr: str, precision: int = 10) -> str:
    """A plain decimal number rounded to a whole ``DECIMAL(precision,0)``."""
    text = _strip(expr)
    return (f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({text} AS DECIMAL({precision},0)) END")


def _labels(expr: str) -> str:
    out = expr
    for word, code in (("Low", "1"), ("Medium", "2"), ("High", "3")):
        out = f"regexp_replace({out}, '(?s){word}.*', '{code}')"
    return out


def _ratio(num: str, den: str, factor: int) -> str:
    """Units of round_half_away(num * factor / den) for integer num, den > 0."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {n} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({n}) * {factor} + {d}) // (2 * {d}))")


def _mean5(value: str) -> str:
    """Exact mean of 5-place doubles, rounded to 5 places, as a double."""
    units = f"sum(CAST(round({value} * 100000) AS HUGEINT))"
    return f"CAST({_ratio(units, f'count({value})', 1)} AS DOUBLE) / 100000.0"


def _corr(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    xs, ys = f"CASE WHEN {both} THEN CAST({x} AS DOUBLE) END", \
        f"CASE WHEN {both} THEN CAST({y} AS DOUBLE) END"
    return (f"CASE WHEN count({xs}) >= 2 AND stddev_pop({xs}) > 0 AND stddev_pop({ys}) > 0 "
            f"THEN greatest(-1.0, least(1.0, covar_pop({xs}, {ys}) / "
            f"(stddev_pop({xs}) * stddev_pop({ys})))) END")


CURATED_SQL = f"""
care AS (
  SELECT provider_id, measure_id, {_parse(_labels('score'))} AS score FROM effective_care),
readm AS (
  SELECT provider_id, measure_id, {_parse('score')} AS score FROM readmissions),
facts AS (
  SELECT * FROM care WHERE score IS NOT NULL
  UNION ALL SELECT * FROM readm WHERE score IS NOT NULL),
hospitals AS (
  SELECT provider_id, hospital_name AS name, state,
         {_parse("regexp_replace(hospital_overall_rating, '(?s)Not.*', '0')", 1)} AS rating
  FROM hospital_general),
measures AS (SELECT measure_id, measure_name AS name FROM measure_dates),
surveys AS (
  SELECT * FROM (
    SELECT provider_number AS provider_id, {_parse('hcahps_base_score')} AS base_score,
           {_parse('hcahps_consistency_score')} AS consistency_score
    FROM survey_responses)
  WHERE base_score IS NOT NULL AND consistency_score IS NOT NULL)"""

_SCALED_UNITS = f"""
    CASE WHEN f.measure_id IN ({_ids(_SPEC.rates)}) THEN CAST(f.score AS HUGEINT) * 1000
         WHEN f.measure_id IN ({_ids(_SPEC.higher)}) AND b.hi > b.lo
           THEN {_ratio('f.score - b.lo', 'b.hi - b.lo', 100000)}
         WHEN f.measure_id IN ({_ids(_SPEC.lower)}) AND b.hi > b.lo
           THEN {_ratio('b.hi - f.score', 'b.hi - b.lo', 100000)}
    END"""

SCORECARD_SQL = f"""
{CURATED_SQL},
bounds AS (
  SELECT measure_id, min(score) AS lo, max(score) AS hi FROM facts
  WHERE measure_id IN ({_ids(_SPEC.scaled)}) GROUP BY measure_id),
treated AS (
  SELECT f.provider_id, f.measure_id,
    {_SCALED_UNITS} AS q_units,
    CASE WHEN f.measure_id IN ({_ids(_SPEC.penalties)}) THEN f.score END AS pen
  FROM facts f LEFT JOIN bounds b ON f.measure_id = b.measure_id
  WHERE f.measure_id IN ({_ids(_SPEC.quality + _SPEC.penalties)})),
per_provider AS (
  SELECT provider_id, sum(q_units) AS qs, count(q_units) AS qn,
         stddev_pop(CAST(q_units AS DOUBLE) / 1000.0) AS sd,
         sum(CAST(pen AS HUGEINT)) AS ps, count(pen) AS pn
  FROM treated GROUP BY provider_id HAVING count(q_units) > 0 AND count(pen) > 0),
units AS (
  SELECT provider_id, {_ratio('qs', str(_SPEC.divisor), 100)} AS q5,
         {_ratio('ps', 'pn', 100000)} AS p5, sd
  FROM per_provider),
composite AS (
  SELECT provider_id, CAST(q5 AS DOUBLE) / 100000.0 AS quality_score,
         CAST(p5 AS DOUBLE) / 100000.0 AS penalty, round(sd, 5) AS stddev,
         CAST(q5 - p5 AS DOUBLE) / 100000.0 AS final_score
  FROM units),
scorecard AS (
  SELECT c.provider_id, h.name, h.state, h.rating,
         c.quality_score, c.penalty, c.stddev, c.final_score
  FROM composite c JOIN hospitals h ON c.provider_id = h.provider_id),
survey_means AS (
  SELECT provider_id,
    CAST(CAST({_ratio('sum(base_score + consistency_score)', 'count(*)', 10000)} AS DECIMAL(38,0))
         / 10000 AS DECIMAL(15,4)) AS score
  FROM surveys GROUP BY provider_id),
survey_scores AS (
  SELECT s.provider_id, h.name, h.rating, h.state, s.score
  FROM survey_means s JOIN hospitals h ON s.provider_id = h.provider_id)"""


def _with(body: str, cte: str = SCORECARD_SQL) -> str:
    return f"WITH {cte}\n{body}"


CURATE_PROCEDURES_SQL = _with("SELECT provider_id, measure_id, score FROM facts", CURATED_SQL)
CURATE_HOSPITALS_SQL = _with("SELECT provider_id, name, state, rating FROM hospitals",
                             CURATED_SQL)
CURATE_SURVEYS_SQL = _with("SELECT provider_id, base_score, consistency_score FROM surveys",
                           CURATED_SQL)
CURATE_MEASURES_SQL = _with("SELECT measure_id, name FROM measures", CURATED_SQL)
CURATE_EFFECTIVE_CARE_SQL = _with(
    "SELECT provider_id, measure_id, score FROM care WHERE score IS NOT NULL", CURATED_SQL)
CURATE_READMISSIONS_SQL = _with(
    "SELECT provider_id, measure_id, score FROM readm WHERE score IS NOT NULL", CURATED_SQL)

_SCALED_FACTS = f"""
SELECT * FROM (
  SELECT f.provider_id, f.measure_id,
         CAST(CAST({_SCALED_UNITS} AS DECIMAL(38,0)) / 1000 AS DECIMAL(13,3)) AS score
  FROM facts f LEFT JOIN bounds b ON f.measure_id = b.measure_id
  WHERE f.measure_id IN ({_ids(_SPEC.quality)}))
WHERE score IS NOT NULL"""

SCALED_QUALITY_FACTS_SQL = _with(_SCALED_FACTS)

COMPOSITE_SCORE_SQL = _with(
    "SELECT provider_id, quality_score, penalty, stddev, final_score FROM composite")

HOSPITAL_SCORES_SQL = _with("SELECT * FROM scorecard")

_HOSPITAL_ORDER = ("final_score DESC, provider_id ASC NULLS FIRST, name ASC NULLS FIRST, "
                   "rating ASC NULLS FIRST, state ASC NULLS FIRST")

BEST_HOSPITALS_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY {_HOSPITAL_ORDER}) AS BIGINT) AS rank,
       provider_id, name, state, CAST(rating AS INTEGER) AS rating,
       quality_score, penalty, stddev, final_score
FROM scorecard ORDER BY {_HOSPITAL_ORDER} LIMIT 10""")

HOSPITAL_RANK_ALL_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY {_HOSPITAL_ORDER}) AS BIGINT) AS rank,
       provider_id, name, state, final_score
FROM scorecard""")

TOP_HOSPITALS_PER_STATE_SQL = _with(f"""
SELECT state, state_rank, provider_id, name, final_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY {_HOSPITAL_ORDER}) AS BIGINT)
            AS state_rank
  FROM scorecard)
WHERE state_rank <= 3""")

STATE_SCORES_SQL = _with(f"""
SELECT state, round(stddev_pop(final_score), 5) AS stddev, {_mean5('final_score')} AS score
FROM scorecard GROUP BY state""")

BEST_STATES_SQL = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, state ASC NULLS FIRST) AS BIGINT) AS rank,
       state, stddev, score FROM (
  SELECT state, round(stddev_pop(final_score), 5) AS stddev, {_mean5('final_score')} AS score
  FROM scorecard GROUP BY state)
ORDER BY score DESC, state ASC NULLS FIRST LIMIT 10""")

SCORES_BY_TYPE_AND_OWNERSHIP_SQL = _with(f"""
SELECT g.hospital_type, g.hospital_ownership, count(*) AS hospitals,
       {_mean5('c.final_score')} AS score, round(stddev_pop(c.final_score), 5) AS stddev
FROM composite c JOIN hospital_general g ON c.provider_id = g.provider_id
GROUP BY g.hospital_type, g.hospital_ownership""")

STATE_SCORE_MEDIAN_SQL = _with(f"""
SELECT state, count(*) AS hospitals,
       CAST({_ratio('CAST(round(quantile_cont(final_score, 0.5) * 200000) AS HUGEINT)', '2', 1)}
            AS DOUBLE) / 100000.0 AS median
FROM scorecard GROUP BY state""")

_VARIABILITY = """
SELECT measure_id, count(*) AS count,
       round(CASE WHEN max(score) > min(score)
             THEN stddev_pop(CAST(score AS DOUBLE)) / CAST(max(score) - min(score) AS DOUBLE)
             END, 5) AS variability
FROM facts GROUP BY measure_id"""

MEASURE_VARIABILITY_ALL_SQL = _with(_VARIABILITY, CURATED_SQL)

MEASURE_VARIABILITY_SQL = _with(f"""
SELECT v.measure_id, v.count, v.variability, m.name AS description
FROM ({_VARIABILITY}) v JOIN measures m ON v.measure_id = m.measure_id
ORDER BY v.variability DESC NULLS LAST, v.measure_id ASC, description ASC LIMIT 10""",
                                CURATED_SQL)

MEASURE_COVERAGE_SQL = _with("""
SELECT measure_id, count(DISTINCT provider_id) AS providers FROM facts
GROUP BY measure_id HAVING count(DISTINCT provider_id) > 100""", CURATED_SQL)

MISSING_MEASURES_SQL = _with(f"""
SELECT provider_id,
       CAST({_SPEC.divisor} - count(DISTINCT CASE WHEN measure_id IN ({_ids(_SPEC.quality)})
                                        THEN measure_id END) AS BIGINT) AS missing
FROM facts GROUP BY provider_id""", CURATED_SQL)

_PENALTY_BY_FAMILY = f"""
SELECT provider_id,
  CAST({_ratio(f"sum(CASE WHEN measure_id IN ({_ids(_SPEC.mortality)}) THEN score END)",
               f"count(CASE WHEN measure_id IN ({_ids(_SPEC.mortality)}) THEN score END)",
               100000)} AS DOUBLE) / 100000.0 AS mortality,
  CAST({_ratio(f"sum(CASE WHEN measure_id IN ({_ids(_SPEC.readmission)}) THEN score END)",
               f"count(CASE WHEN measure_id IN ({_ids(_SPEC.readmission)}) THEN score END)",
               100000)} AS DOUBLE) / 100000.0 AS readmission,
  count(*) AS facts
FROM facts WHERE measure_id IN ({_ids(_SPEC.penalties)}) GROUP BY provider_id"""

PENALTY_BY_FAMILY_SQL = _with(_PENALTY_BY_FAMILY, CURATED_SQL)

SCALED_SCORE_HISTOGRAM_SQL = _with(f"""
SELECT measure_id, CAST(least(greatest(floor(score / 10), 0), 9) AS INTEGER) AS bucket,
       count(*) AS facts
FROM ({_SCALED_FACTS}) s
GROUP BY 1, 2""")

SURVEY_SCORES_SQL = _with("SELECT provider_id, name, rating, state, score FROM survey_scores")

TOP_SURVEY_SCORES_SQL = _with("""
SELECT provider_id, name, rating, state, score FROM survey_scores
ORDER BY score DESC, provider_id ASC NULLS FIRST, name ASC NULLS FIRST,
         rating ASC NULLS FIRST, state ASC NULLS FIRST
LIMIT 10""")

RATING_SURVEY_CORR_SQL = _with(f"""
SELECT round({_corr('coalesce(rating, 0)', 'score')}, 3) AS correlation FROM survey_scores""")

RATING_SURVEY_CORR_BY_STATE_SQL = _with(f"""
SELECT state, count(score) AS hospitals,
       round({_corr('coalesce(rating, 0)', 'score')}, 3) AS correlation
FROM survey_scores GROUP BY state""")

STATE_SURVEY_SCORES_SQL = _with(f"""
SELECT state, count(*) AS hospitals,
       CAST(CAST({_ratio('sum(CAST(score * 10000 AS HUGEINT))', 'count(score)', 1)}
                 AS DECIMAL(38,0)) / 10000 AS DECIMAL(15,4)) AS score,
       round(stddev_pop(CAST(score AS DOUBLE)), 5) AS stddev
FROM survey_scores GROUP BY state""")

SCORECARD_SURVEY_PAIRS_SQL = _with("""
SELECT h.provider_id, h.final_score, s.score
FROM scorecard h JOIN survey_scores s ON h.provider_id = s.provider_id""")

QUALITY_SURVEY_CORR_SQL = _with(f"""
SELECT round({_corr('h.final_score', 's.score')}, 3) AS correlation
FROM scorecard h JOIN survey_scores s ON h.provider_id = s.provider_id""")

SURVEY_QUALITY_REGRESSION_SQL = _with(f"""
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0
            THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN power({_corr('x', 'y')}, 2) END
         AS r_squared
FROM (SELECT h.final_score AS x, CAST(s.score AS DOUBLE) AS y
      FROM scorecard h JOIN survey_scores s ON h.provider_id = s.provider_id)""")

STATE_RATING_DISTRIBUTION_SQL = _with("""
SELECT state, rating, count(*) AS hospitals FROM hospitals GROUP BY state, rating""",
                                      CURATED_SQL)


# Fact reports ---------------------------------------------------------------

def _columns(table: str) -> str:
    from carelens.schemas import RAW_COLUMNS
    return ", ".join(RAW_COLUMNS[table])


_RAW_FACTS = """
raw AS (
  SELECT 'effective_care' AS source, provider_id, measure_id, score, received_at,
         measure_start_date, measure_end_date FROM effective_care
  UNION ALL
  SELECT 'readmissions' AS source, provider_id, measure_id, score, received_at,
         measure_start_date, measure_end_date FROM readmissions)"""

_STATE_FACTS = f"""
state_facts AS (
  SELECT * FROM (
    SELECT provider_id, measure_id, state, {_parse(_labels('score'))} AS score FROM effective_care
    UNION ALL
    SELECT provider_id, measure_id, state, {_parse('score')} AS score FROM readmissions)
  WHERE score IS NOT NULL)"""

ORPHAN_PROVIDER_FACTS_SQL = _with("""
SELECT provider_id, count(*) AS fact_rows FROM facts
WHERE provider_id NOT IN (SELECT provider_id FROM hospital_general WHERE provider_id IS NOT NULL)
GROUP BY provider_id""", CURATED_SQL)

UNLISTED_MEASURES_SQL = _with("""
SELECT measure_id, count(*) AS fact_rows FROM facts
WHERE measure_id NOT IN (SELECT measure_id FROM measure_dates WHERE measure_id IS NOT NULL)
GROUP BY measure_id""", CURATED_SQL)

REPEATED_FACT_ROWS_SQL = f"""
SELECT 'effective_care' AS source, provider_id, measure_id, score, received_at, count(*) AS copies
FROM effective_care GROUP BY {_columns('effective_care')} HAVING count(*) >= 2
UNION ALL
SELECT 'readmissions' AS source, provider_id, measure_id, score, received_at, count(*) AS copies
FROM readmissions GROUP BY {_columns('readmissions')} HAVING count(*) >= 2"""

HOSPITAL_DUPLICATE_IDS_SQL = f"""
SELECT provider_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS variants FROM (
  SELECT {_columns('hospital_general')}, count(*) AS copies FROM hospital_general
  GROUP BY {_columns('hospital_general')})
GROUP BY provider_id HAVING sum(copies) >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_RAW_FACTS}
SELECT source, measure_id, count(*) AS rows,
       count(CASE WHEN received_at >= TIMESTAMPTZ '2024-11-07 00:00:00+00' THEN 1 END)
         AS late_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM raw GROUP BY source, measure_id"""

PROVIDER_MEASURE_COUNTS_SQL = f"""
WITH {_RAW_FACTS}
SELECT provider_id,
       count(CASE WHEN source = 'effective_care' THEN 1 END) AS care_rows,
       count(CASE WHEN source = 'readmissions' THEN 1 END) AS readmission_rows,
       count(DISTINCT measure_id) AS measures
FROM raw GROUP BY provider_id"""

FACTS_WITH_HOSPITAL_SQL = _with("""
SELECT f.provider_id, f.measure_id, f.score, h.name, h.state
FROM facts f JOIN hospitals h ON f.provider_id = h.provider_id""", CURATED_SQL)

FACTS_WITH_MEASURE_NAME_SQL = _with("""
SELECT f.provider_id, f.measure_id, f.score, m.name AS measure_name
FROM facts f JOIN measures m ON f.measure_id = m.measure_id""", CURATED_SQL)

STATE_MEASURE_PROFILE_SQL = f"""
WITH {_STATE_FACTS}
SELECT state, measure_id, count(*) AS facts,
       CAST({_ratio('sum(score)', 'count(score)', 100000)} AS DOUBLE) / 100000.0 AS mean,
       round(stddev_pop(CAST(score AS DOUBLE)), 5) AS stddev,
       min(score) AS min_score, max(score) AS max_score
FROM state_facts GROUP BY state, measure_id"""

MEASURE_COVERAGE_BY_STATE_SQL = f"""
WITH {_STATE_FACTS}
SELECT state, measure_id, count(DISTINCT provider_id) AS providers
FROM state_facts GROUP BY state, measure_id"""

MEASURE_PROFILE_SQL = _with("""
SELECT measure_id, count(*) AS facts, CAST(sum(score) AS DECIMAL(38,0)) AS total,
       CAST(sum(CAST(score AS HUGEINT) * CAST(score AS HUGEINT)) AS DECIMAL(38,0))
         AS total_squares,
       max(score) AS max_score, min(score) AS min_score
FROM facts GROUP BY measure_id""", CURATED_SQL)

MEASURE_BOUNDS_SQL = _with("""
SELECT measure_id, min(score) AS min_score, max(score) AS max_score,
       CAST(max(score) - min(score) AS DECIMAL(11,0)) AS score_range
FROM facts GROUP BY measure_id""", CURATED_SQL)

READMISSION_OUTLIERS_SQL = _with("""
SELECT r.provider_id, r.measure_id, r.score,
       round((CAST(r.score AS DOUBLE) - s.m) / s.sd, 3) AS z
FROM (SELECT * FROM readm WHERE score IS NOT NULL) r
JOIN (SELECT measure_id, avg(CAST(score AS DOUBLE)) AS m,
             stddev_pop(CAST(score AS DOUBLE)) AS sd
      FROM readm WHERE score IS NOT NULL GROUP BY measure_id) s
  ON r.measure_id = s.measure_id
WHERE s.sd > 0 AND abs(CAST(r.score AS DOUBLE) - s.m) > 3 * s.sd""", CURATED_SQL)

MEASURE_PAIR_CORRELATION_SQL = _with(f"""
SELECT a.measure_id AS measure_a, b.measure_id AS measure_b, count(*) AS providers,
       {_corr('a.v', 'b.v')} AS correlation
FROM means a JOIN means b ON a.provider_id = b.provider_id AND a.measure_id < b.measure_id
GROUP BY a.measure_id, b.measure_id""", CURATED_SQL + """,
means AS (SELECT provider_id, measure_id, avg(CAST(score AS DOUBLE)) AS v
          FROM facts GROUP BY provider_id, measure_id)""")

SCORE_PARSE_QUARANTINE_SQL = f"""
SELECT 'effective_care' AS source, provider_id, measure_id, score AS raw_score, received_at
FROM effective_care WHERE ({_parse(_labels('score'))}) IS NULL
UNION ALL
SELECT 'readmissions' AS source, provider_id, measure_id, score AS raw_score, received_at
FROM readmissions WHERE ({_parse('score')}) IS NULL"""

LATEST_FACT_MERGE_SQL = f"""
WITH {_RAW_FACTS},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source, provider_id, measure_id, measure_start_date, measure_end_date
    ORDER BY received_at DESC, score DESC NULLS LAST) AS pos
  FROM raw)
SELECT source, provider_id, measure_id, measure_start_date, measure_end_date, received_at,
       CASE WHEN source = 'effective_care' THEN {_parse(_labels('score'))}
            ELSE {_parse('score')} END AS score
FROM ranked WHERE pos = 1"""

ARRIVALS_PER_DAY_SQL = f"""
WITH {_RAW_FACTS}
SELECT source, CAST(date_trunc('day', received_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS day_start,
       count(*) AS rows
FROM raw GROUP BY 1, 2"""


# Building blocks --------------------------------------------------------------

SURVEY_TOTALS_SQL = _with("""
SELECT provider_id, base_score, consistency_score, base_score + consistency_score AS total
FROM surveys""", CURATED_SQL)

QUALITY_FACTS_SQL = _with(f"""
SELECT provider_id, measure_id, score FROM facts WHERE measure_id IN ({_ids(_SPEC.quality)})""",
                          CURATED_SQL)

FACTS_LIKE_PATTERN_SQL = _with("""
SELECT provider_id, measure_id, score FROM facts WHERE measure_id LIKE 'OP_5'""", CURATED_SQL)

PENALTY_COLUMN_SQL = _with(f"""
SELECT provider_id, measure_id, score,
       CASE WHEN measure_id IN ({_ids(_SPEC.penalties)}) THEN score END AS penalty_score
FROM facts""", CURATED_SQL)

DESCRIBED_VARIABILITY_SQL = _with(f"""
SELECT v.measure_id, v.count, v.variability, m.name AS description
FROM ({_VARIABILITY}) v JOIN measures m ON v.measure_id = m.measure_id""", CURATED_SQL)

QUALITY_MEANS_SQL = _with(f"""
SELECT provider_id,
       CAST({_ratio('sum(CAST(score * 1000 AS HUGEINT))', str(_SPEC.divisor), 100)} AS DOUBLE)
         / 100000.0 AS quality_score
FROM ({_SCALED_FACTS}) s GROUP BY provider_id""")

PENALTY_MEANS_SQL = _with(f"""
SELECT provider_id,
       CAST({_ratio('sum(score)', 'count(score)', 100000)} AS DOUBLE) / 100000.0 AS penalty
FROM facts WHERE measure_id IN ({_ids(_SPEC.penalties)}) GROUP BY provider_id""", CURATED_SQL)

PROVIDER_SURVEY_MEANS_SQL = _with("SELECT provider_id, score FROM survey_means")

QUALITY_SPREAD_SQL = _with(f"""
SELECT provider_id, round(stddev_pop(CAST(score AS DOUBLE)), 5) AS stddev
FROM ({_SCALED_FACTS}) s GROUP BY provider_id""")

SORTED_SCORECARD_SQL = _with(f"SELECT * FROM scorecard ORDER BY {_HOSPITAL_ORDER}")

RATING_TEXT_SQL = """
SELECT provider_id, hospital_overall_rating,
       regexp_replace(hospital_overall_rating, '(?s)Not.*', '0') AS rating_text
FROM hospital_general"""

VOLUME_BAND_CODES_SQL = f"""
SELECT provider_id, measure_id, score, {_labels('score')} AS encoded FROM effective_care"""

PARSED_SCORES_SQL = f"""
SELECT 'effective_care' AS source, provider_id, measure_id, score, {_parse('score')} AS parsed
FROM effective_care
UNION ALL
SELECT 'readmissions' AS source, provider_id, measure_id, score, {_parse('score')} AS parsed
FROM readmissions"""

INTEGER_RATINGS_SQL = _with("""
SELECT provider_id, CAST(rating AS INTEGER) AS rating, final_score FROM scorecard""")

SCALED_HIGHER_MEASURES_SQL = _with(f"""
SELECT measure_id, provider_id, score FROM ({_SCALED_FACTS}) s
WHERE measure_id IN ({_ids(_SPEC.higher)})""")

SCALED_LOWER_MEASURES_SQL = _with(f"""
SELECT measure_id, provider_id, score FROM ({_SCALED_FACTS}) s
WHERE measure_id IN ({_ids(_SPEC.lower)})""")


# Whole runs and landing -------------------------------------------------------

BUILD_CURATED_SQL = _with("""
SELECT 'hospitals' AS table_name, count(*) AS row_count FROM hospitals
UNION ALL SELECT 'measures', count(*) FROM measures
UNION ALL SELECT 'procedures', count(*) FROM facts
UNION ALL SELECT 'surveys', count(*) FROM surveys""", CURATED_SQL)

RAW_TABLE_REGISTER_SQL = """
SELECT 'hospital_general' AS table_name, count(*) AS row_count FROM hospital_general
UNION ALL SELECT 'measure_dates', count(*) FROM measure_dates
UNION ALL SELECT 'effective_care', count(*) FROM effective_care
UNION ALL SELECT 'readmissions', count(*) FROM readmissions
UNION ALL SELECT 'survey_responses', count(*) FROM survey_responses"""

RAW_EXTRACT_LANDING_SQL = f"""
SELECT table_name, row_count, CAST(0 AS BIGINT) AS mismatched_rows
FROM ({RAW_TABLE_REGISTER_SQL})"""

CSV_SCAN_SQL = "SELECT * FROM hospital_general"

MEASURE_WINDOW_TREND_SQL = f"""
WITH windowed AS (
  SELECT * FROM (
    SELECT provider_id, measure_id, {_parse(_labels('score'))} AS score,
           CAST(try_strptime(measure_start_date, '%m/%d/%Y') AS DATE) AS window_start,
           CAST(try_strptime(measure_end_date, '%m/%d/%Y') AS DATE) AS window_end
    FROM effective_care
    UNION ALL
    SELECT provider_id, measure_id, {_parse('score')} AS score,
           CAST(try_strptime(measure_start_date, '%m/%d/%Y') AS DATE),
           CAST(try_strptime(measure_end_date, '%m/%d/%Y') AS DATE)
    FROM readmissions)
  WHERE score IS NOT NULL),
per_window AS (
  SELECT measure_id, window_start, window_end, count(*) AS facts,
         count(DISTINCT provider_id) AS providers,
         CAST({_ratio('sum(score)', 'count(score)', 100000)} AS DOUBLE) / 100000.0 AS mean
  FROM windowed GROUP BY 1, 2, 3)
SELECT measure_id, window_start, window_end, facts, providers, mean,
       round(mean - lag(mean) OVER (PARTITION BY measure_id
             ORDER BY window_start ASC NULLS FIRST, window_end ASC NULLS FIRST), 5) AS change
FROM per_window"""

STATE_PENALTY_ROLLUP_SQL = _with(f"""
SELECT h.state, count(*) AS hospitals, {_mean5('p.mortality')} AS mortality,
       {_mean5('p.readmission')} AS readmission
FROM ({_PENALTY_BY_FAMILY}) p
JOIN hospitals h ON p.provider_id = h.provider_id
GROUP BY h.state""", CURATED_SQL)


# Releases and comparisons -----------------------------------------------------

HOSPITAL_HISTORY_SQL = f"""
WITH releases AS (
  SELECT release, row_number() OVER (ORDER BY release) AS pos, lead(release) OVER (ORDER BY release) AS next
  FROM (SELECT DISTINCT release FROM hospital_general_releases)),
typed AS (
  SELECT release, provider_id, hospital_name AS name, state, hospital_ownership AS ownership,
         {_parse("regexp_replace(hospital_overall_rating, '(?s)Not.*', '0')", 1)} AS rating
  FROM hospital_general_releases),
listed AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT *, row_number() OVER (PARTITION BY release, provider_id
      ORDER BY rating DESC NULLS LAST, name DESC NULLS LAST, state DESC NULLS LAST, ownership DESC NULLS LAST) AS place
    FROM typed) WHERE place = 1),
-- Releases in a row that list a provider unchanged share pos - (running number).
runs AS (
  SELECT l.*, pos, next, pos - row_number() OVER (
    PARTITION BY provider_id, name, state, ownership, rating ORDER BY pos) AS run
  FROM listed l JOIN releases r ON l.release = r.release)
SELECT provider_id, min(release) AS valid_from,
       nullif(arg_max(coalesce(next, ''), pos), '') AS valid_to, name, state, ownership, rating
FROM runs GROUP BY provider_id, name, state, ownership, rating, run"""

SCORECARD_RELEASE_DIFF_SQL = f"""
WITH releases AS (
  SELECT release, lag(release) OVER (ORDER BY release) AS previous_release,
         lead(release) OVER (ORDER BY release) AS next_release
  FROM (SELECT release FROM effective_care_releases UNION SELECT release FROM readmissions_releases
        UNION SELECT release FROM hospital_general_releases)),
facts AS (
  SELECT * FROM (
    SELECT release, provider_id, measure_id, {_parse(_labels('score'))} AS score FROM effective_care_releases
    UNION ALL
    SELECT release, provider_id, measure_id, {_parse('score')} AS score FROM readmissions_releases)
  WHERE score IS NOT NULL),
bounds AS (
  SELECT release, measure_id, min(score) AS lo, max(score) AS hi FROM facts GROUP BY release, measure_id),
treated AS (
  SELECT f.release, f.provider_id, {_SCALED_UNITS} AS q_units,
         CASE WHEN f.measure_id IN ({_ids(_SPEC.penalties)}) THEN f.score END AS pen
  FROM facts f JOIN bounds b ON f.release = b.release AND f.measure_id = b.measure_id),
scores AS (
  SELECT release, provider_id,
         CAST({_ratio('sum(q_units)', str(_SPEC.divisor), 100)} - {_ratio('sum(CAST(pen AS HUGEINT))', 'count(pen)', 100000)}
              AS DOUBLE) / 100000.0 AS score
  FROM treated t
  WHERE EXISTS (SELECT 1 FROM hospital_general_releases h
                WHERE h.release = t.release AND h.provider_id = t.provider_id)
  GROUP BY release, provider_id HAVING count(q_units) > 0 AND count(pen) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY release ORDER BY score DESC, provider_id) AS rank FROM scores),
earlier AS (
  SELECT r.next_release AS release, s.provider_id, s.rank, s.score
  FROM ranked s JOIN releases r ON s.release = r.release WHERE r.next_release IS NOT NULL),
later AS (
  SELECT s.* FROM ranked s JOIN releases r ON s.release = r.release WHERE r.previous_release IS NOT NULL)
SELECT r.release, r.previous_release, coalesce(e.provider_id, l.provider_id) AS provider_id,
       e.rank AS old_rank, l.rank AS new_rank, e.score AS old_score, l.score AS new_score
FROM earlier e FULL JOIN later l ON e.release = l.release AND e.provider_id = l.provider_id
JOIN releases r ON r.release = coalesce(e.release, l.release)
WHERE e.rank IS DISTINCT FROM l.rank OR e.score IS DISTINCT FROM l.score"""

MEASURE_INFLUENCE_SQL = _with(f"""
, options AS (
  SELECT unnest([{_ids(_SPEC.quality)}]) AS left_out UNION ALL SELECT NULL),
scores AS (
  SELECT o.left_out, t.provider_id,
    {_ratio('sum(CASE WHEN t.measure_id IS DISTINCT FROM o.left_out THEN q_units END)',
            f'CASE WHEN any_value(o.left_out) IS NULL THEN {_SPEC.divisor} ELSE {_SPEC.divisor - 1} END', 100)}
    - {_ratio('sum(CAST(pen AS HUGEINT))', 'count(pen)', 100000)} AS score
  FROM treated t CROSS JOIN options o GROUP BY o.left_out, t.provider_id
  HAVING count(CASE WHEN t.measure_id IS DISTINCT FROM o.left_out THEN q_units END) > 0 AND count(pen) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY left_out ORDER BY score DESC, provider_id) AS rank FROM scores)
SELECT o.left_out AS measure_id, count(n.rank) AS providers,
       CASE WHEN count(n.rank) > 0
            THEN CAST({_ratio('sum(abs(n.rank - b.rank))', 'greatest(count(n.rank), 1)', 100000)} AS DOUBLE) / 100000.0
       END AS mean_shift,
       count(CASE WHEN n.rank <= 10 AND b.rank <= 10 THEN 1 END) AS top_ten_kept
FROM options o LEFT JOIN ranked n ON n.left_out = o.left_out
LEFT JOIN ranked b ON b.left_out IS NULL AND b.provider_id = n.provider_id
WHERE o.left_out IS NOT NULL GROUP BY o.left_out""".lstrip(), SCORECARD_SQL)

PROVIDER_VS_PEERS_SQL = _with(f"""
, scores AS (
  SELECT provider_id, measure_id, CAST({_ratio('sum(score)', 'count(*)', 100000)} AS DOUBLE) / 100000.0 AS score
  FROM facts GROUP BY provider_id, measure_id),
places AS (SELECT DISTINCT provider_id, state FROM hospitals),
compared AS (SELECT p.provider_id, p.state, s.measure_id, s.score FROM scores s JOIN places p USING (provider_id))
SELECT provider_id, state, measure_id, score,
  avg(score) OVER (PARTITION BY measure_id, state) AS state_mean,
  avg(score) OVER (PARTITION BY measure_id) AS national_mean,
  (rank() OVER (PARTITION BY measure_id, state ORDER BY score) - 1) / count(*) OVER (PARTITION BY measure_id, state)
    AS state_below,
  (rank() OVER (PARTITION BY measure_id ORDER BY score) - 1) / count(*) OVER (PARTITION BY measure_id)
    AS national_below
FROM compared""".lstrip(), CURATED_SQL)

_RATES = "\n  UNION ALL ".join(
    f"SELECT '{d}' AS dimension, provider_number AS provider_id, {_strip(f'{d}_performance_rate')} AS text "
    "FROM survey_responses" for d in SURVEY_DIMENSIONS)

SURVEY_DIMENSION_AGREEMENT_SQL = _with(f"""
, texts AS (
  {_RATES}),
rates AS (
  SELECT dimension, provider_id, CAST(sum(CAST(rtrim(text, '%') AS DECIMAL(22,8))) AS DOUBLE) / count(*) AS rate
  FROM texts WHERE regexp_full_match(text, '[0-9]+([.][0-9]+)?%') GROUP BY dimension, provider_id)
SELECT d.dimension, count(DISTINCT r.provider_id) AS providers,
       (SELECT avg(rate) FROM rates WHERE dimension = d.dimension) AS mean_rate,
       count(h.provider_id) AS pairs,
       round({_corr('CASE WHEN h.provider_id IS NOT NULL THEN r.rate END', 'h.final_score')}, 3) AS correlation
FROM (SELECT DISTINCT dimension FROM texts) d LEFT JOIN rates r ON r.dimension = d.dimension
LEFT JOIN scorecard h ON h.provider_id = r.provider_id
GROUP BY d.dimension""".lstrip())


def _answer(name: str, report: str, position: str, item: str, value: str) -> str:
    return (f"SELECT '{name}' AS report, CAST({position} AS BIGINT) AS position, {item} AS item, "
            f"CAST({value} AS DOUBLE) AS value FROM ({report})")


REPORTS_FROM_CURATED_SQL = "\nUNION ALL ".join([
    _answer("best_hospitals", BEST_HOSPITALS_SQL, "rank", "provider_id", "final_score"),
    _answer("best_states", BEST_STATES_SQL, "rank", "state", "score"),
    _answer("measure_variability", MEASURE_VARIABILITY_SQL,
            "row_number() OVER (ORDER BY variability DESC NULLS LAST, measure_id, description)",
            "measure_id", "variability"),
    _answer("top_survey_scores", TOP_SURVEY_SCORES_SQL,
            "row_number() OVER (ORDER BY score DESC, provider_id, name NULLS FIRST, rating NULLS FIRST)",
            "provider_id", "score"),
    _answer("rating_survey_corr", RATING_SURVEY_CORR_SQL, "1", "CAST(NULL AS VARCHAR)", "correlation"),
    _answer("quality_survey_corr", QUALITY_SURVEY_CORR_SQL, "1", "CAST(NULL AS VARCHAR)", "correlation")])


# Providers, profiles and changes of facts -------------------------------------

_CELLS = "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}"
    for t, names in RAW_COLUMNS.items() for c in names if c not in TIMESTAMP_COLUMNS)
_COLUMNS = ", ".join(f"('{t}', '{c}')" for t, names in RAW_COLUMNS.items() for c in names
                     if c not in TIMESTAMP_COLUMNS)

EXTRACT_PROFILE_SQL = f"""
WITH cells AS (
  {_CELLS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value) AS place
  FROM (SELECT table_name, column_name, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL))
SELECT k.table_name, k.column_name, count(c.table_name) AS rows,
       count(c.table_name) - count(c.value) AS nulls,
       count(CASE WHEN regexp_full_match(c.value, '[ \\t\\r\\n]*') THEN 1 END) AS blank,
       count(CASE WHEN lower(trim(c.value, ' ')) = 'not available' THEN 1 END) AS unavailable,
       count({_parse('c.value')}) AS numbers, count(DISTINCT c.value) AS distinct_values,
       min(length(c.value)) AS min_length, max(length(c.value)) AS max_length,
       any_value(r.value) AS top_value, coalesce(any_value(r.n), 0) AS top_count
FROM (VALUES {_COLUMNS}) k(table_name, column_name)
LEFT JOIN cells c ON c.table_name = k.table_name AND c.column_name = k.column_name
LEFT JOIN ranked r ON r.table_name = k.table_name AND r.column_name = k.column_name AND r.place = 1
GROUP BY k.table_name, k.column_name"""


def _described(table: str, provider: str = "provider_id") -> str:
    known = ", ".join(f"nullif({c}, '') AS {c}" if c in RAW_COLUMNS[table] else f"NULL AS {c}"
                      for c in IDENTITY_COLUMNS)
    return f"SELECT {provider} AS provider_id, {table == 'hospital_general'} AS listed, {known} FROM {table}"


def _settled(column: str) -> str:
    return f"""(SELECT c.value FROM (
    SELECT {column} AS value, count(*) AS n FROM named n
    WHERE n.provider_id = p.provider_id AND {column} IS NOT NULL
      AND (n.listed OR NOT EXISTS (SELECT 1 FROM named l WHERE l.provider_id = p.provider_id
                                   AND l.listed AND l.{column} IS NOT NULL))
    GROUP BY {column}) c ORDER BY n DESC, value LIMIT 1) AS {column}"""


PROVIDER_DIRECTORY_SQL = f"""
WITH named AS (
  {_described('hospital_general')}
  UNION ALL {_described('effective_care')}
  UNION ALL {_described('readmissions')}
  UNION ALL {_described('survey_responses', 'provider_number')}),
providers AS (
  SELECT provider_id, bool_or(listed) AS listed,
         {' + '.join(f'CAST(count(DISTINCT {c}) > 1 AS BIGINT)' for c in IDENTITY_COLUMNS)} AS conflicts
  FROM named GROUP BY provider_id)
SELECT provider_id, {', '.join(_settled(c) for c in IDENTITY_COLUMNS)}, listed, conflicts
FROM providers p"""

FACT_RELEASE_CHANGES_SQL = """
WITH facts AS (
  SELECT release, 'effective_care' AS source, provider_id, measure_id, score FROM effective_care_releases
  UNION ALL
  SELECT release, 'readmissions' AS source, provider_id, measure_id, score FROM readmissions_releases),
releases AS (
  SELECT release, lag(release) OVER (ORDER BY release) AS previous_release
  FROM (SELECT DISTINCT release FROM facts))
SELECT * FROM (
  SELECT r.release, r.previous_release, f.source, f.provider_id, f.measure_id, f.score,
         count(CASE WHEN f.release = r.previous_release THEN 1 END) AS old_copies,
         count(CASE WHEN f.release = r.release THEN 1 END) AS new_copies
  FROM releases r JOIN facts f ON f.release IN (r.release, r.previous_release)
  WHERE r.previous_release IS NOT NULL GROUP BY ALL)
WHERE old_copies <> new_copies"""

EXCESS_OUTCOMES_SQL = f"""
WITH latest AS (
  SELECT provider_id, measure_id, {_strip('score')} AS score, {_strip('denominator')} AS denominator
  FROM readmissions
  QUALIFY row_number() OVER (PARTITION BY provider_id, measure_id, measure_start_date, measure_end_date
    ORDER BY received_at DESC, score DESC NULLS LAST, denominator DESC NULLS LAST) = 1),
usable AS (
  SELECT provider_id, measure_id, CAST(denominator AS BIGINT) AS n, TRY_CAST(score AS DECIMAL(20,10)) AS rate
  FROM latest
  WHERE regexp_full_match(denominator, '[0-9]{{1,10}}') AND regexp_full_match(score, '[0-9]+([.][0-9]+)?')),
sums AS (
  SELECT provider_id, measure_id, sum(n) AS patients, sum(CAST(n * rate AS DECIMAL(38,10))) AS total
  FROM usable WHERE n > 0 AND rate <= 100 GROUP BY provider_id, measure_id),
nation AS (
  SELECT measure_id, CAST(sum(total) AS DOUBLE) / sum(patients) AS national_rate FROM sums GROUP BY measure_id)
SELECT provider_id, measure_id, CAST(patients AS BIGINT) AS patients, CAST(total AS DOUBLE) / patients AS rate,
       national_rate, round(round((CAST(total AS DOUBLE) - patients * national_rate) / 100, 9), 3) AS excess
FROM sums JOIN nation USING (measure_id)"""

_USED = f"measure_id IN ({_ids(_SPEC.quality + _SPEC.penalties)})"

REPEAT_INFLUENCE_SQL = _with(f"""
, latest AS (
{LATEST_FACT_MERGE_SQL}),
-- Scores in units of 0.00001.
single AS (
  SELECT provider_id, measure_id, {_ratio('sum(score)', 'count(*)', 100000)} AS score
  FROM latest WHERE score IS NOT NULL GROUP BY provider_id, measure_id),
single_treated AS (
  SELECT f.provider_id, f.measure_id,
    CASE WHEN f.measure_id IN ({_ids(_SPEC.rates)}) THEN {_ratio('f.score', '100', 1)}
         WHEN f.measure_id IN ({_ids(_SPEC.higher)}) AND b.hi > b.lo THEN {_ratio('f.score - b.lo', 'b.hi - b.lo', 100000)}
         WHEN f.measure_id IN ({_ids(_SPEC.lower)}) AND b.hi > b.lo THEN {_ratio('b.hi - f.score', 'b.hi - b.lo', 100000)}
    END AS q_units,
    CASE WHEN f.measure_id IN ({_ids(_SPEC.penalties)}) THEN f.score END AS pen
  FROM single f JOIN (SELECT measure_id, min(score) AS lo, max(score) AS hi FROM single GROUP BY measure_id) b
    ON f.measure_id = b.measure_id WHERE f.{_USED}),
corrected AS (
  SELECT provider_id, CAST({_ratio('sum(q_units)', str(_SPEC.divisor), 100)} - {_ratio('sum(pen)', 'count(pen)', 1)}
                           AS DOUBLE) / 100000.0 AS score
  FROM single_treated GROUP BY provider_id HAVING count(q_units) > 0 AND count(pen) > 0),
ranks AS (
  SELECT provider_id, p.final_score AS published_score, p.rank AS published_rank,
         c.score AS corrected_score, c.rank AS corrected_rank
  FROM (SELECT *, row_number() OVER (ORDER BY final_score DESC, provider_id) AS rank FROM composite) p
  FULL JOIN (SELECT *, row_number() OVER (ORDER BY score DESC, provider_id) AS rank FROM corrected) c
  USING (provider_id))
SELECT provider_id, (SELECT count(*) FROM facts f WHERE f.provider_id = r.provider_id AND {_USED}) AS facts,
       (SELECT count(*) FROM single f WHERE f.provider_id = r.provider_id AND {_USED}) AS measures,
       published_score, published_rank, corrected_score, corrected_rank
FROM ranks r""".lstrip())

HOSPITAL_REPORT_CARDS_SQL = _with(f"""
, listed AS (
  SELECT provider_id, name, state, rating FROM hospitals
  QUALIFY row_number() OVER (PARTITION BY provider_id
    ORDER BY rating DESC NULLS LAST, name DESC NULLS LAST, state DESC NULLS LAST) = 1),
descriptions AS (SELECT measure_id, min(name) AS description FROM measures GROUP BY measure_id),
parts AS (
  SELECT provider_id, measure_id, sum(q_units) AS q, sum(CAST(pen AS HUGEINT)) AS p, sum(count(pen)) OVER (PARTITION BY provider_id) AS pn
  FROM treated GROUP BY provider_id, measure_id HAVING count(q_units) + count(pen) > 0),
points AS (
  SELECT provider_id, list(struct_pack(measure_id := measure_id, description := description,
    points := CAST(CAST(CASE WHEN q IS NOT NULL THEN {_ratio('q', str(_SPEC.divisor), 100)}
                             ELSE -({_ratio('p', 'greatest(pn, 1)', 100000)}) END AS DECIMAL(38,0)) / 100000
                   AS DECIMAL(20,5))) ORDER BY measure_id) AS measures
  FROM parts LEFT JOIN descriptions USING (measure_id) GROUP BY provider_id)
SELECT l.provider_id, l.name, l.state, l.rating, c.final_score,
       CASE WHEN c.final_score IS NOT NULL
            THEN row_number() OVER (ORDER BY c.final_score DESC NULLS LAST, l.provider_id) END AS rank,
       s.score AS survey_score, coalesce(m.measures, []) AS measures
FROM listed l LEFT JOIN composite c USING (provider_id) LEFT JOIN survey_means s USING (provider_id)
LEFT JOIN points m USING (provider_id)""".lstrip())
