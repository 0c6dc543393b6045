"""Patient-survey scores and how they relate to ratings and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exact import (exact_stddev_pop_sql, ratio_units_sql,
                                      units_to_decimal_sql)
from carelens.functions.stats import (ols_intercept_sql, ols_slope_sql, pair_count_sql,
                                      pearson_sql)
from carelens.functions.text import strip_space_sql
from carelens.operators.ranking import top_k
from carelens.schemas import SURVEY_DIMENSIONS

SURVEY_COLUMNS = ["provider_id", "name", "rating", "state", "score"]


def _decimal_mean_sql(total_units: str, count: str, scale: int = 0, places: int = 4) -> str:
    """Exact mean as ``decimal(15, places)``, rounded half up (away from zero)."""
    return units_to_decimal_sql(ratio_units_sql(total_units, count, scale, places), 15, places)


def provider_survey_means(surveys: DataFrame) -> DataFrame:
    """Per provider: exact mean of base + consistency over its survey rows."""
    total = "base_score + consistency_score"
    return (surveys.groupBy("provider_id")
                   .agg(F.expr(f"sum({total})").alias("_total"),
                        F.expr(f"count({total})").alias("_n"))
                   .select("provider_id", F.expr(_decimal_mean_sql("_total", "_n"))
                           .alias("score")))


def survey_scores(surveys: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Each surveyed provider's mean score with its hospital rows' name, rating, state."""
    means = provider_survey_means(surveys)
    return means.join(hospitals, "provider_id", "inner").select(*SURVEY_COLUMNS)


def survey_order():
    return [F.col("score").desc_nulls_last(), F.col("provider_id").asc_nulls_first(),
            F.col("name").asc_nulls_first(), F.col("rating").asc_nulls_first(),
            F.col("state").asc_nulls_first()]


def top_survey_scores(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best mean survey scores; no rank column."""
    return top_k(scores, survey_order(), k).select(*SURVEY_COLUMNS)


RATING_OR_ZERO = "coalesce(rating, 0)"


def rating_survey_corr(scores: DataFrame, unrated_as_zero: bool = True) -> DataFrame:
    """Correlation of star rating and survey score, 3 places.

    By default an unrated hospital (NULL rating) counts as rating 0, as the
    curated rating does for 'Not Available'; ``unrated_as_zero=False`` leaves
    hospitals without a 1-5 rating out instead.
    """
    if not unrated_as_zero:
        scores = scores.where(F.col("rating").between(1, 5))
    return scores.agg(F.expr(f"round({pearson_sql(RATING_OR_ZERO, 'score')}, 3)")
                      .alias("correlation"))


def rating_survey_corr_by_state(scores: DataFrame) -> DataFrame:
    """Per state: rows with a score and the rating/score correlation."""
    return scores.groupBy("state").agg(
        F.count("score").alias("hospitals"),
        F.expr(f"round({pearson_sql(RATING_OR_ZERO, 'score')}, 3)").alias("correlation"))


def scorecard_survey_pairs(scorecard: DataFrame, scores: DataFrame) -> DataFrame:
    """Every matching (scorecard row, survey row) pair of a provider."""
    return (scorecard.select("provider_id", "final_score")
                     .join(scores.select("provider_id", "score"), "provider_id", "inner"))


def quality_survey_corr(scorecard: DataFrame, scores: DataFrame) -> DataFrame:
    """Correlation of final score and survey score over matching pairs, 3 places."""
    pairs = scorecard_survey_pairs(scorecard, scores)
    return pairs.agg(F.expr(f"round({pearson_sql('final_score', 'score')}, 3)")
                     .alias("correlation"))


def survey_quality_regression(scorecard: DataFrame, scores: DataFrame) -> DataFrame:
    """Least-squares line predicting survey score from final score."""
    pairs = scorecard_survey_pairs(scorecard, scores)
    x, y = "final_score", "score"
    r = pearson_sql(x, y)
    return pairs.agg(
        F.expr(pair_count_sql(x, y)).alias("pairs"),
        F.expr(ols_slope_sql(x, y)).alias("slope"),
        F.expr(ols_intercept_sql(x, y)).alias("intercept"),
        F.expr(f"({r}) * ({r})").alias("r_squared"))


def state_survey_scores(scores: DataFrame) -> DataFrame:
    """Per state: rows, exact mean survey score (4 places) and its spread."""
    return (scores.groupBy("state")
                  .agg(F.count(F.lit(1)).alias("hospitals"),
                       F.expr("sum(CAST(score * 10000 AS DECIMAL(38,0)))").alias("_total"),
                       F.count("score").alias("_n"),
                       F.expr(exact_stddev_pop_sql("score", 4)).alias("stddev"))
                  .select("state", "hospitals",
                          F.expr(_decimal_mean_sql("_total", "_n", 4)).alias("score"),
                          "stddev"))


def dimension_rates(raw: DataFrame) -> DataFrame:
    """Per survey dimension and provider: the exact mean of its performance rates.

    One scan turns the columns of the dimensions into rows. A rate is text such as
    ``81.05%``; anything else, ``81`` included, is no rate.
    """
    pairs = ", ".join(f"'{d}', {d}_performance_rate" for d in SURVEY_DIMENSIONS)
    text = strip_space_sql("text")
    rate = (f"CASE WHEN {text} RLIKE '^[0-9]+([.][0-9]+)?%$' "
            f"THEN try_cast(rtrim('%', {text}) AS DECIMAL(22,8)) END")
    return (raw.selectExpr("provider_number AS provider_id",
                           f"stack({len(SURVEY_DIMENSIONS)}, {pairs}) AS (dimension, text)")
               .select("dimension", "provider_id", F.expr(rate).alias("rate"))
               .where("rate IS NOT NULL")
               .groupBy("dimension", "provider_id")
               .agg(F.avg("rate").cast("double").alias("rate")))


def survey_dimension_agreement(raw: DataFrame, scorecard: DataFrame) -> DataFrame:
    """How each survey dimension's rates go along with the final scores.

    One row per dimension, even for one without any rate.
    """
    rates = dimension_rates(raw)
    per_dimension = rates.groupBy("dimension").agg(F.count(F.lit(1)).alias("providers"),
                                                   F.avg("rate").alias("mean_rate"))
    scored = (rates.join(scorecard.select("provider_id", "final_score"), "provider_id")
                   .groupBy("dimension")
                   .agg(F.count(F.lit(1)).alias("pairs"),
                        F.expr(f"round({pearson_sql('rate', 'final_score')}, 3)").alias("correlation")))
    every = raw.sparkSession.createDataFrame([(d,) for d in SURVEY_DIMENSIONS], "dimension string")
    return (every.join(per_dimension, "dimension", "left").join(scored, "dimension", "left")
                 .select("dimension", F.coalesce("providers", F.lit(0)).alias("providers"), "mean_rate",
                         F.coalesce("pairs", F.lit(0)).alias("pairs"), "correlation"))
