"""Column expressions on made-up edge-case values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelens.functions.exact import exact_mean_of_rounded_sql, exact_stddev_pop_sql
from carelens.functions.stats import pearson_sql
from carelens.functions.text import parse_rating_sql, parse_score_sql, VOLUME_BAND_CODES
from carelens.operators.aggregates import range_scaled_stddev
from carelens.operators.scaling import group_bounds, minmax_scale

SCORES = [
    ("14.5", 15), ("14.4", 14), ("-2.5", -3), ("1e2", 100), (" 12 ", 12), ("12.3 ", 12),
    ("", None), ("1,234", None), ("95%", None), ("NaN", None), ("12345678901", None),
    ("Not Available", None), (None, None), ("9999999999.4", 9999999999),
]


@pytest.mark.parametrize("text,expected", SCORES)
def test_parse_score(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(
        F.expr(parse_score_sql("s")).alias("v")).first().v
    assert got == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize("text,expected", [
    ("Low (0 - 19,999)", 1), (" Medium (20k to 40k)", 2), ("High (40k to 60k)", 3),
    ("Very High (over 60k)", None), ("low (under 20k)", None), ("87", 87)])
def test_volume_bands(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(
        F.expr(parse_score_sql("s", VOLUME_BAND_CODES)).alias("v")).first().v
    assert got == (None if expected is None else Decimal(expected))


@pytest.mark.parametrize("text,expected", [
    ("Not Available", 0), ("Not available", 0), ("4", 4), ("10", None), (None, None)])
def test_parse_rating(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(
        F.expr(parse_rating_sql("s")).alias("v")).first().v
    assert got == (None if expected is None else Decimal(expected))


def test_constant_measure_scales_to_nothing_and_has_no_variability(spark):
    df = spark.createDataFrame([("m", "p1", Decimal(5)), ("m", "p2", Decimal(5))],
                               "measure_id string, provider_id string, score decimal(10,0)")
    scaled = minmax_scale(df, group_bounds(df, "measure_id"), "measure_id", "score", ["m"], [])
    assert [r.score for r in scaled.collect()] == [None, None]
    assert range_scaled_stddev(df, "measure_id").first().variability is None


def test_wide_range_variability(spark):
    df = spark.createDataFrame([("m", Decimal(20000)), ("m", Decimal(30000))],
                               "measure_id string, score decimal(10,0)")
    assert range_scaled_stddev(df, "measure_id").first().variability == 0.5


def test_exact_mean_and_deviation(spark):
    df = spark.createDataFrame([(1.0,), (1.00001,)], "x double")
    assert df.agg(F.expr(exact_mean_of_rounded_sql("x", 5))).first()[0] == 1.00001
    df = spark.createDataFrame([(99.9,), (99.9,), (99.9,)], "x double")
    assert df.agg(F.expr(exact_stddev_pop_sql("x", 5, 5, rounded_double=True))).first()[0] == 0.0


def test_correlation_skips_incomplete_pairs_and_guards_constants(spark):
    # Made-up pairs: (1, 2), (2, 5), (NULL, 9), (4, 6).
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (None, 9.0), (4.0, 6.0)],
                               "x double, y double")
    r = df.agg(F.expr(f"round({pearson_sql('x', 'y')}, 3)")).first()[0]
    assert r == 0.891
    zero_filled = df.agg(F.expr(f"round({pearson_sql('coalesce(x, 0)', 'y')}, 3)")).first()[0]
    assert zero_filled == -0.169
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert constant.agg(F.expr(pearson_sql("x", "y"))).first()[0] is None
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert single.agg(F.expr(pearson_sql("x", "y"))).first()[0] is None


def test_four_level_volume_bands(spark):
    from carelens.plans.curation import curate_effective_care
    from carelens.schemas import raw_schema, RAW_COLUMNS
    # Made-up care rows with volume-band labels.
    rows = [tuple({"provider_id": "p", "measure_id": "EDV", "score": s}.get(c)
                  for c in RAW_COLUMNS["effective_care"])
            for s in ["Low (a)", "Very High (b)", "High (c)"]]
    df = spark.createDataFrame(rows, raw_schema("effective_care"))
    four = (("Very High", "4"), ("Low", "1"), ("Medium", "2"), ("High", "3"))
    assert sorted(int(r.score) for r in curate_effective_care(df).collect()) == [1, 3]
    assert sorted(int(r.score) for r in curate_effective_care(df, four).collect()) == [1, 3, 4]


def test_rating_correlation_can_leave_unrated_out(spark):
    from carelens.plans.surveys import rating_survey_corr
    # Made-up survey scores: the unrated hospital would pull the correlation.
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 30.0), (None, 90.0)],
                               "rating int, score double")
    assert rating_survey_corr(df, unrated_as_zero=False).first().correlation == 1.0
    assert rating_survey_corr(df).first().correlation < 0
