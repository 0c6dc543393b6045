"""Hospital history, release differences and the comparisons behind the ranking."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.plans import comparisons as cmp
from carelens.plans import jobs
from carelens.plans import releases as rel
from carelens.plans import scorecard as sc
from carelens.schemas import SURVEY_DIMENSIONS

from .compare import assert_same_rows, spark_rows
from .conftest import release

LISTING = "release string, provider_id string, hospital_name string, state string, hospital_ownership string, hospital_overall_rating string"
FACTS = "release string, provider_id string, measure_id string, score string"


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


# Made-up listings: provider 1 never changes, 2 leaves and returns, 3 is renamed, 4 is
# listed twice, 5 has nothing but nulls, and release b changes nothing for provider 1.
LISTED = [
    ("a", "1", "One", "AA", "Public", "3"), ("b", "1", "One", "AA", "Public", "3"),
    ("c", "1", "One", "AA", "Public", "3"), ("d", "1", "One", "AA", "Public", "3"),
    ("a", "2", "Two", "AA", None, "4"), ("c", "2", "Two", "AA", None, "4"),
    ("a", "3", "Three", "BB", "Church", "1"), ("b", "3", "THREE", "BB", "Church", "1"),
    ("c", "3", "THREE", "BB", "Church", "1"), ("d", "3", "Three", "BB", "Church", "1"),
    ("b", "4", "Four", "BB", "Church", "Not Available"), ("b", "4", "Four", "BB", "Church", "5"),
    ("b", "4", "Four", "BB", "Church", "5"), ("d", "5", None, None, None, None)]
PERIODS = [
    ("1", "a", None, "One", "AA", "Public", 3),
    ("2", "a", "b", "Two", "AA", None, 4), ("2", "c", "d", "Two", "AA", None, 4),
    ("3", "a", "b", "Three", "BB", "Church", 1), ("3", "b", "d", "THREE", "BB", "Church", 1),
    ("3", "d", None, "Three", "BB", "Church", 1),
    ("4", "b", "c", "Four", "BB", "Church", 5), ("5", "d", None, None, None, None, None)]


def test_adding_releases_one_by_one_equals_all_at_once(spark):
    raw = spark.createDataFrame(LISTED, LISTING)
    assert_same_rows(spark_rows(rel.hospital_periods(raw)), PERIODS)
    path = _fresh("history")
    for newest in "abcd":
        listed = raw.where(F.col("release") == newest)
        first = spark_rows(rel.add_releases(spark, path, listed))
        versions = sorted(os.listdir(f"{path}/periods"))
        assert_same_rows(spark_rows(rel.add_releases(spark, path, listed)), first)
        assert sorted(os.listdir(f"{path}/periods")) == versions
    assert_same_rows(first, PERIODS)
    assert rel.known_releases(spark, path) == list("abcd")
    with pytest.raises(ValueError):
        rel.add_releases(spark, path, spark.createDataFrame([("0", *LISTED[0][1:])], LISTING))


def test_a_run_stopped_before_the_release_list_can_be_repeated(spark):
    raw = spark.createDataFrame(LISTED, LISTING)
    path = _fresh("stopped")
    rel.add_releases(spark, path, raw.where("release < 'd'"))
    rel.add_releases(spark, path, raw)
    # As after a stop between the two writes: the list of releases lacks the newest.
    newest = sorted(os.listdir(f"{path}/releases"))[-1]
    os.rename(f"{path}/releases/{newest}/_SUCCESS", os.path.join(_fresh("parked"), "_SUCCESS"))
    assert rel.known_releases(spark, path) == list("abc")
    assert_same_rows(spark_rows(rel.add_releases(spark, path, raw)), PERIODS)


def test_history_of_an_empty_table_is_empty(spark):
    assert rel.add_releases(spark, _fresh("none"), spark.createDataFrame([], LISTING)).count() == 0


def test_release_diff_counts_releases_of_any_table(spark):
    # Made-up facts: release b has no facts at all, only a hospital listing.
    facts = [(r, p, m, s) for r in "ac" for p, m, s in
             [("1", "OP_23", "90"), ("1", "READM_30_HF", "10"), ("2", "OP_23", "50"), ("2", "READM_30_HF", "10")]]
    care = spark.createDataFrame([f for f in facts if f[2] == "OP_23"], FACTS)
    returns = spark.createDataFrame([f for f in facts if f[2] != "OP_23"], FACTS)
    listed = spark.createDataFrame([(r, p, None, None, None, None) for r in "abc" for p in "12"], LISTING)
    one, two = round(90 / 14, 5) - 10, round(50 / 14, 5) - 10
    found = spark_rows(rel.scorecard_release_diff(care, returns, listed))
    assert_same_rows(found, [("b", "a", "1", 1, None, one, None), ("b", "a", "2", 2, None, two, None),
                             ("c", "b", "1", None, 1, None, one), ("c", "b", "2", None, 2, None, two)])
    # Without the listing of b, release c follows a, and nothing changed between them.
    assert rel.scorecard_release_diff(care, returns, listed.where("release <> 'b'")).count() == 0


def test_measure_influence_equals_separate_rankings(spark):
    facts = jobs.curated_facts(spark, release("sf0.001")).cache()
    found = {r.measure_id: tuple(r)[1:] for r in cmp.measure_influence(facts).collect()}
    spec = sc.HOSPITAL_PRESET
    assert found.keys() == set(spec.quality)

    def ranks(**without) -> dict[str, int]:
        scores = sc.composite_score(facts, sc.ScoringSpec(**{**vars(spec), **without})).collect()
        return {r.provider_id: n for n, r in enumerate(
            sorted(scores, key=lambda r: (-r.final_score, r.provider_id)), 1)}

    full = ranks()
    for family, measure in (("higher", "EDV"), ("lower", "OP_20"), ("rates", "STK_4")):
        left = ranks(**{family: tuple(m for m in getattr(spec, family) if m != measure)})
        moved = [abs(rank - full[p]) for p, rank in left.items()]
        kept = sum(rank <= 10 and full[p] <= 10 for p, rank in left.items())
        assert found[measure] == (len(left), pytest.approx(sum(moved) / len(moved), abs=1e-5), kept)


def test_measure_influence_has_a_row_for_every_measure_without_facts(spark):
    facts = spark.createDataFrame([], "provider_id string, measure_id string, score decimal(10,0)")
    assert {tuple(r)[1:] for r in cmp.measure_influence(facts).collect()} == {(0, None, 0)}
    assert cmp.measure_influence(facts).count() == 14


def test_peers_ignore_repeated_hospital_rows(spark):
    facts = spark.createDataFrame([("1", "M", 10), ("1", "M", 11), ("2", "M", 10), ("3", "M", 30), ("4", "M", 30), ("9", "M", 0)],
                                  "provider_id string, measure_id string, score int")
    places = [("1", "AA"), ("2", "AA"), ("3", None), ("4", "AA")]
    hospitals = spark.createDataFrame(places, "provider_id string, state string")
    expected = [("1", "AA", "M", 10.5, 50.5 / 3, 20.125, 1 / 3, 0.25), ("2", "AA", "M", 10.0, 50.5 / 3, 20.125, 0.0, 0.0),
                ("3", None, "M", 30.0, 30.0, 20.125, 0.0, 0.5), ("4", "AA", "M", 30.0, 50.5 / 3, 20.125, 2 / 3, 0.5)]
    assert_same_rows(spark_rows(cmp.provider_vs_peers(facts, hospitals)), expected)
    assert_same_rows(spark_rows(cmp.provider_vs_peers(facts, hospitals.union(hospitals))), expected)


def test_survey_dimensions_always_have_eight_rows_and_read_only_percentages(spark):
    from carelens.plans.surveys import survey_dimension_agreement
    # Made-up rates of one dimension; the others have none.
    rates = [("1", " 81.05% "), ("2", "81"), ("3", "90%"), ("3", "80%"), ("4", "Not Available"), ("5", None)]
    raw = spark.createDataFrame(rates, "provider_number string, pain_management_performance_rate string")
    for name in SURVEY_DIMENSIONS:
        if name != "pain_management":
            raw = raw.withColumn(f"{name}_performance_rate", F.lit(None).cast("string"))
    scores = spark.createDataFrame([("1", 1.0), ("3", 2.0), ("3", 2.0), ("2", 9.0)], "provider_id string, final_score double")
    rows = {r.dimension: tuple(r)[1:] for r in survey_dimension_agreement(raw, scores).collect()}
    assert rows.pop("pain_management") == (2, pytest.approx(83.025), 3, 1.0)
    assert len(rows) == 7 and set(rows.values()) == {(0, None, 0, None)}


def test_answers_leave_the_stored_tables_unchanged(spark):
    root, out = release("odd"), _fresh("answers")
    jobs.build_curated(spark, root, out)
    before = sorted(os.path.join(d, f) for d, _, files in os.walk(out) for f in files)
    first = jobs.reports_from_curated(spark, out)
    assert "effective_care" not in first._jdf.queryExecution().toString()
    rows = spark_rows(first)
    assert_same_rows(spark_rows(jobs.reports_from_curated(spark, out)), rows)
    assert sorted(os.path.join(d, f) for d, _, files in os.walk(out) for f in files) == before
