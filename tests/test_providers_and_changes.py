"""Provider records, column profiles, changes of facts and outcomes, on made-up rows."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelens.functions.text import parse_score_sql
from carelens.operators.profiling import profile_columns
from carelens.plans import comparisons as cmp
from carelens.plans import jobs
from carelens.plans import providers as pv
from carelens.plans import releases as rel
from carelens.schemas import IDENTITY_COLUMNS

from .compare import assert_same_rows, spark_rows
from .conftest import release

FACTS = "release string, provider_id string, measure_id string, score string"
CURATED = "provider_id string, measure_id string, score int"


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_a_copy_follows_the_releases_by_their_changes_alone(spark):
    # Made-up facts: one corrected, one repeated more often, one withdrawn and back again.
    rows = [("a", "1", "M", "5"), ("b", "1", "M", "6"), ("c", "1", "M", "6"), ("c", "1", "M", "6"),
            ("a", "2", "M", None), ("c", "2", "M", None), ("b", "3", "M", " 6"), ("c", "3", "M", "6")]
    care, none = spark.createDataFrame(rows, FACTS), spark.createDataFrame([], FACTS)
    changes = rel.fact_release_changes(care, none).cache()
    e = "effective_care"
    assert_same_rows(spark_rows(changes), [
        ("b", "a", e, "1", "M", "5", 1, 0), ("b", "a", e, "1", "M", "6", 0, 1), ("b", "a", e, "2", "M", None, 1, 0),
        ("b", "a", e, "3", "M", " 6", 0, 1), ("c", "b", e, "1", "M", "6", 1, 2), ("c", "b", e, "2", "M", None, 0, 1),
        ("c", "b", e, "3", "M", " 6", 1, 0), ("c", "b", e, "3", "M", "6", 0, 1)])

    def counted(of: str) -> list:
        return spark_rows(rel.counted_facts(care, none).where(F.col("release") == of).select(*rel.FACT, "copies"))

    path = _fresh("copy")
    rel.store_first_release(care, none, path)
    assert_same_rows(spark_rows(rel.stored_copy(spark, path)), counted("a"))
    rel.apply_fact_changes(changes.where("release = 'b'"), path)
    assert_same_rows(spark_rows(rel.stored_copy(spark, path)), counted("b"))
    for late in (changes, changes, changes.where("release = 'b'")):
        rel.apply_fact_changes(late, path)
        assert_same_rows(spark_rows(rel.stored_copy(spark, path)), counted("c"))
    rel.store_first_release(care, none, path)
    assert_same_rows(spark_rows(rel.stored_copy(spark, path)), counted("c"))


def test_a_release_that_one_table_lacks_is_empty_there(spark):
    care = spark.createDataFrame([("a", "1", "M", "5"), ("c", "1", "M", "5")], FACTS)
    returns = spark.createDataFrame([("b", "1", "R", "5")], FACTS)
    found = rel.fact_release_changes(care, returns).groupBy("release").count()
    assert_same_rows(spark_rows(found), [("b", 2), ("c", 2)])
    assert rel.fact_release_changes(care.limit(0), returns.limit(0)).count() == 0


def test_the_stored_copy_of_a_release_equals_its_newest_facts(spark):
    root, out = release("odd"), _fresh("changes")
    jobs.fact_release_changes(spark, root, out).count()
    raw = [spark.read.parquet(f"{root}/{t}_releases.parquet") for t in ("effective_care", "readmissions")]
    newest = rel.counted_facts(*raw).where("next_release IS NULL").select(*rel.FACT, "copies")
    assert_same_rows(spark_rows(rel.stored_copy(spark, f"{out}/facts")), spark_rows(newest))


def test_directory_prefers_the_hospital_list_then_the_most_rows_then_the_least_text(spark):
    # Made-up names; the other attributes are null except one city.
    def table(rows, provider="provider_id"):
        df = spark.createDataFrame(rows, f"{provider} string, hospital_name string, city string")
        rest = [F.lit(None).cast("string").alias(c) for c in IDENTITY_COLUMNS if c not in df.columns]
        return df.select("*", *rest)
    listed = table([("1", "Beta", ""), ("1", "Alpha", None), ("4", None, None)])
    care = table([("1", "Beta", "X"), ("1", "Beta", "X"), ("2", "b", None), ("2", "a", None), ("3", "", None)])
    returns = table([("2", "b ", None), ("1", "Gamma", "Y"), ("4", "Delta", "Z")])
    surveys = table([("2", "b ", None), ("5", "Epsilon", None)], "provider_number").drop("phone_number")
    found = pv.provider_directory(listed, care, returns, surveys)
    assert found.columns == ["provider_id", *IDENTITY_COLUMNS, "listed", "conflicts"]
    assert_same_rows(spark_rows(found.select("provider_id", "hospital_name", "city", "listed", "conflicts")), [
        ("1", "Alpha", "X", True, 2), ("2", "b ", None, False, 1), ("3", None, None, False, 0),
        ("4", "Delta", "Z", True, 0), ("5", "Epsilon", None, False, 0)])


def test_points_add_up_to_the_final_score_and_a_rerun_replaces_all_cards(spark):
    root, out = release("sf0.001"), _fresh("cards")
    cards = jobs.hospital_report_cards(spark, root, out).collect()
    scored = [c for c in cards if c.final_score is not None]
    assert sorted(c["rank"] for c in scored) == list(range(1, len(scored) + 1))
    for card in scored:
        assert float(sum(m.points for m in card.measures)) == pytest.approx(card.final_score, abs=2e-4)
    again = jobs.hospital_report_cards(spark, root, out)
    assert_same_rows(spark_rows(again), cards)


def test_cards_of_hospitals_without_facts_or_with_half_of_them(spark):
    facts = spark.createDataFrame([("1", "OP_23", 70), ("1", "OP_23", 70), ("1", "MORT_30_HF", 3), ("1", "READM_30_HF", 6),
                                   ("2", "OP_23", 7), ("9", "OP_23", 7), ("9", "MORT_30_HF", 1)], CURATED)
    hospitals = spark.createDataFrame([("1", "A", "AA", 2), ("1", "B", None, 2), ("2", "C", "AA", None), ("3", None, None, None)],
                                      "provider_id string, name string, state string, rating int")
    surveys = spark.createDataFrame([("3", 10, 5), ("3", 10, 6)], "provider_id string, base_score int, consistency_score int")
    measures = spark.createDataFrame([("OP_23", "b"), ("OP_23", "a"), ("OP_23", None)], "measure_id string, name string")
    found = pv.hospital_report_cards(facts, hospitals, surveys, measures)
    points = [("MORT_30_HF", None, Decimal("-1.5")), ("OP_23", "a", Decimal(10)), ("READM_30_HF", None, Decimal(-3))]
    assert_same_rows(spark_rows(found), [
        ("1", "B", None, 2, 5.5, 1, None, points), ("2", "C", "AA", None, None, None, None, [("OP_23", "a", Decimal("0.5"))]),
        ("3", None, None, None, None, None, Decimal("15.5"), [])])


def test_repeats_do_not_move_the_corrected_ranking(spark):
    # Made-up windows: provider 1 reports OP_23 in two of them.
    latest = [("1", "OP_23", 71), ("1", "OP_23", 70), ("1", "MORT_30_HF", 3), ("2", "OP_23", 70),
              ("2", "MORT_30_HF", 3), ("3", "OP_23", None), ("3", "MORT_30_HF", 3)]
    keyed = spark.createDataFrame(latest, CURATED)
    facts = keyed.where("score IS NOT NULL").union(spark.createDataFrame([("2", "OP_23", 70)] * 3, CURATED))
    assert_same_rows(spark_rows(cmp.repeat_influence(facts, keyed)), [
        ("1", 3, 2, round(141 / 14, 5) - 3, 2, round(70.5 / 14, 5) - 3, 1),
        ("2", 5, 2, 17.0, 1, 2.0, 2)])
    assert cmp.repeat_influence(facts.limit(0), keyed.limit(0)).count() == 0


def test_excess_outcomes_use_the_latest_usable_report(spark):
    layout = ("provider_id string, measure_id string, measure_start_date string, measure_end_date string, "
              "received_at int, score string, denominator string")
    rows = [("1", "M", "a", None, 1, "90", "100"), ("1", "M", "a", None, 2, " 10.5 ", " 100"), ("1", "M", "b", None, 1, "20", "100"),
            ("2", "M", "a", None, 1, "5", "200"), ("2", "M", "b", None, 1, "100.1", "9"), ("3", "M", "a", None, 1, "7", "0"),
            ("3", "M", "b", None, 1, "7", "12345678901"), ("3", "M", "c", None, 1, None, "5"), ("3", "M", "d", None, 1, "1e1", "5")]
    raw = spark.createDataFrame(rows, layout)
    expected = [("1", "M", 200, 15.25, 10.125, 10.25), ("2", "M", 200, 5.0, 10.125, -10.25)]
    assert_same_rows(spark_rows(cmp.excess_outcomes(raw)), expected)
    assert_same_rows(spark_rows(cmp.excess_outcomes(raw.union(raw))), expected)


def test_profile_counts_gaps_markers_and_ties_and_lists_empty_tables(spark):
    # Made-up cells: the non-breaking space is not blank.
    cells = [None, "", " \t\n", "\u00a0", "NOT Available ", "12", " 12.5 ", "12", "b", "b", "\U0001F600\U0001F600\U0001F600"]
    full = spark.createDataFrame([(c,) for c in cells], "x string")
    tables = {"full": full, "none": full.limit(0)}
    found = profile_columns(tables, {"full": ["x"], "none": ["x"]}, "not available", parse_score_sql("value"))
    assert_same_rows(spark_rows(found), [("full", "x", 11, 1, 2, 1, 3, 8, 0, 14, "12", 2),
                                         ("none", "x", 0, 0, 0, 0, 0, 0, None, None, None, 0)])


def test_every_text_column_of_the_extracts_has_a_profile(spark):
    assert jobs.extract_profile(spark, release("odd")).select("table_name", "column_name").distinct().count() == 141


def test_counting_tasks_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(rel, "ROWS_PER_TASK", 50)
    # Made-up facts: far too few bytes for Spark to spread them by size.
    facts = spark.range(1000).selectExpr("if(id % 2 = 0, 'a', 'b') AS release", "string(id % 300) AS provider_id",
                                         "'EDV' AS measure_id", "string(id % 7) AS score")
    counted = rel.counted_facts(facts, facts.limit(0))
    assert counted.rdd.getNumPartitions() == 21
    assert counted.agg(F.sum("copies")).first()[0] == 1000
