"""The scorecard, state, variability and survey results of a hand-checked release."""

from __future__ import annotations

import tempfile

import pytest

from carelens.plans import jobs

from .golden import write_release


@pytest.fixture(scope="module")
def golden(spark):
    return write_release(spark, tempfile.mkdtemp(prefix="run-golden-", dir="/tmp"))


def test_curated_fact_count(spark, golden):
    # 66 care rows and 12 readmission rows; 9 do not parse (7 'Not Available'
    # lower-is-better scores, 'Very High' and the readmission 'Not Available').
    assert jobs.curated_facts(spark, golden).count() == 69


def test_scorecard(spark, golden):
    rows = [tuple(r) for r in jobs.best_hospitals(spark, golden).collect()]
    assert [r[:2] for r in rows] == [(1, "010001"), (2, "010002"), (3, "020001")]
    expected = {"010001": (88.57143, 15.66667, 25.03059, 72.90476),
                "010002": (71.19064, 16.0, 8.69284, 55.19064),
                "020001": (37.14286, 14.0, 10.49781, 23.14286)}
    for r in rows:
        assert r[5:] == expected[r[1]]
    # By hand for 010002: quality (50 + 7 * 66.667 + 6 * 80) / 14, penalty (10 + 22) / 2.
    assert rows[1][5] == round((50 + 7 * 66.667 + 6 * 80) / 14, 5)


def test_states(spark, golden):
    rows = [tuple(r) for r in jobs.best_states(spark, golden).collect()]
    assert rows == [(1, "AL", 8.85706, 64.0477), (2, "AK", 0.0, 23.14286)]


def test_variability(spark, golden):
    rows = {r.measure_id: (r["count"], r.variability)
            for r in jobs.measure_variability_all(spark, golden).collect()}
    assert len(rows) == 19
    assert rows["MORT_30_AMI"] == rows["READM_30_HF"] == (2, 0.5)
    assert rows["EDV"] == rows["IMM_2"] == (3, 0.40825)
    assert rows["MORT_30_HF"] == (5, 0.34319)
    assert all(rows[m] == (4, 0.37268) for m in ["VTE_6", "OP_5", "OP_23", "STK_4"])
    described = {r.measure_id for r in jobs.described_variability(spark, golden).collect()}
    assert "READM_30_PN" not in described and len(described) == 18


def test_surveys(spark, golden):
    scores = {r.provider_id: float(r.score) for r in jobs.survey_scores(spark, golden).collect()}
    assert scores == {"010002": 100.0, "020002": 88.0, "010001": 72.5, "020001": 40.0}
    assert jobs.rating_survey_corr(spark, golden).first().correlation == -0.095
    assert jobs.quality_survey_corr(spark, golden).first().correlation == 0.672
